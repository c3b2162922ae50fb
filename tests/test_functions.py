"""Unit tests for column expressions."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, transform

from peerworth.functions import csv_fields
from peerworth.functions.draws import random_unit
from peerworth.functions.numeric import (
    finite_or_null,
    is_positive,
    round_half_even,
    row_mean,
)
from peerworth.functions.scores import direction
from peerworth.functions.times import hours_interval, seconds_between


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression over column ``x`` maps each input to its expected output."""

    def assert_expression(
        data_type: str, expression: Column, cases: list[tuple]
    ) -> None:
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"x {data_type}"
        )
        assert [row[0] for row in input_df.select(expression).collect()] == [
            expected for _, expected in cases
        ]

    return assert_expression


def test_rounding_matches_numpy_on_halfway_values(check):
    halfway = np.arange(-2000, 2000) / 100 + 0.005
    check(
        "double",
        round_half_even("x", 2),
        list(zip(halfway.tolist(), halfway.round(2).tolist())),
    )
    check(
        "double",
        round_half_even("x", 2),
        [(0.125, 0.12), (0.545, 0.55), (1.015, 1.01), (None, None)],
    )


def test_rounding_normalizes_negative_zero(check):
    check("double", round_half_even("x", 1).cast("string"), [(-0.01, "0.0")])


def test_non_finite_numbers_are_treated_as_missing(check):
    check(
        "double",
        finite_or_null("x"),
        [(math.nan, None), (math.inf, None), (-math.inf, None), (-1.0, -1.0)],
    )
    check(
        "double",
        is_positive("x"),
        [(math.nan, False), (math.inf, False), (0.0, False), (1e-300, True)],
    )


def test_row_mean_skips_nulls(check):
    mean = row_mean([col("x")[0], col("x")[1]])
    check(
        "array<double>",
        mean,
        [([1.0, 2.0], 1.5), ([None, 2.0], 2.0), ([None, None], None)],
    )


def test_direction_treats_zero_as_up_and_propagates_null(check):
    check(
        "double",
        direction("x"),
        [(0.0, "up"), (-0.0, "up"), (-0.1, "down"), (None, None)],
    )


def test_csv_lines_split_strictly(check):
    fields = transform(csv_fields.split_fields(col("x")), csv_fields.unquote)
    # All cases are synthetic, including the malformed lines.
    cases = [
        ("a,,b,", ["a", "", "b", ""]),
        ('"a,b","c""d",""', ["a,b", 'c"d', ""]),
        ('in"side, "late"', ['in"side', ' "late"']),
        ('"back\\",x', ["back\\", "x"]),
        ('"open,x', None),
        ('"shut"tail,x', None),
        ('"' + 'a""' * 50_000 + '"', ['a"' * 50_000]),
        ('"a",' * 50_000, ["a"] * 50_000 + [""]),
    ]
    check("string", fields, cases)


def test_csv_values_parse_strictly(check):
    amounts = [("+.5", 0.5), ("5.", 5.0), ("-1E2", -100.0)]
    amounts += [
        (text, None)
        for text in ("12.5d", "1,204.5", ".", "1e999", "Infinity", "0x10", "1\n")
    ]
    check("string", csv_fields.parse_amount(col("x")), amounts)
    check(
        "string",
        csv_fields.parse_year(col("x")),
        [("02024", 2024), ("+2024", None), ("1234567890", None)],
    )
    dates = [
        ("2024-02-29", date(2024, 2, 29)),
        ("2026-02-29", None),
        ("2026-2-3", None),
        ("0000-01-01", None),
    ]
    check("string", csv_fields.parse_date(col("x")), dates)


def test_timestamp_arithmetic_ignores_session_dst_transition(check, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    start = expr("TIMESTAMP_NTZ '2026-03-29 01:30:00'")
    check(
        "timestamp_ntz",
        seconds_between(start, "x"),
        [(datetime(2026, 3, 29, 3, 30, 0, 1), 7200.000001)],
    )
    check(
        "timestamp_ntz",
        col("x") + hours_interval(24),
        [(datetime(2026, 3, 28, 2, 30), datetime(2026, 3, 29, 2, 30))],
    )


def test_random_unit_is_uniform_and_independent(spark):
    random_columns = [
        random_unit(1, "a", "id"),
        random_unit(1, "b", "id"),
        random_unit(2, "a", "id"),
    ]
    samples = np.array(spark.range(20_000).select(*random_columns).collect())
    assert 0 <= samples.min() and samples.max() < 1
    assert (
        np.abs(
            np.sort(samples, axis=0) - np.linspace(0, 1, len(samples))[:, None]
        ).max()
        < 0.015
    )
    assert np.abs(np.corrcoef(samples.T) - np.eye(3)).max() < 0.03
