"""Round-trip tests for the JSON and CSV exports."""

import json
from pathlib import Path

import pyarrow as pa
import pytest

from peerworth import jobs
from peerworth.operators.constraints import ConstraintError
from peerworth.schemas import COMPANIES, INPUT_TABLES, MARKET_DATA
from peerworth.sources.database import Database
from tests.compare import (
    assert_same_rows,
    get_expected_result,
    run_sql,
    to_sorted_tuples,
)


def build_expected_exports(data_dir: str) -> dict[str, pa.Table]:
    return {
        "companies": run_sql(data_dir, "SELECT * FROM companies"),
        "financials": get_expected_result(data_dir, "finite_statements"),
        "metrics": get_expected_result(data_dir, "metrics_table"),
        "sector_benchmarks": get_expected_result(data_dir, "peer_benchmarks"),
        "comparative_valuation": get_expected_result(data_dir, "comparative_valuation"),
    }


def test_json_records_match_source_rows(spark, data_dir):
    result = jobs.export_bundle(spark, data_dir).toArrow().to_pylist()
    for name, table in build_expected_exports(data_dir).items():
        rows = [row for row in result if row["dataset"] == name]
        records = [json.loads(row["record"]) for row in rows]
        assert_same_rows([record.values() for record in records], table)
        for row, record in zip(rows, records):
            assert list(record) == table.column_names and row["field_count"] == len(
                record
            )
            assert row["null_fields"] == list(record.values()).count(None)
            assert row["record_key"] == record[table.column_names[0]]
            assert row["fiscal_year"] == record.get("fiscal_year")


def test_export_column_profile_matches_source_tables(spark, data_dir):
    expected = []
    for name, table in build_expected_exports(data_dir).items():
        for column in table.schema:
            values = table[column.name].drop_null().to_pylist()
            counts = table.num_rows, table.num_rows - len(values), len(set(values))
            if pa.types.is_string(column.type):
                expected.append(
                    (name, column.name, *counts, None, None, sum(map(len, values)))
                )
            else:
                min_max = [
                    agg_func(map(float, values), default=None)
                    for agg_func in (min, max)
                ]
                expected.append((name, column.name, *counts, *min_max, None))
    assert len(expected) == 96
    assert_same_rows(jobs.bundle_scan(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_export_overwrites_previous_output_and_is_sorted_by_key(
    spark, small_dir, odd_dir, tmp_path
):
    jobs.export_bundle(spark, small_dir, str(tmp_path))
    jobs.export_bundle(spark, odd_dir, str(tmp_path))
    expected_keys = sorted(
        to_sorted_tuples(run_sql(odd_dir, "SELECT ticker, fiscal_year FROM financials"))
    )
    for name in ("financials", "metrics"):
        part_files = sorted((tmp_path / f"{name}.json").glob("part-*"))
        records = [
            json.loads(line)
            for part_file in part_files
            for line in part_file.read_bytes().splitlines()
        ]
        assert (
            len(part_files) > 1
            and [(record["ticker"], record["fiscal_year"]) for record in records]
            == expected_keys
        )


def test_csv_round_trip_preserves_tables(spark, sample_dir, tmp_path):
    jobs.csv_export(spark, sample_dir, f"{tmp_path}/csv")
    for _ in range(2):
        report = jobs.load_csv_folder(
            spark, f"{tmp_path}/csv", f"{tmp_path}/database"
        ).collect()
    for table in INPUT_TABLES:
        expected_df = Database(spark, sample_dir).read(table).replace("", None)
        assert_same_rows(
            Database(spark, f"{tmp_path}/database").read(table), expected_df
        )
    assert (
        sum(row.orphan_rows for row in report)
        == get_expected_result(sample_dir, "check_foreign_key").num_rows
    )


def write_csv_files(csv_dir: Path, **overrides: str) -> str:
    """Write three synthetic CSV files covering a byte-order mark, CRLF line endings and null markers."""
    defaults = {
        "companies": "﻿sector,ticker,name,note\r\nX,NA,Nation,ignored\r\n",
        "financials": "ticker,fiscal_year,revenue\nNA,2025,1e3\nZZ,2025,NA\n",
        "market_data": "price,ticker\n N/A ,007\n",
    }
    csv_dir.mkdir()
    for name, content in (defaults | overrides).items():
        (csv_dir / f"{name}.csv").write_bytes(content.encode())
    return str(csv_dir)


def test_csv_load_maps_columns_by_name_and_applies_defaults(spark, tmp_path):
    database = Database(spark, tmp_path / "database")
    report = jobs.load_csv_folder(
        spark, write_csv_files(tmp_path / "csv"), database.location
    )
    assert to_sorted_tuples(report) == [
        ("companies", 1, 0),
        ("financials", 2, 1),
        ("market_data", 1, 1),
    ]
    assert to_sorted_tuples(database.read(COMPANIES)) == [
        ("NA", "Nation", "X", None, None, "INR")
    ]
    assert to_sorted_tuples(database.read(MARKET_DATA)) == [("007", None, None, None)]


@pytest.mark.parametrize(
    ("texts", "problem"),
    [
        ({"market_data": "ticker,price\nA,1\nA,1\n"}, "key is repeated"),
        ({"companies": "ticker,name\nA,No Sector\n"}, "required value is missing"),
    ],
)
def test_constraint_violation_fails_load_and_preserves_existing_tables(
    spark, tmp_path, texts, problem
):
    database = Database(spark, tmp_path / "database")
    jobs.load_csv_folder(spark, write_csv_files(tmp_path / "good"), database.location)
    with pytest.raises(ConstraintError, match=problem):
        jobs.load_csv_folder(
            spark, write_csv_files(tmp_path / "bad", **texts), database.location
        )
    assert [df.count() for df in database.fundamentals()] == [1, 2, 1]
