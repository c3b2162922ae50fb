"""Test reading CSV files from disk: parallel reads, multiline fields and strict parsing. All data is synthetic."""

import csv
import io
from random import Random

import pytest
from pyspark.sql.functions import spark_partition_id

from peerworth import jobs
from peerworth.operators.constraints import ConstraintError
from peerworth.schemas import COMPANIES, MARKET_DATA
from peerworth.sources import csv_records
from peerworth.sources.deliveries import open_folder
from tests.compare import assert_same_rows, to_sorted_tuples

CSV_FILES = {
    "companies": 'ticker,name,sector\nA,"Two\nLines",X\n',
    "financials": "ticker,fiscal_year,revenue\nA,2025,1\n",
    "market_data": "ticker\n",
}


def write_csv_files(csv_dir, **overrides: str | None) -> str:
    csv_dir.mkdir()
    for name, content in (CSV_FILES | overrides).items():
        if content is not None:
            (csv_dir / f"{name}.csv").write_bytes(content.encode())
    return str(csv_dir)


@pytest.mark.usefixtures("as_if_large")
def test_splits_file_across_partitions_and_preserves_multiline_fields(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    random, buffer = Random(1), io.StringIO()
    fragments = [
        '"',
        ",",
        "\n",
        "\r\n",
        "\r",
        "é",
        " ",
        '","',
        "\n\n",
        "T1,looks like a row,X\n",
    ]
    rows = [
        (f"T{n}", "n" + "".join(random.choices(fragments, k=random.randrange(6))), "X")
        for n in range(400)
    ]
    rows[200] = ("T200", "spans several blocks\n" * 200, "X")
    csv.writer(buffer).writerows([("ticker", "name", "sector"), *rows])
    buffer.write('INCH,5" disks,X\r\n')
    market_data_csv = "ticker,price\n" + "".join(f"T{n},1\n" for n in range(1000))
    source = open_folder(
        spark,
        write_csv_files(
            tmp_path / "csv", companies=buffer.getvalue(), market_data=market_data_csv
        ),
    )
    assert_same_rows(
        source.scan(COMPANIES).select("ticker", "name", "sector"),
        [*rows, ("INCH", '5" disks', "X")],
    )
    partition_sizes = [
        count
        for _, count in to_sorted_tuples(
            source.scan(MARKET_DATA).groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 500


def test_files_use_same_parsing_rules_as_delivered_lines(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 40)
    lines = [
        "ticker,price,as_of_date",
        "A,12.5d,",
        "B,Infinity,",
        "C,1,2026-3",
        "D,1,31/03/2026",
        '"E',
        *["F,1,"] * 20,
    ]
    parsed_df = open_folder(
        spark, write_csv_files(tmp_path / "csv", market_data="\n".join(lines))
    ).scan(MARKET_DATA)
    bad_value_rows = [("bad_value", ticker, None, None) for ticker in "AB"]
    null_date_rows = [("ok", ticker, 1.0, None) for ticker in "CD"]
    expected = [*bad_value_rows, *null_date_rows, ("malformed", None, None, None)]
    assert_same_rows(
        parsed_df.select("status", "ticker", "price", "as_of_date"), expected
    )


@pytest.mark.parametrize(
    ("quotes", "problem"),
    [
        (None, "file is missing"),
        ("ticker,price\nA,12.5d\n", "bad_value.*A,12.5d"),
        ('ticker\n"A\nB\n', "malformed"),
    ],
)
def test_rejects_missing_or_invalid_file(spark, tmp_path, quotes, problem):
    with pytest.raises(ConstraintError, match=problem):
        jobs.load_csv_folder(
            spark,
            write_csv_files(tmp_path / "csv", market_data=quotes),
            f"{tmp_path}/database",
        )
    assert not (tmp_path / "database").exists()


def test_rejected_folder_leaves_database_unchanged(spark, tmp_path):
    valid_dir = write_csv_files(tmp_path / "good")
    invalid_dir = write_csv_files(
        tmp_path / "bad", companies="ticker,name,sector\nA,,X\n"
    )
    empty_report, loaded_report, rejected_report = (
        to_sorted_tuples(jobs.load_and_refresh(spark, d, f"{tmp_path}/database"))
        for d in (invalid_dir, valid_dir, invalid_dir)
    )
    assert [row[1:] for row in empty_report] == [("rejected", 0, 0, 0)] * 6
    assert ("companies", "loaded", 1, 2, 14) in loaded_report and (
        "metrics",
        "loaded",
        1,
        12,
        1,
    ) in loaded_report
    assert rejected_report == [
        (name, "rejected", *counts) for name, _, *counts in loaded_report
    ]
