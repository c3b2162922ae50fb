"""Test the command-line interface."""

import inspect
import json

import pytest

from peerworth.cli import build_parser, main
from peerworth.jobs import JOBS

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_parameter_has_cli_flag(capsys):
    parser = build_parser()
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in list(inspect.signature(job).parameters)[2:]:
            assert (
                "--interval"
                if parameter == "pace"
                else f"--{parameter.replace('_', '-')}"
            ) in usage


def test_prints_report_to_stdout(small_dir, capsys):
    main(["company_search", small_dir, "--sector", "X", "--text", "alpha"])
    stdout = capsys.readouterr().out
    assert "Alpha Two" in stdout and "Solo" not in stdout


def test_run_sql_queries_stored_tables_and_writes_json(small_dir, tmp_path):
    main(
        [
            "stream_refresh_valuation",
            small_dir,
            "--output-dir",
            f"{tmp_path}/db",
            "--files-per-batch",
            "1",
        ]
    )
    query = "SELECT ticker, composite_score, double('NaN') AS odd FROM comparative_valuation WHERE roe = 20"
    main(
        [
            "run_sql",
            f"{tmp_path}/db",
            "--query",
            query,
            "--result",
            f"{tmp_path}/out",
            "--format",
            "json",
        ]
    )
    lines = [
        line
        for part_file in (tmp_path / "out").glob("part-*")
        for line in part_file.read_text().splitlines()
    ]
    assert list(map(json.loads, lines)) == [
        {"ticker": "A4", "composite_score": None, "odd": None}
    ]
