"""Helpers for reading and writing test tables directly as Parquet."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from peerworth import schemas

SOURCE_TABLES = {
    table.name: table
    for table in (
        *schemas.INPUT_TABLES,
        schemas.CSV_LINES,
        schemas.QUOTE_FEED,
        schemas.FILING_FEED,
        schemas.COMPANY_FEED,
        schemas.PEER_LISTS,
        schemas.SAVED_SCREENS,
        schemas.SECTOR_ASSUMPTIONS,
    )
}


def append_parquet_file(
    data_dir: Path | str, table_name: str, rows: list[dict]
) -> None:
    """Append one Parquet file to a table. Columns missing from a row are written as null."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_TABLES[table_name].schema)),
        part_path,
    )


def write_source_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables, creating an empty table for any that is not provided."""
    for table_name in SOURCE_TABLES:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_csv_line_rows(delivery_id: int, dataset: str, *lines: str) -> list[dict]:
    """Build the ``csv_lines`` rows for one delivered file, with the header as line 1."""
    return [
        {
            "delivery_id": delivery_id,
            "dataset": dataset,
            "line_no": line_no,
            "content": content,
        }
        for line_no, content in enumerate(lines, start=1)
    ]
