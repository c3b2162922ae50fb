"""CSV deliveries: raw lines of up to three files each, parsed strictly and mapped to columns by header name."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
)

from peerworth import files
from peerworth.functions import csv_fields
from peerworth.operators.constraints import conform_to_schema, missing_required_columns
from peerworth.operators.frames import (
    broadcast_if_small,
    create_empty_table,
    union_all,
    with_group_aggregates,
)
from peerworth.operators.ordered import with_row_number
from peerworth.schemas import (
    CSV_LINES,
    DATE,
    DOUBLE,
    INPUT_TABLES,
    INT,
    LONG,
    TEXT,
    Table,
)
from peerworth.scratch import materialize
from peerworth.sources.csv_files import csv_path
from peerworth.sources.csv_records import (
    POSITION_COLUMNS,
    with_line_positions,
    assemble_records,
)

FILE_KEY = ["delivery_id", "dataset"]
LINE_ORDER = ("delivery_id", "line_no")

CSV_HEADERS = Table(
    "csv_headers",
    {"delivery_id": LONG, "dataset": TEXT, "content": TEXT},
    key=tuple(FILE_KEY),
    part_by="delivery_id",
)

_PARSERS = {
    INT: csv_fields.parse_year,
    DOUBLE: csv_fields.parse_amount,
    DATE: csv_fields.parse_date,
}


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of every file that belongs to a known dataset."""
    is_known = col("dataset").isin([table.name for table in INPUT_TABLES])
    return lines.filter((col("line_no") == 1) & is_known).select(*CSV_HEADERS.columns)


class Deliveries:
    """The raw lines of any number of deliveries, with the headers needed to parse them.

    Headers are broadcast when small, so lines are parsed without a shuffle and one huge file causes no skew.
    """

    def __init__(self, lines: DataFrame, headers: DataFrame | None = None):
        self.lines = lines
        self.headers = (
            materialize(get_header_lines(lines)) if headers is None else headers
        )

    def scan(self, table: Table, allow_infinity: bool = False) -> DataFrame:
        """Parse every non-empty data line of the table's files into typed columns and a ``status``.

        'malformed' marks a line with invalid quoting, a field count that differs from its header, or
        no header; all its values are null. 'bad_value' marks a line with an unparseable number,
        which becomes null. An unparseable date becomes null without affecting the status.
        """
        raw_fields = self._split_lines(table).select(
            *self.lines.columns,
            col("_fields").isNull().alias("_malformed"),
            *(
                _field_text(table, name).alias(f"_text_{name}")
                for name in table.columns
            ),
        )
        parsers = _PARSERS | (
            {DOUBLE: csv_fields.parse_written_amount} if allow_infinity else {}
        )
        typed = raw_fields.withColumns(
            {name: _parse_field(table, name, parsers) for name in table.columns}
        )
        status = when(col("_malformed"), "malformed")
        for name, data_type in table.types.items():
            if data_type in (INT, DOUBLE):
                parse_failed = isnull(name) & ~csv_fields.is_missing(
                    col(f"_text_{name}")
                )
                status = status.when(parse_failed, "bad_value")
        # The single-row generator blocks predicate pushdown, which would re-evaluate the parsing expressions.
        parsed = struct(status.otherwise("ok").alias("status"), *table.columns)
        return typed.select(*self.lines.columns, inline(array(parsed)))

    def _split_lines(self, table: Table) -> DataFrame:
        """Join data lines to their file's layout and split them into ``_fields``, which is null if malformed."""
        is_data = (
            (col("dataset") == table.name)
            & (col("line_no") != 1)
            & (col("content") != "")
        )
        return (
            self.lines.filter(is_data)
            .join(broadcast_if_small(self._layouts(table)), "delivery_id", "left")
            .withColumn("_fields", csv_fields.split_fields(col("content")))
            .withColumn(
                "_fields", when(array_size("_fields") == col("_width"), col("_fields"))
            )
        )

    def _layouts(self, table: Table) -> DataFrame:
        """Return each file's field count and the index of each column (-1 if the column is absent)."""
        fields = csv_fields.split_fields(csv_fields.strip_bom(col("content")))
        return (
            self.headers.filter(col("dataset") == table.name)
            .withColumn("_names", transform(fields, csv_fields.unquote))
            .selectExpr(
                "delivery_id",
                "array_size(_names) AS _width",
                *(
                    f"int(array_position(_names, '{name}')) - 1 AS _index_{name}"
                    for name in table.columns
                ),
            )
        )


def _field_text(table: Table, name: str) -> Column:
    index = col(f"_index_{name}")
    text = csv_fields.unquote(get("_fields", index))
    if name in table.defaults:
        text = when(isnotnull("_fields") & (index < 0), table.defaults[name]).otherwise(
            text
        )
    return text if table.types[name] == TEXT else trim(text)


def _parse_field(table: Table, name: str, parsers: dict) -> Column:
    text = col(f"_text_{name}")
    data_type = table.types[name]
    return when(text != "", text) if data_type == TEXT else parsers[data_type](text)


def line_reject_reason(table: Table) -> Column:
    """Return the reject reason for a scanned line, or null if the line is valid."""
    status = col("status")
    return when(status != "ok", status).when(
        size(missing_required_columns(table)) > 0, "missing_required"
    )


def _read_folder_lines(
    spark: SparkSession, folder: str, **options: str
) -> DataFrame | None:
    """Read and materialize the lines of the folder's datasets with their positions. Return None if it has none."""
    scans = [
        with_line_positions(
            spark.read.text(csv_path(folder, table), **options)
        ).withColumn("dataset", lit(table.name))
        for table in INPUT_TABLES
        if files.exists(spark, csv_path(folder, table))
    ]
    return materialize(union_all(scans)) if scans else None


def open_folder(spark: SparkSession, folder: str) -> Deliveries:
    """Read a folder's CSV datasets, allowing multiline quoted fields. Large files are read in parallel.

    Every file has its own header, so its path is used as the ``delivery_id``. Records are not
    numbered: ``line_no`` is 1 for a header and 2 for all other records.
    """
    lines = _read_folder_lines(spark, folder, lineSep="\n")
    if lines is None:
        return Deliveries(create_empty_table(spark, CSV_LINES))
    position = struct(*POSITION_COLUMNS[1:])
    header_positions = lines.groupBy("_file").agg(F.min(position).alias("_header"))
    return Deliveries(
        with_group_aggregates(
            assemble_records(lines), header_positions, ["_file"]
        ).select(
            col("_file").alias("delivery_id"),
            "dataset",
            when(position == col("_header"), 1).otherwise(2).alias("line_no"),
            regexp_replace("content", r"\r\z", "").alias("content"),
        )
    )


def read_delivery(spark: SparkSession, folder: str, delivery_id: int) -> DataFrame:
    """Read the CSV files in a folder as the numbered lines of one delivery.

    Each dataset may be a single file of any size, or a folder of part files that repeat the same header.
    """
    lines = _read_folder_lines(spark, folder)
    position_columns = list(POSITION_COLUMNS)
    if lines is None:
        return create_empty_table(spark, CSV_LINES)
    filtered = lines.join(
        _find_repeated_headers(lines, position_columns), position_columns, "left_anti"
    )
    delivery = with_row_number(
        filtered, ["dataset"], position_columns, "line_no"
    ).withColumn("delivery_id", lit(delivery_id))
    return conform_to_schema(delivery, CSV_LINES)


def _find_repeated_headers(lines: DataFrame, position_columns: list[str]) -> DataFrame:
    """Return the first lines of later part files that duplicate their dataset's header."""
    first_line = F.min(struct(*position_columns, "content"))
    first_lines = materialize(
        lines.groupBy("dataset", "_file").agg(first_line.alias("start"))
    )
    headers = first_lines.groupBy("dataset").agg(F.min("start").alias("header"))
    is_duplicate = (col("start") > col("header")) & (
        col("start.content") == col("header.content")
    )
    return first_lines.join(headers, "dataset").filter(is_duplicate).select("start.*")
