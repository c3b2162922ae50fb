"""JSON datasets ``<folder>/<table>.json``: one flat record per line, with explicit nulls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from peerworth.operators.constraints import conform_to_schema
from peerworth.operators.frames import nullify_non_finite
from peerworth.schemas import Table


def json_path(folder: str, table: Table) -> str:
    """Return the path of the table's JSON dataset."""
    return f"{folder}/{table.name}.json"


def to_json_records(df: DataFrame) -> DataFrame:
    """Serialize each row of a flat DataFrame to a JSON ``record`` string; non-finite numbers become null."""
    float_columns = [
        name for name, data_type in df.dtypes if data_type in ("double", "float")
    ]
    record = to_json(struct("*"), {"ignoreNullFields": "false"})
    return nullify_non_finite(df, float_columns).select(record.alias("record"))


def write_json(
    df: DataFrame, folder: str, table: Table, order_by: Sequence[str] = ()
) -> int:
    """Overwrite the table's JSON dataset and return the number of records read back.

    With ``order_by``, records are globally sorted across the part files, in file name order.
    """
    df = conform_to_schema(df, table)
    records = to_json_records(df.orderBy(*order_by) if order_by else df)
    records.write.mode("overwrite").text(json_path(folder, table))
    return read_json_records(df.sparkSession, folder, table).count()


def read_json(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a JSON dataset with the table's schema. A malformed record fails the read."""
    return spark.read.schema(table.schema).json(
        json_path(folder, table), mode="FAILFAST"
    )


def read_json_records(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a JSON dataset as raw text, one ``record`` string per row."""
    return spark.read.text(json_path(folder, table)).toDF("record")
