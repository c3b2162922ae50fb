"""Queries that find primary-key, not-null and foreign-key constraint violations.

Parquet tables enforce none of these constraints, so loads check them before writing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    count,
    isnull,
    lit,
    size,
    struct,
    when,
)

from peerworth.schemas import Table


class ConstraintError(ValueError):
    """Raised when rows violate a constraint of the target table."""


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns by name, in schema order, and cast them to the table's types.

    A missing column is filled with its default, or null. Nulls in existing columns are preserved.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str) -> Column | str:
        if source_types.get(name) == table.types[name]:
            return name
        source = col(name) if name in source_types else lit(table.defaults.get(name))
        return source.cast(table.types[name]).alias(name)

    return df.select(*map(conform_column, table.columns))


def find_duplicate_keys(
    df: DataFrame, table: Table, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Return the fully non-null keys that occur more than once, with ``row_count`` and any ``extra_aggs``.

    ``conflicting`` indicates whether the duplicate rows differ in any column of the table.
    """
    values = struct(*(name for name in table.columns if name not in table.key))
    conflicting = F.min(values) != F.max(values)
    return (
        df.dropna(subset=list(table.key))
        .groupBy(*group_cols, *table.key)
        .agg(
            count("*").alias("row_count"), *extra_aggs, conflicting.alias("conflicting")
        )
        .filter(col("row_count") > 1)
    )


def missing_required_columns(table: Table) -> Column:
    """Return an array column with the names of the required columns that are null in each row."""
    return array_remove(
        array(*(when(isnull(n), n).otherwise("") for n in table.required)), ""
    )


def enforce_constraints(df: DataFrame, table: Table) -> None:
    """Raise, with an example, if a required value is missing or a key is repeated."""
    violations = {
        "a required value is missing": df.filter(
            size(missing_required_columns(table)) > 0
        ),
        "a key is repeated": find_duplicate_keys(df, table).drop("conflicting"),
    }
    for reason, invalid_df in violations.items():
        example = invalid_df.first()
        if example is not None:
            raise ConstraintError(f"Cannot load {table.name}, {reason}: {example}")


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, key_cols: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Return the child rows whose key has no exact match in the parent table."""
    return child_df.join(
        parent_df.select(*key_cols), list(key_cols), "left_anti"
    ).select(*child_df.columns)
