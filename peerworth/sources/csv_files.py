"""CSV datasets with headers at ``<folder>/<table>.csv``, each a single file or a directory of part files.

They are read by ``peerworth.sources.deliveries.open_folder``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, nullif

from peerworth.operators.constraints import conform_to_schema
from peerworth.schemas import DOUBLE, TEXT, Table

# Comma-delimited UTF-8 with ISO dates. Quotes are escaped by doubling; whitespace and backslashes are literal.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_path(folder: str, table: Table) -> str:
    """Return the path of the table's CSV dataset."""
    return f"{folder}/{table.name}.csv"


def write_csv(df: DataFrame, folder: str, table: Table) -> None:
    """Overwrite the table's CSV dataset. Nulls, empty strings and NaN are all written as empty fields."""
    empty_values = {TEXT: lit(""), DOUBLE: lit(float("nan"))}
    nullified = {
        name: nullif(name, empty_values[dtype])
        for name, dtype in table.types.items()
        if dtype in empty_values
    }
    writer = (
        conform_to_schema(df, table)
        .withColumns(nullified)
        .write.options(**_CSV_OPTIONS, lineSep="\n")
    )
    writer.mode("overwrite").csv(csv_path(folder, table))
