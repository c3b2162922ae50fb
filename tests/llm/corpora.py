"""Helpers for building small test corpora. All text is synthetic, generated from random syllables."""

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
SYLLABLES = "ba ne ri ko su ta mi lo de gu pa fe xi vo zé ñu 語 ß".split()

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "count row score label size key bucket spans bytes kept pieces start length ids offset rank tile first "
    "component_id n_shingles sequence_id predicted held_out token item_id seed plain keyword payload part"
).split()


def generate_text(seed: object, num_words: int) -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def perturb_text(text: str, seed: object, fraction: float) -> str:
    """Randomly replace approximately the given fraction of the words."""
    rng = Random(str(seed))
    return " ".join(
        generate_text(rng.random(), 1) + "q" if rng.random() < fraction else word
        for word in text.split()
    )


def make_dataframe(
    spark: SparkSession, rows, schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("clash") for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_edge_case_dataframe(
    spark: SparkSession, texts: dict[int, str | None]
) -> DataFrame:
    """Build a DataFrame with clashing columns, a null id, and two duplicates of the first id (exact and null-text)."""
    first_row = next(iter(texts.items()))
    return with_clashing_columns(
        make_dataframe(
            spark,
            [*texts.items(), first_row, (first_row[0], None), (None, "nobody's text")],
        )
    )


def make_edge_case_texts(first_id: int = 9000) -> dict[int, str | None]:
    """Return null, empty, blank, tiny, whitespace-free, repetitive and very long texts, including extreme ids."""
    texts = [
        None,
        "",
        "",
        " \t\r\n\v\f",
        "x",
        "X",
        "É é K",
        "a\0 a",
        "y" * 5000,
        "ho " * 900,
        "🙂" * 40,
    ]
    return dict(enumerate(texts, first_id)) | {
        -(2**62): generate_text("least", 30),
        2**62: generate_text("long", 120_000),
    }


def write_tables(directory: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)


def to_arrow_table(texts: dict[int, str | None]) -> pa.Table:
    return pa.table([list(texts), list(texts.values())], schema=DOCUMENT_SCHEMA)


def index_by_id(df: DataFrame, id_column: str = "doc_id") -> dict[int, dict]:
    """Collect the rows into a dict keyed by `id_column`, asserting that the ids are unique."""
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[id_column]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
