"""Tests for key deduplication, n-gram hashing and connected components."""

import pickletools
from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, create_map, lit

from peerworth.llm.components import find_components
from peerworth.llm.tables import deduplicate_by_key
from peerworth.llm.words import Slab, hash_ngrams, split_words
from peerworth.scratch import materialize
from tests.compare import to_sorted_tuples
from tests.llm.corpora import make_dataframe, find_connected_components


@given(
    st.lists(st.text("aAbé\0 \t\n\x1c", max_size=60), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, n):
    encoded = [text.encode() for text in texts]
    hashes, offsets = hash_ngrams(
        split_words(Slab.of(list(range(len(texts))), encoded)), n
    )
    expected = []
    for words in (text.lower().split() for text in encoded):
        expected.append(
            [
                tuple(words[i : i + n])
                for i in range(max(len(words) - n + 1, bool(words)))
            ]
        )
    assert [end - start for start, end in zip(offsets, offsets[1:])] == list(
        map(len, expected)
    )
    all_ngrams = [ngram for ngrams in expected for ngram in ngrams]
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_deduplicate_keeps_one_row_per_id(spark):
    df = make_dataframe(
        spark,
        [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (3, "c"), (None, "d")],
    )
    deduplicated_df = deduplicate_by_key(
        df.select(create_map(lit(1), "text").alias("count"), "*")
    )
    assert deduplicated_df.columns == ["count", "doc_id", "text"]
    assert to_sorted_tuples(deduplicated_df.select("doc_id", col("count")[1])) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_components_are_merged_across_tasks(spark):
    rng = Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges_df = materialize(
        make_dataframe(spark, edges, pa.schema({"a": pa.int64(), "b": pa.int64()}))
    )
    expected = {
        node: root
        for node, root in find_connected_components(range(400), edges).items()
        if node != root
    }
    assert (
        dict(to_sorted_tuples(find_components(edges_df, "node", edges_per_task=100)))
        == expected
    )


def test_task_code_is_pickled_by_value():
    opcode_args = {
        value for _, value, _ in pickletools.genops(cloudpickle.dumps(split_words))
    }
    assert "translate" in opcode_args
