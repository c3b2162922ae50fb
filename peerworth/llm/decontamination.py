"""Finding benchmark items in training documents, even where they were edited or reworded.

Each item's rarer word n-grams are its *seeds*. Documents give up only the passages around n-grams that a
Bloom filter of the seeds lets through. A join on the seed pairs those passages with items, and a local
alignment scores each pair (see ``alignment``). The filter has a fixed size; a very large benchmark lets
more passages through it, and changes nothing else.
"""

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    least,
    lit,
    log,
    min_by,
    percent_rank,
    posexplode,
    shiftright,
    struct,
)

from peerworth.llm.alignment import MATCH, align
from peerworth.llm.arrays import find_equal_runs
from peerworth.llm.blocks import Batches
from peerworth.llm.tables import materialize_step, prepare_texts
from peerworth.llm.words import WHITESPACE, hash_ngrams, iter_slabs, split_words
from peerworth.operators.frames import broadcast_if_small
from peerworth.scratch import materialize

_SEPARATORS = WHITESPACE + string.punctuation.encode()
_SEPARATOR_TRANSLATION = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
# Spaces, quotation marks, dashes and the like beyond ASCII.
_UNICODE_SEPARATOR_PATTERN = (
    r"[\x{A0}\x{A1}\x{AB}\x{BB}\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
)
_BLOOM_FILTER_BITS = 2**25
_BLOOM_HASH_SHIFTS = (0, 32)
# The commonest quarter of an item's n-grams would mostly meet chance phrases and shared boilerplate.
_SEED_FRACTION = 0.75
# An alignment that still has points spans fewer than this many passage words per word of the item.
_MAX_LENGTH_RATIO = 3


def find_benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, seed_words: int = 3
) -> DataFrame:
    """Align each document with every item (``item_id``, ``text``) of which it holds a seed.

    Returns per such pair ``doc_id``, ``item_id``, ``item_words``, the best alignment's ``points`` (two per
    equal word, less one per changed, added or dropped word), ``score`` (1 for a verbatim copy) and its place
    among the document's words, ``start_word`` to before ``end_word``. Case and punctuation are ignored. Items
    and documents with fewer than ``seed_words`` words, null and empty ones included, match nothing.
    """
    items = prepare_texts(benchmark, "item_id")
    return materialize_step(
        documents.sparkSession,
        partial(_compute_matches, prepare_texts(documents), items, seed_words),
    )


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.45,
    min_words: int = 8,
    sure_words: int = 20,
) -> DataFrame:
    """Per document: ``doc_id``, ``contaminated``, ``n_items`` it copies, and its best match, if any.

    A match (see ``benchmark_matches``) is a copy if it scores ``min_score`` and is worth ``min_words``
    verbatim words, or all of a shorter item. One worth ``sure_words`` is a copy however long the item.
    Copies rank before other matches, and ties go to the least ``item_id``. Without a match, ``score`` is 0.
    """
    worth = col("points") / MATCH
    is_copy = (col("score") >= min_score) & (
        worth >= least("item_words", lit(min_words))
    ) | (worth >= sure_words)
    standing = struct(~is_copy, -col("score"), "item_id")
    verdicts = (
        find_benchmark_matches(documents, benchmark)
        .groupBy("doc_id")
        .agg(
            count_if(is_copy).alias("n_items"),
            min_by(struct("*"), standing).alias("best"),
        )
    )
    ids = documents.select(col("doc_id").cast("long")).dropna().distinct()
    return ids.join(verdicts, "doc_id", "left").select(
        "doc_id",
        coalesce(col("n_items") > 0, lit(False)).alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        coalesce("best.score", lit(0.0)).alias("score"),
        "best.item_id",
        "best.start_word",
        "best.end_word",
    )


def _compute_matches(
    documents: DataFrame, items: DataFrame, seed_words: int
) -> DataFrame:
    schema = "item_id long, item array<long>, seeds array<long>"
    items = items.mapInArrow(partial(_tokenize_items, seed_words), schema).filter(
        F.size("item") >= seed_words
    )
    items = materialize(items)
    seeds = materialize(_select_rare_seeds(items, seed_words))
    margin = _MAX_LENGTH_RATIO * (
        items.agg(F.max(F.size("item"))).first()[0] or seed_words
    )
    schema = "doc_id long, stretch long, first_word long, words array<long>, seeds array<long>, places array<long>"
    passages = materialize(
        documents.mapInArrow(
            partial(
                _extract_candidate_passages,
                _build_bloom_filter(seeds),
                seed_words,
                margin,
            ),
            schema,
        )
    )

    hits = passages.select("doc_id", "stretch", inline(arrays_zip("seeds", "places")))
    hits = hits.withColumnRenamed("seeds", "seed").join(
        broadcast_if_small(seeds), "seed"
    )
    extent = F.min("places").alias("low"), F.max("places").alias("high")
    pairs = hits.groupBy("doc_id", "stretch", "item_id").agg(*extent)
    pairs = pairs.join(passages.drop("seeds", "places"), ["doc_id", "stretch"])
    pairs = pairs.join(broadcast_if_small(items.drop("seeds")), "item_id")
    schema = "doc_id long, item_id long, item_words long, points long, start_word long, end_word long"
    best = min_by(
        struct("points", "start_word", "end_word"),
        struct(-col("points"), "start_word", "end_word"),
    )
    aligned = (
        pairs.mapInArrow(_align_pairs, schema)
        .groupBy("doc_id", "item_id", "item_words")
        .agg(best.alias("best"))
    )
    score = col("best.points") / (MATCH * col("item_words"))
    return aligned.select(
        "doc_id", "item_id", "item_words", "best.*", score.alias("score")
    )


def _normalize_text(batches: Batches) -> Batches:
    for batch in batches:
        plain = pc.replace_substring_regex(
            pc.utf8_lower(batch["text"]), _UNICODE_SEPARATOR_PATTERN, " "
        )
        yield batch.set_column(1, "text", plain)


def _tokenize_items(seed_words: int, batches: Batches) -> Batches:
    for slab in iter_slabs(_normalize_text(batches)):
        words = split_words(slab, _SEPARATOR_TRANSLATION)
        grams, bounds = hash_ngrams(words, seed_words)
        item = pa.ListArray.from_arrays(words.bounds, words.hashes)
        seeds = pa.ListArray.from_arrays(bounds, grams)
        yield pa.record_batch({"item_id": slab.ids, "item": item, "seeds": seeds})


def _select_rare_seeds(items: DataFrame, seed_words: int) -> DataFrame:
    """Each item's n-grams that are least frequent in the benchmark, and then made of its rarest words."""
    words = items.select(
        "item_id", posexplode(arrays_zip("item", "seeds")).alias("place", "at")
    )
    words = words.select(
        "item_id", "place", col("at.item").alias("word"), col("at.seeds").alias("seed")
    )
    counted = words
    for name in ("word", "seed"):
        counts = materialize(words.groupBy(name).agg(count("*").alias(f"{name}_count")))
        counted = counted.join(broadcast_if_small(counts), name, "left")
    item = Window.partitionBy("item_id")
    commonness = F.sum(log("word_count")).over(
        item.orderBy("place").rowsBetween(0, seed_words - 1)
    )
    grams = counted.withColumn("commonness", commonness).filter(col("seed").isNotNull())
    ranked = grams.withColumn(
        "rank", percent_rank().over(item.orderBy("seed_count", "commonness"))
    )
    return (
        ranked.filter(col("rank") <= _SEED_FRACTION)
        .select("seed", "item_id")
        .distinct()
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """The filter as 64-bit words, put together by an aggregate."""
    bits = array(
        *(
            shiftright("seed", shift).bitwiseAND(_BLOOM_FILTER_BITS - 1)
            for shift in _BLOOM_HASH_SHIFTS
        )
    )
    set_bits = seeds.select(explode(bits).alias("bit")).groupBy(shiftright("bit", 6))
    places, values = (
        set_bits.agg(expr("bit_or(shiftleft(1L, int(bit & 63)))")).toArrow().columns
    )
    words = np.zeros(_BLOOM_FILTER_BITS // 64, np.int64)
    words[places.to_numpy()] = values.to_numpy()
    return words


def _extract_candidate_passages(
    bloom: np.ndarray, seed_words: int, margin: int, batches: Batches
) -> Batches:
    """For each stretch of ``margin`` words with possible seeds: these, their places, and the words around."""
    for slab in iter_slabs(_normalize_text(batches)):
        words = split_words(slab, _SEPARATOR_TRANSLATION)
        grams, bounds = hash_ngrams(words, seed_words)
        hits = np.arange(len(grams))
        for shift in _BLOOM_HASH_SHIFTS:
            bits = (grams[hits] >> shift) & (_BLOOM_FILTER_BITS - 1)
            hits = hits[(bloom[bits >> 6] >> (bits & 63)) & 1 == 1]
        text = np.searchsorted(bounds, hits, side="right") - 1
        places, rows = hits - bounds[text], []
        for start, size in zip(*find_equal_runs(hits - places % margin)):
            own = text[start]
            part = slice(start, start + size)
            first = max(places[start] - margin, 0)
            last = places[start + size - 1] + margin
            around = words.hashes[words.bounds[own] : words.bounds[own + 1]][first:last]
            rows.append(
                (
                    slab.ids[own],
                    places[start] // margin,
                    first,
                    around,
                    grams[hits[part]],
                    places[part],
                )
            )
        if rows:
            names = ["doc_id", "stretch", "first_word", "words", "seeds", "places"]
            yield pa.record_batch(list(zip(*rows)), names=names)


def _align_pairs(batches: Batches) -> Batches:
    for batch in batches:
        rows = []
        places = zip(
            *(batch[name].to_pylist() for name in ("first_word", "low", "high"))
        )
        for (first, low, high), item, words in zip(
            places, batch["item"], batch["words"]
        ):
            reach = _MAX_LENGTH_RATIO * len(item)
            begin = max(low - reach, first)
            near_seeds = words.values.to_numpy()[begin - first : high + reach - first]
            points, start, end = align(item.values.to_numpy(), near_seeds)
            rows.append((len(item), points, begin + start, begin + end))
        names = ["doc_id", "item_id", "item_words", "points", "start_word", "end_word"]
        yield pa.record_batch(
            [batch["doc_id"], batch["item_id"], *zip(*rows)], names=names
        )
