"""Detect licence notices with ordered signature rules (see ``license_rules``), using built-in Spark functions.

Each text is normalized once, and a rule runs only if the text contains its keyword. On the many documents without
a notice, hundreds of rules therefore cost little more than one. Only matches are shuffled, never the texts.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    create_map,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from peerworth.llm.license_rules import CONFIDENCE, RULES, Rule
from peerworth.llm.tables import prepare_texts

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Matches runs of ASCII characters other than digits and lowercase letters.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_SCHEMA = "array<struct<label:string,priority:int,keyword:string,pattern:string,is_base:boolean>>"


def detect_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule match, with ``doc_id``, ``label``, ``priority``, ``is_base`` and its word span.

    The span runs from ``start_word`` (zero-based) to ``end_word`` (exclusive). A detection is ``suppressed`` if
    it is contained in another, or overlaps a higher-priority one that is not itself contained in another. Among
    detections with identical spans, the highest priority wins, with ties broken by rule order.
    """
    return (
        _flag_suppressed_matches(documents, rules)
        .filter(col("label").isNotNull())
        .drop("n_words")
    )


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate licence detections (see ``detect_licenses``) into one row per document.

    Returns ``doc_id``, ``n_words`` and a summary of base rule matches, including suppressed ones: ``n_base``,
    ``first_word`` and ``last_word`` (their minimum and maximum start), and ``base_labels``. ``labels`` also covers
    all unsuppressed detections, and ``score`` is the highest confidence among those covered. Labels are distinct,
    sorted and comma-separated. A text without a notice, including a null or empty one, has no labels and scores 0.
    """
    is_base = col("is_base")
    is_reported = is_base | ~col("suppressed")
    confidence = create_map(
        *(lit(value) for entry in CONFIDENCE.items() for value in entry)
    )[col("priority")]

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    return (
        _flag_suppressed_matches(documents, rules)
        .groupBy("doc_id", "n_words")
        .agg(
            count_if(is_base).alias("n_base"),
            F.min(when(is_base, col("start_word"))).alias("first_word"),
            F.max(when(is_base, col("start_word"))).alias("last_word"),
            collect_labels(is_base).alias("base_labels"),
            collect_labels(is_reported).alias("labels"),
            coalesce(F.max(when(is_reported, confidence)), lit(0.0)).alias("score"),
        )
    )


def _count_spaces(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))


def _match_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per match with its length and preceding gap in words, keeping at least one row per document."""
    rules_array = from_json(
        lit(json.dumps([rule._asdict() for rule in rules])), _RULES_SCHEMA
    )
    rules_df = (
        documents.sparkSession.range(1)
        .select(posexplode(rules_array).alias("rule", "row"))
        .select("rule", "row.*")
    )
    keywords = lit(sorted({rule.keyword for rule in rules}))

    # Surround every word with single spaces, so that a substring starting with a space has one space per word.
    padded = concat(lit(" "), translate("text", _UPPER, _UPPER.lower()), lit(" "))
    normalized = prepare_texts(documents).select(
        "doc_id", regexp_replace(padded, _SEPARATOR_PATTERN, " ").alias("plain")
    )
    normalized = normalized.withColumn(
        "n_words", (_count_spaces(col("plain")) - 1).cast("long")
    )
    candidates = normalized.withColumn(
        "keyword", explode_outer(array_intersect(split("plain", " "), keywords))
    )

    pattern = concat(lit(" (?:"), "pattern", lit(")(?= )"))
    match_lengths = transform(regexp_extract_all("plain", pattern, 0), _count_spaces)
    matched = candidates.join(broadcast(rules_df), "keyword", "left").withColumn(
        "spans", match_lengths
    )
    gap_lengths = F.slice(
        transform(split("plain", pattern), _count_spaces), 1, size("spans")
    )
    spans_with_gaps = when(
        size("spans") > 0, arrays_zip("spans", gap_lengths.alias("gaps"))
    )
    matches = matched.select(
        "*", posexplode_outer(spans_with_gaps).alias("number", "at")
    )
    rule_columns = (
        when(isnotnull("at"), col(name)).alias(name)
        for name in ("label", "priority", "is_base")
    )
    return matches.select("doc_id", "n_words", "rule", *rule_columns, "number", "at.*")


def _flag_suppressed_matches(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_window = (
        Window.partitionBy("doc_id", "rule")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = col("start_word")
    end = col("end_word")
    priority = col("priority")
    matches = _match_rules(documents, rules).repartition("doc_id")
    matches = matches.withColumn(
        "end_word", F.sum(col("gaps") + col("spans")).over(rule_window)
    )
    matches = matches.withColumn("start_word", end - col("spans"))

    def preceding_rows_window(*order_by: Column):
        return (
            Window.partitionBy("doc_id")
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    preceding_window = preceding_rows_window(start, -end, -priority, col("rule"))
    following_window = preceding_rows_window(-start)
    matches = matches.withColumn(
        "is_inside", coalesce(F.max(end).over(preceding_window) >= end, lit(False))
    )
    is_outranked = lit(False)
    for level in sorted({rule.priority for rule in rules})[1:]:
        can_suppress = ~col("is_inside") & (priority == level)
        overlaps_preceding = (
            F.max(when(can_suppress, end)).over(preceding_window) > start
        )
        overlaps_following = (
            F.min(when(can_suppress, start)).over(following_window) < end
        )
        is_outranked |= (priority < level) & (overlaps_preceding | overlaps_following)
    suppressed = coalesce(col("is_inside") | is_outranked, lit(False)).alias(
        "suppressed"
    )
    return matches.select(
        "doc_id",
        "n_words",
        "label",
        "priority",
        "is_base",
        "start_word",
        "end_word",
        suppressed,
    )
