"""Reconstruct conversations from event logs and render them as training text with a loss mask.

The chat template renders each message as ``<|role|>``, a newline, the text, ``</s>`` and a newline. Within
roles and texts, backslashes are doubled and a backslash is inserted after the first character of every
control string. This prevents a message from injecting a fake turn and keeps the escaping reversible.

This module uses only built-in Spark functions.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    floor,
    isnotnull,
    isnull,
    lag,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from peerworth.operators.frames import with_group_aggregates

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# Template delimiters, plus the special tokens of common tokenizers.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)
TURNS_PER_PART = 256

# Event types. A delta appends to its message; all other types overwrite it.
START, DELTA, EDIT, REGENERATE, DELETE = KINDS = (
    "start",
    "delta",
    "edit",
    "regenerate",
    "delete",
)

_TURN_PATTERN = "(?s){}(.*?){}(.*?){}".format(
    *map(re.escape, (ROLE_OPEN, ROLE_CLOSE, TURN_END))
)


def escape(text: Column) -> Column:
    """Escape backslashes and control strings in the text."""
    pattern = "|".join(
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\|{pattern}", r"$0\\")


def unescape(text: Column) -> Column:
    """Restore the original text from the output of ``escape``."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _part() -> Column:
    return floor(col("turn") / TURNS_PER_PART)


def resolve_messages(events: DataFrame) -> DataFrame:
    """Return each message's final ``role`` and ``text``, with ``conv_id``, ``part``, ``turn`` and ``message_id``.

    Each event identifies its message by ``conv_id``, ``turn`` and ``message_id`` and has a ``seq`` number, a
    ``kind``, a ``role`` and a ``text``. Events are applied in ``seq`` order: a start, edit or regenerate event
    sets the text, a delta appends to it, and a delete removes the message until it is set again. The latest
    non-null role is used.

    A message's events are deduplicated by ``seq``, and a null ``seq`` sorts first. Events with a null
    ``conv_id`` or an unknown kind are dropped, and a null role or text becomes an empty string. The log is
    partitioned by conversation and ``part``, a range of ``TURNS_PER_PART`` turns, so that very long
    conversations are spread across tasks instead of causing skew.
    """
    message_keys = ["conv_id", "part", "turn", "message_id"]
    log_df = events.filter(
        col("conv_id").isNotNull() & col("kind").isin(*KINDS)
    ).withColumn("part", _part())
    log_df = log_df.select(*message_keys, "seq", "kind", "role", "text").repartition(
        "conv_id", "part"
    )

    # An event contributes to the final text only if no later event overwrites the message.
    latest_first = Window.partitionBy(*message_keys).orderBy(
        *map(desc, ("seq", "kind", "text", "role"))
    )
    is_replay = lag(struct("seq")).over(latest_first).eqNullSafe(struct("seq"))
    log_df = log_df.withColumn("is_replay", is_replay).filter("NOT is_replay")
    n_overwrites = count_if(col("kind") != DELTA).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    log_df = log_df.withColumn("counts", n_overwrites == 0)

    messages_df = log_df.groupBy(*message_keys).agg(
        F.max(when(col("role").isNotNull(), struct("seq", "role"))).alias("named"),
        sort_array(
            collect_list(when(col("counts"), struct("seq", "kind", "text")))
        ).alias("live"),
    )
    return messages_df.filter(col("live")[0]["kind"] != DELETE).select(
        *message_keys,
        coalesce("named.role", lit("")).alias("role"),
        array_join("live.text", "").alias("text"),
    )


def format_chats(
    events: DataFrame, trained_role: str = "assistant", mask_turn_end: bool = False
) -> DataFrame:
    """Render an event log (see ``resolve_messages``) as ``conv_id``, ``part``, ``text`` and ``loss_spans``.

    A conversation's full text is its parts concatenated in order, with the null part last; most conversations
    have a single part. Messages are ordered by ``turn`` (nulls last), then by ``message_id``. ``loss_spans``
    holds the zero-based ``start`` and the ``length`` of each ``trained_role`` message text, in code points
    within the part. Spans include the end-of-turn marker if ``mask_turn_end`` is set. Conversations with no
    remaining messages produce no rows.
    """
    header = concat(lit(ROLE_OPEN), escape(col("role")), lit(ROLE_CLOSE))
    turns = resolve_messages(events).withColumns(
        {"header": header, "text": escape(col("text"))}
    )
    rendered = concat("header", "text", lit(TURN_END))
    window = Window.partitionBy("conv_id", "part").orderBy("turn", "message_id")
    turns = turns.withColumn(
        "end",
        F.sum(length(rendered)).over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    span = struct(
        (col("end") - len(TURN_END) - length("text")).cast("int").alias("start"),
        (length("text") + (len(TURN_END) if mask_turn_end else 0)).alias("length"),
    )
    sorted_turns = sort_array(collect_list(struct("end", rendered.alias("text"))))
    return turns.groupBy("conv_id", "part").agg(
        array_join(sorted_turns["text"], "").alias("text"),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def parse_turns(text: Column) -> Column:
    """Parse rendered text into an array of ``role`` and ``text`` structs."""
    roles, texts = (
        regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda r, t: struct(unescape(r).alias("role"), unescape(t).alias("text")),
    )


def extract_masked_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss spans, unescaped and concatenated."""
    segments = transform(
        loss_spans,
        lambda span: unescape(substring(text, span["start"] + 1, span["length"])),
    )
    return array_join(segments, "")


def audit_chats(formatted: DataFrame, events: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute counts and checksums to reconcile against the source.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for each turn),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. ``events`` is used only to identify conversations
    that may have multiple parts; all others are hashed before the aggregation. SHA-256 digests of separate
    parts cannot be merged, so unlike formatting, the audit requires each conversation to fit in one row.
    """
    splits = events.groupBy("conv_id").agg(
        (F.min(array(_part())) != F.max(array(_part()))).alias("is_split")
    )
    messages = parse_turns(col("text"))
    is_split = isnotnull("is_split")
    lines = transform(
        "messages",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    contents = {
        "turns": array_join(lines, ""),
        "loss": extract_masked_text(col("text"), col("loss_spans")),
    }
    parts = with_group_aggregates(
        formatted, splits.filter("is_split"), ["conv_id"]
    ).withColumn("messages", messages)

    text_or_hash = (
        when(is_split, col(name)).otherwise(sha2(name, 256)).alias(name)
        for name in contents
    )
    chats = (
        parts.withColumns(contents)
        .groupBy("conv_id", "is_split")
        .agg(
            F.sum(size("messages")).alias("n_turns"),
            F.sum(length("loss")).alias("loss_chars"),
            F.sum(length("text")).alias("formatted_chars"),
            sort_array(
                collect_list(struct(isnull("part"), "part", *text_or_hash))
            ).alias("parts"),
        )
    )

    def digest(name: str) -> Column:
        joined = array_join(f"parts.{name}", "")
        return (
            when(is_split, sha2(joined, 256)).otherwise(joined).alias(f"{name}_sha256")
        )

    return chats.select(
        "conv_id",
        "n_turns",
        digest("turns"),
        "loss_chars",
        digest("loss"),
        "formatted_chars",
    )
