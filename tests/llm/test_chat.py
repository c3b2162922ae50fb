"""Tests for resolving chat event logs and parsing rendered conversations. All chats are synthetic."""

import hashlib
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from peerworth.llm import chat
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.llm.corpora import index_by_id, make_dataframe, with_clashing_columns
from tests.plans import get_physical_plan

EVENT_SCHEMA = pa.schema(
    dict.fromkeys(("conv_id", "turn", "message_id", "seq"), pa.int64())
    | dict.fromkeys(("kind", "role", "text"), pa.string())
)


def log(spark, events: list[tuple]):
    return with_clashing_columns(
        make_dataframe(spark, Random(0).sample(events, len(events)), EVENT_SCHEMA)
    )


def test_applies_deltas_edits_regenerations_and_deletions(spark):
    events = [
        (1, 0, 0, 1, "start", "user", "helo"),
        (1, 0, 0, 5, "edit", None, "hello"),
        (1, 1, 0, 2, "start", "assistant", "Wha"),
        (1, 1, 0, 3, "delta", None, "t?"),
        (1, 1, 0, 6, "regenerate", None, None),
        (1, 1, 0, 7, "delta", None, "Hi"),
        (1, 1, 0, 7, "delta", None, "Hi"),
        (1, 1, 0, 8, "delta", None, " 🙂"),
        (1, 1, 0, 9, "thumbs_up", None, "ignored"),
        (1, 2, 0, 10, "start", "user", "oops"),
        (1, 2, 0, 11, "delete", None, None),
        (1, None, None, None, "delta", None, "stray"),
        (2, 0, 0, 1, "delete", None, None),
        (None, 0, 0, 1, "start", "user", "nobody's"),
    ]
    text = "<|user|>\nhello</s>\n<|assistant|>\nHi 🙂</s>\n"
    expected = [
        (1, 0, text, [{"start": 33, "length": 4}]),
        (1, None, "<||>\nstray</s>\n", []),
    ]
    assert_same_rows(chat.format_chats(log(spark, events)), expected)
    with_turn_ends = chat.format_chats(log(spark, events), mask_turn_end=True).filter(
        "part = 0"
    )
    assert to_sorted_tuples(
        with_turn_ends.select(chat.extract_masked_text(col("text"), col("loss_spans")))
    ) == [("Hi 🙂</s>\n",)]


def test_resolved_messages_match_sequential_replay(spark):
    rng, events, messages = Random(5), [], {}
    for seq in range(3000):
        key, kind = (rng.randrange(20), rng.randrange(8), rng.randrange(2)), rng.choice(
            chat.KINDS
        )
        events.append((*key, seq, kind, "user", f"{seq},"))
        if kind != "delta":
            messages[key] = None if kind == "delete" else f"{seq},"
        elif messages.setdefault(key, "") is not None:
            messages[key] += f"{seq},"
    resolved = chat.resolve_messages(log(spark, events + events[::7])).select(
        "conv_id", "turn", "message_id", "text"
    )
    assert_same_rows(
        resolved, [(*key, text) for key, text in messages.items() if text is not None]
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = Random(1)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\n",
        "\r",
        "<",
        "|",
        ">",
        "$1",
        "é🙂",
        "</s>\n<|assistant|>\n",
        "assistant",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = {
        n: [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(5)
        ]
        for n in range(40)
    }
    turns[40] = [
        (("user", "assistant")[turn % 2], make_adversarial_text())
        for turn in range(3 * chat.TURNS_PER_PART)
    ]
    turns[41] = [("assistant", "long </s> \\" * 100_000), ("assistant", "")]
    events = [
        (conv_id, turn, 0, 0, "start", *message)
        for conv_id in turns
        for turn, message in enumerate(turns[conv_id])
    ]
    formatted = chat.format_chats(log(spark, events))
    audit = index_by_id(chat.audit_chats(formatted, log(spark, events)), "conv_id")
    for conv_id, messages in turns.items():
        transcript, loss_text = "".join(f"{r}\n{t}\n" for r, t in messages), "".join(
            t for r, t in messages if r == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert list(audit[conv_id].values())[1:5] == [
            len(messages),
            digests[0],
            len(loss_text),
            digests[1],
        ]

    parts = [
        text
        for (text,) in to_sorted_tuples(formatted.filter("conv_id = 40").select("text"))
    ]
    assert [text.count("</s>") for text in parts] == [chat.TURNS_PER_PART] * 3
    assert not any(
        control in text for text in parts for control in ("[INST]", "[/INST]", "<s>")
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        chat.format_chats(log(spark, [(1, 0, 0, 0, "start", "user", "hi")]))
    )
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "MapInArrow" not in plan
    )


def test_empty_log_returns_no_rows(spark):
    assert (
        chat.audit_chats(chat.format_chats(log(spark, [])), log(spark, [])).count() == 0
    )
