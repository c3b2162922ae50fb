"""Test suffix-array deduplication against a brute-force sliding-window implementation."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from peerworth.llm import repeats
from peerworth.llm.suffix_sort import radix_sort_groups
from tests.llm.corpora import (
    make_edge_case_dataframe,
    index_by_id,
    perturb_text,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
)


def brute_force_repeats(texts: dict[int, str | None], depth: int) -> dict[int, dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + depth] for start in range(len(data) - depth + 1)
        ]
        duplicate_mask = np.zeros(len(data), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + depth] = True
        seen.update(windows)
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        spans = [{"start": start, "end": end} for start, end in span_bounds]
        retained_ranges = np.reshape([0, *span_bounds.ravel(), len(data)], (-1, 2))
        retained_text = "".join(
            data[start:end].decode(errors="ignore") for start, end in retained_ranges
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": spans,
            "kept": retained_bytes,
            "text": retained_text,
        }
    return results


@given(st.text("ab", min_size=30, max_size=300), st.integers(1, 20))
def test_radix_sort_orders_and_groups_duplicate_windows(text, depth):
    offsets = np.arange(len(text) - depth + 1)
    suffixes, groups = radix_sort_groups(
        text.encode() + bytes(8), offsets, np.zeros(len(offsets), np.uint64), depth
    )

    def get_window(start: int) -> str:
        return text[start : start + depth]

    offset_groups = [
        list(starts)
        for _, starts in groupby(sorted(offsets, key=get_window), get_window)
    ]
    assert [list(suffixes[groups == group]) for group in np.unique(groups)] == [
        s for s in offset_groups if len(s) > 1
    ]


@pytest.mark.parametrize(
    ("depth", "sizes"),
    [(50, {}), (50, {"bucket_bytes": 2**16, "hot_runs": 3}), (9, {})],
)
def test_removes_exactly_the_duplicate_bytes(spark, monkeypatch, depth, sizes):
    if sizes:
        monkeypatch.setattr(repeats, "_SORTED_BYTES", 20_000)
    random = Random(2)
    passage = generate_text("shared", 60)
    fifty_chars = "".join(map(chr, range(65, 115)))
    texts = {
        n: f"{generate_text(n, n % 30)} {passage[random.randrange(200) :]} {generate_text(-n, n % 7)}"
        for n in range(100, 200)
    }
    texts |= {
        n: perturb_text(generate_text("copied", 300), n, n % 3 / 20)
        for n in range(200, 230)
    }
    texts |= {
        n: "".join(random.choices("ab", weights=(15, 1), k=400))
        for n in range(230, 250)
    }
    texts |= {
        1: fifty_chars,
        2: f"-{fifty_chars[:49]}-",
        3: f"-{fifty_chars}-",
        4: fifty_chars[:25],
        5: fifty_chars[25:],
        6: generate_text("own", 20) * 3,
    }
    texts |= {
        7: f"é{fifty_chars[::-1]}é",
        8: f"ĩ{fifty_chars[::-1]}è",
        9: "y" * 70,
        10: generate_text("long", 120_000)[-999:],
    }
    texts |= make_edge_case_texts()
    assert index_by_id(
        repeats.remove_repeats(make_edge_case_dataframe(spark, texts), depth, **sizes)
    ) == brute_force_repeats(texts, depth)


def test_texts_shorter_than_window_are_unchanged(spark):
    texts = {1: "short", 2: "short", 3: None}
    assert index_by_id(
        repeats.remove_repeats(make_dataframe(spark, texts.items()))
    ) == brute_force_repeats(texts, 50)
