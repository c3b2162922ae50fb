"""Tests for license detection against a naive loop over the rules. All notices are synthetic."""

import re
from random import Random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from peerworth.llm.license_rules import RULES, parse_rules
from peerworth.llm.licenses import detect_licenses, scan_licenses
from tests.compare import assert_same_rows, get_expected_result
from tests.llm.corpora import (
    to_arrow_table,
    make_edge_case_dataframe,
    index_by_id,
    make_dataframe,
    make_edge_case_texts,
    generate_text,
    write_tables,
)
from tests.plans import get_physical_plan

NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "Licensed under CC BY-NC-SA 4.0; see creativecommons.org/licenses/by-nc-sa/4.0": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Copyright (c) 2024 Nobody. All rights reserved.": "all-rights-reserved,copyright",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "Tous droits réservés": "all-rights-reserved",
    "mit_license,MIT\nLICENSE " * 3000: "mit",
    f"{generate_text('lead', 50_000)} general public license": "gpl",
    "permit license, mit licenses, MİT license, émit license, the general apache ai": "",
}


def reference_detections(doc_id: int, text: str, rules) -> list[tuple]:
    padded_text, hits = f" {text} ", []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f" (?:{rule.pattern})(?= )", padded_text):
            start, end = (padded_text.count(" ", 0, offset) for offset in match.span())
            hits.append((start, -end, -rule.priority, rule_index))
    outermost = [
        hit
        for hit in hits
        if not any(other < hit and other[1] <= hit[1] for other in hits)
    ]
    unsuppressed = [
        a
        for a in outermost
        if not any(b[2] < a[2] and b[0] < -a[1] and a[0] < -b[1] for b in outermost)
    ]
    return [
        (
            doc_id,
            rules[hit[3]].label,
            -hit[2],
            False,
            hit[0],
            -hit[1],
            hit not in unsuppressed,
        )
        for hit in hits
    ]


def test_scan_returns_labels_and_base_phrase_positions(spark, tmp_path):
    texts = dict(enumerate(NOTICES)) | make_edge_case_texts()
    scan_df = scan_licenses(make_edge_case_dataframe(spark, texts))
    rows = index_by_id(scan_df)
    assert [rows[doc_id]["labels"] for doc_id in texts] == [
        *NOTICES.values(),
        *[""] * len(make_edge_case_texts()),
    ]
    assert all((0 < row["score"] <= 1) == bool(row["labels"]) for row in rows.values())
    input_dir = write_tables(tmp_path, documents=to_arrow_table(texts))
    assert_same_rows(
        scan_df.drop("labels", "score"),
        get_expected_result(input_dir, "base_license_phrases"),
    )


def test_overlaps_are_resolved_by_containment_and_priority(spark):
    rules = (
        parse_rules(1, "p @a b\nq b @c( d)*\nr @d")
        + parse_rules(2, "s @c a\nt a @b")
        + parse_rules(3, "u @b d a?")
    )
    rules += parse_rules(3, "v d @a c\nw @d a c")
    texts = {n: " ".join(Random(n).choices("abcd", k=n % 40)) for n in range(200)}
    expected = [
        row
        for doc_id, text in texts.items()
        for row in reference_detections(doc_id, text, rules)
    ]
    assert_same_rows(
        detect_licenses(make_dataframe(spark, texts.items()), rules), expected
    )


def test_every_rule_match_contains_its_keyword():
    assert len(set(RULES)) == len(RULES) >= 200
    for rule in RULES:

        @settings(
            max_examples=5,
            deadline=None,
            database=None,
            suppress_health_check=list(HealthCheck),
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keyword(text):
            assert rule.keyword in text.split(" ")

        assert_contains_keyword()


def test_scan_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(scan_licenses(make_dataframe(spark, [(1, "text")])))
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "Python" not in plan
        and "MapInArrow" not in plan
    )
