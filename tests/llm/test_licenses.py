"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

import re

import pytest
from pyspark.sql.functions import inline, lit, size

from areajoin.llm.license_rules import RULES, Evidence, Rule
from areajoin.llm.licenses import scan_licenses
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import table

NOTICES = {
    "Released UNDER the\nMIT License.": (["mit"], 0.95),
    "Permission is hereby granted, free of charge, to any person obtaining a copy": (
        ["mit"],
        1.0,
    ),
    "Sie geht mit ihm zum MIT, by NC.": ([], 0.0),
    "Licensed under the Apache License, Version 2.0.": (["apache-2"], 0.95),
    "SPDX-License-Identifier: Apache-2.0 OR BSD-3-Clause": (
        ["apache-2", "bsd-3-clause"],
        0.95,
    ),
    "the GNU General Public License, version 3.": (["gpl-3"], 0.95),
    "GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or "
    "(at your option) any later version": (["gpl-2-or-later"], 0.95),
    "under version 3 of the GNU General Public License": (["gpl-3"], 0.95),
    "GNU General Public License version 2 dated June, 1991, or any later version": (
        ["gpl-2-or-later"],
        0.95,
    ),
    "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED": (
        ["bsd-2-clause"],
        1.0,
    ),
    "other materials provided with the distribution. 3. The name of the author may not be used to endorse or "
    "promote products derived from this software": (["bsd-3-clause"], 1.0),
    "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": (
        ["ofl"],
        1.0,
    ),
    "Attribution-ShareAlike 4.0 International": (["cc-by-sa-4"], 0.95),
    "LGPL-2.1 and GPLv3": (["gpl-3", "lgpl-2.1"], 0.95),
    "GNU Affero GPL": (["agpl"], 0.8),
    "https://creativecommons.org/licenses/by-sa/3.0/": (["cc-by-sa-3"], 0.95),
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": (
        ["cc-by-nc-nd-4"],
        0.95,
    ),
    "CC BY-NC-SA 4.0": (["cc-by-nc", "cc-by-nc-sa-4"], 0.95),
    "This is not licensed under the GPL.": ([], 0.0),
    "It was never released under the MIT license.": (["mit"], 0.0),
    "Copyright (c) 2019. TOUS DROITS RÉSERVÉS.": (
        ["all-rights-reserved", "copyright"],
        0.95,
    ),
}


def test_assigns_most_specific_license_labels(spark):
    result_df = scan_licenses(table(spark, list(enumerate(NOTICES)))).select(
        "text", "labels", "score"
    )
    assert {
        text: (labels, score) for text, labels, score in collect_rows(result_df)
    } == NOTICES
    assert len(RULES) > 300


def test_every_rule_matches_its_minimal_example(spark):
    def build_example(pattern: str) -> str:
        text = pattern.replace("[cs]", "s").replace(r"\d", "0").replace(r"\w+", "x")
        while group := re.search(r"\(\?:([^()|]*)[^()]*\)(\?|\{0,\d+})?", text):
            text = text.replace(group[0], "" if group[2] else group[1], 1)
        return re.sub("[<>?]", "", text)

    docs_df = table(
        spark,
        [(rule_id, build_example(rule.pattern)) for rule_id, rule in enumerate(RULES)],
    )
    actual = collect_rows(
        scan_licenses(docs_df).select("doc_id", "text", "detections.rule")
    )
    assert [
        text for rule_id, text, matched_rules in actual if rule_id not in matched_rules
    ] == []


def test_resolves_overlaps_by_priority_then_span_then_rule_order(spark):
    rules = [
        Rule("first", Evidence.NAME, "a <b> c"),
        Rule("same extent", Evidence.NAME, "<a> b c"),
        Rule("contained", Evidence.NAME, "<b>"),
        Rule("partly overlapping", Evidence.NAME, "c <d>"),
        Rule("weaker", Evidence.HINT, "d <e> f"),
        Rule("apart", Evidence.HINT, "<g>"),
    ]
    detections_df = scan_licenses(
        table(spark, [(1, "x a-b, C d e f g")]), rules
    ).select(inline("detections"))
    assert sorted(
        collect_rows(
            detections_df.select("rule", "first_word", "last_word", "suppressed")
        )
    ) == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 2, True),
        (3, 3, 4, False),
        (4, 4, 6, True),
        (5, 7, 7, False),
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        (1, None),
        (None, ""),
        (2, "?!"),
        *[(3, "é" + " word" * 200_000 + " cc by nc" * 2000)] * 2,
    ]
    docs_df = table(spark, rows).withColumns(
        {"words": lit("mine"), "score": lit("stale")}
    )
    result_df = scan_licenses(docs_df, RULES[:3])
    assert result_df.columns == [
        "doc_id",
        "text",
        "words",
        "n_words",
        "detections",
        "labels",
        "score",
    ]
    expected = [(doc_id, "mine", 0, 0, [], 0.0) for doc_id in (1, None, 2)]
    expected += [(3, "mine", 206_001, 2000, ["cc-by-nc"], 0.95)] * 2
    assert_same_rows(
        collect_rows(
            result_df.drop("text").withColumn("detections", size("detections"))
        ),
        expected,
    )
    assert scan_licenses(docs_df.limit(0), RULES[:3]).isEmpty()


def test_rejects_rule_pattern_without_keyword():
    with pytest.raises(ValueError, match="keyword"):
        Rule("x", Evidence.NAME, "no marked word")
