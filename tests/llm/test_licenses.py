"""Tests for license detection. The notices are synthetic test data and do not grant any license."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmart.llm.license_rules import DEFAULT_RULES, LicenseRule
from starmart.llm.licenses import scan_licenses
from starmart.llm.queries import license_report
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    collect_by_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": ["mit"],
    "Er kam mit dem Zug.": [],
    "CC-BY 4.0": ["cc-by"],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License, version 3 or later": ["agpl-3.0"],
    "GNU Lesser General Public License": ["lgpl"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0+"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "Apache License,\n * Version 2.0, or the 3-clause BSD license": [
        "apache-2.0",
        "bsd-3-clause",
    ],
    "Copyright (c) 2020. ALL RIGHTS RESERVED. Tous droits réservés.": [
        "copyright",
        "reserved",
    ],
    "acc by, cc byé, all rights reserveds": [],
    "The Kelvin sign is no K: Blue Oa\u212a Model License": [],
}


def brute_force_matches(text):
    normalized = "".join(f" {word}" for word in words_of(text, WORD_PATTERN)) + " "
    return sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule.label,
            rule.priority,
            rule_index,
        )
        for rule_index, rule in enumerate(DEFAULT_RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    )


def test_assigns_most_specific_label_to_notices(spark):
    scanned_df = scan_licenses(documents(spark, LICENSE_NOTICE_CASES))
    assert_rows(
        scanned_df.select("doc_id", "labels"), enumerate(LICENSE_NOTICE_CASES.values())
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in scanned_df.collect())


def test_keyword_prefilter_does_not_drop_rule_matches(spark):
    samples = set()

    @settings(
        max_examples=6,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(
        st.tuples(
            *(
                st.from_regex(rule.pattern.replace("[^ ]", "x"), fullmatch=True)
                for rule in DEFAULT_RULES
            )
        )
    )
    def collect_samples(texts):
        samples.update(texts)

    collect_samples()
    texts = sorted(samples)
    scanned_by_id = collect_by_id(scan_licenses(documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(match) for match in scanned_by_id[doc_id].matches
        ] == brute_force_matches(text), text
    assert (
        len({match.rule for row in scanned_by_id.values() for match in row.matches})
        == len(DEFAULT_RULES)
        > 200
    )


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    same_priority_patterns = {
        "first": "a b",
        "second": "a b",
        "longer": "a b c",
        "beside": "b c d",
    }
    rules = [
        LicenseRule(label, "b", pattern, 1)
        for label, pattern in same_priority_patterns.items()
    ]
    rules.append(LicenseRule("strong", "b", "b x", 2))
    scanned_df = scan_licenses(
        documents(spark, ["a b", "a b c", "a b c d", "a b x", "a b a b x"]), rules
    )
    expected = [
        ["first"],
        ["longer"],
        ["beside", "longer"],
        ["strong"],
        ["first", "strong"],
    ]
    assert_rows(scanned_df.select("doc_id", "labels"), enumerate(expected))


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "CC BY-NC " * 20_000])
    scanned_rows = scan_licenses(
        with_conflicting_columns(docs_df.union(docs_df), "words", "matches", "score")
    ).collect()
    assert (
        sorted(len(row.detections) for row in scanned_rows)
        == [0] * 2 * len(EDGE_CASE_TEXTS) + [20_000] * 2
    )
    assert_rows(scan_licenses(documents(spark, [])), [])


def test_report_includes_every_base_phrase_match(spark, sample_dir):
    phrase_labels = {
        "cc by": "cc-by",
        "general public license": "gpl",
        "all rights reserved": "reserved",
    }
    report = collect_by_id(license_report(spark, sample_dir))
    for row in read_table_rows(sample_dir, "documents"):
        words, actual = words_of(row["text"], WORD_PATTERN), report[row["doc_id"]]
        ngrams = (
            (pos, " ".join(words[pos : pos + length]))
            for pos in range(len(words))
            for length in (2, 3)
        )
        labels_by_pos = {
            pos: phrase_labels[ngram] for pos, ngram in ngrams if ngram in phrase_labels
        }
        base_labels = sorted(set(labels_by_pos.values()))
        assert actual[1:5] == (
            len(words),
            len(labels_by_pos),
            min(labels_by_pos, default=None),
            max(labels_by_pos, default=None),
        )
        assert actual.base_labels == ",".join(base_labels) and set(base_labels) <= set(
            actual.labels.split(",")
        )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0", "reserved"} <= {
        row.labels for row in report.values()
    }
