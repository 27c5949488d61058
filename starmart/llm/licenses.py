"""Detect license statements using prioritized regex rules."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    transform,
    when,
)

from starmart.llm.arrays import let, struct_of
from starmart.llm.license_rules import DEFAULT_RULES, TOP_PRIORITY, LicenseRule
from starmart.llm.spans import find_match_spans, group_overlapping_spans

# Java tests the ranges in order, so this is several times faster than a negated character class.
_WORD_PATTERN = r"[a-z\x80-\x{10FFFF}0-9A-Z]+"
_RULES_SCHEMA = "array<struct<label: string, keyword: string, pattern: string, priority: int, rule: int>>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[LicenseRule] = DEFAULT_RULES
) -> DataFrame:
    """Find the license statements in each document.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased. Each rule runs only on texts that
    contain its keyword, so most texts skip the rule patterns entirely.

    Returns ``doc_id``, ``n_words`` and:
        matches: All matches, with ``start`` and ``end`` word offsets, ``label``, ``priority`` and the ``rule`` index.
        detections: The matches left after resolving overlaps. A match is suppressed by an overlapping match of higher
            priority, or by one of equal priority that contains it. For identical spans, the earlier rule wins the tie.
        labels: The sorted, distinct labels of the detections.
        score: The highest detection priority divided by ``TOP_PRIORITY``, or 0 if there are no detections.

    Each row is scanned independently, without truncation or a shuffle, so duplicate rows and null ids are preserved
    and empty input returns no rows. Null text is treated as empty. Other columns are ignored.
    """
    words = regexp_extract_all(lower(coalesce("text", lit(""))), lit(_WORD_PATTERN), 0)
    matches = _match_rules(col("text"), col("words"), rules)
    scanned = documents.select("doc_id", "text", words.alias("words")).select(
        "doc_id", size("words").cast("long").alias("n_words"), matches.alias("matches")
    )
    detections = flatten(
        transform(group_overlapping_spans(col("matches")), _drop_suppressed_matches)
    )
    return scanned.withColumn("detections", detections).withColumns(
        {
            "labels": array_sort(array_distinct("detections.label")),
            "score": coalesce(array_max("detections.priority"), lit(0)) / TOP_PRIORITY,
        }
    )


def _match_rules(
    raw_text: Column, words: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Return all rule matches in the text, sorted by position.

    The rules are a single literal in the query plan, so adding rules does not grow the generated code. Only the
    keyword prefilter uses the lowercased ``words``. The patterns are case-insensitive, which in Java covers only A-Z.
    """
    # Every word is prefixed with a space, so the number of spaces in a span equals its word count.
    rule_rows = [
        rule._asdict()
        | {
            "keyword": rule.keyword.lower(),
            "pattern": f"(?i) (?:{rule.pattern})(?= )",
            "rule": index,
        }
        for index, rule in enumerate(rules)
    ]
    all_rules = from_json(lit(json.dumps(rule_rows)), _RULES_SCHEMA)
    normalized = concat(
        lit(" "),
        array_join(regexp_extract_all(raw_text, lit(_WORD_PATTERN), 0), " "),
        lit(" "),
    )

    def apply_rule(rule: Column, text: Column) -> Column:
        rule_fields = {name: rule[name] for name in ("label", "priority", "rule")}
        spans = find_match_spans(text, rule["pattern"], measure=_space_count)
        return transform(
            spans,
            lambda span: struct_of(start=span["start"], end=span["end"], **rule_fields),
        )

    def apply_candidate_rules(keywords: Column) -> Column:
        candidate_rules = F.filter(
            all_rules, lambda rule: array_contains(keywords, rule["keyword"])
        )
        matches = let(
            normalized,
            lambda text: flatten(
                transform(candidate_rules, lambda rule: apply_rule(rule, text))
            ),
        )
        return when(size(keywords) > 0, sort_array(matches)).otherwise(array())

    return let(array_intersect(words, all_rules["keyword"]), apply_candidate_rules)


def _drop_suppressed_matches(group: Column) -> Column:
    return F.filter(
        group, lambda match: ~exists(group, lambda other: _suppresses(other, match))
    )


def _suppresses(other: Column, match: Column) -> Column:
    overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
    contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
    is_longer = other["end"] - other["start"] > match["end"] - match["start"]
    wins_tie = (
        (other["priority"] == match["priority"])
        & contains
        & (is_longer | (other["rule"] < match["rule"]))
    )
    return (overlaps & (other["priority"] > match["priority"])) | wins_tie


def _space_count(text: Column) -> Column:
    return octet_length(text) - octet_length(replace(text, lit(" ")))
