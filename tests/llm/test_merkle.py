from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from starmart.llm.merkle import compare_versions, fingerprint_documents
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    digest,
    documents,
    with_conflicting_columns,
)


def paragraphs(text):
    return re.findall(r"[^\n]+\n*|\n+", text or "")


def sentences(text):
    return list(filter(None, re.findall(r"[^.!?\n]*[.!?]* *\n*", text)))


def root(text):
    sections = [""]
    for paragraph in paragraphs(text):
        paragraph_hash = digest(
            "paragraph:"
            + "".join(
                digest(f"sentence:{sentence}") for sentence in sentences(paragraph)
            )
        )
        sections[-1] += paragraph_hash
        if paragraph.endswith("\n\n") or paragraph_hash[0] in "0123":
            sections.append("")
    return digest(
        "root:"
        + "".join(digest(f"section:{section}") for section in sections if section)
    )


def compare_text_pairs(spark, pairs):
    return compare_versions(
        spark.createDataFrame(pairs, "text string, other string"), {"new": "other"}
    ).collect()


def test_root_hashes_match_reference_and_differ_for_distinct_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na",
        "\na\nb",
        "a\r\nb",
        "\n".join(map(str, range(50))),
    ]
    texts += ["One. Two?! \n Three", "One.  Two?!\n Three", "..."]
    docs_df = documents(spark, texts)
    result_df = fingerprint_documents(
        with_conflicting_columns(docs_df.union(docs_df), "tree", "fingerprint")
    )
    assert_rows(
        result_df.select("doc_id", "fingerprint"), list(enumerate(map(root, texts))) * 2
    )
    assert len(set(map(root, texts))) == len({text or "" for text in texts})
    assert_rows(fingerprint_documents(documents(spark, [])), [])


def test_changes_and_similarity_match_brute_force(spark):
    rng = random.Random(6)
    fragments = [
        "é" * length + ending for length in range(6) for ending in (". ", "\n")
    ]
    pairs = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in "ab")
        for _ in range(150)
    ]
    for row in compare_text_pairs(
        spark, [*pairs, (None, ""), ("a", None), (None, "a"), ("a\nb", "a\nb")]
    ):
        text, other = row.text or "", row.other or ""
        removed_sentences = Counter(sentences(text)) - Counter(sentences(other))
        assert (
            Counter(text[start:end] for start, end in row.new_changes)
            == removed_sentences
        )
        shared_chars = len(text) - len("".join(removed_sentences.elements()))
        assert row.near_new == pytest.approx(
            2 * shared_chars / len(text + other) if text + other else 1
        )
        assert (row.fingerprint == row.new_fingerprint) == (text == other)


def test_edit_in_long_text_changes_one_branch(spark):
    text = "".join(f"line {i}\n" for i in range(60_000))
    edited = text.replace("line 31000\n", "changed\nand added\n")
    forward, backward = compare_text_pairs(spark, [(text, edited), (edited, text)])
    assert [text[start:end] for start, end in forward.new_changes] == ["line 31000\n"]
    assert [edited[start:end] for start, end in backward.new_changes] == [
        "changed\n",
        "and added\n",
    ]
    old_digests, new_digests = (
        {section.digest for section in row.tree.sections} for row in (forward, backward)
    )
    assert len(old_digests) > 10_000 and len(old_digests - new_digests) <= 2
