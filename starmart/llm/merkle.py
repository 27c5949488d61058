"""Document fingerprinting using a Merkle tree over sentences, paragraphs and sections.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line, or after any paragraph whose
digest starts with one of four hex digits. These boundaries are content-defined, so an insertion does not affect other
sections. The leaves are sentences, so edits can be located even in text without line breaks. The leaves cover the
entire text, so equal root hashes imply equal texts.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    try_divide,
    when,
    zip_with,
)

from starmart.llm.arrays import let, prefix_scan, split_runs, struct_of

_SENTENCE_PATTERN = r"(?!\z)[^.!?\n]*+[.!?]*+ *+\n*+"
_SECTION_ENDING_DIGITS = ("0", "1", "2", "3")
_OTHER_SIDE = -1


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add the Merkle ``tree`` of each row's ``text``, and its root hash as ``fingerprint``.

    Rows are processed independently with no shuffle, regardless of text length. Duplicate rows are preserved and empty
    input yields empty output. Null text is treated as empty. Existing columns with the output names are overwritten.
    """
    return documents.withColumn("tree", build_merkle_tree(col("text"))).withColumn(
        "fingerprint", col("tree.root")
    )


def compare_versions(documents: DataFrame, versions: Mapping[str, str]) -> DataFrame:
    """Apply ``fingerprint_documents`` and compare ``text`` with ``versions``, a mapping of name to text column.

    For each name, adds ``<name>_fingerprint``, ``near_<name>`` (the ``text_similarity`` score) and ``<name>_changes``
    (the spans of sentences in ``text`` that are missing from that version).
    """
    trees = {
        f"{name}_tree": build_merkle_tree(col(column))
        for name, column in versions.items()
    }
    compared = fingerprint_documents(documents.withColumns(trees))
    for name in versions:
        tree = col("tree")
        other_tree = col(f"{name}_tree")
        changes_col = f"{name}_changes"
        compared = compared.withColumn(
            changes_col, find_changed_spans(tree, other_tree)
        ).withColumns(
            {
                f"{name}_fingerprint": other_tree["root"],
                f"near_{name}": text_similarity(tree, other_tree, col(changes_col)),
            }
        )
    return compared.drop(*trees)


def build_merkle_tree(text: Column) -> Column:
    """Build a struct of ``root``, ``n_chars`` and ``sections``, with nested ``paragraphs`` and ``sentences``.

    Every node has a ``digest``. Sentences also have ``start``, ``end`` and trailing ``line_breaks`` (capped at 2).
    """
    non_null_text = coalesce(text, lit(""))

    def build_leaf(sentence: Column, end: Column) -> Column:
        line_breaks = (
            when(sentence.endswith("\n\n"), 2)
            .when(sentence.endswith("\n"), 1)
            .otherwise(0)
        )
        start = end - length(sentence)
        return struct_of(
            start=start,
            end=end,
            digest=_digest("sentence", sentence),
            line_breaks=line_breaks,
        )

    def ends_section(paragraph: Column) -> Column:
        before_blank_line = element_at(paragraph["sentences"], -1)["line_breaks"] == 2
        return before_blank_line | substring(paragraph["digest"], 1, 1).isin(
            *_SECTION_ENDING_DIGITS
        )

    sentences = let(
        regexp_extract_all(non_null_text, lit(_SENTENCE_PATTERN), 0),
        lambda texts: zip_with(
            texts, prefix_scan(transform(texts, length)), build_leaf
        ),
    )
    paragraphs = _build_parent_nodes(
        sentences,
        "paragraph",
        "sentences",
        lambda sentence: sentence["line_breaks"] > 0,
    )
    return let(
        _build_parent_nodes(paragraphs, "section", "paragraphs", ends_section),
        lambda sections: struct_of(
            root=_parent_digest("root", sections),
            n_chars=length(non_null_text),
            sections=sections,
        ),
    )


def find_changed_spans(tree: Column, other_tree: Column) -> Column:
    """Return the ``start`` and ``end`` of each sentence in ``tree`` that is missing from ``other_tree``.

    Only subtrees that differ are traversed. Moved sentences do not count as changes. For a repeated sentence, only
    occurrences beyond its count in ``other_tree`` are reported.
    """

    def diff_subtrees(left: Column, right: Column, *levels: str) -> Column:
        if not levels:
            return _find_unmatched_nodes(left, right)
        left_children, right_children = (
            flatten(_find_unmatched_nodes(*pair)[levels[0]])
            for pair in ((left, right), (right, left))
        )
        return let(
            array(left_children, right_children),
            lambda children: diff_subtrees(children[0], children[1], *levels[1:]),
        )

    changed = diff_subtrees(
        tree["sections"], other_tree["sections"], "paragraphs", "sentences"
    )
    spans = transform(
        changed,
        lambda sentence: struct_of(start=sentence["start"], end=sentence["end"]),
    )
    return when(tree["root"] != other_tree["root"], spans).otherwise(array())


def text_similarity(tree: Column, other_tree: Column, changes: Column) -> Column:
    """Return the fraction of both texts' characters that are in shared sentences, or 1 if both texts are empty."""
    shared_chars = aggregate(
        changes, tree["n_chars"], lambda acc, span: acc - (span["end"] - span["start"])
    )
    return coalesce(
        try_divide(
            2.0 * shared_chars, tree["n_chars"].cast("long") + other_tree["n_chars"]
        ),
        lit(1.0),
    )


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference of ``nodes`` and ``other_nodes`` by digest, using a sort-merge."""
    entries = transform(nodes, lambda node, i: struct_of(digest=node["digest"], at=i))
    other_entries = transform(
        other_nodes, lambda node: struct_of(digest=node["digest"], at=lit(_OTHER_SIDE))
    )

    def get_unmatched_indices(run: Column) -> Column:
        other_count = size(F.filter(run, lambda entry: entry["at"] == _OTHER_SIDE))
        return F.slice(run["at"], 2 * other_count + 1, size(run))

    runs = let(
        sort_array(concat(other_entries, entries)),
        lambda merged: split_runs(
            merged, lambda i: merged[i]["digest"] == merged[i - 1]["digest"]
        ),
    )
    return transform(
        sort_array(flatten(transform(runs, get_unmatched_indices))), lambda i: nodes[i]
    )


def _build_parent_nodes(
    children: Column, level: str, field: str, is_last: Callable[[Column], Column]
) -> Column:
    """Group consecutive children into parent nodes at ``level``, storing each group in ``field``."""
    runs = let(
        children, lambda nodes: split_runs(nodes, lambda i: ~is_last(nodes[i - 1]))
    )
    return transform(
        runs, lambda run: struct_of(digest=_parent_digest(level, run), **{field: run})
    )


def _parent_digest(level: str, children: Column) -> Column:
    return _digest(level, array_join(children["digest"], ""))


def _digest(level: str, content: Column) -> Column:
    """Hash the content with a level prefix for domain separation, so leaf text cannot collide with an internal node."""
    return sha2(concat(lit(f"{level}:"), content), 256)
