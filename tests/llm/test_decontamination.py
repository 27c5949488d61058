from __future__ import annotations

import random

import pytest

from starmart.llm.decontamination import contamination_report
from starmart.llm.phrase_index import PhraseIndex
from starmart.llm.queries import benchmark_contamination
from tests.comparison import assert_rows, check_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    WORD_PATTERN,
    documents,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def find_match_end(words, start, phrase, slop):
    remaining = list(phrase)
    for pos in range(
        start,
        (
            min(start + len(phrase) + slop, len(words))
            if words[start] == phrase[0]
            else start
        ),
    ):
        remaining = remaining[words[pos] == remaining[0] :]
        if not remaining:
            return pos + 1
    return None


def brute_force_contamination(texts, items, window=13, slop=0):
    for doc_id, text in enumerate(texts):
        words = words_of(text, WORD_PATTERN)
        hit_positions = set()
        matched_ids = set()
        for item_id, item_text in items:
            item_words = words_of(item_text, WORD_PATTERN)
            for phrase in {
                tuple(item_words[pos : pos + window])
                for pos in range(max(len(item_words) - window + 1, 1))
            } - {()}:
                for start in range(len(words)):
                    if end := find_match_end(words, start, phrase, slop):
                        hit_positions.update(range(start, end))
                        matched_ids.add(item_id)
        item_ids = sorted(map(str, matched_ids - {None}))
        yield doc_id, len(words), len(hit_positions), len(item_ids), item_ids, bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize(
    "window, slop, block_bytes", [(13, 0, 1 << 20), (5, 0, 400), (6, 2, 1 << 20)]
)
def test_hits_match_brute_force(spark, window, slop, block_bytes):
    rng = random.Random(4)
    items = [
        (i, generate_random_text(rng, length, vocabulary=5))
        for i, length in enumerate([3, 4, 5, 6, 9, 12, 13, 14, 30] * 2)
    ]
    texts = [
        generate_random_text(rng, rng.randrange(90), vocabulary=6) for _ in range(80)
    ]
    texts += [
        f"{generate_random_text(rng, rng.randrange(400))}: {item_text.upper().replace(' ', ', ')}"
        for _, item_text in items
    ]
    index = PhraseIndex.build(documents(spark, texts), segment_bytes=900)
    expected = list(brute_force_contamination(texts, items, window, slop))
    assert_rows(
        contamination_report(index, benchmark(spark, items), window, slop), expected
    )
    matches_df = (
        index.search(benchmark(spark, items), window, slop, block_bytes)
        .select("doc_id", "item_id")
        .distinct()
    )
    assert_rows(
        matches_df, [(row[0], item_id) for row in expected for item_id in row[4]]
    )


def test_reloaded_index_distinguishes_exact_from_proximity_matches(spark, tmp_path):
    texts = [
        "so one two three",
        "one two and three",
        "three two one",
        "so one two",
        "three",
        "one so so two three",
    ]
    PhraseIndex.build(documents(spark, texts).coalesce(1)).postings.write.parquet(
        str(tmp_path / "index")
    )
    index = PhraseIndex(spark.read.parquet(str(tmp_path / "index")))
    matches_df = index.search(benchmark(spark, [(7, "One, two, three!")]), slop=1)
    assert_rows(matches_df, [(0, "7", 1, 4, True), (1, "7", 0, 4, False)])


def test_item_texts_are_not_collected_to_driver(spark, monkeypatch):
    items_df = benchmark(
        spark, [(1, "one two"), (2, "three four"), (3, "five"), (4, "?!")]
    )
    index = PhraseIndex.build(documents(spark, ["so one two", "three four"]))

    def forbid_text_column(action):
        def wrapper(df, *args, **kwargs):
            assert "text" not in df.columns
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("collect", "toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(items_df), name, forbid_text_column(getattr(type(items_df), name))
        )
    assert_rows(
        index.search(items_df, block_bytes=1),
        [(0, "1", 1, 3, True), (1, "2", 0, 2, True)],
    )


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "k " + "filler " * 19,
        "k " + "filler " * 20,
        "la " * 100_000,
        "nameless",
    ]
    items = [
        (1, "k"),
        (1, "k"),
        (1, "x"),
        (2, None),
        (3, "?!"),
        (10, "la " * 50),
        (9, "la"),
        (None, "nameless"),
    ]
    docs_df = documents(spark, texts)
    index = PhraseIndex.build(
        with_conflicting_columns(
            docs_df.union(docs_df), "item_id", "term", "segment", "n_words"
        )
    )
    report_df = contamination_report(
        index, with_conflicting_columns(benchmark(spark, items), "doc_id")
    )
    assert_rows(report_df, brute_force_contamination(texts, items))


def test_handles_empty_input(spark):
    assert_rows(
        contamination_report(
            PhraseIndex.build(documents(spark, [])), benchmark(spark, [(1, "a")])
        ),
        [],
    )
    report_df = contamination_report(
        PhraseIndex.build(documents(spark, ["a b"])), benchmark(spark, [])
    )
    assert_rows(report_df, [(0, 2, 0, 0, [], False)])


def test_benchmark_contamination_matches_reference_sql(spark, sample_dir):
    check_query(spark, benchmark_contamination, sample_dir)
