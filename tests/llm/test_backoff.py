from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from starmart.llm.backoff import NgramCounts, score_documents, score_within_corpus
from starmart.llm.queries import language_model_scores
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
    words_of,
)


def count_ngrams(texts, order):
    """Count n-grams of up to ``order`` words. The empty n-gram holds the total word count."""
    return Counter(
        tuple(words[start : start + length])
        for words in map(words_of, texts)
        for length in range(order + 1)
        for start in range(len(words) - max(length - 1, 0))
    )


def brute_force_scores(texts, corpus=None, order=3, discount=0.4):
    counts = count_ngrams(texts if corpus is None else corpus, order)

    def score(ngram, held_out_counts):
        if not ngram:
            return 1 / max(counts[()] - held_out_counts[()], 1)
        if ngram_count := counts[ngram] - held_out_counts[ngram]:
            return ngram_count / (counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
        return discount * score(ngram[1:], held_out_counts)

    for doc_id, text in enumerate(texts):
        words, held_out_counts = tuple(words_of(text)), count_ngrams(
            [text] if corpus is None else [], order
        )
        log_score = math.fsum(
            math.log10(score(words[max(end - order, 0) : end], held_out_counts))
            for end in range(1, len(words) + 1)
        )
        n_unknown = sum(counts[word,] == held_out_counts[word,] for word in words)
        yield doc_id, len(words), n_unknown, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def generate_mixed_texts(seed):
    rng = random.Random(seed)
    texts = [
        generate_random_text(rng, rng.randrange(60), rng.choice([3, 20, 2000]))
        for _ in range(150)
    ]
    return texts + [texts[0].upper()] * 70


@pytest.mark.parametrize("order, discount", [(1, 0.4), (3, 0.4), (5, 0.25)])
def test_within_corpus_scores_match_brute_force(spark, order, discount):
    texts = generate_mixed_texts(8)
    scores_df = score_within_corpus(documents(spark, texts), order, discount)
    assert_rows(scores_df, brute_force_scores(texts, None, order, discount))


@pytest.mark.parametrize("corpus", [generate_mixed_texts(9), []])
def test_scores_against_reference_corpus_match_brute_force(spark, corpus):
    texts = generate_mixed_texts(10) + corpus[:5]
    scores_df = score_documents(
        documents(spark, texts), NgramCounts.of(documents(spark, corpus))
    )
    assert_rows(scores_df, brute_force_scores(texts, corpus))


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, "x " * 50_000], ["all alone all alone"], [None], []]
)
def test_handles_edge_case_rows(spark, texts):
    docs_df = documents(spark, texts)
    edge_case_df = with_conflicting_columns(
        docs_df.union(docs_df), "chunk", "shard", "length", "n_words"
    )
    assert_rows(score_within_corpus(edge_case_df), brute_force_scores(texts))


def test_sample_data_scores_match_brute_force(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    expected = [
        (rows[i]["doc_id"], *scores)
        for i, *scores in brute_force_scores([row["text"] for row in rows])
    ]
    assert_rows(language_model_scores(spark, sample_dir), expected)
