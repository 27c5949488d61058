from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from starmart.llm import signature_forest, signature_tree
from starmart.llm.jaccard_join import jaccard_join
from starmart.llm.queries import near_duplicate_groups
from starmart.llm.signature_tree import (
    Level,
    build_leaf_bitmaps,
    may_be_similar,
    find_similar_leaves,
)
from tests.comparison import assert_rows, check_query
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_random_text,
    with_conflicting_columns,
    words_of,
)
from tests.traffic import traffic


def brute_force_clusters(texts, threshold=Fraction(4, 5), width=5):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in map(words_of, texts)
    ]
    neighbors = [
        {
            i
            for i, other in enumerate(shingle_sets)
            if shingles and len(shingles & other) >= threshold * len(shingles | other)
        }
        for shingles in shingle_sets
    ]
    for doc_id, shingles in enumerate(shingle_sets):
        visited, frontier = set(), {doc_id}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[i] for i in frontier)) - visited
        yield doc_id, len(shingles), min(visited), len(neighbors[doc_id] - {doc_id})


def generate_near_duplicate_corpus():
    """Generate duplicates, near-duplicates on both sides of the threshold, a long edit chain and varying boilerplate ratios."""
    rng = random.Random(1)
    frequent_text = generate_random_text(rng, 120)
    boilerplate = generate_random_text(rng, 60)
    chain = [generate_random_text(rng, 70)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    originals = [generate_random_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts = (
        [frequent_text] * 60
        + [
            apply_random_edits(rng, frequent_text, rng.randint(1, 4))
            for _ in range(110)
        ]
        + chain
        + originals
    )
    texts += [
        apply_random_edits(rng, text, rng.randrange(4)).upper() for text in originals
    ]
    texts += [
        f"{boilerplate} {generate_random_text(rng, length)}" for length in range(40)
    ]
    texts += [
        generate_random_text(rng, rng.randint(3, 60), vocabulary=2) for _ in range(40)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "threshold, width, tree_shingles",
    [("0.8", 5, 1 << 15), ("0.8", 5, 700), ("0.5", 2, 2000)],
)
def test_links_and_components_match_brute_force(spark, threshold, width, tree_shingles):
    texts = generate_near_duplicate_corpus()
    joined_df = jaccard_join(
        documents(spark, texts), float(threshold), width, tree_shingles
    )
    assert_rows(joined_df, brute_force_clusters(texts, Fraction(threshold), width))


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_text = generate_random_text(rng, 150_000)
    boundary_texts = ["a b c d e f g h i", "a b c d e f g h", "a b c d e f g"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        "É",
        "é",
        "A\tb",
        "a  B",
        long_text,
        apply_random_edits(rng, long_text, 900),
    ]
    docs_df = documents(spark, texts)
    null_id_df = spark.createDataFrame([(None, boundary_texts[0])], docs_df.schema)
    edge_case_df = with_conflicting_columns(
        docs_df.union(docs_df).union(null_id_df),
        "shingles",
        "n_links",
        "digest",
        "n_private",
        "count",
    )
    assert_rows(jaccard_join(edge_case_df), brute_force_clusters(texts))


def test_skips_traversal_within_large_near_duplicate_cluster(spark, monkeypatch):
    rng = random.Random(3)
    original_traverse = signature_forest._traverse
    pair_counts = []

    def traverse_spy(shingle_sets, trees, tree_pairs, threshold):
        pair_counts.append(tree_pairs.count())
        return original_traverse(shingle_sets, trees, tree_pairs, threshold)

    monkeypatch.setattr(signature_forest, "_traverse", traverse_spy)
    original = generate_random_text(rng, 150)
    texts = [
        *(apply_random_edits(rng, original, 1) for _ in range(20_000)),
        f"{original} {generate_random_text(rng, 20)}",
    ]
    groups_df = (
        jaccard_join(documents(spark, texts)).groupBy("component_id", "n_links").count()
    )
    assert_rows(groups_df, [(0, 20_000, 20_001)])
    # About 90 trees would produce 4,000 pairs. Only the one less similar document needs comparing against them.
    assert pair_counts[0] < 100


def test_joins_near_duplicates_without_shuffling_one_row_per_shingle(spark, tmp_path):
    rng = random.Random(4)
    originals = [generate_random_text(rng, 2000) for _ in range(20)]
    texts = [*originals, *(apply_random_edits(rng, text, 10) for text in originals)]
    with traffic(spark, tmp_path) as metrics:
        assert_rows(jaccard_join(documents(spark, texts)), brute_force_clusters(texts))
    assert metrics["shuffled_rows"] < 2000 * len(texts) / 2


def test_handles_empty_input(spark):
    assert_rows(jaccard_join(documents(spark, [])), [])


def test_internal_nodes_prune_most_leaf_pairs(monkeypatch):
    shingle_sets = [
        np.arange(pair * 100, pair * 100 + 20 + extra)
        for pair in range(200)
        for extra in (0, 1)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    leaves = Level(build_leaf_bitmaps(shingle_sets), sizes, sizes)
    pair_counts = []

    def may_be_similar_spy(left, right, pairs, threshold):
        pair_counts.append(len(pairs))
        return may_be_similar(left, right, pairs, threshold)

    monkeypatch.setattr(signature_tree, "may_be_similar", may_be_similar_spy)
    similar_pairs = np.concatenate(
        list(find_similar_leaves(leaves, leaves, Fraction(4, 5)))
    )
    assert sorted(similar_pairs.tolist()) == [[i, i + 1] for i in range(0, 400, 2)]
    assert sum(pair_counts) < 400 * 399 / 2 / 20


def test_near_duplicate_groups_matches_reference_sql(spark, sample_dir):
    check_query(spark, near_duplicate_groups, sample_dir)
