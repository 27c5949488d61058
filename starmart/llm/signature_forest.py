"""Find similarity links between distinct sets using a forest of signature trees.

A single tree over the corpus would have every bit set in its upper nodes and prune nothing. Instead, related sets are
partitioned into small trees, and only tree pairs that could contain similar sets are traversed. Prefix filtering finds
them: two similar sets share one of the rarest shingles of both (Chaudhuri, Ganti and Kaushik, 2006). Those shingles
are a set's join keys, and each tree is compared with itself and with every tree that it shares a key with.

A large group of near duplicates would still have quadratic cost. But Jaccard distance is a metric, so all sets
within half the allowed distance of one centre are similar to each other. They form a clique, whose links are
counted without a traversal. A clique's trees are compared only with sets outside it.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    least,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from starmart.llm.corpus import compute_shard_count, stored
from starmart.llm.parcels import (
    to_binary_cells,
    pack_by_shard,
    assign_shards,
    unpack_cells,
)
from starmart.llm.signature_tree import (
    Level,
    build_leaf_bitmaps,
    merge_labels,
    find_similar_leaves,
)
from starmart.llm.words import lengths_to_offsets, lengths_to_indices
from starmart.operators.joins import count_by, semi_join, lookup_join
from starmart.operators.pairs import tiled_join
from starmart.operators.ranking import top_k_per_group
from starmart.scratch import release

_MIN_LEAF_WEIGHT = 128
_VOTERS = 15
_SHINGLES_PER_CHUNK = 1 << 19


def build_similarity_links(
    sets: DataFrame, threshold: Fraction, shingles_per_tree: int
) -> DataFrame:
    """Link similar sets, given as rows of ``set_id``, ``copies`` and ``shingles``, without materializing all pairs.

    Returns a few rows per linked set: its id as ``node``, a reachable ``neighbour``, and ``n_links``. The rows preserve
    the graph's connected components, and a set's ``n_links`` sum to the total ``copies`` of the sets similar to it.
    """
    anchored = stored(_assign_anchors(sets, threshold))
    cliques = stored(
        _find_cliques(
            sets, anchored, threshold, crowd=shingles_per_tree // _MIN_LEAF_WEIGHT
        )
    )
    assignments = stored(_assign_trees(anchored, cliques, shingles_per_tree))
    links = stored(
        _traverse(
            sets, assignments, _find_candidate_tree_pairs(assignments), threshold
        ).unionByName(_build_clique_links(cliques))
    )
    release(anchored, cliques, assignments)
    return links


def _assign_anchors(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute ``keys``, ``anchor`` and ``weight`` for each set that shares enough shingles to be similar to another.

    The anchor is the largest shingle hash among those near the set's median frequency. Near duplicates almost
    always get the same anchor, and boilerplate rarely determines it.
    """

    def compute_anchors(chunk: pa.Table, shard_frequencies: pa.Table) -> pa.Table:
        sizes = pc.list_value_length(chunk["shingles"]).to_numpy().astype(np.int64)
        (set_indices, ranks), starts = (
            lengths_to_indices(sizes),
            lengths_to_offsets(sizes)[:-1],
        )
        global_counts = unpack_cells(
            shard_frequencies.sort_by("shard")["frequencies"], np.int64
        )
        shingles, frequencies = _sort_by_frequency(
            _flatten_shingles(chunk), set_indices, global_counts
        )
        is_shared = frequencies > 1

        max_unmatched = (
            sizes
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )
        is_key = is_shared & (ranks <= max_unmatched[set_indices])
        n_shared, n_keys = (
            np.add.reduceat(mask, starts, dtype=np.int64)
            for mask in (is_shared, is_key)
        )
        median = frequencies[starts + sizes - np.maximum((n_shared + 1) // 2, 1)][
            set_indices
        ]
        is_near_median = (
            is_shared & (2 * frequencies >= median) & (frequencies <= 2 * median)
        )
        return pa.table(
            {
                "set_id": chunk["set_id"],
                "weight": np.maximum(sizes, _MIN_LEAF_WEIGHT),
                "anchor": np.maximum.reduceat(
                    np.where(is_near_median, shingles, np.iinfo(np.int64).min), starts
                ),
                "keys": pa.ListArray.from_arrays(
                    lengths_to_offsets(n_keys), shingles[is_key]
                ),
            }
        ).filter(n_keys > 0)

    n_shards = compute_shard_count(
        sets.sparkSession,
        sets.agg(F.sum(size("shingles"))).first()[0] or 0,
        _SHINGLES_PER_CHUNK,
    )
    chunks = sets.select(
        "set_id", "shingles", pmod(xxhash64("set_id"), n_shards).alias("chunk")
    )
    cogrouped = chunks.groupBy("chunk").cogroup(
        _compute_shingle_frequencies(chunks, n_shards).groupBy("chunk")
    )
    return cogrouped.applyInArrow(
        compute_anchors, "set_id long, weight long, anchor long, keys array<long>"
    )


def _compute_shingle_frequencies(chunks: DataFrame, n_shards: int) -> DataFrame:
    """For each ``chunk`` and ``shard``, count the sets in all chunks containing each distinct shingle, in shingle order.

    Counts are pre-aggregated per chunk before the shuffle, so common shingles do not become hot keys.
    """

    def count_in_chunk(chunk: pa.Table) -> pa.Table:
        shingles, counts = np.unique(_flatten_shingles(chunk), return_counts=True)
        partials = pa.table(
            pack_by_shard(
                assign_shards(shingles, n_shards),
                shingles=shingles,
                counts=counts.astype(np.uint32),
            )
        )
        return partials.append_column(
            "chunk", pa.repeat(chunk["chunk"][0], len(partials))
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        shingles, inverse = np.unique(
            unpack_cells(partials["shingles"], np.uint64), return_inverse=True
        )
        totals = np.bincount(
            inverse, unpack_cells(partials["counts"], np.uint32)
        ).astype(np.int64)
        packed = to_binary_cells(
            totals[inverse],
            pc.binary_length(partials["shingles"]).to_numpy() // shingles.itemsize,
        )
        return pa.table(
            {
                "chunk": partials["chunk"],
                "shard": partials["shard"],
                "frequencies": packed,
            }
        )

    chunk_counts = chunks.groupBy("chunk").applyInArrow(
        count_in_chunk, "shard long, shingles binary, counts binary, chunk long"
    )
    return chunk_counts.groupBy("shard").applyInArrow(
        merge_counts, "chunk long, shard long, frequencies binary"
    )


def _flatten_shingles(sets: pa.Table) -> np.ndarray:
    return pc.list_flatten(sets["shingles"]).to_numpy().view(np.uint64)


def _sort_by_frequency(
    shingles: np.ndarray, owners: np.ndarray, frequencies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles and their frequencies, sorted by set, frequency and shingle.

    ``owners`` holds each shingle's set index. ``frequencies`` must be aligned with the sorted distinct shingles.
    """
    distinct, inverse = np.unique(shingles, return_inverse=True)
    frequency_order = np.argsort(frequencies, kind="stable")
    ranks = np.empty_like(frequency_order)
    ranks[frequency_order] = np.arange(len(ranks))
    order = frequency_order[np.sort((owners << 32) + ranks[inverse]) & 0xFFFFFFFF]
    return distinct[order].view(np.int64), frequencies[order]


def _find_cliques(
    sets: DataFrame, anchored: DataFrame, threshold: Fraction, crowd: int
) -> DataFrame:
    """Return ``set_id``, ``copies`` and ``clique`` for the sets within half the allowed distance of a centre.

    Each anchor with more than ``crowd`` sets gets a centre. Any centre would give the same links, but a majority
    vote over the shingles of a few sampled members yields a large clique. Each set is compared with the centre that
    contains its anchor and has the most members, so a near duplicate with a different anchor still joins its group.
    """
    members = anchored.select("set_id", "anchor")
    hot_anchors = count_by(members, "anchor", "members").where(col("members") > crowd)
    centre_shingles = stored(
        top_k_per_group(
            lookup_join(members, hot_anchors, "anchor"),
            ["anchor"],
            [xxhash64("set_id")],
            _VOTERS,
        )
        .join(sets, "set_id")
        .select(
            col("anchor").alias("clique"),
            "members",
            explode("shingles").alias("anchor"),
        )
        .groupBy("clique", "members", "anchor")
        .count()
        .where(2 * col("count") > least("members", lit(_VOTERS)))
    )
    clique_by_anchor = centre_shingles.groupBy("anchor").agg(
        F.max(struct("members", "clique"))["clique"].alias("clique")
    )
    centres = centre_shingles.groupBy("clique").agg(
        collect_list("anchor").alias("centre")
    )
    candidates = lookup_join(
        lookup_join(members, clique_by_anchor, "anchor").join(sets, "set_id"),
        centres,
        "clique",
    )

    overlap = size(array_intersect("shingles", "centre")).cast("long")
    cutoff = (1 + threshold) / 2
    union = size("shingles") + size("centre") - overlap
    return candidates.where(
        overlap * cutoff.denominator >= union * cutoff.numerator
    ).select("set_id", "copies", "clique")


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("neighbour"), F.sum("copies").alias("total")
    )
    n_links = (col("total") - col("copies")).alias("n_links")
    return lookup_join(cliques, totals, "clique").select(
        col("set_id").alias("node"), "neighbour", n_links
    )


def _assign_trees(
    anchored: DataFrame, cliques: DataFrame, shingles_per_tree: int
) -> DataFrame:
    """Return each set's ``keys``, ``tree`` and ``grove`` (its clique id, or its tree id if it is not in a clique)."""
    group_key = xxhash64(isnull("clique"), coalesce("clique", "anchor"))
    keyed_sets = anchored.join(cliques, "set_id", "left").withColumn("bed", group_key)
    tree_counts = keyed_sets.groupBy("bed").agg(
        ceil(F.sum("weight") / shingles_per_tree).alias("trees")
    )
    tree_id = xxhash64("bed", pmod(xxhash64("set_id"), col("trees")))
    tree_group_id = coalesce("clique", tree_id).alias("grove")
    return lookup_join(keyed_sets, tree_counts, "bed").select(
        "set_id", "keys", tree_id.alias("tree"), tree_group_id
    )


def _find_candidate_tree_pairs(planted: DataFrame) -> DataFrame:
    """Return ``left`` and ``right`` tree pairs from tree groups that share a key, excluding pairs within a clique."""
    keys = planted.select("grove", explode("keys").alias("key"))
    shared_keys = (
        keys.groupBy("key")
        .agg((F.min("grove") < F.max("grove")).alias("is_shared"))
        .where("is_shared")
    )
    join_keys = stored(semi_join(keys, shared_keys, "key").distinct())
    matches = tiled_join(
        join_keys.toDF("left_grove", "key"),
        join_keys.toDF("right_grove", "key"),
        ["key"],
    ).drop("key")
    pairs = matches.where(col("left_grove") < col("right_grove")).distinct()
    trees = planted.select("grove", "tree").distinct()
    for side in ("left", "right"):
        pairs = lookup_join(pairs, trees.toDF(f"{side}_grove", side), f"{side}_grove")
    self_pairs = trees.where(col("grove") == col("tree")).select("tree", "tree")
    return pairs.select("left", "right").union(self_pairs)


def _traverse(
    sets: DataFrame, planted: DataFrame, tree_pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the links for each pair of trees. Each set belongs to one tree, so each link is found exactly once."""

    def traverse_pair(trees: pa.Table) -> pa.Table:
        members = pa.Table.from_struct_array(pc.list_flatten(trees["members"]))
        ids, copies, shingles = (column.to_numpy() for column in members.columns)
        sizes = np.array([len(shingle_set) for shingle_set in shingles])
        bitmaps = build_leaf_bitmaps(shingles)
        size_order = np.argsort(sizes)
        tree_indices = pc.list_parent_indices(trees["members"]).to_numpy()[size_order]
        rows_by_tree = [size_order[tree_indices == tree] for tree in range(len(trees))]
        leaves = [
            Level(bitmaps[rows], sizes[rows], sizes[rows]) for rows in rows_by_tree
        ]

        labels = np.arange(len(ids))
        n_links = np.zeros(len(ids), np.int64)
        for leaf_pairs in find_similar_leaves(leaves[0], leaves[-1], threshold):
            pairs = np.column_stack(
                [rows_by_tree[0][leaf_pairs[:, 0]], rows_by_tree[-1][leaf_pairs[:, 1]]]
            )
            np.add.at(n_links, pairs.ravel(), copies[pairs[:, ::-1].ravel()])
            merge_labels(labels, pairs)
        return pa.table(
            {"node": ids, "neighbour": ids[labels], "n_links": n_links}
        ).filter(n_links > 0)

    members = collect_list(struct("set_id", "copies", "shingles")).alias("members")
    forest = sets.join(planted, "set_id").groupBy("tree").agg(members)
    exploded_pairs = tree_pairs.withColumn(
        "tree", explode(array_distinct(array("left", "right")))
    )
    grouped = exploded_pairs.join(forest, "tree").groupBy("left", "right")
    return grouped.applyInArrow(
        traverse_pair, "node long, neighbour long, n_links long"
    )
