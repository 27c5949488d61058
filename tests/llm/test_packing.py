from __future__ import annotations

import base64
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
import tiktoken

from starmart.llm import packing
from starmart.llm.packing import assemble_sequences, measure_documents, pack_best_fit
from starmart.llm.queries import sequence_packing
from starmart.llm.tokens import Tokenizer
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    apply_random_edits,
    generate_random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Vocabulary of all 256 bytes plus two merges. The next ID is the end-of-text token.
TOKENS = [bytes([code]) for code in range(256)] + [b" w", b"yy"]
TOKENIZER = Tokenizer(
    b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(TOKENS)
    )
)


def sizes(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, source string, cluster_id long, n_tokens long"
    )


def generate_document_sizes(count):
    rng = random.Random(11)
    sources = ["hot"] * 6 + [None, *"abcdefghijk"]
    return [
        (i, rng.choice(sources), rng.choice([None, 0, i % 40]), rng.randrange(130))
        for i in range(count)
    ]


def brute_force_packing(rows, capacity, per_source=1):
    chunks = [
        (-min(n_tokens - start, capacity), doc_id, start, labels)
        for doc_id, *labels, n_tokens in rows
        for start in range(0, n_tokens, capacity)
    ]
    bin_sizes, label_counts = [], []
    for negative_size, doc_id, start, labels in sorted(
        chunks, key=lambda chunk: (chunk[3][0] != "hot", chunk)
    ):
        label_keys = {key for key in enumerate(labels) if key[1] is not None}
        candidates = [
            i for i in range(len(bin_sizes)) if bin_sizes[i] - negative_size <= capacity
        ]
        eligible = [
            i
            for i in candidates
            if all(label_counts[i][key] < (per_source, 1)[key[0]] for key in label_keys)
        ]
        best_bin = max(eligible, key=bin_sizes.__getitem__, default=len(bin_sizes))
        if not eligible:
            bin_sizes, label_counts = [*bin_sizes, 0], [*label_counts, Counter()]
        yield doc_id, start, -negative_size, best_bin, bin_sizes[best_bin]
        bin_sizes[best_bin] -= negative_size
        label_counts[best_bin].update(label_keys)


def assert_valid_packing(placements, capacity):
    """Assert the packing constraints and return the fraction of sequence capacity used."""
    sequences = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.n_tokens for previous in sequences[chunk.sequence_id]
        )
        assert chunk.offset + chunk.n_tokens <= capacity
        for previous in sequences[chunk.sequence_id]:
            assert all(
                chunk[name] is None or chunk[name] != previous[name]
                for name in ("source", "cluster_id")
            )
        sequences[chunk.sequence_id].append(chunk)
    return sum(chunk.n_tokens for chunk in placements) / len(sequences) / capacity


@pytest.mark.parametrize(("capacity", "per_source"), [(100, 1), (400, 3)])
def test_best_fit_packing_matches_brute_force(spark, capacity, per_source):
    rows = generate_document_sizes(600)
    packed_df = pack_best_fit(
        with_conflicting_columns(sizes(spark, rows), "shard", "offset"),
        capacity,
        per_source,
    )
    assert_rows(
        packed_df.drop("source", "cluster_id"),
        brute_force_packing(rows, capacity, per_source),
    )


def test_sharded_packing_is_valid_and_independent_of_input_partitioning(spark):
    rows = generate_document_sizes(3000)
    placements = pack_best_fit(sizes(spark, rows), 100, pieces_per_shard=500).collect()
    assert_valid_packing(placements, 100)
    unsharded_ids = {
        sequence_id for _, _, _, sequence_id, _ in brute_force_packing(rows, 100)
    }
    assert len({chunk.sequence_id for chunk in placements}) <= 1.05 * len(unsharded_ids)
    assert sum(chunk.n_tokens for chunk in placements) == sum(row[3] for row in rows)
    assert_rows(
        pack_best_fit(
            sizes(spark, rows[::-1]).repartition(3), 100, pieces_per_shard=500
        ),
        placements,
    )


@pytest.mark.parametrize(
    "texts",
    [
        [
            *EDGE_CASE_TEXTS,
            " " * 1_100_000 + "x",
            "x",
            generate_random_text(random.Random(12), 900),
        ],
        [],
    ],
)
def test_packed_sequences_decode_to_original_texts(spark, texts):
    docs_df = documents(spark, texts).selectExpr("*", "nullif(doc_id % 4, 0) AS source")
    docs_df = with_conflicting_columns(
        docs_df.union(docs_df), "n_tokens", "cluster_id", "places"
    )
    packed_df = pack_best_fit(measure_documents(docs_df, TOKENIZER), capacity=512)
    sequences = collect_by_id(
        assemble_sequences(docs_df, packed_df, TOKENIZER), "sequence_id"
    )
    decoded = defaultdict(bytearray)
    for chunk in packed_df.orderBy("token_start").collect():
        tokens = sequences[chunk.sequence_id].tokens[
            chunk.offset : chunk.offset + chunk.n_tokens
        ]
        decoded[chunk.doc_id] += b"".join(
            TOKENS[token] if token < len(TOKENS) else b"<end>" for token in tokens
        )
    assert decoded == {
        doc_id: f"{text or ''}<end>".encode() for doc_id, text in enumerate(texts)
    }


def test_utilization_stays_high_with_skewed_source(spark):
    rng = random.Random(14)
    rows = [
        (i, f"source {i % 60 if i % 3 else 0}", None, rng.randint(1, 80))
        for i in range(3000)
    ]
    assert (
        assert_valid_packing(pack_best_fit(sizes(spark, rows), 100).collect(), 100)
        > 0.97
    )


def test_bin_assignment_skips_bins_with_same_source(monkeypatch):
    calls, original_admits = [], packing._admits

    def admits_spy(bitmap, bits):
        calls.append(bits)
        return original_admits(bitmap, bits)

    monkeypatch.setattr(packing, "_admits", admits_spy)
    placements = list(
        packing._assign_bins([(10, 0b01, 0)] * 1000 + [(10, 0b10, 0)], 100)
    )
    assert placements == [*((bin_id, 0) for bin_id in range(1000)), (0, 10)]
    assert len(calls) < 5 * len(placements)


def test_chunked_encoding_of_long_text_preserves_tokens():
    token_ids = TOKENIZER.encoder()("x" + " w" * 300_000)
    assert token_ids.tolist() == [
        ord("x"),
        *[TOKENS.index(b" w")] * 300_000,
        len(TOKENS),
    ]


def test_token_counts_match_encoded_lengths():
    rng = random.Random(17)
    fragments = [
        *map(chr, range(128)),
        *"x   \n\n'stdé×ж中😀٣²\x85\xa0\u0301\u2028\u3000" * 5,
        "'re",
        "'ll",
        " the",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 500_000 + "x",
        "y" * 200_001,
        "x" + " w" * 2_200_000,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10_000)
    ]
    # Every byte pair merges in this vocabulary, so an incorrect split shows up in the token counts.
    pair_vocab = [
        *TOKENS[:256],
        *(first + second for first in TOKENS[:256] for second in TOKENS[:256]),
    ]
    pair_tokenizer = Tokenizer(
        b"\n".join(
            b"%s %d" % (base64.b64encode(token), rank)
            for rank, token in enumerate(pair_vocab)
        )
    )
    for tokenizer in (pair_tokenizer, Tokenizer.load()):
        encode = tokenizer.encoder()
        assert tokenizer.counter()(texts).tolist() == [
            len(encode(text)) for text in texts
        ]


def test_token_counter_encodes_repeated_word_once(monkeypatch):
    encoded_texts = []
    original_encode = tiktoken.Encoding.encode_to_numpy

    def encode_spy(encoding, text, **kwargs):
        encoded_texts.append(text)
        return original_encode(encoding, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    assert TOKENIZER.counter()([" word" * 1000, None, " word, word."]).tolist() == [
        4001,
        1,
        11,
    ]
    assert "".join(encoded_texts).count("word") == 1


def test_token_counter_caches_words_across_calls(monkeypatch):
    encoded_texts = []
    original_encode = tiktoken.Encoding.encode_to_numpy
    count_tokens = TOKENIZER.counter()

    def encode_spy(encoding, text, **kwargs):
        encoded_texts.append(text)
        return original_encode(encoding, text, **kwargs)

    monkeypatch.setattr(tiktoken.Encoding, "encode_to_numpy", encode_spy)
    assert [
        count_tokens([text])[0] for text in (" word", " word word", " word\x00")
    ] == [5, 9, 6]
    assert encoded_texts[0] == " word" and "word" not in encoded_texts[1]


@pytest.mark.parametrize("slot_bits", [1, 20])
def test_token_counter_distinguishes_similar_words_and_whitespace_runs(
    monkeypatch, slot_bits
):
    monkeypatch.setattr("starmart.llm.tokens._SLOT_BITS", slot_bits)
    whitespace = [
        *filter(str.isspace, map(chr, range(0x3001))),
        "\u180e",
        "\u200b",
        "\ufeff",
    ]
    texts = [
        f"y{first}{second}{suffix}"
        for first, second, suffix in product(
            whitespace, whitespace, ["", "y", " x", "\n'll", "."]
        )
    ]
    texts += [
        " internationalization"[:length] + suffix
        for length in range(22)
        for suffix in ("", "s", "qz", "é", "\x00")
    ]
    tokenizer = Tokenizer.load()
    encode = tokenizer.encoder()
    count_tokens = tokenizer.counter()
    for batch in (texts[::2], texts[::-1], texts):
        assert count_tokens(batch).tolist() == [len(encode(text)) for text in batch]


def pack_with_distinct_sources(spark, data_dir, texts):
    documents(spark, texts).selectExpr("*", "doc_id AS source").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    return collect_by_id(sequence_packing(spark, str(data_dir)))


def test_near_duplicates_in_large_cluster_never_share_a_sequence(spark, tmp_path):
    rng = random.Random(15)
    original = generate_random_text(rng, 60)
    # One edit changes at most 5 of the 56 shingles, so similarity to the original stays above 0.8.
    near_duplicates = [
        original,
        *(apply_random_edits(rng, original, 1) for _ in range(399)),
    ]
    placements = pack_with_distinct_sources(spark, tmp_path, near_duplicates)
    assert len({chunk.sequence_id for chunk in placements.values()}) == len(
        near_duplicates
    )
    assert {chunk.cluster_id for chunk in placements.values()} == {0}


def test_partially_overlapping_documents_can_share_a_sequence(spark, tmp_path):
    rng = random.Random(16)
    passage = generate_random_text(rng, 40)
    placements = pack_with_distinct_sources(
        spark,
        tmp_path,
        [f"{passage} {generate_random_text(rng, 10)}" for _ in range(10)],
    )
    assert {(chunk.cluster_id, chunk.sequence_id) for chunk in placements.values()} == {
        (i, 0) for i in range(10)
    }


def test_sample_packing_has_high_utilization_and_separates_duplicates(
    spark, sample_dir
):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    placements = sequence_packing(spark, sample_dir).collect()
    assert assert_valid_packing(placements, 2048) > 0.98
    assert {chunk.doc_id for chunk in placements} == set(texts)
    assert len(
        {(chunk.sequence_id, texts[chunk.doc_id]) for chunk in placements}
    ) == len(placements)
