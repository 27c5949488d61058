"""All credentials in this module are fake test values and grant no access."""

from __future__ import annotations

import random
import re
from dataclasses import replace

from pyspark.sql.functions import col, inline, size

from starmart.llm import secret_ledger
from starmart.llm.queries import secret_report
from starmart.llm.secret_ledger import SecretLedger, redact
from starmart.llm.secret_rules import BASE_RULES, DEFAULT_RULES, FORMAT_RULES
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    digest,
    documents,
    with_conflicting_columns,
)

SECRET_EXAMPLES = {
    "private-key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP\n-----END RSA PRIVATE KEY-----",
    "jwt": f"eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 9}",
    "url-password": "postgres://nobody:madeup@db.example.com",
    "bearer": "Bearer " + "X" * 20,
    "basic-auth": "Authorization: Basic " + "X" * 8,
    "session-access": "ASIA" + "X" * 16,
    "storage-key": "AccountKey=" + "X" * 40,
    "github-token": "ghp_" + "X" * 36,
    "gitlab-token": "glpat-" + "X" * 20,
    "slack-token": "xoxb-" + "X" * 10,
    "stripe-key": "sk_live_" + "X" * 16,
    "google-key": "AIza" + "X" * 35,
    "npm-token": "npm_" + "X" * 36,
}


def base_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def history(spark, *versions):
    return spark.createDataFrame(versions, "path string, revision int, text string")


def test_report_matches_brute_force(spark, tmp_path):
    rng = random.Random(7)
    fragments = [
        "token",
        "API_Key",
        "toKen",
        "=",
        " : ",
        '"',
        "AKIA",
        "0123456789",
        "abcdef",
        "XYZ",
        "é😀",
        " ",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token = abcdefg",
        "secret=" + "a" * 30,
        "é token=abcdef " * 10_000,
    ]
    texts += [
        "".join(rng.choices(fragments, [2, 2, 1, 3, 1, 1, 2, 6, 3, 1, 1, 1, 1], k=30))
        for _ in range(400)
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts), "blob", "findings", "rule_versions", "spans"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    report = collect_by_id(secret_report(spark, str(tmp_path)))
    for doc_id, spans in enumerate(map(base_spans, texts)):
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert report[doc_id][1:] == (
            *counts,
            digest(serialized_spans),
            serialized_spans,
        )


def test_report_starts_assignment_span_at_key_and_checks_value_length(spark, tmp_path):
    texts = [f'😀 token = "{"a" * 24}"', "password = short", "token=token=abcdef"]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report_df = secret_report(spark, str(tmp_path)).select(
        "doc_id", "spans", "base_sha256"
    )
    expected = ["assign:2:35,hex:11:35", "", "assign:0:18"]
    assert_rows(
        report_df,
        [(doc_id, spans, digest(spans)) for doc_id, spans in enumerate(expected)],
    )


def test_detects_all_secret_formats(spark, store):
    assert list(SECRET_EXAMPLES) == [rule.kind for rule in FORMAT_RULES]
    scanned_df = SecretLedger(store).scan(
        documents(spark, [f"see {example}, ok" for example in SECRET_EXAMPLES.values()])
    )
    assert_rows(
        scanned_df.select("doc_id", "findings.kind"),
        enumerate([kind] for kind in SECRET_EXAMPLES),
    )


def test_scans_only_new_blob_rule_pairs_and_joins_findings_to_all_paths(spark, store):
    initial_df = history(
        spark,
        ("a", 1, "token=abcdefg"),
        ("b", 1, "token=abcdefg"),
        ("c", 1, None),
        ("c", 2, ""),
    )
    updated_df = initial_df.union(
        history(
            spark,
            ("a", 2, "clean"),
            (None, None, "token=abcdefg"),
            ("b", 1, "token=abcdefg"),
        )
    )
    ledger = SecretLedger(store, BASE_RULES)
    assert [
        ledger.record(versions_df)
        for versions_df in (initial_df, initial_df, updated_df)
    ] == [2 * 3, 0, 3]
    findings_df = ledger.with_findings(updated_df).select("path", inline("findings"))
    assert_rows(
        findings_df, [(path, 6, 13, "assign") for path in ("a", "b", "b", None)]
    )

    strict_ledger = SecretLedger(
        store, [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    )
    assert strict_ledger.record(updated_df) == 3
    assert_rows(strict_ledger.with_findings(updated_df).select(inline("findings")), [])
    assert ledger.record(updated_df) == 0


def test_increment_above_broadcast_threshold_gives_same_results(
    spark, store, monkeypatch
):
    monkeypatch.setattr(secret_ledger, "MAX_BROADCAST_BLOBS", 0)
    ledger = SecretLedger(store)
    docs_df = documents(spark, ["passwd: abcdefg"] * 500 + ["clean"])
    assert ledger.record(docs_df) == 2 * len(DEFAULT_RULES)
    assert ledger.with_findings(docs_df).where(size("findings") == 1).count() == 500


def test_redaction_merges_overlapping_findings(spark, store):
    scanned_df = SecretLedger(store).scan(
        documents(spark, [f'😀 token="x{"a" * 30}" and {"b" * 24}', "clean", None])
    )
    redacted_df = scanned_df.select(redact(col("text"), col("findings"), "#"))
    assert_rows(redacted_df, [('😀 token="#" and #',), ("clean",), (None,)])


def test_scan_handles_empty_input(spark, store):
    assert_rows(SecretLedger(store).scan(documents(spark, [])), [])
