"""Tests for file ingestion. The malformed lines and records are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from starmart.jobs.ingest import audit_lines, ingest_json, ingest_tips
from starmart.schemas import raw
from starmart.schemas.staging import (
    DELIVERED_REVIEW,
    DELIVERED_TIP,
    REJECTED_LINES,
    get_quarantine_table,
)
from starmart.sources.csv_files import CsvDialect, read_csv
from starmart.sources.export import Export
from starmart.sources.json_lines import explode_field_kinds, read_json
from starmart.streaming.batches import await_all, start_foreach_batch
from starmart.streaming.inbox import Inbox
from tests.comparison import assert_rows

BAD_BUSINESS_LINES = {
    '{"business_id": "cut sh': "malformed",
    '{"business_id": "a"} trailing': "malformed",
    '{"business_id": "a"},{"business_id": "b"}': "malformed",
    '{"business_id": "a"},{}]}': "malformed",
    '{"business_id": "a"},{"_end_of_line":""}]} junk': "malformed",
    '[{"business_id": "a"}]': "malformed",
    "{'business_id': 'a'}": "malformed",
    '{"business_id": "a",}': "malformed",
    '{"business_id": "a", "stars": NaN}': "malformed",
    '{"business_id": "a", "postal_code": 01000}': "malformed",
    "null": "malformed",
    '{"business_id": "a", "stars": "4"}': "bad_type",
    '{"business_id": "a", "is_open": 1.0}': "bad_type",
    '{"business_id": "a", "review_count": 9223372036854775808}': "bad_type",
    '{"hours": []}': "bad_type",
    ' {"business_id": null} ': "no_id",
    '{"Business_id": "a"}': "no_id",
}


@pytest.fixture
def deliver(tmp_path):
    def write_file(*lines: str, ending: str = "\n") -> str:
        path = tmp_path / f"delivery-{len(list(tmp_path.iterdir()))}"
        path.write_bytes("".join(line + ending for line in lines).encode())
        return str(path)

    return write_file


def test_quarantines_invalid_lines_unchanged_and_skips_blank_lines(deliver, store):
    table = ingest_json(
        deliver("", "  ", '{"business_id": "good"}', *BAD_BUSINESS_LINES),
        "business",
        store,
    )
    assert_rows(store.read(table).select("business_id"), [("good",)])
    assert_rows(
        store.read(get_quarantine_table(table)).select("line", "outcome"),
        BAD_BUSINESS_LINES.items(),
    )


def test_numbers_and_booleans_in_string_fields_are_read_verbatim(deliver, store):
    line = r'{"name": 1.50, "business_id": 1E3, "city": "\"name\": 2.0 é", "attributes": {"WiFi": true}}'
    table = ingest_json(deliver(line, ending="\r\n"), "business", store)
    stored_df = store.read(table).select(
        "business_id", "name", "city", "attributes.WiFi"
    )
    assert_rows(stored_df, [("1E3", "1.50", '"name": 2.0 é', "true")])


def test_number_with_escaped_key_is_read_verbatim(deliver, store):
    table = ingest_json(
        deliver(r'{"review_id": "r", "usefu\u006C": 1.50}'), "review", store
    )
    assert_rows(store.read(table).select("useful"), [("1.50",)])


def test_multi_megabyte_visit_list_is_fully_exploded(deliver, store):
    line = json.dumps(
        {
            "business_id": "a",
            "date": ", ".join(["2021-12-31 23:59:59"] * 150_000 + ["soon"]),
        }
    )
    visits = store.read(ingest_json(deliver(line), "checkin", store))
    assert_rows(
        visits.groupBy("visited_at").count(),
        [(datetime(2021, 12, 31, 23, 59, 59), 150_000), (None, 1)],
    )


def test_labelled_batches_are_appended_idempotently(deliver, store):
    for label in ("monday", "tuesday", "monday"):
        path = deliver(json.dumps({"user_id": label, "member_since": "2020-01-02 x"}))
        table = ingest_json(path, "user", store, label)
    stored_df = store.read(table).select("user_id", "member_since")
    assert_rows(
        stored_df, [("monday", date(2020, 1, 2)), ("tuesday", date(2020, 1, 2))]
    )


def test_audit_records_rejected_lines_with_ids(spark, store):
    lines = [(1, "user", '{"user_id": "a"}'), (2, "user", " "), (3, "photo", "{}")]
    audit_lines(spark.createDataFrame(lines, raw.JSON_LINE), store)
    assert_rows(
        store.read(REJECTED_LINES),
        [(2, "user", "blank", " "), (3, "photo", "unknown_source", "{}")],
    )


def test_json_type_detection_distinguishes_quoted_and_unquoted_values(spark):
    fields = {
        'a":': "1",
        "b": 1,
        "c": "{",
        "d": {"e": "f"},
        "g": "true",
        "h": True,
        "i": None,
        "j": ["k", "l:"],
    }
    lines = spark.createDataFrame([(json.dumps(fields),), ("[1]",)], "line string")
    expected_types = [
        "string",
        "number",
        "string",
        "object",
        "string",
        "boolean",
        "null",
        "array",
    ]
    assert_rows(explode_field_kinds(lines), zip(fields, expected_types))


def test_ingest_tips_preserves_text_and_requires_five_fields(deliver, store):
    valid_records = [
        'b, 3 ,2022-01-02 10:00:00," a, ""b""\r\nc\\",u',
        'b,many,"",back\\,',
    ]
    invalid_records = ["b,1,2022-01-02", 'b,1,2022-01-02,"two\nlines",u,extra']
    table = ingest_tips(
        deliver(invalid_records[0], *valid_records, invalid_records[1]), store
    )
    expected = [
        ("b", 3, date(2022, 1, 2), ' a, "b"\r\nc\\', "u"),
        ("b", None, None, "back\\", None),
    ]
    assert_rows(store.read(table), expected)
    assert_rows(
        store.read(get_quarantine_table(table)).select("line"), zip(invalid_records)
    )


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_all_tip_readers_handle_lf_and_crlf_consistently(
    spark, store, tmp_path, ending
):
    (tmp_path / "tip").mkdir()
    records = ['b,1,,"a\r\nb\nc\rd",u1', 'b,2,,plain,"u2"', "", 'b,3,,"ends\r",', ""]
    (tmp_path / "tip/file").write_bytes(ending.join(records).encode())
    expected = [("a\r\nb\nc\rd", "u1"), ("plain", "u2"), ("ends\r", None)]

    streamed_rows = []
    stream = Inbox(spark, str(tmp_path)).tips.select("text", "user_id")
    start_foreach_batch(
        "tips", stream, lambda batch, _: streamed_rows.extend(batch.collect()), store
    ).awaitTermination()
    table = ingest_tips(f"{tmp_path}/tip", store)
    assert (
        streamed_rows == expected and store.read(get_quarantine_table(table)).isEmpty()
    )
    for tips in (read_csv(spark, f"{tmp_path}/tip", raw.TIP), store.read(table)):
        assert tips.count() == len(expected)
        assert_rows(tips.select("text", "user_id"), expected)


def test_read_csv_raises_on_malformed_record(spark, deliver):
    with pytest.raises(SparkRuntimeException, match="Malformed CSV record: too,few"):
        read_csv(spark, deliver("b,1,,fine,u", "too,few"), raw.TIP).select(
            "text"
        ).collect()


def test_inbox_quarantines_malformed_records_exactly_once(spark, store, tmp_path):
    files = {"tip": "b,1,,fine,u\r\ntoo,few\r\n", "review": '{"review_id": "r"}\n\n{\n'}
    for source, content in files.items():
        (tmp_path / source).mkdir()
        (tmp_path / source / "file").write_bytes(content.encode())
    for _ in range(2):
        await_all(
            [
                Inbox(spark, str(tmp_path)).follow_rejects(source, store)
                for source in files
            ]
        )
    assert_rows(
        store.read(get_quarantine_table(DELIVERED_TIP)), [("malformed", "too,few")]
    )
    assert_rows(
        store.read(get_quarantine_table(DELIVERED_REVIEW)), [("malformed", "{")]
    )


def test_csv_header_and_quoting_are_configurable(deliver, store):
    dialect = CsvDialect(
        header=True, separator=";", quote="'", escape="\\", line_separator="\r\n"
    )
    path = deliver(";".join(raw.TIP.names), r"b;1;;'it\'s; fine';u", ending="\r\n")
    assert_rows(
        store.read(ingest_tips(path, store, dialect)),
        [("b", 1, None, "it's; fine", "u")],
    )


def test_exports_round_trip_through_json_and_csv(spark, odd_dir, tmp_path):
    export = Export(spark, odd_dir)
    export.businesses.write.json(str(tmp_path / "json"))
    export.tips.write.options(**CsvDialect().options()).csv(str(tmp_path / "csv"))
    assert_rows(
        read_json(spark, str(tmp_path / "json"), raw.BUSINESS),
        export.businesses.collect(),
    )
    assert_rows(
        read_csv(spark, str(tmp_path / "csv"), raw.TIP),
        export.tips.replace("", None).collect(),
    )


def test_read_json_raises_on_malformed_line(spark, deliver):
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_json(spark, deliver("{"), raw.USER).collect()
