"""All names, addresses, numbers and keys in this module are synthetic or published test values."""

from __future__ import annotations

import json
import re
import unicodedata
from itertools import product

import pytest
from pyspark.sql.functions import col

from starmart.llm.names import GIVEN_NAMES
from starmart.llm.pii import find_mentions
from starmart.llm.queries import GIVEN_NAMES_SETTING, pseudonymized_documents
from starmart.llm.surrogates import assign_surrogates, replace_personal_data
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_table_rows,
    with_conflicting_columns,
)

KEY = b"made up for the tests"
IDENTIFIERS = [
    ("email", "jo.doe+7@mail.example.com"),
    ("email", "JO.DOE+7@MAIL.EXAMPLE.COM"),
    ("email", "почта@пример.рф"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("card", "4111 1111 1111 1111"),
    ("card", "4111111111111111"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("ssn", "987-65-4320"),
    ("ip", "192.0.2.17"),
]


def replaced(spark, texts, key=KEY):
    return [
        row.text
        for _, row in sorted(
            collect_by_id(replace_personal_data(documents(spark, texts), key)).items()
        )
    ]


def shape(text):
    """Map each letter and digit to its Unicode category and script, leaving other characters unchanged."""
    return [
        (
            unicodedata.category(char) + unicodedata.name(char)[:5]
            if char.isalnum()
            else char
        )
        for char in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(number):
    return (
        sum(
            sum(divmod(int(digit) * (i % 2 + 1), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def test_surrogates_preserve_kind_format_checksums_and_coreference(spark):
    rows = collect_by_id(
        replace_personal_data(
            documents(spark, [f"é😀 ({value})." for _, value in IDENTIFIERS]), KEY
        )
    )
    surrogates = []
    for doc_id, (kind, value) in enumerate(IDENTIFIERS):
        (replacement,) = rows[doc_id].replacements
        assert (replacement.kind, replacement.start, replacement.end) == (
            kind,
            4,
            4 + len(value),
        )
        assert rows[doc_id].text == f"é😀 ({replacement.value})."
        assert replacement.value != value and shape(replacement.value) == shape(value)
        surrogates.append(replacement.value)
    assert (
        surrogates[0].upper() == surrogates[1]
        and extract_digits(surrogates[3]) == "1" + extract_digits(surrogates[4])
        and extract_digits(surrogates[6]) == surrogates[7]
    )
    assert (
        surrogates[5].startswith("+44 ")
        and surrogates[7].startswith("4")
        and passes_luhn(surrogates[7])
    )
    iban = surrogates[8].replace(" ", "")
    assert (
        iban.startswith("GB")
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def test_name_surrogates_preserve_gender_and_script_across_mentions(spark):
    texts = [
        "Maria Quill met Mr. Vox. QUILL and Vox left; Maria wrote.",
        "Ольга Пробова",
        "Νίκος Δοκιμάκης",
        "Dr Vox",
    ]
    latin, cyrillic, greek, other_doc = replaced(spark, texts)
    given_name, surname, other_surname = re.match(
        r"(\S+) (\w+) met Mr\. (\w+)\.", latin
    ).groups()
    assert (
        latin.endswith(
            f" {surname.upper()} and {other_surname} left; {given_name} wrote."
        )
        and other_doc == f"Dr {other_surname}"
    )
    assert (
        len({given_name, surname, other_surname, "Maria", "Quill", "Vox"}) == 6
        and given_name in GIVEN_NAMES["Latin", "female"]
    )
    assert cyrillic.split()[0] in GIVEN_NAMES[
        "Cyrillic", "female"
    ] and cyrillic.endswith(("а", "ая"))
    assert greek.split()[0] in GIVEN_NAMES["Greek", "male"] and greek.endswith("ς")


def test_large_custom_given_name_list_extends_defaults(spark, tmp_path):
    given_names = dict.fromkeys(
        "Q" + "".join(letters) for letters in product("abcdefghij", repeat=4)
    )
    given_names |= {"Kevin": "male", "Ahmed": "male", "Mei-Lin": "female", "Noor": None}
    texts = [
        "Kevin Smith",
        "Ahmed Khan, or Khan",
        "Mei-Lin Vox",
        "Noor Zed",
        "Maria Quill",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.conf.set(GIVEN_NAMES_SETTING, json.dumps(given_names))
    try:
        rows = collect_by_id(pseudonymized_documents(spark, str(tmp_path)))
    finally:
        spark.conf.unset(GIVEN_NAMES_SETTING)
    assert [rows[i].n_replaced for i in range(len(texts))] == [2, 3, 2, 2, 2]
    assert all(
        set(text.split()) & set(rows[i].text.split()) <= {"or"}
        for i, text in enumerate(texts)
    )
    assert rows[0].text.split()[0] in GIVEN_NAMES["Latin", "male"]
    assert rows[2].text.split()[0] in GIVEN_NAMES["Latin", "female"]


@pytest.mark.parametrize(
    "given_names",
    [{"kevin": None}, {"": None}, {"Mei Lin": None}, {"K.*": None}, {"Kevin": "m"}],
)
def test_rejects_invalid_given_names(spark, given_names):
    with pytest.raises(ValueError, match="capitalized word"):
        find_mentions(col("text"), given_names)


def test_surrogates_are_deterministic_per_key(spark):
    texts = [value for _, value in IDENTIFIERS]
    baseline = replaced(spark, texts)
    assert baseline == replaced(spark, texts[::-1])[::-1]
    assert not set(baseline) & set(replaced(spark, texts, b"another key"))


def test_surrogates_avoid_collisions_in_small_value_space(spark):
    emails = [
        f"{letter}@{domain}.io"
        for letter in "abcdefghijklmnopqrst"
        for domain in "abcdefghijklmnopqrstuvwxyz"
    ]
    pseudonymized = replaced(spark, [" ".join(emails)] * 2)
    assert pseudonymized[0] == pseudonymized[1] and len(
        set(pseudonymized[0].split()) - set(emails)
    ) == len(emails)
    entities_df = documents(spark, emails).selectExpr(
        "'email' AS kind", "text AS identity", "string(null) AS gender"
    )
    with pytest.raises(RuntimeError, match="no free surrogate"):
        assign_surrogates(entities_df, KEY, max_rounds=1)


def test_pii_free_and_edge_case_texts_are_unchanged(spark):
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "Order 4111111111111112 of 2021-03-04, version 1.2.3.4.5, 300.1.1.1, a@b, New York, Maria",
    ]
    docs_df = documents(spark, [*clean_texts, "to 192.0.2.1, " * 20_000])
    result = collect_by_id(
        replace_personal_data(
            with_conflicting_columns(docs_df.union(docs_df), "kind", "replacements"),
            KEY,
        )
    )
    assert [
        (result[i].text, result[i].n_replaced) for i in range(len(clean_texts))
    ] == [(text, 0) for text in clean_texts]
    assert (
        result[len(clean_texts)].n_replaced == 20_000
        and len(set(result[len(clean_texts)].text.split())) == 2
    )
    assert_rows(replace_personal_data(documents(spark, []), KEY), [])


def test_replaces_all_identifiers_in_sample(spark, sample_dir):
    result = collect_by_id(pseudonymized_documents(spark, sample_dir))
    pii_pattern = (
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|\b\d{16}\b"
    )
    for row in read_table_rows(sample_dir, "documents"):
        matches = [
            value
            for value in re.findall(pii_pattern, row["text"])
            if not value.isdigit() or passes_luhn(value)
        ]
        output_row = result[row["doc_id"]]
        assert output_row.n_replaced == len(matches) and not any(
            value in output_row.text for value in matches
        )
        assert matches or output_row.text == row["text"]
