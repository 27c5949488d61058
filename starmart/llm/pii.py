"""Detect PII: email and IP addresses, phone and card numbers, IBANs, social security numbers and person names."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_repeat,
    coalesce,
    concat,
    conv,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.arrays import let, struct_of
from starmart.llm.names import GENDERS, GIVEN_NAMES, TITLES
from starmart.llm.spans import find_match_spans

NAME_KINDS = ("given-name", "family-name")

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# If multiple patterns match at the same position, the first one listed takes precedence.
_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,16}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
    "card": r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
    "ip": rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "phone": (
        r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
        r"|0\d(?:[ .]\d{2}){4}"
    ),
}
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_IDENTIFIER_PATTERN = "|".join(_PATTERNS.values())
_CAPITALIZED_PATTERN = r"(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)?"
_TITLE_PATTERN = "|".join(chain(*TITLES.values()))
_GENDER_BY_WORD = {
    **{title: gender for gender, titles in TITLES.items() for title in titles},
    **{name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names},
}
_NATIONAL_DIGITS = 10


def find_mentions(
    text: Column, given_names: Mapping[str, str | None] | None = None
) -> Column:
    """Return non-overlapping PII mentions in order: ``start``, ``end``, ``value``, ``kind`` and, for names, ``gender``.

    Card numbers and IBANs must have a valid checksum. A person name is a title or common given name followed by one
    or two capitalized words. Once a name is detected, each of its words is matched throughout the same text.

    ``given_names`` extends the short built-in ``GIVEN_NAMES`` list, mapping each name to its gender or ``None``.
    Raises ``ValueError`` for an entry that cannot be pseudonymized (not a capitalized word, or an unsupported gender).
    """
    extra_names = dict(given_names or {})
    for name, gender in extra_names.items():
        if not _is_capitalized(name) or gender not in (*GENDERS, None):
            raise ValueError(
                f"Expected a capitalized word with one of {GENDERS} or None, unlike {name!r}: {gender!r}"
            )
    gender_by_word = from_json(
        lit(json.dumps(_GENDER_BY_WORD | extra_names)), "map<string, string>"
    )

    def classify_span(span: Column, name_parts: Column) -> Column:
        value = span["value"]
        name_part = get(
            F.filter(name_parts, lambda part: part["word"] == lower(value)), 0
        )
        pattern_kinds = (
            when(value.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _PATTERNS.items()
        )
        return span.withField(
            "kind", coalesce(name_part["kind"], *pattern_kinds)
        ).withField("gender", name_part["gender"])

    def extract_mentions(name_parts: Column) -> Column:
        combined_pattern = lit(
            f"{_START}(?:{_IDENTIFIER_PATTERN}|{_CAPITALIZED_PATTERN}){_END}"
        )
        identifier_pattern = lit(f"{_START}(?:{_IDENTIFIER_PATTERN}){_END}")
        spans = when(
            size(name_parts) > 0, find_match_spans(text, combined_pattern)
        ).otherwise(find_match_spans(text, identifier_pattern))
        return F.filter(
            transform(spans, lambda span: classify_span(span, name_parts)),
            _is_valid_mention,
        )

    full_names = array_distinct(
        regexp_extract_all(text, lit(_person_pattern(extra_names)), 0)
    )
    return let(
        flatten(
            transform(
                full_names,
                lambda full_name: _parse_name_parts(full_name, gender_by_word),
            )
        ),
        extract_mentions,
    )


def identity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form, normalizing case, separators or country code depending on its ``kind``."""
    national_number = regexp_replace(value, r"^\+\d{1,3}(?=\D)|\D", "")
    return (
        when(kind.isin("email", "ip", *NAME_KINDS), lower(value))
        .when(kind == "phone", right(national_number, lit(_NATIONAL_DIGITS)))
        .otherwise(regexp_replace(value, "[ -]", ""))
    )


def luhn_remainder(digits: Column) -> Column:
    """Compute the Luhn checksum of a card number, which is 0 if the number is valid."""
    terms = transform(
        split(reverse(digits), ""), lambda digit, i: digit.try_cast("int") * (i % 2 + 1)
    )
    return (
        aggregate(
            terms,
            lit(0),
            lambda acc, term: acc + when(term > 9, term - 9).otherwise(term),
        )
        % 10
    )


def iban_remainder(iban: Column) -> Column:
    """Compute the mod-97 checksum of an IBAN without spaces, which is 1 if the IBAN is valid."""
    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    terms = transform(
        split(rotated, ""), lambda char: conv(char, 36, 10).try_cast("int")
    )
    return aggregate(
        terms,
        lit(0),
        lambda acc, term: (acc * when(term > 9, 100).otherwise(10) + term) % 97,
    )


def _is_capitalized(word: str) -> bool:
    """Return whether the word matches ``_CAPITALIZED_PATTERN``.

    Python's ``re`` lacks Unicode property classes, so letters are first mapped to ASCII placeholders by category.
    """
    categories = map(unicodedata.category, word)
    shape = "".join(
        "A" if category == "Lu" else "a" if category[0] in "LM" else char
        for char, category in zip(word, categories)
    )
    return bool(re.fullmatch("(?:A['’])?A[Aa]+(?:-A[Aa]+)?", shape))


def _person_pattern(extra_names: Iterable[str]) -> str:
    given_name_pattern = "|".join(chain(*GIVEN_NAMES.values(), extra_names))
    return rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE_PATTERN})\.?|{given_name_pattern})(?: (?!(?:{_TITLE_PATTERN}){_END}){_CAPITALIZED_PATTERN}){{1,2}}{_END}"


def _parse_name_parts(full_name: Column, gender_by_word: Column) -> Column:
    """Return the ``word``, ``kind`` and ``gender`` of each name part. Gender is inferred from the first word."""
    gender = gender_by_word[regexp_extract(full_name, "^[^ .]+", 0)]
    words = split(
        lower(regexp_replace(full_name, rf"^(?:{_TITLE_PATTERN})\.? ", "")), " "
    )
    given_kind, family_kind = NAME_KINDS
    kinds = array_append(array_repeat(lit(given_kind), size(words) - 1), family_kind)
    return zip_with(
        words, kinds, lambda word, kind: struct_of(word=word, kind=kind, gender=gender)
    )


def _is_valid_mention(mention: Column) -> Column:
    kind = mention["kind"]
    normalized = regexp_replace(mention["value"], "[ -]", "")
    return (
        when(kind == "card", luhn_remainder(normalized) == 0)
        .when(kind == "iban", iban_remainder(normalized) == 1)
        .otherwise(isnotnull(kind))
    )
