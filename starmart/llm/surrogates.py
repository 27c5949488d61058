"""Pseudonymize PII with synthetic values of the same type so that the text still reads naturally."""

from __future__ import annotations

import hashlib
import json
import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_json,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm import names
from starmart.llm.corpus import deduplicate_by_id, stored
from starmart.llm.pii import (
    NAME_KINDS,
    find_mentions,
    iban_remainder,
    identity,
    luhn_remainder,
)
from starmart.llm.spans import replace_spans
from starmart.operators.joins import lookup_join
from starmart.operators.reshape import union_all

_ENTITY_KEY = ["kind", "identity"]
_CANDIDATES_PER_ROUND = 4
_FORMAT_PRESERVING_ROUNDS = 2
_HMAC_BLOCK = 64
_HMAC_INNER = 0x36
_HMAC_OUTER = 0x5C


def replace_personal_data(
    documents: DataFrame,
    secret_key: bytes,
    max_rounds: int = 16,
    given_names: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Replace PII with surrogates, returning ``doc_id``, ``text``, ``n_replaced`` and ``replacements`` per document.

    Each replacement holds its ``start`` and ``end`` offsets in the original text, its ``kind`` and the new ``value``.
    Entities map one-to-one to surrogates across the corpus, and each surrogate is adapted to the case and formatting
    of the mention. Without ``secret_key``, a surrogate reveals only the format of the original. Anyone with access to
    the job's query plans can also compute surrogates.

    A person is detected only by a title or a known given name, and only in texts that contain one. The built-in list
    is short, so pass corpus-specific names as ``given_names``, e.g. ``{"Kevin": "male", "Noor": None}``.

    Texts are never truncated. Null, empty and PII-free texts are returned unchanged. Null and duplicate ids are
    handled by ``deduplicate_by_id``, other columns are ignored, and empty input produces empty output.
    """
    documents = deduplicate_by_id(documents)
    detected = documents.select(
        "doc_id", inline(find_mentions(col("text"), given_names))
    )
    mentions = stored(
        detected.withColumn("identity", identity(col("kind"), col("value")))
    )
    entities = mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender"))

    formatted = _match_mention_format(
        col("kind"), col("value"), col("identity"), col("surrogate")
    )
    replacements = (
        lookup_join(
            mentions, assign_surrogates(entities, secret_key, max_rounds), _ENTITY_KEY
        )
        .groupBy("doc_id")
        .agg(
            collect_list(
                struct("start", "end", "kind", formatted.alias("value"))
            ).alias("replacements")
        )
    )
    sorted_replacements = sort_array(coalesce("replacements", array()))
    return documents.join(replacements, "doc_id", "left").select(
        "doc_id",
        replace_spans(col("text"), sorted_replacements).alias("text"),
        size(sorted_replacements).cast("long").alias("n_replaced"),
        sorted_replacements.alias("replacements"),
    )


def assign_surrogates(
    entities: DataFrame, secret_key: bytes, max_rounds: int = 16
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``identity``) pair, using its ``gender`` column.

    Each round generates a few HMAC-seeded candidates per unassigned entity, and collisions go to the lowest attempt
    number. Candidates that are already assigned or match a real identifier in the corpus are rejected; a name may
    match a real one as long as it differs from its own original. In case a format's value space is exhausted, later
    rounds relax it with longer numbers and extra name parts. Raises ``RuntimeError`` if any entity is still
    unassigned after ``max_rounds``.
    """
    pending = stored(entities)
    real_identifiers = pending.where(~col("kind").isin(*NAME_KINDS)).select(
        "kind", col("identity").alias("surrogate")
    )
    assigned: list[DataFrame] = []
    for round_number in range(max_rounds):
        seed = _hmac(
            secret_key, concat_ws(":", lit(round_number), "attempt", *_ENTITY_KEY)
        )
        generator = _SurrogateGenerator(
            col("seed"),
            col("identity"),
            max(round_number + 1 - _FORMAT_PRESERVING_ROUNDS, 0),
        )
        candidates = (
            pending.withColumn(
                "attempt", explode(sequence(lit(1), lit(_CANDIDATES_PER_ROUND)))
            )
            .withColumn("seed", seed)
            .select(
                *_ENTITY_KEY,
                "attempt",
                generator.value(col("kind"), col("gender")).alias("surrogate"),
            )
        )
        # Values already in use have a null attempt, which sorts first and so blocks any colliding candidate.
        claims = union_all([candidates, real_identifiers, *assigned], fill_missing=True)
        winning_claims = claims.groupBy("kind", "surrogate").agg(
            F.min(struct("attempt", "identity")).alias("claim")
        )
        accepted = winning_claims.select("kind", "surrogate", "claim.*").where(
            isnotnull("attempt") & (lower("surrogate") != lower("identity"))
        )
        assigned.append(
            stored(
                accepted.groupBy(*_ENTITY_KEY).agg(
                    min_by("surrogate", "attempt").alias("surrogate")
                )
            )
        )
        pending = stored(pending.join(assigned[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {max_rounds} rounds"
    )


@dataclass(frozen=True)
class _SurrogateGenerator:
    """Generates a value in the format of ``original`` from a secret ``seed``. Higher ``growth`` relaxes the format."""

    seed: Column
    original: Column
    growth: int

    def value(self, kind: Column, gender: Column) -> Column:
        gender = coalesce(gender, self._pick(lit(list(names.GENDERS)), "gender"))
        by_kind = {
            "email": self._email(),
            "iban": self._iban(),
            "card": self._card(),
            "ip": self._ip_address(),
            "given-name": self._given_name(gender),
            "family-name": self._family_name(gender),
        }
        return coalesce(
            *(when(kind == name, value) for name, value in by_kind.items()),
            self._number(),
        )

    def _number(self) -> Column:
        """Generate a number that has a leading zero if and only if the original does."""
        first_digit = when(self.original.startswith("0"), "0").otherwise(
            self._character(lit("2345678"), "first")
        )
        return concat(first_digit, self._scrambled(substr(self.original, lit(2)), "0"))

    def _card(self) -> Column:
        """Generate a Luhn-valid card number, preserving the first digit, which identifies the card network."""
        account = substr(self.original, lit(2), length(self.original) - 2)
        payload = concat(substring(self.original, 1, 1), self._scrambled(account, "0"))
        return concat(
            payload, pmod(-luhn_remainder(concat(payload, lit("0"))), 10).cast("string")
        )

    def _iban(self) -> Column:
        country = substring(self.original, 1, 2)
        account = upper(self._scrambled(substr(self.original, lit(5)), "0"))
        check_digits = 98 - iban_remainder(concat(country, lit("00"), account))
        return concat(country, lpad(check_digits.cast("string"), 2, "0"), account)

    def _email(self) -> Column:
        """Generate an email address, preserving punctuation and the top-level domain."""
        tld_pattern = r"\.[^.]*$"
        prefix = self._scrambled(regexp_replace(self.original, tld_pattern, ""), "a")
        return concat(prefix, regexp_extract(self.original, tld_pattern, 0))

    def _ip_address(self) -> Column:
        """Generate an IPv4 address, preserving each octet's digit count unless the format is relaxed."""

        def generate_octet(octet: Column, index: Column) -> Column:
            low, high = (
                lit(bounds)[length(octet) - 1]
                for bounds in ([1, 10, 100], [10, 100, 224])
            )
            number = (
                self._draw(lit(256), index)
                if self.growth
                else low + self._draw(high - low, index)
            )
            return number.cast("string")

        return array_join(transform(split(self.original, r"\."), generate_octet), ".")

    def _given_name(self, gender: Column) -> Column:
        pool = _lookup_constant(names.GIVEN_NAMES, self._script(), gender)
        return concat_ws(
            "-", *(self._pick(pool, part) for part in range(self.growth + 1))
        )

    def _family_name(self, gender: Column) -> Column:
        script = self._script()
        stem = self._pick(_lookup_constant(names.FAMILY_STEMS, script), "stem")
        syllables = (
            self._pick(_lookup_constant(names.FAMILY_SYLLABLES, script), part)
            for part in range(self.growth)
        )
        return concat(
            stem,
            *syllables,
            self._pick(
                _lookup_constant(names.FAMILY_ENDINGS, script, gender), "ending"
            ),
        )

    def _script(self) -> Column:
        return _detect_script(self.original, list(names.FAMILY_STEMS))

    def _scrambled(self, template: Column, pad_char: str) -> Column:
        """Replace the digits and letters of ``template`` with pseudorandom digits and letters of the same script."""

        def replace_char(char: Column, index: Column) -> Column:
            letters = _lookup_constant(
                names.ALPHABETS, _detect_script(char, list(names.ALPHABETS))
            )
            alphabet = when(char.rlike(r"\p{N}"), string.digits).when(
                char.rlike(r"\p{L}"), letters
            )
            return coalesce(self._character(alphabet, index), char)

        return array_join(
            transform(
                split(concat(template, lit(pad_char * self.growth)), ""), replace_char
            ),
            "",
        )

    def _character(self, alphabet: Column, salt: Column | str) -> Column:
        return substr(alphabet, self._draw(length(alphabet), salt) + 1, lit(1))

    def _pick(self, choices: Column, salt: int | str) -> Column:
        return get(choices, self._draw(size(choices), salt))

    def _draw(self, upper_bound: Column, salt: Column | int | str) -> Column:
        return pmod(xxhash64(lit(salt), self.seed), upper_bound).cast("int")


def _match_mention_format(
    kind: Column, mention: Column, original: Column, surrogate: Column
) -> Column:
    """Format the surrogate to match the mention's case or, for numbers, its country code and separators."""
    capitalized = concat(upper(substring(surrogate, 1, 1)), substr(surrogate, lit(2)))
    case_matched = (
        when(mention == lower(mention), surrogate)
        .when(mention == upper(mention), upper(surrogate))
        .otherwise(when(mention.rlike(r"^\p{Lu}"), capitalized).otherwise(surrogate))
    )
    stripped = regexp_replace(mention, r"\W", "")
    country_code = left(stripped, length(stripped) - length(original))
    characters = split(concat(country_code, surrogate), "")
    with_separators = zip_with(
        split(mention, r"\w"), characters, lambda sep, char: concat_ws("", sep, char)
    )
    return when(kind.isin("email", "ip", *NAME_KINDS), case_matched).otherwise(
        array_join(with_separators, "")
    )


def _detect_script(text: Column, scripts: Sequence[str]) -> Column:
    """Return the Unicode script of the first character, defaulting to ``scripts[0]`` if none of ``scripts`` match."""
    return coalesce(
        *(when(text.rlike(rf"^\p{{Is{script}}}"), script) for script in scripts),
        lit(scripts[0]),
    )


def _lookup_constant(table: Mapping, *key_parts: Column) -> Column:
    """Look up a value in a constant mapping keyed by strings or tuples of strings."""
    entries = {
        key if isinstance(key, str) else ":".join(key): entry
        for key, entry in table.items()
    }
    entry_type = (
        "string"
        if all(isinstance(entry, str) for entry in table.values())
        else "array<string>"
    )
    return from_json(lit(json.dumps(entries)), f"map<string, {entry_type}>")[
        concat_ws(":", *key_parts)
    ]


def _hmac(secret_key: bytes, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104), keyed with the SHA-256 digest of ``secret_key``."""
    padded_key = hashlib.sha256(secret_key).digest().ljust(_HMAC_BLOCK, b"\0")
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key))
        for pad in (_HMAC_INNER, _HMAC_OUTER)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )
