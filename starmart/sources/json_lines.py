"""JSON Lines readers for trusted exports and for feeds that may contain invalid records."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    map_keys,
    regexp_replace,
    sha1,
    size,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from starmart.schemas.table import STRING, record

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
BAD_TYPE = "bad_type"
NO_ID = "no_id"

# A single string may contain a business's entire check-in history.
_UNLIMITED_LENGTH_OPTIONS = {"maxStringLen": str(2**31 - 1)}
_STRICT_OPTIONS = {
    **_UNLIMITED_LENGTH_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
_END_SENTINEL = "_end_of_line"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def read_json(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a JSON export, failing fast on invalid lines. Without a schema, inference takes an extra pass."""
    return spark.read.options(**_UNLIMITED_LENGTH_OPTIONS).json(
        path, schema=schema, mode="FAILFAST"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw text into a ``line`` column so rejected lines can be preserved verbatim."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def classify_line(line: Column, schema: StructType, id_field: str) -> Column:
    """Return the first matching validation outcome for a line. Only lines that fail to parse are parsed twice.

    In order: ``blank``; ``malformed`` unless it is exactly one JSON object; ``bad_type`` if a numeric or struct
    field has the wrong type; ``no_id``; ``accepted``. Unknown fields are ignored and missing fields are null.
    """
    return _bind_once(
        _parse_object(line, schema),
        lambda parsed: _classify_parsed_line(line, parsed, id_field),
    )


def parse_lines(lines_df: DataFrame, schema: StructType, id_field: str) -> DataFrame:
    """Add a validation ``outcome`` and a typed ``record`` for each ``line``. The record is only valid if accepted."""
    line, parsed = col("line"), col("record")
    df = _with_column_evaluated_once(
        lines_df,
        "record",
        _parse_object(_quote_numbers_in_string_fields(line, schema), schema),
    )
    return df.withColumns(
        {
            "outcome": _classify_parsed_line(line, parsed, id_field),
            "record": parsed.dropFields(_END_SENTINEL),
        }
    )


def explode_field_kinds(lines_df: DataFrame) -> DataFrame:
    """Explode each single-object ``line`` into one row per top-level ``field``, with its JSON type in ``kind``."""
    # Parsed as strings, "1" and 1 are indistinguishable, so blank out string values first.
    line = col("line")
    masked_line = regexp_replace(
        line, rf'\G((?:[^"]++|{_JSON_STRING}(?=\s*+:))*+){_JSON_STRING}', '$1""'
    )
    fields = when(
        _is_object(line),
        from_json(masked_line, MapType(STRING, STRING), _STRICT_OPTIONS),
    )
    exploded_df = _with_column_evaluated_once(lines_df, "_fields", fields).withColumn(
        "field", explode(array_distinct(map_keys("_fields")))
    )
    value = col("_fields")[col("field")]
    json_type = (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("number")
    )
    return exploded_df.withColumn("kind", json_type).drop("line", "_fields")


def _classify_parsed_line(line: Column, parsed: Column, id_field: str) -> Column:
    return (
        when(parsed[id_field].isNotNull(), ACCEPTED)
        .when(parsed.isNotNull(), NO_ID)
        .when(trim(line) == "", BLANK)
        .when(_is_object(line), BAD_TYPE)
        .otherwise(MALFORMED)
    )


def _is_object(line: Column) -> Column:
    return _parse_object(line, StructType()).isNotNull()


def _parse_object(line: Column, schema: StructType) -> Column:
    """Parse a line into a struct, returning null unless it is exactly one JSON object matching ``schema``.

    ``from_json`` ignores anything after the first value. To detect trailing content, the line is wrapped in an array
    and followed by a sentinel, which parses as the second element only if the line contains nothing else. The
    sentinel is the line's own hash, so the input cannot spoof it.
    """
    wrapper_schema = record(
        values=ArrayType(StructType([*schema, StructField(_END_SENTINEL, STRING)])),
        error=STRING,
    )

    def unwrap(doc: Column, sentinel: Column) -> Column:
        values = doc["values"]
        is_valid = (
            doc["error"].isNull()
            & (size(values) == 2)
            & (get(values, 1)[_END_SENTINEL] == sentinel)
        )
        return when(is_valid, get(values, 0))

    def parse_with_sentinel(sentinel: Column) -> Column:
        wrapped = concat(
            lit('{"values":['),
            line,
            lit(f',{{"{_END_SENTINEL}":"'),
            sentinel,
            lit('"}]}'),
        )
        return _bind_once(
            from_json(wrapped, wrapper_schema, _STRICT_OPTIONS),
            lambda doc: unwrap(doc, sentinel),
        )

    return _bind_once(sha1(line), parse_with_sentinel)


def _quote_numbers_in_string_fields(line: Column, schema: StructType) -> Column:
    """Quote numeric literals in string fields. Spark would otherwise normalize them, e.g. ``1.50`` to ``1.5``."""
    names_pattern = "|".join(
        "".join(map(_json_char_pattern, name)) for name in _iter_string_fields(schema)
    )
    number_lookahead = r'(?=[\w\\]++"\s*+:\s*+[-0-9])'
    return regexp_replace(
        line,
        rf'("{number_lookahead}(?:{names_pattern})"\s*+:\s*+)({_JSON_NUMBER})',
        '$1"$2"',
    )


def _json_char_pattern(character: str) -> str:
    return rf"(?:{character}|\\u(?i:{ord(character):04x}))"


def _iter_string_fields(schema: StructType) -> Iterator[str]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_string_fields(field.dataType)
        elif field.dataType == STRING:
            yield field.name


def _bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once, no matter how often ``func`` references it."""
    return transform(array(expr), func)[0]


def _with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column through a generator so downstream filters don't re-evaluate its expression."""
    return df.withColumn(name, explode_outer(array(expr)))
