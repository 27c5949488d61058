"""Find and replace text spans with built-in expressions. A span is a struct starting with ``start`` and ``end``."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from starmart.llm.arrays import let, prefix_scan, split_runs, struct_of

_UTF32_BYTES = 4


def find_match_spans(
    text: Column,
    pattern: Column,
    group: int = 0,
    measure: Callable[[Column], Column] = length,
    whole: bool = False,
) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost, non-overlapping match of ``pattern``.

    The pattern must never match an empty string. Positions are the cumulative sum of ``measure`` over the matches
    and the gaps between them. If ``group`` is given, spans cover that capture group, which must end where the match
    ends. If ``whole`` is also set, spans cover the whole match and only ``value`` comes from the group.
    """

    def make_span(value: Column, end: Column) -> Column:
        return struct_of(start=end - measure(value), end=end, value=value)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: measure(gap) + measure(match))
        )
        values = regexp_extract_all(text, pattern, group) if group else matches
        spans = zip_with(matches if whole else values, ends, make_span)
        if whole:
            spans = zip_with(
                spans, values, lambda span, value: span.withField("value", value)
            )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def group_overlapping_spans(spans: Column) -> Column:
    """Sort the spans and split them into arrays of transitively overlapping spans."""

    def split_groups(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: split_runs(
                sorted_spans, lambda i: sorted_spans[i]["start"] < max_ends[i - 1]
            ),
        )

    return let(sort_array(spans), split_groups)


def replace_spans(text: Column, replacements: Column) -> Column:
    """Replace each span in ``replacements`` with its ``value``. The spans must be sorted and disjoint.

    The text is sliced as UTF-32, whose fixed width allows constant-time access to any position.
    """

    def rebuild_text(utf32: Column, spans: Column) -> Column:
        def get_gap_before(index: Column) -> Column:
            start = coalesce(get(spans, index - 1)["end"] * _UTF32_BYTES, lit(0))
            end = coalesce(get(spans, index)["start"] * _UTF32_BYTES, length(utf32))
            return decode(
                concat(
                    lit(codecs.BOM_UTF32_BE), substring(utf32, start + 1, end - start)
                ),
                "UTF-32",
            )

        segments = transform(
            spans, lambda span, index: concat(get_gap_before(index), span["value"])
        )
        return concat(array_join(segments, ""), get_gap_before(size(spans)))

    def apply_replacements(spans: Column) -> Column:
        rebuilt = let(encode(text, "UTF-32"), lambda utf32: rebuild_text(utf32, spans))
        return when(size(spans) > 0, rebuilt).otherwise(text)

    return let(replacements, apply_replacements)
