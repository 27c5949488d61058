"""Array expressions missing from Spark, built on its higher-order functions. All run in subquadratic time."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    floor,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark otherwise re-evaluates it at each use in a lambda."""
    return transform(array(value), body)[0]


def struct_of(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def indexes(items: Column) -> Column:
    """Return the zero-based index of each array element."""
    return transform(items, lambda _, index: index)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an inclusive prefix scan (a cumulative sum by default), doubling the stride at each step."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(items: Column) -> Column:
        steps = sequence(lit(0), floor(log2(greatest(size(items), lit(1)))))
        return aggregate(
            transform(steps, lambda step: F.pow(lit(2), step).cast("int")),
            items,
            scan_step,
        )

    return let(values, scan)


def split_runs(items: Column, continues_run: Callable[[Column], Column]) -> Column:
    """Split an array into runs. ``continues_run(index)`` is true if that element is in the same run as the previous.

    ``items`` is evaluated once per run, so bind it with ``let``.
    """

    def slice_runs(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: F.slice(
                items, start + 1, coalesce(get(starts, i + 1), size(items)) - start
            ),
        )

    return let(
        F.filter(
            indexes(items), lambda i: when(i == 0, True).otherwise(~continues_run(i))
        ),
        slice_runs,
    )
