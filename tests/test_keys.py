from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, desc

from starmart.operators.keys import (
    KEY_BUCKETS,
    assign_keys,
    assign_keys_to_changes,
    expand_duplicates_with_keys,
    collapse_duplicates,
    assign_keys_to_new_rows,
)


def _ids(spark, start, end):
    return spark.range(start, end).select(col("id").cast("string"))


def test_keys_are_unique_and_independent_of_partitioning(spark):
    ids = _ids(spark, 0, 2 * KEY_BUCKETS)
    keys = dict(assign_keys(ids.coalesce(1), "id", "key").collect())
    assert keys == dict(
        assign_keys(
            ids.repartition(7).sortWithinPartitions(desc("id")), "id", "key"
        ).collect()
    )
    assert len(set(keys.values())) == 2 * KEY_BUCKETS
    assert 0 < min(keys.values()) and max(keys.values()) < 2**31


def test_existing_keys_are_preserved_and_new_keys_exceed_previous_max(spark):
    existing_df = assign_keys(_ids(spark, 0, 100), "id", "key")
    existing_keys = dict(existing_df.collect())
    rows = assign_keys_to_changes(
        _ids(spark, 50, 150), "id", "key", existing_df
    ).collect()

    assert all(row.key == existing_keys[row.id] for row in rows if not row.is_new)
    new_keys = {row.id: row.key for row in rows if row.is_new}
    assert len(set(new_keys.values())) == 50 and min(new_keys.values()) > max(
        existing_keys.values()
    )
    assert (
        dict(
            assign_keys_to_new_rows(
                _ids(spark, 50, 150), "id", "key", existing_df
            ).collect()
        )
        == new_keys
    )
    assert (
        dict(assign_keys(_ids(spark, 0, 150), "id", "key", existing_df).collect())
        == existing_keys | new_keys
    )


def test_duplicate_rows_get_unique_keys(spark):
    values = [("hot", 1)] * 95 + [("a", None), (None, None), (None, None), ("b", 2)]
    df = spark.createDataFrame(values, "text string, number int")
    keyed_rows = expand_duplicates_with_keys(
        collapse_duplicates(df), "key", copies_per_task=10
    ).collect()

    assert Counter((row.text, row.number) for row in keyed_rows) == Counter(values)
    assert len({row.key for row in keyed_rows}) == len(values)
    assert set(keyed_rows) == set(
        expand_duplicates_with_keys(
            collapse_duplicates(df.repartition(5)), "key"
        ).collect()
    )
