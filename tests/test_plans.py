"""Tests for the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit

from starmart.analytics import queries as analytics
from starmart.extracts import queries as extracts
from starmart.operators.joins import count_by, lookup_join, anti_join
from starmart.operators.reshape import create_empty_df
from starmart.plans.history import get_latest_updates
from starmart.quality import queries as quality
from starmart.schemas.warehouse import DIM_BUSINESS, DIM_USER, FACT_CHECKIN
from starmart.sources.export import Export


@pytest.fixture
def cluster(spark):
    """Return a session with automatic broadcast joins disabled and an 8 KB AQE skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k"
    )
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_lookup_join_uses_skew_join_between_aggregations_on_join_key(cluster, plan_of):
    df = cluster.range(100_000, numPartitions=8).withColumn(
        "key", least("id", lit(9_999)).cast("string")
    )
    joined_df = lookup_join(df, count_by(df, "key", "size"), "key")
    totals = joined_df.groupBy("key").agg(F.max("size"), F.sum("id"))
    assert len(totals.collect()) == 10_000
    assert "skew=true" in plan_of(totals)


def test_anti_join_with_empty_table_is_eliminated(cluster, plan_of):
    df = cluster.range(5).toDF("user_key")
    assert "Join" not in plan_of(
        anti_join(df, create_empty_df(cluster, DIM_USER.schema), "user_key")
    )


def test_window_group_limit_is_applied_before_shuffle(cluster, sample_dir, plan_of):
    latest_df = get_latest_updates(
        Export(cluster, sample_dir).review_updates, "review_id"
    )
    for df in (latest_df, analytics.geo_top_businesses(cluster, sample_dir)):
        assert re.search(r"row_number\(\), \d, Partial", plan_of(df))


def test_scan_prunes_unused_nested_attributes(cluster, sample_dir, plan_of):
    assert "attributes:struct<BusinessParking:string>" in plan_of(
        analytics.geo_parking_count(cluster, sample_dir)
    )


def test_preview_pushes_filter_down_to_scan(cluster, sample_dir, plan_of):
    assert "LessThanOrEqual(review_id" in plan_of(
        quality.preview_reviews(cluster, sample_dir)
    )


def test_visits_are_exploded_and_partially_aggregated_in_same_stage(
    cluster, sample_dir, plan_of
):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        plan_of(extracts.visits_per_listed_business(cluster, sample_dir)),
        re.M,
    )
    list_split_nodes = ["Generate", "Exchange", "Union"]
    count_nodes = ["Generate", "HashAggregate", "Exchange"]
    relevant_nodes = {*list_split_nodes, *count_nodes}
    assert [node for node in nodes if node in relevant_nodes] == [
        *list_split_nodes,
        *count_nodes,
        "HashAggregate",
    ]


def test_review_mart_shuffles_fact_table_twice(cluster, sample_dir, plan_of):
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)",
        plan_of(analytics.mart_reviews(cluster, sample_dir)),
        re.M,
    )
    assert sum("review_id" in columns for columns in exchange_inputs) == 2
