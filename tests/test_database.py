"""JDBC tests against embedded Derby, which ships with Spark and runs in its JVM."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from starmart.jobs.tables import extend_warehouse
from starmart.plans.dimensions import build_dim_date
from starmart.plans.staging import elite_years, stage_tips
from starmart.schemas.staging import ELITE
from starmart.schemas.warehouse import DIM_DATE, DIM_LOCATION, DIM_USER, FACT_CHECKIN
from starmart.sources.database import DatabaseStore
from tests.comparison import assert_rows


@pytest.fixture
def database(spark, database_url):
    return DatabaseStore(spark, database_url, connections=3)


def test_writes_tables_to_named_schema(spark, database):
    mart_store = replace(database, schema_name="mart")
    mart_store.append(
        DIM_DATE,
        build_dim_date(spark.createDataFrame([(date(2020, 1, 1),)], "date date")),
    )
    assert mart_store.read(DIM_DATE).count() == 1
    assert not database.exists(DIM_DATE)


@pytest.mark.parametrize(
    ("write", "table", "row"),
    [
        ("replace", ELITE, ("u", 2020)),
        ("append_missing", DIM_DATE, (20200101, date(2020, 1, 1), 2020, 1, 1, 1, 2020)),
    ],
)
def test_task_retry_does_not_duplicate_rows(
    spark, database, monkeypatch, write, table, row
):
    original_send = DatabaseStore._send

    def send_twice(self, table, df, mode):
        monkeypatch.undo()
        materialized_df = spark.createDataFrame(df.collect(), df.schema)
        original_send(self, table, materialized_df, mode)
        original_send(self, table, materialized_df, "append")

    monkeypatch.setattr(DatabaseStore, "_send", send_twice)
    getattr(database, write)(table, spark.createDataFrame([row], table.schema))
    assert_rows(database.read(table), [row])


def test_loads_configured_driver_class(database):
    with pytest.raises(Py4JJavaError, match="ClassNotFoundException: no.such.Driver"):
        replace(database, properties={"driver": "no.such.Driver"}).exists(DIM_DATE)
