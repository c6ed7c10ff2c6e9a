"""Tests that salted joins and aggregates match unsalted ones and spread a hot key across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id

from barflow.operators.skew import salted_join, with_group_totals
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a DataFrame with half its rows on one key, with AQE and auto-broadcast disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    return session.range(20_000).withColumn("key", expr("id % 2 * (id % 999)"))


def get_max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().select(F.max("count")).first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(rows, how):
    lookup_df = rows.sparkSession.range(500).selectExpr("id AS key", "-id AS fact")
    joined_df = salted_join(rows, lookup_df, "key", spread_by="id", how=how)
    assert_same_rows(joined_df, rows.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < 2_500


def test_group_totals(rows):
    totals_df = with_group_totals(
        rows, "key", "id", size=(F.sum, lit(1)), last=(F.max, "id")
    )
    window = Window.partitionBy("key")
    expected = rows.select(
        "key", "id", count("*").over(window), F.max("id").over(window)
    )
    assert_same_rows(totals_df, expected.toDF(*totals_df.columns))
    assert get_max_partition_size(totals_df) < 2_500
