"""Check that joins spread a hot key across partitions with auto-broadcast and AQE disabled."""

import pytest
from pyspark.sql import functions as F

from quotemill.models import manipulation
from quotemill.operators.skew import salted_join
from quotemill.plans import queries as plans
from quotemill.streaming import queries as streaming
from tests.support import (
    assert_same_rows,
    make_history_df,
    make_observation,
    make_record,
    make_records_df,
    settings,
    write_data_dir,
)

ROW_COUNT = 2_000
HOT_KEY_RECORDS = [
    make_record("busy", f"2024-03-01T10:00:00.{n:04}Z", price=5)
    for n in range(ROW_COUNT)
]


@pytest.fixture(autouse=True)
def plain_joins(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        yield


def assert_not_skewed(df, partition_id_fn=F.spark_partition_id):
    partition_counts = (
        df.select(partition_id_fn().alias("task")).groupBy("task").count()
    )
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) >= ROW_COUNT and max(sizes) < sum(sizes) / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 10 > 2, 0).when(F.col("id") % 10 == 0, F.col("id"))
    skewed_df = spark.range(2 * ROW_COUNT).withColumn("key", join_key)
    lookup_df = spark.range(500).select(
        (F.col("id") % 499).alias("key"), F.col("id").alias("value")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    assert_not_skewed(joined_df)


def test_manipulation_scoring_avoids_skew(spark):
    history_df = make_history_df(spark, [make_observation("busy")])
    assert_not_skewed(
        manipulation.score_records(make_records_df(spark, HOT_KEY_RECORDS), history_df)
    )


def test_range_breakouts_avoid_skew(spark, tmp_path):
    history_rows = [make_observation("busy")] * ROW_COUNT
    data_dir = write_data_dir(
        tmp_path, market_snapshots=HOT_KEY_RECORDS, market_history=history_rows
    )
    assert_not_skewed(
        streaming.stream_range_breakouts(spark, data_dir), F.input_file_name
    )


def test_upsert_report_avoids_skew(spark, tmp_path):
    duplicate_rows = [make_observation("dead")] * ROW_COUNT
    data_dir = write_data_dir(
        tmp_path, market_snapshots=[make_record()], market_history=duplicate_rows
    )
    assert_not_skewed(plans.history_upsert(spark, data_dir))
