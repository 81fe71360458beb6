"""Tests for reading input tables."""

from pyspark import SparkContext

from alertloom.sources.tables import Tables


def test_feed_is_repartitioned_only_if_at_least_half_the_cores_would_be_idle(
    spark, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    for input_partitions, expected_partitions in [(6, 12), (7, 7), (30, 30)]:
        raw_df = spark.range(100, numPartitions=input_partitions).toDF("seq")
        deliveries_df = Tables(spark, "unused", {"deliveries": raw_df}).deliveries
        assert deliveries_df.rdd.getNumPartitions() == expected_partitions
