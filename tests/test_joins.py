"""Tests that rows with a skewed join key are distributed across tasks."""

from pyspark.sql import functions as F

from tallymill.operators.joins import join_summary


def test_skewed_key_is_split_when_summary_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        }
    )
    skewed_df = spark.range(0, 100_000, 1, 16).selectExpr(
        "IF(id % 10 > 0, -1, id) AS key", "xxhash64(id) AS value"
    )

    def get_max_partition_rows(joined_df):
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.max("value")
        )
        return max(row.size for row in partition_sizes.collect())

    summary_df = skewed_df.groupBy("key").count()
    assert get_max_partition_rows(skewed_df.join(summary_df, "key")) >= 90_000
    assert get_max_partition_rows(join_summary(skewed_df, summary_df, "key")) < 25_000
