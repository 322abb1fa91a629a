"""Joins that are split by the rows they make."""

from pyspark.sql import functions as F

from reelpulse.operators import buzz as B
from reelpulse.operators.graph import friends_of_friends
from reelpulse.operators.spread import spread_join


def test_heavy_keys_join_whole_on_either_side(spark):
    rows = [("many", i) for i in range(300)] + [("few", i) for i in range(3)] + [("none", 1), (None, 2)]
    left = spark.createDataFrame(rows, "k string, a long")
    right = spark.createDataFrame([("many", i) for i in range(7)] + [("few", i) for i in range(200)] + [(None, 3)] * 2, "k string, b long")
    found = spread_join(left, right, "k", pairs_per_part=50)
    assert found.columns == ["k", "a", "b"]
    assert sorted(found.collect()) == sorted(left.join(right, "k").collect())


def test_repeated_rows_stay(spark):
    left = spark.createDataFrame([("k", 1)] * 40, "k string, a long")
    right = spark.createDataFrame([("k", 2)] * 5, "k string, b long")
    assert spread_join(left, right, "k", pairs_per_part=10).count() == 200


def test_contributions_of_one_busy_actor_are_made_by_many_tasks(spark):
    quality = spark.range(20_000).select(F.lit("busy").alias("actor_id"), F.col("id").alias("message_id"))
    edges = spark.range(200).select(F.lit("busy").alias("actor_id"), F.col("id").cast("string").alias("friend_id"))
    made = B.fan_out(quality, edges).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in made) == 4_000_000
    assert max(r["count"] for r in made) <= 2_500_000


def test_dated_contributions_of_one_busy_actor_are_made_by_many_tasks(spark):
    quality = spark.range(20_000).select(
        F.lit("busy").alias("actor_id"), F.col("id").alias("message_id"), F.lit("r").alias("reel_id"), F.lit("e").alias("event_id"), F.lit(5_000).alias("event_timestamp")
    )
    friendships = spark.range(200).select(
        F.col("id").alias("friendship_id"), F.lit("busy").alias("actor_id"), F.col("id").cast("string").alias("friend_id"),
        F.timestamp_seconds(F.lit(1)).alias("created_at"), F.lit(None).cast("timestamp").alias("removed_at"),
    )
    made = B.dated_contributions(quality, friendships).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in made) == 4_000_000
    assert max(r["count"] for r in made) <= 2_500_000


def test_paths_through_one_popular_person_are_made_by_many_tasks(spark):
    numbers = spark.range(2_000).select(F.col("id").cast("string").alias("id"))
    links = numbers.select(F.concat(F.lit("fan"), "id").alias("actor_id"), F.lit("popular").alias("friend_id")).union(
        numbers.select(F.lit("popular"), F.concat(F.lit("friend"), "id"))
    )
    made = friends_of_friends(links).groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert sum(r["count"] for r in made) == 4_000_000
    assert max(r["count"] for r in made) <= 2_500_000
