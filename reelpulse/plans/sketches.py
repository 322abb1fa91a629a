"""Approximate reports: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import utc_day_from_millis
from reelpulse.operators import sketches as SK
from reelpulse.plans.buzz import friend_fanout, quality_interactions
from reelpulse.plans.messages import decode_comments, decode_interactions


def approx_distinct_viewers_by_reel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimated distinct viewers each reel's quality interactions reach."""
    return friend_fanout(spark, warehouse).groupBy("reel_id").agg(
        SK.approx_distinct("viewer_id").alias("est_viewers")
    )


def approx_watch_time_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate p50/p90/p99 watch time of quality likes per reel."""
    likes = quality_interactions(spark, warehouse).where(F.col("event_type") == "like")
    g = likes.groupBy("reel_id").agg(
        F.count(F.lit(1)).alias("likes"),
        SK.approx_quantiles("watch_time_ms", [0.5, 0.9, 0.99]).alias("_q"),
    )
    return g.select(
        "reel_id", "likes",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def heavy_hitter_reels(spark: SparkSession, warehouse: str, min_share: float = 0.01) -> DataFrame:
    """Reels holding at least ``min_share`` of all quality interactions."""
    return SK.heavy_hitters(quality_interactions(spark, warehouse), "reel_id", min_share)


def approx_daily_active_actors(spark: SparkSession, warehouse: str) -> DataFrame:
    """Estimated distinct actors of valid interactions per UTC event day."""
    d = decode_interactions(spark, warehouse)
    return d.groupBy(utc_day_from_millis(F.col("event_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("interactions"), SK.approx_distinct("actor_id").alias("est_actors")
    )


def approx_commenters_by_post(spark: SparkSession, warehouse: str) -> DataFrame:
    """Comments and estimated distinct commenters per post."""
    return decode_comments(spark, warehouse).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"), SK.approx_distinct("user_id").alias("est_commenters")
    )
