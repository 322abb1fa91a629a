"""Engagement rollups over decoded interactions."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.operators.buzz import is_quality
from reelpulse.operators.top import top_per_group


def is_like() -> F.Column:
    return F.col("event_type") == F.lit("like")


def is_comment() -> F.Column:
    return F.col("event_type") == F.lit("comment")


def quality_flag() -> F.Column:
    return is_quality(F.col("event_type"), F.col("watch_time_ms"))


def watch_time_statistics(likes: DataFrame) -> DataFrame:
    """Per reel: likes and the least, greatest, average and median watch time.

    The median is the least value that at least half of the likes don't exceed.  Values are
    counted first, with map-side combine, so a hot reel has one row for each distinct value
    rather than each like, and one pass over these counts gives everything.
    """
    value = F.col("watch_time_ms")
    counts = likes.groupBy("reel_id", "watch_time_ms").agg(F.count(F.lit(1)).alias("_c"))
    reel = Window.partitionBy("reel_id")
    so_far = F.sum("_c").over(reel.orderBy("watch_time_ms").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.select("reel_id", "watch_time_ms", "_c", (so_far * 2 >= F.sum("_c").over(reel)).alias("_upper"))
    return ranked.groupBy("reel_id").agg(
        F.sum("_c").alias("likes"),
        F.min(value).alias("min_watch_ms"),
        F.max(value).alias("max_watch_ms"),
        (F.sum(value.cast("double") * F.col("_c")) / F.sum("_c")).alias("avg_watch_ms"),
        F.min(F.when(F.col("_upper"), value)).alias("median_watch_ms"),
    )


def daily_retention(interactions: DataFrame) -> DataFrame:
    """Cohorts of actors by the first UTC day they published on, and how many return on each later day."""
    days = interactions.select("actor_id", F.to_date("publish_time").alias("day")).distinct()
    cohort = F.min("day").over(Window.partitionBy("actor_id")).alias("cohort_day")
    active = (
        days.select("day", cohort)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )
    # All of a cohort are active on its first day.
    size = F.max("active_actors").over(Window.partitionBy("cohort_day"))
    return active.select(
        "cohort_day", "day_offset", size.alias("cohort_size"), "active_actors", (F.col("active_actors") / size).alias("retention")
    )


DIMENSIONS = ("day", "surface", "event_type", "category")


def engagement_cube(interactions: DataFrame, reels: DataFrame) -> DataFrame:
    """Interactions, quality ones and distinct actors for all subsets of the four dimensions.

    ``dimensions`` names the subset; its other columns are null, unlike unknown categories
    within it.  Rows are first counted by actor, and subtotals drawn from these counts, so
    that distinct actors are a plain count and a large group is spread by actor.
    """
    rows = interactions.join(reels.select("reel_id", "category"), "reel_id", "left")
    by_actor = rows.groupBy(F.to_date("publish_time").alias("day"), *DIMENSIONS[1:], "actor_id").agg(
        F.count(F.lit(1)).alias("interactions"), F.count_if(quality_flag()).alias("quality")
    )
    subsets = [list(c) for size in range(len(DIMENSIONS) + 1) for c in combinations(DIMENSIONS, size)]
    name = F.concat_ws(",", *(F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS))
    summed = by_actor.groupingSets([[*subset, "actor_id"] for subset in subsets], *DIMENSIONS, "actor_id").agg(
        name.alias("dimensions"), F.sum("interactions").alias("interactions"), F.sum("quality").alias("quality")
    )
    return summed.groupBy("dimensions", *DIMENSIONS).agg(
        F.sum("interactions").alias("interactions"), F.sum("quality").alias("quality"), F.count(F.lit(1)).alias("actors")
    )


def trending_reels(quality: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reels with most quality interactions in each UTC hour of publish time.

    Reels with as many are ranked by distinct actors, then by id.
    """
    hour = F.date_trunc("hour", "publish_time").alias("hour")
    by_actor = quality.groupBy(hour, "reel_id", "actor_id").agg(F.count(F.lit(1)).alias("n"))
    counts = by_actor.groupBy("hour", "reel_id").agg(F.sum("n").alias("interactions"), F.count(F.lit(1)).alias("actors"))
    ranked = top_per_group(counts, ["hour"], [F.desc("interactions"), F.desc("actors"), "reel_id"], k)
    return ranked.select("hour", "rank", "reel_id", "interactions", "actors")
