"""Daily summaries of audiences, from which any range of days can be answered."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: log2 of the values that a sketch keeps: a relative standard error of 0.8 %, and 128 KB at most.
THETA_LG_K = 14


def daily_audiences(quality: DataFrame, reels: DataFrame) -> DataFrame:
    """One sketch of the active actors for each UTC day and reel category: day, category, actors.

    Interactions with reels that are unknown or have no category don't count.
    """
    categories = reels.where("category IS NOT NULL").select("reel_id", "category")
    # The sketch passes over empty strings, hence the prefix.
    actor = F.concat(F.lit("="), "actor_id")
    return (
        quality.select("reel_id", F.to_date("publish_time").alias("day"), actor.alias("actor"))
        .join(categories, "reel_id")
        .groupBy("day", "category")
        .agg(F.theta_sketch_agg("actor", THETA_LG_K).alias("actors"))
    )


def audience_overlap(summaries: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Estimated actors of each two categories, and those active in both, from the first to the last day.

    Categories are few, and every pair of them is a row of the result.
    """
    days = summaries
    if first:
        days = days.where(F.col("day") >= F.lit(first))
    if last:
        days = days.where(F.col("day") <= F.lit(last))
    whole = days.groupBy("category").agg(F.theta_union_agg("actors", THETA_LG_K).alias("actors"))
    a, b = (whole.select(F.col("category").alias(f"category_{x}"), F.col("actors").alias(x)) for x in "ab")
    size = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return a.join(b, F.col("category_a") < F.col("category_b")).select(
        "category_a", "category_b", size("a").alias("est_actors_a"), size("b").alias("est_actors_b"),
        size(F.theta_intersection("a", "b")).alias("est_shared"),
    )
