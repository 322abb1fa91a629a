"""How reels travel from friend to friend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir


def adoptions(quality: DataFrame) -> DataFrame:
    """When each actor first interacted with a reel: reel_id, actor_id, adopted_at."""
    return quality.groupBy("reel_id", "actor_id").agg(F.min("publish_time").alias("adopted_at"))


def sources(adopted: DataFrame, edges: DataFrame) -> DataFrame:
    """Each adoption with source_id: the friend who passed the reel on, or null.

    That is the last to adopt strictly earlier among those who have an edge to the actor; of
    equals, the one with the least id.
    """
    links = edges.where("actor_id <> friend_id").select(F.col("actor_id").alias("source_id"), F.col("friend_id").alias("actor_id")).distinct()
    earlier = adopted.toDF("reel_id", "source_id", "_passed_at")
    passed = (
        adopted.join(links, "actor_id")
        .join(earlier, ["reel_id", "source_id"])
        .where("_passed_at < adopted_at")
        .groupBy("reel_id", "actor_id")
        .agg(F.min(F.struct((-F.unix_micros("_passed_at")).alias("t"), "source_id")).alias("_best"))
    )
    return adopted.join(passed, ["reel_id", "actor_id"], "left").select("reel_id", "actor_id", F.col("_best.source_id").alias("source_id"))


def seeds_and_depths(passed: DataFrame) -> DataFrame:
    """For each adoption, seed_id, where its chain of sources begins, and depth, the steps from there.

    A round looks up where one's present ancestor has got to, which doubles the steps taken,
    so that even long chains need few rounds.  Each is checkpointed.
    """
    ensure_checkpoint_dir(passed.sparkSession)
    nodes = passed.select(
        "reel_id", "actor_id", F.coalesce("source_id", "actor_id").alias("seed_id"), F.col("source_id").isNotNull().cast("int").alias("depth")
    ).checkpoint()
    total, before = nodes.agg(F.sum("depth")).first()[0], None
    while total != before:
        further = nodes.toDF("reel_id", "seed_id", "_seed", "_depth")
        nodes = nodes.join(further, ["reel_id", "seed_id"]).select(
            "reel_id", "actor_id", F.col("_seed").alias("seed_id"), (F.col("depth") + F.col("_depth")).alias("depth")
        ).checkpoint()
        total, before = nodes.agg(F.sum("depth")).first()[0], total
    return nodes


def cascade_sizes(nodes: DataFrame) -> DataFrame:
    """Per reel: adopters, seeds, max_depth and largest_cascade, the most adopters that trace back to one seed."""
    by_seed = nodes.groupBy("reel_id", "seed_id").agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth"))
    return by_seed.groupBy("reel_id").agg(
        F.sum("n").alias("adopters"), F.count(F.lit(1)).alias("seeds"), F.max("depth").alias("max_depth"), F.max("n").alias("largest_cascade")
    )
