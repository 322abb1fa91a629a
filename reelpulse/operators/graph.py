"""Friend-graph analytics: adjacency lists, degrees, components, suggestions and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.components import component_labels
from reelpulse.operators.spread import spread_join
from reelpulse.operators.top import top_per_group
from reelpulse.session import ensure_checkpoint_dir


def adjacency(edges: DataFrame) -> DataFrame:
    """Every actor with all its friends (repeats kept), sorted by code point.

    This is the lookup map the buzz job's fan-out uses; it is built here only
    as a report, since the fan-out joins the edge table directly.
    """
    return edges.groupBy("actor_id").agg(
        F.sort_array(F.collect_list("friend_id")).alias("friend_ids")
    ).select("actor_id", "friend_ids", F.size("friend_ids").alias("friend_count"))


def degrees(edges: DataFrame) -> DataFrame:
    """Out- and in-degree (edges and distinct counterparts) of every id."""
    out = edges.groupBy(F.col("actor_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("out_edges"), F.count_distinct("friend_id").alias("out_friends")
    )
    inn = edges.groupBy(F.col("friend_id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("in_edges"), F.count_distinct("actor_id").alias("in_friends")
    )
    return out.join(inn, "user_id", "full").select(
        "user_id",
        F.coalesce("out_edges", F.lit(0)).alias("out_edges"),
        F.coalesce("in_edges", F.lit(0)).alias("in_edges"),
        F.coalesce("out_friends", F.lit(0)).alias("out_friends"),
        F.coalesce("in_friends", F.lit(0)).alias("in_friends"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected connected components of all ids; the label is the least id (code point order)."""
    nodes = edges.select(F.col("actor_id").alias("user_id")).union(edges.select("friend_id")).distinct()
    labels = component_labels(edges.select("actor_id", "friend_id")).withColumnRenamed("node", "user_id")
    named = nodes.join(labels, "user_id", "left").select("user_id", F.coalesce("label", "user_id").alias("component_id"))
    sizes = named.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "component_id").select("user_id", "component_id", "component_size")


def distinct_links(edges: DataFrame) -> DataFrame:
    """Each pair of different ids that has an edge, once: actor_id, friend_id."""
    return edges.where("actor_id <> friend_id").select("actor_id", "friend_id").distinct()


def friends_of_friends(links: DataFrame) -> DataFrame:
    """user_id, friend_id and suggested_id of every path of two links; those through one popular person are spread over many tasks."""
    return spread_join(links.withColumnRenamed("actor_id", "user_id"), links.toDF("friend_id", "suggested_id"), "friend_id")


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each user, the ``k`` people whom most of their friends list as friends, but they don't.

    Paths of two edges are counted before they are shuffled by user and candidate.  Their
    number is the sum, over all people in the middle, of edges to them times edges from them:
    someone whom millions list costs no more than their own list of friends is long for each.
    """
    links = distinct_links(edges)
    found = (
        friends_of_friends(links)
        .where("user_id <> suggested_id")
        .groupBy("user_id", "suggested_id")
        .agg(F.count(F.lit(1)).alias("common_friends"))
    )
    new = found.join(links.toDF("user_id", "suggested_id"), ["user_id", "suggested_id"], "left_anti")
    return top_per_group(new, ["user_id"], [F.desc("common_friends"), "suggested_id"], k)


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5, most_rounds: int = 200) -> DataFrame:
    """user_id and influence, which sums to one over all ids.

    Influence flows from viewers to those whose interactions they hear of, in equal parts; a
    viewer who hears of nobody spreads theirs evenly.  Rounds go on until no value changes by
    more than ``tolerance`` of itself.  Links are stored once, dealt out by viewer, so that
    a round shuffles a value for each user and partial sums only.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = distinct_links(edges)
    heard = links.groupBy(F.col("friend_id").alias("user_id")).agg(F.count(F.lit(1)).alias("heard"))
    users = edges.select(F.col("actor_id").alias("user_id")).union(edges.select("friend_id")).distinct()
    links = links.withColumnRenamed("friend_id", "user_id").repartition("user_id").checkpoint()
    n = users.count()
    values = users.join(heard, "user_id", "left").withColumn("influence", F.lit(1.0 / max(n, 1))).checkpoint()
    for _ in range(most_rounds):
        lost = values.where("heard IS NULL").agg(F.sum("influence")).first()[0] or 0.0
        received = (
            links.join(values.where("heard IS NOT NULL").select("user_id", (F.col("influence") / F.col("heard")).alias("_part")), "user_id")
            .groupBy(F.col("actor_id").alias("user_id"))
            .agg(F.sum("_part").alias("_sum"))
        )
        base = (1 - damping + damping * lost) / max(n, 1)
        values = values.join(received, "user_id", "left").select(
            "user_id", "heard", F.col("influence").alias("_before"), (F.lit(base) + damping * F.coalesce("_sum", F.lit(0.0))).alias("influence")
        ).checkpoint()
        change = values.agg(F.max(F.abs(F.col("influence") / F.col("_before") - 1))).first()[0] or 0.0
        values = values.drop("_before")
        if change <= tolerance:
            break
    return values.select("user_id", "influence")
