"""Human moderation labels: consensus per comment and agreement with the heuristic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def consensus(labels: DataFrame) -> DataFrame:
    """Votes per reviewed comment and a majority label (NULL on a tie)."""
    g = labels.groupBy("comment_event_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_toxic")).alias("toxic_votes"),
        F.count_if(~F.col("is_toxic")).alias("clean_votes"),
        F.count_if(F.col("is_toxic").isNull()).alias("skipped"),
    )
    label = (
        F.when(F.col("toxic_votes") > F.col("clean_votes"), F.lit(True))
        .when(F.col("toxic_votes") < F.col("clean_votes"), F.lit(False))
    )
    return g.withColumn("label", label)


def agreement(consensus_labels: DataFrame, scored: DataFrame) -> DataFrame:
    """Counts of (human label, heuristic prediction) over labelled events.

    An event re-sent under several message ids is scored identically, so it
    is counted once.
    """
    events = scored.select("event_id", F.col("is_toxic").alias("predicted")).distinct()
    lab = consensus_labels.where(F.col("label").isNotNull()).select(
        F.col("comment_event_id").alias("event_id"), "label"
    )
    return events.join(lab, "event_id").groupBy("label", "predicted").agg(
        F.count(F.lit(1)).alias("comments")
    )


def reviewer_agreement(labels: DataFrame) -> DataFrame:
    """How often each reviewer's labels equal those that others gave the same comment.

    Pairs of reviews are counted from votes per comment, so a comment with many reviews
    needs no pairs of rows.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    votes = labels.groupBy("comment_event_id", "reviewer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if("is_toxic").alias("toxic"),
        F.count_if(~F.col("is_toxic")).alias("clean"),
    )
    totals = votes.groupBy("comment_event_id").agg(F.sum("toxic").alias("_toxic"), F.sum("clean").alias("_clean"))
    other_toxic, other_clean = F.col("_toxic") - toxic, F.col("_clean") - clean
    out = votes.join(totals, "comment_event_id").groupBy("reviewer_id").agg(
        F.sum("reviews").alias("reviews"),
        F.sum(F.col("reviews") - toxic - clean).alias("skipped"),
        F.sum((toxic + clean) * (other_toxic + other_clean)).alias("comparisons"),
        F.sum(toxic * other_toxic + clean * other_clean).alias("agreements"),
    )
    return out.withColumn("agreement_ratio", F.col("agreements") / F.nullif("comparisons", F.lit(0)))
