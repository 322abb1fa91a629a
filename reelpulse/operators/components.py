"""Connected components of graphs of any shape, in few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir



def component_labels(edges: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for each node that has an edge to another.

    ``edges`` has two columns of one orderable type; direction, repeats and self-loops
    don't matter and rows with a null are ignored.  Large-star and small-star steps
    alternate until the edges are stars around the least nodes: each step links
    neighbours to the least one among them, so that even long chains need few rounds.
    A step aggregates before it shuffles and joins on one node, whose skew adaptive
    execution splits.  Rounds are checkpointed in the session's checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = edges.columns
    edges = (
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"), F.col(first).isNull() | F.col(second).isNull())
        .toDF("a", "b", "_null")
        .where("NOT _null AND a <> b")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(edges.select("b", "b")).distinct()
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (
            edges.join(least, "a")
            .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
            .select("e.*")
            .where("a <> b")
            .distinct()
            .checkpoint()
        )
