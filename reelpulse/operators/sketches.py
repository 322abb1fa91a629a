"""Approximate aggregates built on mergeable sketches.

Each sketch is a partial aggregate: tasks build sketches of their rows and
only the small sketches are shuffled and merged, so a hot key costs no more
than any other.  Stored sketches (``hll_sketch_agg`` output) can also be
merged later, e.g. daily sketches into a weekly figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL register count: about 1.6% relative standard error, and
# exact counting while a sketch holds few items.
HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000
TOP_K_TRACKED = 10_000


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated number of distinct values of ``col`` (DataSketches HLL).

    The sketch passes over empty strings, hence the prefix.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(col)), lg_k)).cast("double")


def approx_quantiles(col: str, qs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Values at the given ranks; rank error at most 1/accuracy of the count."""
    return F.percentile_approx(F.col(col), qs, accuracy)


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """Values holding at least ``min_share`` of all rows, with estimated counts.

    One pass: a frequent-items sketch (error about 3.5/tracked of the row
    count) and the exact row count come out of the same global aggregate.
    A value is reported when its estimate reaches ``min_share`` minus half the
    sketch's error allowance, so every value at or above the share is listed
    and none below 90% of it.
    """
    k = int(1 / (0.9 * min_share)) + 1
    agg = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({col}, {k}, {tracked})").alias("_top"),
    )
    margin = 0.05 * min_share
    return (
        agg.select("_n", F.explode("_top").alias("_t"))
        .where(F.col("_t.count") >= (F.lit(min_share - margin) * F.col("_n")))
        .select(F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias("est_interactions"))
    )
