"""Match each row with the latest row of its key in another table at that time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_SECONDS = 3600


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, bucket_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """``rows`` with ``version``: the row of ``versions`` with the greatest ``since`` not after ``at``, or null.

    ``since`` is unique within a key, and neither it nor the key is null.  ``version`` is a
    struct of all columns but the key.

    Both sides are split by key and span of time, so a key with most of the rows or with many
    versions is spread over as many tasks as it has spans.  A small table, one row for each key
    and span, carries the last version of earlier spans into each.  ``rows`` is read twice;
    store it first if it is costly to compute.
    """
    span = lambda time: F.floor(F.unix_seconds(time) / bucket_seconds)
    known = versions.select(key, span(since).alias("_span"), F.struct(*(c for c in versions.columns if c != key)).alias("_version"))
    marked = rows.withColumn("_span", span(at))
    last = known.groupBy(key, "_span").agg(F.max_by("_version", F.col(f"_version.{since}")).alias("_last"))
    spans = marked.select(key, "_span").distinct().join(last, [key, "_span"], "full")
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(key, "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_version")).where("_version IS NOT NULL")
    # Versions come before rows of the same time; the one carried in has no time and comes first.
    row = F.struct(*rows.columns)
    both = (
        marked.select(key, "_span", F.col(at).alias("_time"), F.lit(2).alias("_kind"), row.alias("_row"))
        .unionByName(known.select(key, "_span", F.col(f"_version.{since}").alias("_time"), F.lit(1).alias("_kind"), "_version"), allowMissingColumns=True)
        .unionByName(carried.select(key, "_span", F.lit(0).alias("_kind"), "_version"), allowMissingColumns=True)
    )
    so_far = Window.partitionBy(key, "_span").orderBy("_time", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    matched = both.withColumn("version", F.last("_version", ignorenulls=True).over(so_far))
    return matched.where("_kind = 2").select("_row.*", "version")
