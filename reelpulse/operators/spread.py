"""Joins whose output is spread evenly, also where few rows of a key meet many."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PAIRS_PER_PART = 500_000
_PART = "_part"


def spread_join(left: DataFrame, right: DataFrame, key: str, pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """The inner join of two tables on ``key``, with keys of very many pairs split over many tasks.

    A key with n rows on one side and m on the other makes n * m rows.  Both sides can be small
    then, so that their size gives no reason to split them.  So rows are counted first: the
    longer side of a heavy key is dealt out to parts, and the shorter side goes to each of them.
    Both sides are read twice; their columns must be hashable.
    """

    def size(rows: DataFrame, name: str) -> DataFrame:
        # All columns are read, as in the join itself, so that Spark prepares the table once for both.
        return rows.groupBy(key).agg(F.count_if(F.xxhash64(*rows.columns) != 0).alias(name))

    sizes = size(left, "_l").join(size(right, "_r"), key)
    pairs = F.col("_l").cast("double") * F.col("_r")
    # At most one key for each so many rows of output, so the table is small.
    heavy = F.broadcast(
        sizes.where(pairs > pairs_per_part).select(key, F.ceil(pairs / pairs_per_part).cast("int").alias("_parts"), (F.col("_l") >= F.col("_r")).alias("_deal_left"))
    )

    def dealt(rows: DataFrame, deal: Column) -> DataFrame:
        one = F.array(F.pmod(F.xxhash64(*rows.columns), F.col("_parts")).cast("int"))
        every = F.sequence(F.lit(0), F.col("_parts") - 1)
        parts = F.when(F.col("_parts").isNull(), F.array(F.lit(0))).when(deal, one).otherwise(every)
        return rows.join(heavy, key, "left").select(*rows.columns, F.explode(parts).alias(_PART))

    # A fixed number of tasks: Spark would merge them by the size of what they read, not of what they make.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = dealt(left, F.col("_deal_left")).repartition(tasks, key, _PART)
    return spread.join(dealt(right, ~F.col("_deal_left")), [key, _PART]).drop(_PART)
