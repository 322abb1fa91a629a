"""The reel side table: an export with history, upserted by ``reel_id``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources.keyed_table import KeyedTable

REEL_COLUMNS = ("reel_id", "author_id", "published_at", "duration_ms", "category", "caption", "updated_at")
ENRICHED_COLUMNS = [
    "message_id", "event_id", "event_timestamp", "user_id", "post_id", "comment_text",
    "reel_author_id", "category", "published_at", "duration_ms",
]


def latest(reels: DataFrame) -> DataFrame:
    """The latest version of every reel (greatest ``updated_at``).

    An aggregate rather than a window, so a reel with very many versions is
    reduced map-side before the shuffle.  Versions of one reel with equal
    ``updated_at`` are identical, so the choice is unique.
    """
    cols = [c for c in REEL_COLUMNS if c != "reel_id"]
    return (
        reels.groupBy("reel_id")
        .agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("_row"))
        .select("reel_id", *[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def current_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored table that exports are merged into by ``reel_id``."""
    return KeyedTable(spark, path, ["reel_id"], newest="updated_at")


def enrich(comments: DataFrame, current_reels: DataFrame) -> DataFrame:
    """Comments with their reel's current attributes; unknown posts keep nulls."""
    side = current_reels.select(
        F.col("reel_id").alias("post_id"), F.col("author_id").alias("reel_author_id"),
        "category", "published_at", "duration_ms",
    )
    return comments.join(side, "post_id", "left").select(*ENRICHED_COLUMNS)
