"""Reel side-table queries: current state, enrichment, orphan comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.plans.messages import decode_comments
from reelpulse.plans.sqlparts import DECODED_COMMENTS_CTE, REELS_LATEST_CTE
from reelpulse.session import work_path
from reelpulse.sources import reels as R
from reelpulse.sources.tables import REELS, read_table

def current_reels(spark: SparkSession, warehouse: str) -> DataFrame:
    """The latest version of every reel in the export, for joins."""
    return R.latest(read_table(spark, warehouse, REELS))


def reels_latest(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored table of current reels after the export has been merged into it."""
    table = R.current_table(spark, work_path(spark, "reels"))
    table.merge(read_table(spark, warehouse, REELS))
    return table.read()


REELS_LATEST_SQL = f"""WITH {REELS_LATEST_CTE}
SELECT * FROM reels_latest"""


def comments_enriched(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every valid comment joined to its reel's current side-table row."""
    return R.enrich(decode_comments(spark, warehouse), current_reels(spark, warehouse))


COMMENTS_ENRICHED_SQL = f"""WITH {DECODED_COMMENTS_CTE}, {REELS_LATEST_CTE}
SELECT c.message_id, c.event_id, c.event_timestamp, c.user_id, c.post_id, c.comment_text,
       r.author_id AS reel_author_id, r.category, r.published_at, r.duration_ms
FROM decoded_comments c LEFT JOIN reels_latest r ON r.reel_id = c.post_id"""


def orphan_comments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Valid comments on posts missing from the reel table."""
    known = read_table(spark, warehouse, REELS).select(F.col("reel_id").alias("post_id"))
    return decode_comments(spark, warehouse).join(known, "post_id", "left_anti").select(
        "message_id", "event_id", "user_id", "post_id", "event_timestamp"
    )


ORPHAN_COMMENTS_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT message_id, event_id, user_id, post_id, event_timestamp FROM decoded_comments c
WHERE NOT EXISTS (SELECT 1 FROM reels r WHERE r.reel_id = c.post_id)"""
