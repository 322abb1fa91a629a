"""Load the job inputs from a warehouse folder holding one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import use_utc

INTERACTIONS = "interaction_messages"
COMMENTS = "comment_messages"
GRAPH_LINES = "graph_lines"
REELS = "reels"
MODERATION_LABELS = "moderation_labels"
FRIENDSHIPS = "friendships"


def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    use_utc(spark)
    return spark.read.parquet(table_path(warehouse, name))
