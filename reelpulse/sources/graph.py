"""Parse the friend graph from exported CSV text lines.

The graph arrives as CSV files read line by line: ``source_file``, ``line_no``
(1-based) and the raw ``line``.  Each file starts with the header
``actor_id,friend_id``.  A line is split at every comma with no quote handling
and no trimming, exactly as the buzz job loads it: the first field is the
actor, the second the friend (who is told about the actor's interactions), and
further fields are ignored.  Spaces and quote characters stay part of the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEADER = "header"
BLANK = "blank"
MISSING_FIELD = "missing_field"


def read_csv_edges(spark: SparkSession, path: str) -> DataFrame:
    """Edges straight from raw CSV edge files (a file, folder or glob).

    The CSV reader splits large files across tasks and drops the header line
    of each file.  Quoting is switched off and nothing is trimmed, so ids are
    kept byte for byte; extra fields are ignored and lines with a missing or
    empty first or second field are dropped, as in ``parse_edges``.
    """
    raw = (
        spark.read.schema("actor_id STRING, friend_id STRING")
        .option("header", True)
        .option("quote", "\u0000")
        .option("escape", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.where(
        F.col("actor_id").isNotNull()
        & F.col("friend_id").isNotNull()
        & (F.col("actor_id") != "")
        & (F.col("friend_id") != "")
    )


def _clean(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _parts(line: Column) -> Column:
    return F.split(_clean(line), ",", -1)


def with_fields(lines: DataFrame) -> DataFrame:
    parts = _parts(F.col("line"))
    return lines.select(
        "source_file",
        "line_no",
        "line",
        F.get(parts, 0).alias("actor_id"),
        F.get(parts, 1).alias("friend_id"),
        (_clean(F.col("line")) == "").alias("_blank"),
    )


def _is_edge(df: DataFrame) -> Column:
    return (
        (F.col("line_no") != 1)
        & F.col("actor_id").isNotNull()
        & F.col("friend_id").isNotNull()
        & (F.col("actor_id") != "")
        & (F.col("friend_id") != "")
    )


def parse_edges(lines: DataFrame) -> DataFrame:
    """Directed edges (source_file, line_no, actor_id, friend_id).

    Header lines (line 1 of a file), blank lines and lines whose first or
    second field is missing or empty are dropped; repeated edges and
    self-loops are kept.
    """
    df = with_fields(lines)
    return df.where(_is_edge(df)).select("source_file", "line_no", "actor_id", "friend_id")


def edges(lines: DataFrame) -> DataFrame:
    """Just the (actor_id, friend_id) pairs the fan-out joins against."""
    return parse_edges(lines).select("actor_id", "friend_id")


def line_rejects(lines: DataFrame) -> DataFrame:
    """Lines the edge parser drops, unchanged, with the reason.

    ``header`` for line 1 of a file, else ``blank`` when the line is empty
    once a trailing carriage return is removed, else ``missing_field``.
    Every line is in exactly one of ``parse_edges`` and this output.
    """
    df = with_fields(lines)
    reason = (
        F.when(F.col("line_no") == 1, F.lit(HEADER))
        .when(F.col("_blank"), F.lit(BLANK))
        .otherwise(F.lit(MISSING_FIELD))
    )
    return df.where(~_is_edge(df)).select("source_file", "line_no", "line", reason.alias("reason"))

