"""Queries over the raw message exports: decoding, dead letters, re-encoding
and delivery data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import ts_from_millis
from reelpulse.plans.sqlparts import (
    COMMENT_OUTCOME_CTE,
    DECODED_COMMENTS_CTE,
    DECODED_INTERACTIONS_CTE,
    INTERACTION_OUTCOME_CTE,
)
from reelpulse.schemas import COMMENT_FIELDS, INTERACTION_FIELDS
from reelpulse.sources import messages as M
from reelpulse.sources.tables import COMMENTS, INTERACTIONS, read_table


def interaction_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, INTERACTIONS)


def comment_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, COMMENTS)


def decode_interactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Typed interactions, one row per distinct valid message."""
    return M.decode_interactions(interaction_messages(spark, warehouse))


def decode_comments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Typed comments, one row per distinct valid message."""
    return M.decode_comments(comment_messages(spark, warehouse))


DECODE_INTERACTIONS_SQL = f"""WITH {DECODED_INTERACTIONS_CTE}
SELECT * FROM decoded_interactions"""

DECODE_COMMENTS_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT * FROM decoded_comments"""


def interaction_dead_letters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected interaction messages with payload and reason."""
    return M.interaction_dead_letters(interaction_messages(spark, warehouse))


def comment_dead_letters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Rejected comment messages with payload and reason."""
    return M.comment_dead_letters(comment_messages(spark, warehouse))


INTERACTION_DEAD_LETTERS_SQL = f"""WITH {INTERACTION_OUTCOME_CTE}
SELECT message_id, publish_time, data, reason FROM interaction_messages_outcome
WHERE reason IS NOT NULL"""

COMMENT_DEAD_LETTERS_SQL = f"""WITH {COMMENT_OUTCOME_CTE}
SELECT message_id, publish_time, data, reason FROM comment_messages_outcome
WHERE reason IS NOT NULL"""


def encode_interactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decoded interactions written back as JSON message text."""
    return M.encode_interactions(decode_interactions(spark, warehouse))


def encode_comments(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decoded comments written back as JSON message text."""
    return M.encode_comments(decode_comments(spark, warehouse))


def message_validation_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Deliveries and distinct messages per source table and decode outcome."""
    parts = []
    for source, fields in ((INTERACTIONS, INTERACTION_FIELDS), (COMMENTS, COMMENT_FIELDS)):
        out = M.outcomes(read_table(spark, warehouse, source), fields)
        parts.append(
            out.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.count_distinct("message_id").alias("messages"))
            .select(F.lit(source).alias("source"), "outcome", "deliveries", "messages")
        )
    return parts[0].unionByName(parts[1])


MESSAGE_VALIDATION_SUMMARY_SQL = f"""WITH {INTERACTION_OUTCOME_CTE}, {COMMENT_OUTCOME_CTE},
  d AS (
    SELECT 'interaction_messages' AS source, m.message_id, coalesce(o.reason, 'valid') AS outcome
    FROM interaction_messages m JOIN interaction_messages_outcome o USING (message_id)
    UNION ALL
    SELECT 'comment_messages', m.message_id, coalesce(o.reason, 'valid')
    FROM comment_messages m JOIN comment_messages_outcome o USING (message_id))
SELECT source, outcome, count(*)::BIGINT AS deliveries, count(DISTINCT message_id)::BIGINT AS messages
FROM d GROUP BY source, outcome"""


def redelivered_messages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Message ids delivered more than once, per source table."""
    parts = []
    for source in (INTERACTIONS, COMMENTS):
        parts.append(
            read_table(spark, warehouse, source)
            .groupBy("message_id")
            .agg(F.count(F.lit(1)).alias("deliveries"), F.min("publish_time").alias("publish_time"))
            .where(F.col("deliveries") > 1)
            .select(F.lit(source).alias("source"), "message_id", "deliveries", "publish_time")
        )
    return parts[0].unionByName(parts[1])


REDELIVERED_MESSAGES_SQL = """
SELECT 'interaction_messages' AS source, message_id, count(*)::BIGINT AS deliveries, min(publish_time) AS publish_time
FROM interaction_messages GROUP BY message_id HAVING count(*) > 1
UNION ALL
SELECT 'comment_messages', message_id, count(*)::BIGINT, min(publish_time)
FROM comment_messages GROUP BY message_id HAVING count(*) > 1"""


def republished_events(spark: SparkSession, warehouse: str) -> DataFrame:
    """Events published more than once under different message ids."""
    parts = []
    for source, decoded in (
        (INTERACTIONS, decode_interactions(spark, warehouse)),
        (COMMENTS, decode_comments(spark, warehouse)),
    ):
        parts.append(
            decoded.groupBy("event_id")
            .agg(
                F.count(F.lit(1)).alias("messages"),
                F.min("publish_time").alias("first_publish"),
                F.max("publish_time").alias("last_publish"),
            )
            .where(F.col("messages") > 1)
            .select(F.lit(source).alias("source"), "event_id", "messages", "first_publish", "last_publish")
        )
    return parts[0].unionByName(parts[1])


REPUBLISHED_EVENTS_SQL = f"""WITH {DECODED_INTERACTIONS_CTE}, {DECODED_COMMENTS_CTE}
SELECT 'interaction_messages' AS source, event_id, count(*)::BIGINT AS messages,
       min(publish_time) AS first_publish, max(publish_time) AS last_publish
FROM decoded_interactions GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'comment_messages', event_id, count(*)::BIGINT, min(publish_time), max(publish_time)
FROM decoded_comments GROUP BY event_id HAVING count(*) > 1"""


def late_interactions(spark: SparkSession, warehouse: str, max_lag_ms: int = 600_000) -> DataFrame:
    """Interactions published more than ``max_lag_ms`` after their event time."""
    d = decode_interactions(spark, warehouse)
    # In microseconds; decimals keep extreme event times from overflowing.
    lag = F.unix_micros("publish_time").cast("decimal(38,0)") - F.col("event_timestamp").cast("decimal(38,0)") * 1000
    return (
        d.withColumn("_lag", lag)
        .where(F.col("_lag") > F.lit(max_lag_ms * 1000))
        .withColumn("lag_ms", F.floor(F.col("_lag") / F.lit(1000)))
        .select(
            "message_id", "event_id", "event_type", "reel_id",
            ts_from_millis(F.col("event_timestamp")).alias("event_time"),
            "publish_time", F.col("lag_ms").cast("bigint").alias("lag_ms"),
        )
    )


LATE_INTERACTIONS_SQL = f"""WITH {DECODED_INTERACTIONS_CTE},
  l AS (SELECT *, epoch_us(publish_time)::HUGEINT - event_timestamp::HUGEINT * 1000 AS lag FROM decoded_interactions)
SELECT message_id, event_id, event_type, reel_id, make_timestamp(event_timestamp * 1000) AS event_time,
       publish_time, floor(lag / 1000)::BIGINT AS lag_ms
FROM l WHERE lag > 600000000"""


def comment_dead_letter_origins(spark: SparkSession, warehouse: str) -> DataFrame:
    """Comments received and rejected per sender origin and schema version."""
    return M.reject_origins(comment_messages(spark, warehouse), COMMENT_FIELDS)


COMMENT_DEAD_LETTER_ORIGINS_SQL = f"""WITH {COMMENT_OUTCOME_CTE},
  a AS (SELECT DISTINCT message_id, CASE WHEN json_valid(attributes) THEN attributes END AS hints FROM comment_messages),
  h AS (SELECT message_id, CASE WHEN json_type(hints, '$.origin') = 'VARCHAR' THEN hints ->> '$.origin' END AS origin,
               CASE WHEN json_type(hints, '$.schema_version') = 'VARCHAR' THEN hints ->> '$.schema_version' END AS schema_version
        FROM a)
SELECT origin, schema_version, count(*)::BIGINT AS messages, count(reason)::BIGINT AS rejected,
       count(*) FILTER (reason = 'malformed')::BIGINT AS malformed,
       count(*) FILTER (reason = 'missing_field')::BIGINT AS missing_field,
       count(*) FILTER (reason = 'bad_type')::BIGINT AS bad_type, count(reason)::DOUBLE / count(*) AS rejected_ratio
FROM h JOIN comment_messages_outcome USING (message_id) GROUP BY ALL"""
