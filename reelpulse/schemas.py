"""Record schemas of the jobs, as Spark DDL and StructTypes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw broker export: one row per delivery of a message.
MESSAGE = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("data", T.StringType()),
    T.StructField("attributes", T.StringType()),
])

# Decoded payload fields, in record order, with their JSON kind.
INTERACTION_FIELDS = (
    ("event_id", "string"),
    ("event_timestamp", "long"),
    ("event_type", "string"),
    ("actor_id", "string"),
    ("reel_id", "string"),
    ("author_id", "string"),
    ("watch_time_ms", "long"),
    ("surface", "string"),
)

COMMENT_FIELDS = (
    ("event_id", "string"),
    ("event_timestamp", "long"),
    ("user_id", "string"),
    ("post_id", "string"),
    ("comment_text", "string"),
)

GRAPH_LINE = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REEL = T.StructType([
    T.StructField("reel_id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("caption", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

BUZZ_NOTIFICATION = T.StructType([
    T.StructField("viewer_id", T.StringType()),
    T.StructField("reel_id", T.StringType()),
    T.StructField("unique_friend_likes", T.IntegerType()),
    T.StructField("buzz_session_ended_at", T.StringType()),
])

POST_TOXICITY = T.StructType([
    T.StructField("post_id", T.StringType()),
    T.StructField("window_start", T.StringType()),
    T.StructField("window_end", T.StringType()),
    T.StructField("total_comments", T.LongType()),
    T.StructField("toxic_comments", T.LongType()),
    T.StructField("toxicity_ratio", T.DoubleType()),
    T.StructField("flagged", T.BooleanType()),
])


def decoded_schema(fields) -> T.StructType:
    """Schema of decoded messages: delivery columns, then the payload fields."""
    kinds = {"string": T.StringType(), "long": T.LongType()}
    return T.StructType(
        [T.StructField("message_id", T.LongType()), T.StructField("publish_time", T.TimestampType())]
        + [T.StructField(name, kinds[kind]) for name, kind in fields]
    )
