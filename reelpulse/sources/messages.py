"""Decode broker message exports into typed records, with dead letters.

A message table holds one row per delivery: ``message_id``, ``publish_time``,
``data`` (the JSON payload) and ``attributes``.  Redeliveries repeat the whole
row, so a message counts once per ``message_id``.  A payload re-sent by its
sender under a new ``message_id`` is a separate message.

Decoding is a narrow projection; de-duplication is an aggregate on
``message_id`` with map-side partial aggregation, so even a message delivered
millions of times sends at most one row per map task to the shuffle.  Callers
that filter decoded rows should do so *before* de-duplicating (``decode`` then
filter then ``dedupe``): copies are identical, so the order does not change
the result, and the shuffle only carries rows that survive the filter.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.json_codec import (
    BAD_TYPE,
    MALFORMED,
    MISSING_FIELD,
    decode_frame,
    encode_object,
    is_object,
    parse,
    string_ok,
)
from reelpulse.schemas import COMMENT_FIELDS, INTERACTION_FIELDS

REASON = "_reject_reason"


def with_decoded(messages: DataFrame, fields) -> DataFrame:
    """Delivery columns, the payload, the typed fields and the reject reason."""
    return decode_frame(messages, fields, keep=["message_id", "publish_time", "data"])


def decode(messages: DataFrame, fields) -> DataFrame:
    """Valid deliveries as typed records (not yet de-duplicated).

    No field of a valid record is null.  Saying so keeps Spark from adding such filters for
    some of the joins in a plan, after which it would no longer share the decoded records.
    """
    names = [name for name, _ in fields]
    return (
        with_decoded(messages, fields)
        .where(reduce(and_, (F.col(name).isNotNull() for name in names), F.col(REASON).isNull()))
        .select("message_id", "publish_time", *names)
    )


def dedupe(df: DataFrame) -> DataFrame:
    """One row per ``message_id``: copies of a delivery are identical.

    Because copies repeat the whole row, de-duplicating on every column is
    the same as on ``message_id``.  It is also cheaper and shares better: it
    runs as a hash aggregate with map-side combine (no sort, no ``first()``
    buffers), and since Catalyst cannot prune grouping columns, every branch
    of a plan that reads the same decoded records sees an identical exchange,
    which Spark computes once and reuses instead of re-parsing the payloads.
    """
    return df.distinct()


def decode_interactions(messages: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Typed interaction records, one per distinct valid message."""
    out = decode(messages, INTERACTION_FIELDS)
    return dedupe(out) if deduplicate else out


def decode_comments(messages: DataFrame, *, deduplicate: bool = True) -> DataFrame:
    """Typed comment records, one per distinct valid message."""
    out = decode(messages, COMMENT_FIELDS)
    return dedupe(out) if deduplicate else out


def dead_letters(messages: DataFrame, fields, *, deduplicate: bool = True) -> DataFrame:
    """Rejected messages with their payload unchanged and a reason.

    The reason is ``malformed`` when the payload is not a single JSON object,
    else ``missing_field`` when a required field is absent or null (names are
    case-sensitive), else ``bad_type``.  Each distinct message lands in exactly
    one of the decoded output and this one.
    """
    out = (
        with_decoded(messages, fields)
        .where(F.col(REASON).isNotNull())
        .select("message_id", "publish_time", "data", F.col(REASON).alias("reason"))
    )
    return dedupe(out) if deduplicate else out


def interaction_dead_letters(messages: DataFrame) -> DataFrame:
    return dead_letters(messages, INTERACTION_FIELDS)


def comment_dead_letters(messages: DataFrame) -> DataFrame:
    return dead_letters(messages, COMMENT_FIELDS)


def outcomes(messages: DataFrame, fields) -> DataFrame:
    """Every delivery with its outcome: ``valid`` or the reject reason."""
    return with_decoded(messages, fields).select(
        "message_id", F.coalesce(F.col(REASON), F.lit("valid")).alias("outcome")
    )


def reject_origins(messages: DataFrame, fields) -> DataFrame:
    """Messages and rejects for each sender origin and schema version that the attributes name.

    A hint is null unless the attributes are a JSON object that holds a string under its name.
    """
    decoded = decode_frame(messages, fields, keep=["message_id", "data", "attributes"]).select(
        "message_id", "attributes", F.col(REASON).alias("reason")
    ).distinct()
    hints = decoded.select("reason", "attributes", parse(F.col("attributes")).alias("_hints"))

    def hint(name: str) -> Column:
        node = F.try_variant_get("_hints", f"$.{name}", "variant")
        held = is_object(F.col("attributes"), F.col("_hints")) & string_ok(F.schema_of_variant(node))
        return F.when(held, F.try_variant_get("_hints", f"$.{name}", "string")).alias(name)

    reasons = (MALFORMED, MISSING_FIELD, BAD_TYPE)
    out = hints.select("reason", hint("origin"), hint("schema_version")).groupBy("origin", "schema_version").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("reason").alias("rejected"),
        *(F.count_if(F.col("reason") == r).alias(r) for r in reasons),
    )
    return out.withColumn("rejected_ratio", F.col("rejected") / F.col("messages"))


def encode(records: DataFrame, fields) -> DataFrame:
    """Typed records back to JSON message text, for republishing or replay."""
    return records.select("message_id", encode_object(fields).alias("value"))


def encode_interactions(records: DataFrame) -> DataFrame:
    return encode(records, INTERACTION_FIELDS)


def encode_comments(records: DataFrame) -> DataFrame:
    return encode(records, COMMENT_FIELDS)
