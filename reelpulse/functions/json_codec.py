"""Strict typed JSON decoding and encoding as column expressions.

A payload is accepted only when it is exactly one JSON object holding every
record field under its exact-case name, none null, with the right JSON kind:
strings must be JSON strings; longs must be a JSON number, or a string holding
one, whose value is an integer within the signed 64-bit range (``12``,
``"12"``, ``12.0`` and ``1e3`` pass, ``1.5`` and ``2**63`` fail).  Extra fields
are ignored.

Everything is built on ``try_parse_json`` and variant accessors, so decoding
runs inside the JVM with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grammar of a JSON number (RFC 8259), anchored.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
PLAIN_INTEGER = r"^-?(0|[1-9][0-9]*)(\.0+)?\z"
# A number between other parts of a payload, and payloads whose numbers may not survive as doubles.
NUMBER = r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
INEXACT = "[0-9][eE]|[0-9.]{38}"
# JSON insignificant white space before the root value, then an object.
OBJECT_START = r"^[ \t\n\r]*\{"

MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"


def parse(data: Column) -> Column:
    """The payload as a VARIANT if it is one whole JSON value, else NULL.

    ``try_parse_json`` stops after the first value.  The payload therefore goes into an
    array before a hash of itself: only if nothing else follows it is that the next element.
    """
    seal = F.xxhash64(data).cast("string")
    pair = F.try_parse_json(F.concat(F.lit("["), data, F.lit(',"'), seal, F.lit('"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == seal, F.try_variant_get(pair, "$[0]", "variant"))


def is_object(data: Column, parsed: Column) -> Column:
    """True when the payload is one JSON object, with nothing but white space around it."""
    return parsed.isNotNull() & F.coalesce(data.rlike(OBJECT_START), F.lit(False))


def is_missing(kind: Column) -> Column:
    return kind.isNull() | (kind == F.lit("VOID"))


def string_ok(kind: Column) -> Column:
    return kind == F.lit("STRING")


def quoted_numbers(data: Column) -> Column:
    """The payload with quotes around its numbers, if it has any that a double might round.

    Numbers within strings stay.  Escaped quotes and backslashes are masked, so that strings
    end at the next quote and every other part lies outside of them.
    """
    parts = F.split(F.regexp_replace(data, r'\\["\\]', "__"), '"')
    outside = F.transform(parts, lambda part, i: F.when(i % 2 == 0, F.regexp_replace(part, NUMBER, '"$1"')).otherwise(part))
    return F.when(data.rlike(INEXACT), F.array_join(outside, '"'))


def number_text(node: Column, written: Column) -> Column:
    """The text of a field that may hold a number.

    Numbers with an exponent or very many digits were parsed as doubles, so ``written`` gives
    their text in the payload.
    """
    text = F.try_variant_get(node, "$", "string")
    return F.when(F.schema_of_variant(node) == "DOUBLE", F.coalesce(written, text)).otherwise(text)


def long_value(text: Column, kind: Column) -> Column:
    """A field as BIGINT when it is a number, or a string holding one, that is integral and in range."""
    plain = F.when(text.rlike(PLAIN_INTEGER), text.try_cast("decimal(38,0)").try_cast("bigint"))
    scaled = F.when(text.rlike(JSON_NUMBER) & text.rlike("[eE]"), _scaled_value(text))
    return F.when(~kind.isin("BOOLEAN", "OBJECT", "ARRAY"), F.coalesce(plain, scaled))


def _scaled_value(text: Column) -> Column:
    """The value of a number with an exponent, from its digits alone: those that count, then the zeros left to add."""
    digits = F.ltrim(F.replace(F.regexp_extract(text, "^-?([0-9.]+)", 1), F.lit("."), F.lit("")), F.lit("0"))
    counting = F.rtrim(digits, F.lit("0"))
    exponent = F.regexp_extract(text, "[eE](.+)", 1).try_cast("int").cast("long")
    zeros = exponent - F.length(F.regexp_extract(text, r"\.([0-9]+)", 1)) + F.length(digits) - F.length(counting)
    sign = F.when(F.startswith(text, F.lit("-")), "-").otherwise("")
    value = F.concat(sign, counting, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("bigint")
    return F.when(digits == "", F.lit(0).cast("long")).when(zeros.between(0, 18), value)


PARSED = "_json"
NODE = "_node_"
KIND = "_kind_"
VALUE = "_value_"
# The kind of numbers that are written as plain 64-bit integers; nearly all are, and need no look at their text.
INTEGER = "BIGINT"


def decode_frame(df, fields, keep: list[str]):
    """Add the typed fields and the rejection reason (NULL if valid) to ``df``.

    The payload is parsed once into a VARIANT column and each field node is
    extracted once; kinds and values are then read from the small nodes.
    Separate projections keep Catalyst from re-parsing the payload for every
    field (variant expressions are not shared between expressions).  A key
    given twice is allowed and its last value counts.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    data = F.col("data")
    parsed = df.select(*keep, parse(data).alias(PARSED))
    parsed = parsed.select(
        *keep, PARSED, is_object(data, F.col(PARSED)).alias("_single")
    )
    nodes = parsed.select(
        *keep, "_single",
        *[F.try_variant_get(F.col(PARSED), f"$.{name}", "variant").alias(NODE + name) for name, _ in fields],
    )
    quoted = F.try_parse_json(quoted_numbers(data))

    def whole_number(name: str) -> Column:
        node, kind = F.col(NODE + name), F.col(KIND + name)
        text = number_text(node, F.try_variant_get(quoted, f"$.{name}", "string"))
        # A lambda names the text, which the rules for other spellings read many times.
        other = F.get(F.transform(F.array(text), lambda t: long_value(t, kind)), F.lit(0))
        return F.when(kind == INTEGER, F.try_variant_get(node, "$", "long")).otherwise(other).alias(VALUE + name)

    kinds = [F.schema_of_variant(F.col(NODE + name)).alias(KIND + name) for name, _ in fields]
    nodes = nodes.select("*", *kinds).select("*", *[whole_number(name) for name, kind_name in fields if kind_name != "string"])
    values, missing, bad = [], [], []
    for name, kind_name in fields:
        node, kind = F.col(NODE + name), F.col(KIND + name)
        missing.append(is_missing(kind))
        if kind_name == "string":
            values.append(F.when(string_ok(kind), F.try_variant_get(node, "$", "string")).alias(name))
            bad.append(~string_ok(kind))
        else:
            value = F.col(VALUE + name)
            values.append(value.alias(name))
            bad.append(value.isNull())
    reason = (
        F.when(~F.col("_single"), F.lit(MALFORMED))
        .when(_any(missing), F.lit(MISSING_FIELD))
        .when(_any(bad), F.lit(BAD_TYPE))
    )
    return nodes.select(*keep, *values, _fenced(reason).alias("_reject_reason"))


def _fenced(col: Column) -> Column:
    """``col`` unchanged, but marked non-deterministic for the optimizer.

    Catalyst pushes filters through deterministic projections by inlining the
    projected expressions; a filter on a decoded field would then re-parse
    the payload for every field it touches, inside the scan.  A projection
    holding a non-deterministic expression stops that, so filters on decoded
    records run on the decoded values.  ``spark_partition_id()`` is never
    negative, so the value is unchanged.
    """
    return F.when(F.spark_partition_id() >= 0, col)


def _any(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out | c
    return F.coalesce(out, F.lit(True))


def encode_object(fields) -> Column:
    """JSON text of one object holding the record fields.

    ``to_json`` escapes strings as JSON requires and writes longs as integers;
    null-field suppression is irrelevant because decoded fields are never null.
    """
    return F.to_json(F.struct(*[F.col(name) for name, _ in fields]))
