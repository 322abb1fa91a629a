"""Comment toxicity: score comments, aggregate per post and window, flag.

The score is a keyword heuristic computed from built-in expressions:

    keyword_score = 0.3 + 0.1 * hits   if hits > 0 else 0.0
    score = min(1, max(0, keyword_score + caps_ratio * 0.2 + exclamation_ratio * 0.1))

in double precision and in that order; empty text scores 0.0.  A comment is
toxic when its score is strictly above 0.5, and a post window is flagged when
strictly more than 30% of its comments are toxic.  Any other scorer (a learned
model) can be plugged in by supplying a ``toxicity_score`` column instead.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions import text as TX
from reelpulse.functions.timefmt import iso_from_millis, utc_day_from_millis
from reelpulse.operators.asof import as_of_join

TOXIC_SCORE = 0.5
FLAG_RATIO = 0.3
WINDOW = "5 minutes"
JITTER_SIGMA = 0.1


def features(comments: DataFrame) -> DataFrame:
    """Per-comment inputs of the heuristic (lengths in UTF-16 units)."""
    text = F.col("comment_text")
    length = TX.utf16_length(text)
    df = comments.select(
        "*",
        length.alias("text_length"),
        TX.keyword_hits(text).alias("keyword_hits"),
        TX.uppercase_count(text).alias("uppercase_count"),
        TX.char_count(text, "!").alias("exclamation_count"),
    )
    nonempty = F.col("text_length") > 0
    return df.select(
        "*",
        F.when(nonempty, F.col("uppercase_count") / F.col("text_length")).alias("caps_ratio"),
        F.when(nonempty, F.col("exclamation_count") / F.col("text_length")).alias("exclamation_ratio"),
        F.when(F.col("keyword_hits") > 0, F.lit(0.3) + F.col("keyword_hits") * F.lit(0.1))
        .otherwise(F.lit(0.0))
        .alias("keyword_score"),
    )


def base_score() -> Column:
    """Weighted sum of the features, before noise and clamping."""
    return (
        F.col("keyword_score")
        + F.col("caps_ratio") * F.lit(0.2)
        + F.col("exclamation_ratio") * F.lit(0.1)
    )


def clamp01(x: Column) -> Column:
    return F.least(F.lit(1.0), F.greatest(F.lit(0.0), x))


def gaussian_noise(seed: int, key: Column) -> Column:
    """Repeatable standard normal noise per key (Box-Muller over md5).

    ``randn`` depends on partitioning; hashing the key gives the same draw
    wherever and however often a row is scored.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), key))
    u1 = (F.conv(F.substring(h, 1, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0 ** 32)
    u2 = (F.conv(F.substring(h, 9, 8), 16, 10).cast("double") + F.lit(0.5)) / F.lit(2.0 ** 32)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def score(comments: DataFrame, jitter_seed: int | None = None, sigma: float = JITTER_SIGMA) -> DataFrame:
    """Add ``toxicity_score`` and ``is_toxic`` (score > 0.5) to decoded comments.

    With ``jitter_seed`` the score gets Gaussian noise of deviation ``sigma``
    before clamping, to mimic model uncertainty repeatably.
    """
    feat = features(comments)
    x = base_score()
    if jitter_seed is not None:
        x = x + F.lit(sigma) * gaussian_noise(jitter_seed, F.col("event_id"))
    s = F.when(F.col("text_length") > 0, clamp01(x)).otherwise(F.lit(0.0))
    return feat.withColumn("toxicity_score", s).withColumn(
        "is_toxic", F.col("toxicity_score") > F.lit(TOXIC_SCORE)
    )


def summarize(grouped) -> DataFrame:
    """The per-group aggregates of a post summary (one pass, map-side combined)."""
    return grouped.agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.count_if(F.col("is_toxic")).alias("toxic_comments"),
        F.min("event_timestamp").alias("_first_ms"),
        F.max("event_timestamp").alias("_last_ms"),
    )


def post_windows(scored: DataFrame, time_col: str = "publish_time", window: str = WINDOW) -> DataFrame:
    """Every (post, tumbling window) with counts, ratio and flag.

    ``window_start``/``window_end`` are the least and greatest event times in
    the group as ISO text, not the window bounds.
    """
    return window_summaries(scored.withColumn("window", F.window(F.col(time_col), window)))


def window_summaries(scored: DataFrame) -> DataFrame:
    """``post_windows`` of comments that have their ``window``."""
    return to_notification(summarize(scored.groupBy("post_id", "window")))


def to_notification(agg: DataFrame) -> DataFrame:
    ratio = F.col("toxic_comments") / F.col("total_comments")
    return agg.select(
        "post_id",
        iso_from_millis(F.col("_first_ms")).alias("window_start"),
        iso_from_millis(F.col("_last_ms")).alias("window_end"),
        F.col("total_comments").cast("long").alias("total_comments"),
        F.col("toxic_comments").cast("long").alias("toxic_comments"),
        ratio.alias("toxicity_ratio"),
        (ratio > F.lit(FLAG_RATIO)).alias("flagged"),
    )


def flagged(windows: DataFrame) -> DataFrame:
    return windows.where(F.col("flagged"))


def event_day(ms_col: str = "event_timestamp") -> Column:
    return utc_day_from_millis(F.col(ms_col))


def keyword_counts(scored: DataFrame) -> DataFrame:
    """For each keyword: comments containing it and how many of those are toxic.

    One pass with a single global aggregate, then the 14 sums are unpivoted,
    so every keyword gets a row even when nothing matches.
    """
    flags = TX.keyword_flags(F.col("comment_text"))
    aggs = []
    for kw, flag in zip(TX.TOXIC_KEYWORDS, flags):
        aggs.append(F.count_if(flag).alias(f"c_{kw}"))
        aggs.append(F.count_if(flag & F.col("is_toxic")).alias(f"t_{kw}"))
    wide = scored.agg(*aggs)
    stack = ", ".join(f"'{kw}', c_{kw}, t_{kw}" for kw in TX.TOXIC_KEYWORDS)
    return wide.selectExpr(f"stack({len(TX.TOXIC_KEYWORDS)}, {stack}) AS (keyword, comments, toxic_comments)")


def version_toxicity(scored: DataFrame, reels: DataFrame) -> DataFrame:
    """Comments, toxic ones and their share for each version of a reel.

    ``scored`` has reel_id, publish_time and is_toxic; a comment belongs to the version that
    was live when it was published, if any.
    """
    versions = reels.select("reel_id", "updated_at").distinct()
    matched = as_of_join(scored, versions, "reel_id", at="publish_time", since="updated_at")
    counts = matched.where("version IS NOT NULL").groupBy("reel_id", "version.updated_at").agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("is_toxic").alias("toxic_comments")
    )
    number = F.row_number().over(Window.partitionBy("reel_id").orderBy("updated_at"))
    n, toxic = (F.coalesce(c, F.lit(0)) for c in ("comments", "toxic_comments"))
    return versions.withColumn("version", number).join(counts, ["reel_id", "updated_at"], "left").select(
        "reel_id", "updated_at", "version", n.alias("comments"), toxic.alias("toxic_comments"), (F.col("toxic_comments") / F.col("comments")).alias("toxicity_ratio")
    )
