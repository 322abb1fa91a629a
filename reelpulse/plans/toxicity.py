"""Comment toxicity queries: features, scores, post windows and the reports
built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import ts_from_millis
from reelpulse.operators import toxicity as TO
from reelpulse.plans.messages import decode_comments
from reelpulse.plans.reels import current_reels
from reelpulse.plans.sqlparts import POST_WINDOWS_CTE, REELS_LATEST_CTE, SCORED_COMMENTS_CTE
from reelpulse.session import ensure_checkpoint_dir
from reelpulse.sources.tables import REELS, read_table

FEATURE_COLUMNS = [
    "message_id", "event_id", "post_id", "text_length", "keyword_hits", "uppercase_count",
    "exclamation_count", "caps_ratio", "exclamation_ratio", "keyword_score",
]
SCORE_COLUMNS = [
    "message_id", "event_id", "event_timestamp", "publish_time", "user_id", "post_id",
    "toxicity_score", "is_toxic",
]


def comment_toxicity_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-comment inputs of the heuristic."""
    return TO.features(decode_comments(spark, warehouse)).select(*FEATURE_COLUMNS)


COMMENT_TOXICITY_FEATURES_SQL = f"""WITH {SCORED_COMMENTS_CTE}
SELECT {', '.join(FEATURE_COLUMNS)} FROM comment_features"""


def scored_comments(spark: SparkSession, warehouse: str, jitter_seed: int | None = None) -> DataFrame:
    return TO.score(decode_comments(spark, warehouse), jitter_seed=jitter_seed)


def comment_toxicity_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every valid comment with its heuristic score and toxic mark."""
    return scored_comments(spark, warehouse).select(*SCORE_COLUMNS)


COMMENT_TOXICITY_SCORES_SQL = f"""WITH {SCORED_COMMENTS_CTE}
SELECT {', '.join(SCORE_COLUMNS)} FROM toxicity"""


def comment_toxicity_jitter(spark: SparkSession, warehouse: str, seed: int = 42) -> DataFrame:
    """Scores with repeatable Gaussian noise (sigma 0.1) before clamping."""
    return scored_comments(spark, warehouse, jitter_seed=seed).select(*SCORE_COLUMNS)


def post_toxicity_windows(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every post and 5-minute publish-time window with counts, ratio and flag."""
    return TO.post_windows(scored_comments(spark, warehouse))


POST_TOXICITY_WINDOWS_SQL = f"""WITH {POST_WINDOWS_CTE}
SELECT * FROM post_windows"""


def toxic_posts(spark: SparkSession, warehouse: str) -> DataFrame:
    """The toxicity job in batch: flagged post windows only."""
    return TO.flagged(post_toxicity_windows(spark, warehouse))


TOXIC_POSTS_SQL = f"""WITH {POST_WINDOWS_CTE}
SELECT * FROM post_windows WHERE flagged"""


def toxic_posts_event_time(spark: SparkSession, warehouse: str) -> DataFrame:
    """Flagged post windows on the comments' own event time (replayable)."""
    scored = scored_comments(spark, warehouse).withColumn(
        "_event_time", ts_from_millis(F.col("event_timestamp"))
    ).where(F.col("_event_time").isNotNull())
    return TO.flagged(TO.post_windows(scored, time_col="_event_time"))


TOXIC_POSTS_EVENT_TIME_SQL = f"""WITH {SCORED_COMMENTS_CTE},
  w AS (
    SELECT post_id,
      strftime(make_timestamp(min(event_timestamp) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS window_start,
      strftime(make_timestamp(max(event_timestamp) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS window_end,
      count(*)::BIGINT AS total_comments, count_if(is_toxic)::BIGINT AS toxic_comments,
      count_if(is_toxic)::DOUBLE / count(*) AS toxicity_ratio,
      count_if(is_toxic)::DOUBLE / count(*) > 3e-1 AS flagged
    FROM toxicity GROUP BY post_id, floor(event_timestamp / 300000))
SELECT * FROM w WHERE flagged"""


def post_toxicity_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    """Daily toxicity per post by UTC event date."""
    scored = scored_comments(spark, warehouse)
    agg = scored.groupBy("post_id", TO.event_day().alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("is_toxic").alias("toxic_comments"),
        F.count_distinct("user_id").alias("commenters"),
    )
    return agg.select(
        "post_id", "day", "comments", "toxic_comments",
        (F.col("toxic_comments") / F.col("comments")).alias("toxicity_ratio"), "commenters",
    )


POST_TOXICITY_DAILY_SQL = f"""WITH {SCORED_COMMENTS_CTE}
SELECT post_id, CAST(make_timestamp(event_timestamp * 1000) AS DATE) AS day, count(*)::BIGINT AS comments,
       count_if(is_toxic)::BIGINT AS toxic_comments, count_if(is_toxic)::DOUBLE / count(*) AS toxicity_ratio,
       count(DISTINCT user_id)::BIGINT AS commenters
FROM toxicity GROUP BY 1, 2"""


def toxic_commenters(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per commenter: comments, toxic ones, ratio, posts and worst score."""
    agg = scored_comments(spark, warehouse).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if("is_toxic").alias("toxic_comments"),
        F.count_distinct("post_id").alias("posts"),
        F.max("toxicity_score").alias("max_score"),
    )
    return agg.select(
        "user_id", "comments", "toxic_comments",
        (F.col("toxic_comments") / F.col("comments")).alias("toxicity_ratio"), "posts", "max_score",
    )


TOXIC_COMMENTERS_SQL = f"""WITH {SCORED_COMMENTS_CTE}
SELECT user_id, count(*)::BIGINT AS comments, count_if(is_toxic)::BIGINT AS toxic_comments,
       count_if(is_toxic)::DOUBLE / count(*) AS toxicity_ratio, count(DISTINCT post_id)::BIGINT AS posts,
       max(toxicity_score) AS max_score
FROM toxicity GROUP BY user_id"""


def keyword_hit_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per keyword: comments containing it and how many are toxic (14 rows)."""
    return TO.keyword_counts(scored_comments(spark, warehouse))


KEYWORD_HIT_COUNTS_SQL = f"""WITH {SCORED_COMMENTS_CTE},
  kw(keyword) AS (VALUES ('hate'), ('stupid'), ('idiot'), ('moron'), ('kill'), ('die'), ('worst'),
                         ('terrible'), ('awful'), ('disgusting'), ('pathetic'), ('loser'), ('trash'), ('garbage'))
SELECT keyword, count(t.message_id)::BIGINT AS comments, count_if(t.is_toxic)::BIGINT AS toxic_comments
FROM kw LEFT JOIN toxicity t ON contains(lower(t.comment_text), kw.keyword)
GROUP BY keyword"""


def creator_toxicity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Toxicity received per creator, over comments on their known reels."""
    owners = current_reels(spark, warehouse).select(F.col("reel_id").alias("post_id"), "author_id")
    # Windows hold all that is needed, so comments are decoded and scored once.
    per_post = post_toxicity_windows(spark, warehouse).groupBy("post_id").agg(
        F.sum("total_comments").alias("comments"), F.sum("toxic_comments").alias("toxic_comments"), F.count_if("flagged").alias("flagged_windows")
    )
    per_author = per_post.join(owners, "post_id").groupBy("author_id").agg(
        F.sum("comments").alias("comments"), F.sum("toxic_comments").alias("toxic_comments"),
        F.count(F.lit(1)).alias("posts"), F.sum("flagged_windows").alias("flagged_windows"),
    )
    return per_author.select(
        "author_id", "comments", "toxic_comments", (F.col("toxic_comments") / F.col("comments")).alias("toxicity_ratio"), "posts", "flagged_windows"
    )


CREATOR_TOXICITY_SQL = f"""WITH {POST_WINDOWS_CTE}, {REELS_LATEST_CTE},
  c AS (SELECT r.author_id, count(*) AS comments, count_if(t.is_toxic) AS toxic_comments,
               count(DISTINCT t.post_id) AS posts
        FROM toxicity t JOIN reels_latest r ON r.reel_id = t.post_id GROUP BY r.author_id),
  f AS (SELECT r.author_id, count(*) AS flagged_windows
        FROM post_windows w JOIN reels_latest r ON r.reel_id = w.post_id WHERE w.flagged GROUP BY r.author_id)
SELECT c.author_id, c.comments::BIGINT AS comments, c.toxic_comments::BIGINT AS toxic_comments,
       c.toxic_comments::DOUBLE / c.comments AS toxicity_ratio, c.posts::BIGINT AS posts,
       coalesce(f.flagged_windows, 0)::BIGINT AS flagged_windows
FROM c LEFT JOIN f USING (author_id)"""


def creator_toxicity_daily(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per creator and UTC day of publishing: comments on their reels, toxic share and flagged windows.

    Five-minute windows never span two days, so days are summed from them.
    """
    windows = scored_comments(spark, warehouse).groupBy("post_id", F.window("publish_time", TO.WINDOW).alias("window")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_if("is_toxic").alias("toxic_comments")
    )
    owners = current_reels(spark, warehouse).select(F.col("reel_id").alias("post_id"), "author_id")
    days = windows.join(owners, "post_id").groupBy("author_id", F.to_date("window.start").alias("day")).agg(
        F.sum("comments").alias("comments"),
        F.sum("toxic_comments").alias("toxic_comments"),
        F.count_if(F.col("toxic_comments") / F.col("comments") > TO.FLAG_RATIO).alias("flagged_windows"),
    )
    ratio = (F.col("toxic_comments") / F.col("comments")).alias("toxicity_ratio")
    return days.select("author_id", "day", "comments", "toxic_comments", ratio, "flagged_windows")


CREATOR_TOXICITY_DAILY_SQL = f"""WITH {SCORED_COMMENTS_CTE}, {REELS_LATEST_CTE},
  t AS (SELECT r.author_id, c.post_id, CAST(c.publish_time AS DATE) AS day, c.is_toxic,
               time_bucket(INTERVAL 5 MINUTE, c.publish_time) AS part
        FROM toxicity c JOIN reels_latest r ON r.reel_id = c.post_id),
  f AS (SELECT author_id, day, post_id, part FROM t GROUP BY ALL HAVING count_if(is_toxic)::DOUBLE / count(*) > 3e-1),
  w AS (SELECT author_id, day, count(*) AS flagged_windows FROM f GROUP BY ALL)
SELECT t.author_id, t.day, count(*)::BIGINT AS comments, count_if(is_toxic)::BIGINT AS toxic_comments,
       count_if(is_toxic)::DOUBLE / count(*) AS toxicity_ratio, coalesce(any_value(flagged_windows), 0)::BIGINT AS flagged_windows
FROM t LEFT JOIN w USING (author_id, day) GROUP BY t.author_id, t.day"""


def reel_version_toxicity(spark: SparkSession, warehouse: str) -> DataFrame:
    """Comments and toxic share of every reel version while it was live."""
    ensure_checkpoint_dir(spark)
    scored = scored_comments(spark, warehouse).select(F.col("post_id").alias("reel_id"), "publish_time", "is_toxic").checkpoint()
    return TO.version_toxicity(scored, read_table(spark, warehouse, REELS))


REEL_VERSION_TOXICITY_SQL = f"""WITH {SCORED_COMMENTS_CTE},
  v AS (SELECT DISTINCT reel_id, updated_at FROM reels),
  live AS (SELECT reel_id, updated_at, row_number() OVER w AS version, lead(updated_at) OVER w AS ends
           FROM v WINDOW w AS (PARTITION BY reel_id ORDER BY updated_at))
SELECT v.reel_id, v.updated_at, v.version::INTEGER AS version, count(c.message_id) AS comments,
       coalesce(count_if(c.is_toxic), 0)::BIGINT AS toxic_comments, count_if(c.is_toxic) / nullif(count(c.message_id), 0) AS toxicity_ratio
FROM live v LEFT JOIN toxicity c
  ON c.post_id = v.reel_id AND c.publish_time >= v.updated_at AND (v.ends IS NULL OR c.publish_time < v.ends)
GROUP BY ALL"""
