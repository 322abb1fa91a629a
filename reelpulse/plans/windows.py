"""Sliding-window and session-window queries over quality interactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import windows as W
from reelpulse.plans.buzz import quality_interactions
from reelpulse.plans.sqlparts import QUALITY_INTERACTIONS_CTE


def reel_activity_sliding(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality interactions per reel in 60-minute windows every 15 minutes."""
    return W.sliding_activity(quality_interactions(spark, warehouse))


REEL_ACTIVITY_SLIDING_SQL = f"""WITH {QUALITY_INTERACTIONS_CTE},
  starts AS (SELECT q.*, time_bucket(INTERVAL 15 MINUTE, publish_time) - INTERVAL (k * 15) MINUTE AS ws
             FROM quality_interactions q, range(0, 4) r(k))
SELECT reel_id, ws AS window_start, ws + INTERVAL 60 MINUTE AS window_end, count(*)::BIGINT AS interactions,
       count_if(event_type = 'like')::BIGINT AS likes, count_if(event_type = 'comment')::BIGINT AS comments,
       count(DISTINCT actor_id)::BIGINT AS actors
FROM starts GROUP BY reel_id, ws"""


def actor_sessions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Sessions of quality interactions per actor, split by > 30 minutes of silence."""
    return W.sessions(quality_interactions(spark, warehouse))


ACTOR_SESSIONS_SQL = f"""WITH {QUALITY_INTERACTIONS_CTE},
  g AS (SELECT *, CASE WHEN publish_time - lag(publish_time) OVER (PARTITION BY actor_id ORDER BY publish_time)
                       <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new_session FROM quality_interactions),
  s AS (SELECT *, sum(new_session) OVER (PARTITION BY actor_id ORDER BY publish_time
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT actor_id, min(publish_time) AS session_start, max(publish_time) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS interactions, count(DISTINCT reel_id)::BIGINT AS reels
FROM s GROUP BY actor_id, sid"""
