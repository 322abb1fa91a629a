"""Buzz detection queries: quality filter, friend fan-out, running counts,
notifications and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import ts_from_millis
from reelpulse.operators import buzz as B
from reelpulse.operators import cascades as CA
from reelpulse.plans.messages import decode_interactions
from reelpulse.plans.sqlparts import FANOUT_CTE, QUALITY_INTERACTIONS_CTE, RUNNING_COUNTS_CTE, GRAPH_EDGES_CTE
from reelpulse.schemas import INTERACTION_FIELDS
from reelpulse.session import ensure_checkpoint_dir
from reelpulse.sources import graph as G
from reelpulse.sources import messages as M
from reelpulse.sources.tables import FRIENDSHIPS, GRAPH_LINES, INTERACTIONS, read_table


def quality_interactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Decoded interactions that pass the quality filter, one per message.

    The filter runs before de-duplication so that only surviving rows are
    shuffled.
    """
    raw = read_table(spark, warehouse, INTERACTIONS)
    return M.dedupe(B.quality_filter(M.decode(raw, INTERACTION_FIELDS)))


QUALITY_INTERACTIONS_SQL = f"""WITH {QUALITY_INTERACTIONS_CTE}
SELECT * FROM quality_interactions"""


def graph_edges(spark: SparkSession, warehouse: str) -> DataFrame:
    return G.parse_edges(read_table(spark, warehouse, GRAPH_LINES))


def friend_fanout(spark: SparkSession, warehouse: str) -> DataFrame:
    """One contribution per quality interaction and edge of its actor."""
    return B.contributions(quality_interactions(spark, warehouse), graph_edges(spark, warehouse))


def _contribution_groups(spark: SparkSession, warehouse: str) -> DataFrame:
    return B.contribution_groups(quality_interactions(spark, warehouse), graph_edges(spark, warehouse))


FRIEND_FANOUT_SQL = f"""WITH {FANOUT_CTE}
SELECT * FROM friend_fanout"""


def buzz_running_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every contribution with its running position for its viewer and reel."""
    counted = B.running_counts(friend_fanout(spark, warehouse))
    return counted.select(
        "viewer_id", "reel_id", "n", "actor_id", "event_id", "message_id", "event_timestamp"
    )


BUZZ_RUNNING_COUNTS_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT viewer_id, reel_id, n::INTEGER AS n, actor_id, event_id, message_id, event_timestamp
FROM buzz_running"""


def buzz_notifications(spark: SparkSession, warehouse: str) -> DataFrame:
    """The whole buzz job in batch: one notification per increment reaching 2+."""
    return B.count_notifications(B.contribution_counts(_contribution_groups(spark, warehouse), F.sum("times")))


def buzz_notifications_event_clock(spark: SparkSession, warehouse: str) -> DataFrame:
    """Buzz notifications stamped with the triggering event's time (replayable)."""
    return B.notifications(B.running_counts(friend_fanout(spark, warehouse)), clock="event")


BUZZ_NOTIFICATIONS_EVENT_CLOCK_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT viewer_id, reel_id, n::INTEGER AS unique_friend_likes,
       strftime(make_timestamp(event_timestamp * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS buzz_session_ended_at
FROM buzz_running WHERE n >= 2"""


def buzz_alert_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """One human-readable alert line per buzz notification."""
    return B.alert_lines(buzz_notifications(spark, warehouse))


BUZZ_ALERT_LINES_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT 'BUZZ ALERT: User ' || viewer_id || ' has ' || n || ' friends who interacted with reel ' || reel_id AS line
FROM buzz_running WHERE n >= 2"""


def buzz_distinct_friends(spark: SparkSession, warehouse: str) -> DataFrame:
    """Buzz counting distinct friends: rows 2..d for a key reached by d actors."""
    return B.count_notifications(B.contribution_counts(_contribution_groups(spark, warehouse)))


BUZZ_DISTINCT_FRIENDS_SQL = f"""WITH {FANOUT_CTE},
  d AS (SELECT viewer_id, reel_id, count(DISTINCT actor_id) AS k FROM friend_fanout GROUP BY 1, 2)
SELECT viewer_id, reel_id, g.n::INTEGER AS unique_friend_likes
FROM d, LATERAL (SELECT unnest(range(2, k + 1)) AS n) g"""


def buzz_first_alerts(spark: SparkSession, warehouse: str) -> DataFrame:
    """For each key that buzzes, the event that first brought it to two."""
    return B.first_alerts(B.first_two(quality_interactions(spark, warehouse), graph_edges(spark, warehouse)))


BUZZ_FIRST_ALERTS_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT a.viewer_id, a.reel_id, b.event_id AS alert_event_id,
       make_timestamp(b.event_timestamp * 1000) AS alert_time,
       a.actor_id AS first_actor_id, b.actor_id AS second_actor_id
FROM buzz_running a JOIN buzz_running b
  ON a.viewer_id = b.viewer_id AND a.reel_id = b.reel_id AND a.n = 1 AND b.n = 2"""


def _notified(spark: SparkSession, warehouse: str, by: str, other: str) -> DataFrame:
    """Totals of notifications by one side of the (viewer, reel) counts: a count of n sends n - 1."""
    counts = B.contribution_counts(_contribution_groups(spark, warehouse), F.sum("times")).where(F.col("n") >= B.BUZZ_THRESHOLD)
    return counts.groupBy(by).agg(
        F.count(F.lit(1)).alias(other), F.sum(F.col("n") - 1).alias("notifications"), F.max("n").cast("int").alias("max_count")
    )


def buzz_by_reel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per reel: viewers notified, notifications sent and the highest count."""
    return _notified(spark, warehouse, "reel_id", "viewers")


BUZZ_BY_REEL_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT reel_id, count(DISTINCT viewer_id)::BIGINT AS viewers, count(*)::BIGINT AS notifications,
       max(n)::INTEGER AS max_count
FROM buzz_running WHERE n >= 2 GROUP BY reel_id"""


def viewer_buzz_inbox(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per viewer: buzzing reels and notifications received."""
    return _notified(spark, warehouse, "viewer_id", "reels")


VIEWER_BUZZ_INBOX_SQL = f"""WITH {RUNNING_COUNTS_CTE}
SELECT viewer_id, count(DISTINCT reel_id)::BIGINT AS reels, count(*)::BIGINT AS notifications,
       max(n)::INTEGER AS max_count
FROM buzz_running WHERE n >= 2 GROUP BY viewer_id"""


def unknown_actor_interactions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Quality interactions whose actor has no outgoing edge in the graph."""
    actors = graph_edges(spark, warehouse).select("actor_id")
    return quality_interactions(spark, warehouse).join(actors, "actor_id", "left_anti").select(
        "message_id", "publish_time", "event_id", "event_timestamp", "event_type",
        "actor_id", "reel_id", "author_id", "watch_time_ms", "surface",
    )


UNKNOWN_ACTOR_INTERACTIONS_SQL = f"""WITH {QUALITY_INTERACTIONS_CTE}, {GRAPH_EDGES_CTE}
SELECT * FROM quality_interactions q
WHERE NOT EXISTS (SELECT 1 FROM graph_edges e WHERE e.actor_id = q.actor_id)"""


def viewer_reel_contributions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Final buzz state per (viewer, reel), including single contributions."""
    fan = friend_fanout(spark, warehouse)
    return fan.groupBy("viewer_id", "reel_id").agg(
        F.count(F.lit(1)).alias("contributions"),
        F.count_distinct("actor_id").alias("distinct_actors"),
        ts_from_millis(F.min("event_timestamp")).alias("first_time"),
        ts_from_millis(F.max("event_timestamp")).alias("last_time"),
    )


VIEWER_REEL_CONTRIBUTIONS_SQL = f"""WITH {FANOUT_CTE}
SELECT viewer_id, reel_id, count(*)::BIGINT AS contributions, count(DISTINCT actor_id)::BIGINT AS distinct_actors,
       make_timestamp(min(event_timestamp) * 1000) AS first_time, make_timestamp(max(event_timestamp) * 1000) AS last_time
FROM friend_fanout GROUP BY 1, 2"""


def reel_friend_reach(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per reel: quality interactions, their actors, fan-out rows and viewers."""
    ensure_checkpoint_dir(spark)
    # Both counts start from these pairs, which are stored so that messages are decoded once.
    by_actor = quality_interactions(spark, warehouse).groupBy("reel_id", "actor_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    per_reel = by_actor.groupBy("reel_id").agg(F.sum("n").alias("interactions"), F.count(F.lit(1)).alias("actors"))
    reach = B.fan_out(by_actor, graph_edges(spark, warehouse).select("actor_id", "friend_id")).groupBy("reel_id").agg(
        F.sum("n").alias("contributions"), F.count_distinct("viewer_id").alias("viewers")
    )
    none = F.lit(0).cast("long")
    return per_reel.join(reach, "reel_id", "left").select(
        "reel_id", "interactions", "actors", F.coalesce("contributions", none).alias("contributions"), F.coalesce("viewers", none).alias("viewers")
    )


REEL_FRIEND_REACH_SQL = f"""WITH {FANOUT_CTE},
  r AS (SELECT reel_id, count(*) AS interactions, count(DISTINCT actor_id) AS actors FROM quality_interactions GROUP BY 1),
  f AS (SELECT reel_id, count(*) AS contributions, count(DISTINCT viewer_id) AS viewers FROM friend_fanout GROUP BY 1)
SELECT r.reel_id, r.interactions::BIGINT AS interactions, r.actors::BIGINT AS actors,
       coalesce(f.contributions, 0)::BIGINT AS contributions, coalesce(f.viewers, 0)::BIGINT AS viewers
FROM r LEFT JOIN f USING (reel_id)"""


def buzz_notifications_dated_graph(spark: SparkSession, warehouse: str) -> DataFrame:
    """Buzz notifications to those who were the actor's friends when the interaction happened."""
    friendships = read_table(spark, warehouse, FRIENDSHIPS)
    contribs = B.dated_contributions(quality_interactions(spark, warehouse), friendships)
    return B.notifications(B.running_counts(contribs, order=B.DATED_ORDER), clock="event")


BUZZ_NOTIFICATIONS_DATED_GRAPH_SQL = f"""WITH {QUALITY_INTERACTIONS_CTE},
  c AS (SELECT f.friend_id AS viewer_id, q.reel_id, q.event_timestamp AS ms, row_number() OVER (
               PARTITION BY f.friend_id, q.reel_id ORDER BY q.event_timestamp) AS n
        FROM quality_interactions q JOIN friendships f ON f.actor_id = q.actor_id
         AND epoch_us(f.created_at) <= q.event_timestamp::HUGEINT * 1000
         AND (f.removed_at IS NULL OR q.event_timestamp::HUGEINT * 1000 < epoch_us(f.removed_at)))
SELECT viewer_id, reel_id, n::INTEGER AS unique_friend_likes,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS buzz_session_ended_at
FROM c WHERE n >= 2"""


def buzz_notifications_hourly(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per reel and hour of the triggering event: notifications, viewers and the most that one viewer gets."""
    acts = quality_interactions(spark, warehouse).select("actor_id", "reel_id", "event_timestamp")
    return B.hourly_notifications(B.fan_out(acts, graph_edges(spark, warehouse).select("actor_id", "friend_id")))


BUZZ_NOTIFICATIONS_HOURLY_SQL = f"""WITH {RUNNING_COUNTS_CTE},
  v AS (SELECT reel_id, viewer_id, date_trunc('hour', make_timestamp(event_timestamp * 1000)) AS hour, count(*) AS n
        FROM buzz_running WHERE n >= 2 GROUP BY ALL)
SELECT reel_id, hour, sum(n)::BIGINT AS notifications, count(*)::BIGINT AS viewers, max(n)::BIGINT AS max_per_viewer
FROM v GROUP BY ALL"""


def buzz_conversion_by_reel(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per reel, how many notified viewers first interacted with it after their first notification."""
    counted = B.first_two(quality_interactions(spark, warehouse), graph_edges(spark, warehouse))
    return B.conversions(counted, decode_interactions(spark, warehouse))


BUZZ_CONVERSION_BY_REEL_SQL = f"""WITH {RUNNING_COUNTS_CTE},
  own AS (SELECT actor_id, reel_id, min(event_timestamp) AS first FROM decoded_interactions GROUP BY ALL),
  v AS (SELECT b.reel_id, o.first <= b.event_timestamp AS before
        FROM buzz_running b LEFT JOIN own o ON o.actor_id = b.viewer_id AND o.reel_id = b.reel_id WHERE b.n = 2)
SELECT reel_id, count(*)::BIGINT AS notified, count(*) FILTER (before)::BIGINT AS already_engaged,
       count(*) FILTER (NOT before)::BIGINT AS converted,
       count(*) FILTER (NOT before)::DOUBLE / nullif(count(*) - count(*) FILTER (before), 0) AS conversion_ratio
FROM v GROUP BY reel_id"""


def reel_cascades(spark: SparkSession, warehouse: str) -> DataFrame:
    """How far each reel travels from friend to friend: adopters, seeds, depth and largest cascade."""
    adopted = CA.adoptions(quality_interactions(spark, warehouse))
    return CA.cascade_sizes(CA.seeds_and_depths(CA.sources(adopted, graph_edges(spark, warehouse))))


REEL_CASCADES_SQL = f"""WITH RECURSIVE {QUALITY_INTERACTIONS_CTE}, {GRAPH_EDGES_CTE},
  adopted AS (SELECT reel_id, actor_id, min(publish_time) AS t FROM quality_interactions GROUP BY ALL),
  links AS (SELECT DISTINCT actor_id, friend_id FROM graph_edges WHERE actor_id <> friend_id),
  sourced AS (SELECT a.reel_id, a.actor_id, s.actor_id AS source_id FROM adopted a
              JOIN links l ON l.friend_id = a.actor_id JOIN adopted s ON s.reel_id = a.reel_id AND s.actor_id = l.actor_id AND s.t < a.t
              QUALIFY row_number() OVER (PARTITION BY a.reel_id, a.actor_id ORDER BY s.t DESC, s.actor_id) = 1),
  traced AS (SELECT reel_id, actor_id, actor_id AS seed_id, 0 AS depth FROM adopted
             WHERE (reel_id, actor_id) NOT IN (SELECT (reel_id, actor_id) FROM sourced)
             UNION ALL
             SELECT s.reel_id, s.actor_id, t.seed_id, t.depth + 1 FROM traced t JOIN sourced s ON s.reel_id = t.reel_id AND s.source_id = t.actor_id),
  by_seed AS (SELECT reel_id, seed_id, count(*) AS n, max(depth) AS depth FROM traced GROUP BY ALL)
SELECT reel_id, sum(n)::BIGINT AS adopters, count(*) AS seeds, max(depth) AS max_depth, max(n) AS largest_cascade FROM by_seed GROUP BY reel_id"""
