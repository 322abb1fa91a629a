"""Buzz detection: tell viewers when friends' interactions with a reel pile up.

Pipeline: decoded interactions -> quality filter -> fan-out over the friend
graph (one contribution per edge, the friend being the viewer) -> running
count per (viewer, reel) -> one notification per increment that leaves the
count at 2 or more.

The count is of contributions, not of distinct friends or of likes: a friend
commenting twice counts twice and a duplicated edge line counts twice.
``distinct_contributions`` gives the count of distinct friends instead.

Reports that need counts only start from ``contribution_groups``, and first alerts from
``first_two``: both let far fewer rows meet the friend graph than there are contributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import FIRST_MS, LAST_MS, iso_from_millis, iso_now, ts_from_millis
from reelpulse.operators.ordering import running_position
from reelpulse.operators.spread import spread_join
from reelpulse.operators.top import top_per_group

LIKE = "like"
COMMENT = "comment"
MIN_WATCH_MS = 2000
BUZZ_THRESHOLD = 2
# Width of the ordering buckets that split hot (viewer, reel) keys.
DEFAULT_BUCKET_MS = 3_600_000

# Order of contributions within a (viewer, reel): event time, then event id
# (code point order), then message id; duplicate edge lines tie and take
# consecutive places, broken by their line identity for determinism.
CONTRIBUTION_ORDER = ("event_timestamp", "event_id", "message_id", "source_file", "line_no")
DATED_ORDER = ("event_timestamp", "event_id", "message_id", "friendship_id")


def is_quality(event_type: Column, watch_time_ms: Column, min_watch_ms: int = MIN_WATCH_MS) -> Column:
    """Likes watched strictly longer than ``min_watch_ms``, and every comment.

    Case and white space matter: ``Like`` or ``like `` are other types.
    """
    return ((event_type == F.lit(LIKE)) & (watch_time_ms > F.lit(min_watch_ms))) | (
        event_type == F.lit(COMMENT)
    )


def quality_filter(interactions: DataFrame, min_watch_ms: int = MIN_WATCH_MS) -> DataFrame:
    return interactions.where(is_quality(F.col("event_type"), F.col("watch_time_ms"), min_watch_ms))


def fan_out(quality: DataFrame, edges: DataFrame) -> DataFrame:
    """One contribution per (quality interaction, edge of its actor).

    ``edges`` needs ``actor_id`` and ``friend_id`` and may carry
    ``source_file``/``line_no``.  A busy actor with many friends makes a large
    share of all contributions, so these are spread over many tasks.  Streams
    can't count ahead and take a plain join.
    Directed: an edge B -> A does not tell B about A's interactions.
    """
    e = edges.withColumnRenamed("friend_id", "viewer_id")
    return quality.join(e, "actor_id") if quality.isStreaming else spread_join(quality, e, "actor_id")


def dated_contributions(quality: DataFrame, friendships: DataFrame) -> DataFrame:
    """One contribution per quality interaction and friendship that lasts at its event time.

    A friendship begins at ``created_at`` and ends before ``removed_at``, if ever.  Each spell
    counts, also overlapping ones of one pair.
    """
    spells = friendships.select(
        "friendship_id", "actor_id", F.col("friend_id").alias("viewer_id"),
        *(F.ceil(F.unix_micros(c) / 1000).alias(f"_{c}") for c in ("created_at", "removed_at")),
    ).where("_removed_at IS NULL OR _removed_at > _created_at")
    lasts = "event_timestamp >= _created_at AND (_removed_at IS NULL OR event_timestamp < _removed_at)"
    return spread_join(quality, spells, "actor_id").where(lasts).select(
        "message_id", "friendship_id", "viewer_id", "reel_id", "actor_id", "event_id", "event_timestamp"
    )


def contributions(quality: DataFrame, edges: DataFrame) -> DataFrame:
    """Fan-out rows with the columns the buzz state needs."""
    return fan_out(quality, edges).select(
        "message_id", "source_file", "line_no", "viewer_id", "reel_id", "actor_id",
        "event_id", "event_timestamp",
    )


def contribution_groups(quality: DataFrame, edges: DataFrame) -> DataFrame:
    """Contributions counted by actor, viewer and reel, as ``times``.

    An actor's interactions with a reel and repeated edges are counted before they meet, so a
    busy actor makes a row for each reel and friend, not for each interaction and friend.
    """
    acts = quality.groupBy("actor_id", "reel_id").agg(F.count(F.lit(1)).alias("_acts"))
    lines = edges.groupBy("actor_id", "friend_id").agg(F.count(F.lit(1)).alias("_lines"))
    return fan_out(acts, lines).select("actor_id", "viewer_id", "reel_id", (F.col("_acts") * F.col("_lines")).alias("times"))


def running_counts(
    contribs: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS, order: tuple[str, ...] = CONTRIBUTION_ORDER
) -> DataFrame:
    """Every contribution with its 1-based position ``n`` in its (viewer, reel).

    This is the table form of the job's keyed running counter: position ``n``
    is the counter value right after the contribution is added.
    """
    bucket = F.floor(F.col("event_timestamp") / F.lit(bucket_ms))
    return running_position(
        contribs, ["viewer_id", "reel_id"], list(order), bucket, name="n"
    )


def first_two(quality: DataFrame, edges: DataFrame) -> DataFrame:
    """The first two contributions of each (viewer, reel), with their position ``n``: all that first alerts need.

    They are among each actor's first two interactions with the reel, so only these meet the edges.
    """
    order = ["event_timestamp", "event_id", "message_id"]
    early = top_per_group(quality.select("actor_id", "reel_id", *order), ["actor_id", "reel_id"], order, 2).drop("rank")
    contribs = fan_out(early, edges.select("actor_id", "friend_id"))
    return top_per_group(contribs, ["viewer_id", "reel_id"], order, 2).withColumnRenamed("rank", "n")


def notifications(
    counted: DataFrame, clock: str = "processing", threshold: int = BUZZ_THRESHOLD
) -> DataFrame:
    """One notification per increment that leaves the count at ``threshold`` or more.

    ``clock="processing"`` stamps the wall-clock emission time, as the live
    job does; ``clock="event"`` stamps the triggering contribution's event
    time so replays give identical rows.
    """
    stamp = iso_now() if clock == "processing" else iso_from_millis(F.col("event_timestamp"))
    return counted.where(F.col("n") >= F.lit(threshold)).select(
        "viewer_id",
        "reel_id",
        F.col("n").cast("int").alias("unique_friend_likes"),
        stamp.alias("buzz_session_ended_at"),
    )


def contribution_counts(contribs: DataFrame, n: Column | None = None) -> DataFrame:
    """The final count ``n`` of each (viewer, reel): of rows, or else this aggregate.

    Rows of ``contribution_groups`` are distinct friends, and their ``times`` sum to contributions.
    """
    return contribs.groupBy("viewer_id", "reel_id").agg((F.count(F.lit(1)) if n is None else n).alias("n"))


def each_count(counts: DataFrame, first: Column, *keep: str) -> DataFrame:
    """A row with these columns for each ``unique_friend_likes`` from ``first`` to ``n``.

    Large counts unfold in chunks, not as one array.
    """
    chunk = 10_000
    return (
        counts.where(F.col("n") >= first)
        .select(*keep, "n", F.explode(F.sequence(first.cast("long"), F.col("n"), F.lit(chunk).cast("long"))).alias("_from"))
        .select(*keep, F.explode(F.sequence("_from", F.least("n", F.col("_from") + (chunk - 1)))).alias("_n"))
        .select(*keep, F.col("_n").cast("int").alias("unique_friend_likes"))
    )


def count_notifications(counts: DataFrame, threshold: int = BUZZ_THRESHOLD) -> DataFrame:
    """The notifications that a live job has sent once a key's count is ``n``.

    The counter passes every value up to n, so the rows follow from n alone and no
    contribution needs its place.
    """
    notes = each_count(counts, F.lit(threshold), "viewer_id", "reel_id")
    return notes.withColumn("buzz_session_ended_at", iso_now())


def hourly_notifications(contribs: DataFrame) -> DataFrame:
    """Notifications per reel and UTC hour of the events that trigger them.

    All contributions of a key but its earliest trigger one, so counts per hour tell, less
    one in the first hour; no contribution needs its place.  Times outside the years 1 to
    9999 share a null hour.
    """
    hour_ms = 3_600_000
    key = Window.partitionBy("viewer_id", "reel_id")
    hour = F.expr(f"event_timestamp div {hour_ms} - IF(event_timestamp % {hour_ms} < 0, 1, 0)")
    per_viewer = (
        contribs.groupBy("viewer_id", "reel_id", hour.alias("_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n", F.col("n") - F.when(F.col("_hour") == F.min("_hour").over(key), 1).otherwise(0))
        # Hours of extreme times don't fit in milliseconds, so the bounds are compared in hours.
        .withColumn("hour", F.when(F.col("_hour").between(FIRST_MS // hour_ms, LAST_MS // hour_ms), F.timestamp_seconds(F.col("_hour") * 3600)))
        .groupBy("reel_id", "hour", "viewer_id")
        .agg(F.sum("n").alias("n"))
        .where("n > 0")
    )
    return per_viewer.groupBy("reel_id", "hour").agg(
        F.sum("n").alias("notifications"), F.count(F.lit(1)).alias("viewers"), F.max("n").alias("max_per_viewer")
    )


def conversions(counted: DataFrame, interactions: DataFrame) -> DataFrame:
    """Per reel, the notified viewers and how many interacted with it before or only after that.

    ``counted`` has running counts; a viewer is notified when theirs reaches two.
    """
    own = interactions.groupBy(F.col("actor_id").alias("viewer_id"), "reel_id").agg(F.min("event_timestamp").alias("_own"))
    alerts = counted.where(F.col("n") == BUZZ_THRESHOLD).select("viewer_id", "reel_id", F.col("event_timestamp").alias("_alert"))
    per_reel = alerts.join(own, ["viewer_id", "reel_id"], "left").groupBy("reel_id").agg(
        F.count(F.lit(1)).alias("notified"),
        F.count_if(F.col("_own") <= F.col("_alert")).alias("already_engaged"),
        F.count_if(F.col("_own") > F.col("_alert")).alias("converted"),
    )
    open_to_it = F.nullif(F.col("notified") - F.col("already_engaged"), F.lit(0))
    return per_reel.withColumn("conversion_ratio", F.col("converted") / open_to_it)


def alert_line(viewer: Column, count: Column, reel: Column) -> Column:
    """The human-readable alert of one notification."""
    return F.format_string(
        "BUZZ ALERT: User %s has %s friends who interacted with reel %s", viewer, count, reel
    )


def alert_lines(notes: DataFrame) -> DataFrame:
    return notes.select(
        alert_line(F.col("viewer_id"), F.col("unique_friend_likes").cast("string"), F.col("reel_id")).alias("line")
    )


def distinct_contributions(contribs: DataFrame) -> DataFrame:
    """Keep only each actor's first contribution to a (viewer, reel).

    Later interactions of the same actor and duplicate edge lines add
    nothing; the notification count then counts distinct friends.  Only the
    number of distinct actors matters for the rows produced, so one row per
    (viewer, reel, actor) is kept - an aggregate with map-side combine.
    """
    return contribs.groupBy("viewer_id", "reel_id", "actor_id").agg(
        F.min(F.struct(*[F.col(c) for c in CONTRIBUTION_ORDER])).alias("_first")
    ).select("viewer_id", "reel_id", "actor_id", "_first.*")


def first_alerts(counted: DataFrame) -> DataFrame:
    """The contribution that first brought each key to two, and its two actors."""
    firsts = counted.where(F.col("n") <= 2)
    return firsts.groupBy("viewer_id", "reel_id").agg(
        F.count(F.lit(1)).alias("_k"),
        F.max(F.when(F.col("n") == 2, F.col("event_id"))).alias("alert_event_id"),
        F.max(F.when(F.col("n") == 2, F.col("event_timestamp"))).alias("_alert_ms"),
        F.max(F.when(F.col("n") == 1, F.col("actor_id"))).alias("first_actor_id"),
        F.max(F.when(F.col("n") == 2, F.col("actor_id"))).alias("second_actor_id"),
    ).where(F.col("_k") == 2).select(
        "viewer_id", "reel_id", "alert_event_id",
        ts_from_millis(F.col("_alert_ms")).alias("alert_time"),
        "first_actor_id", "second_actor_id",
    )
