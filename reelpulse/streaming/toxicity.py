"""Streaming toxicity flagging and side-table enrichment."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.timefmt import FIRST_MS, LAST_MS, ts_from_millis
from reelpulse.operators import model as MO
from reelpulse.operators import toxicity as TO
from reelpulse.schemas import COMMENT_FIELDS
from reelpulse.sources import messages as M
from reelpulse.sources import reels as R
from reelpulse.streaming.sources import closing_by_publish_time, dedupe_deliveries, once_per_window


def comments_stream(messages: DataFrame) -> DataFrame:
    """Valid comments, one per message."""
    return dedupe_deliveries(M.decode(messages, COMMENT_FIELDS))


def toxic_posts_stream(messages: DataFrame, window: str = TO.WINDOW, model: PipelineModel | None = None) -> DataFrame:
    """Flagged post windows on publish time, appended once each window closes.

    A trained ``model`` scores comments in place of the keyword heuristic.  That takes far
    longer than reading them, so they are first dealt out to all tasks, however few files
    they came in.

    The watermark on publish time has no delay: input arrives in publish
    order, and a window closes once a comment at or after its end is read.
    The flag filter sits above the aggregate, on an aggregate value, so it
    does not hold back the watermark.
    """
    dealt = messages.repartition("message_id") if model else messages
    comments = closing_by_publish_time(M.decode(dealt, COMMENT_FIELDS))
    scored = MO.predict(model, comments) if model else TO.score(comments)
    once = once_per_window(scored, F.window("publish_time", window), ["post_id", "event_timestamp", "is_toxic"])
    return TO.flagged(TO.window_summaries(once))


def toxic_posts_event_time_stream(
    messages: DataFrame, lateness: str = "10 minutes", window: str = TO.WINDOW, ahead: str = "1 hour"
) -> DataFrame:
    """Flagged post windows on the comments' event time.

    Comments that arrive more than ``lateness`` behind the latest event time
    seen are dropped, and each window is appended once the watermark passes
    its end.  Event times outside the timestamp range are dropped as unusable.  Those more than
    ``ahead`` of the publish time count as that far ahead, so that one client with a wrong
    clock doesn't close the windows of all others.
    """
    # One watermark per query: on event time, which also bounds the state
    # that drops redelivered copies (copies carry the same event time).
    decoded = M.decode(messages, COMMENT_FIELDS).withColumn(
        "_event_time", F.least(ts_from_millis(F.col("event_timestamp")), F.col("publish_time") + F.expr(f"INTERVAL {ahead}"))
    ).where("event_timestamp BETWEEN {} AND {}".format(FIRST_MS, LAST_MS))
    unique = decoded.withWatermark("_event_time", lateness).dropDuplicates(["message_id", "_event_time"])
    scored = TO.score(unique)
    return TO.flagged(TO.post_windows(scored, time_col="_event_time", window=window))


def dead_letters_stream(messages: DataFrame, fields=COMMENT_FIELDS) -> DataFrame:
    """Rejected messages with a reason, as a stream."""
    return M.dead_letters(dedupe_deliveries(messages), fields, deduplicate=False)


def comments_enriched_stream(messages: DataFrame, current_reels: DataFrame) -> DataFrame:
    """Stream-static left join of arriving comments with the reel snapshot."""
    return R.enrich(comments_stream(messages), current_reels)
