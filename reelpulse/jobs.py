"""The production jobs in batch: read one load of messages, append the results.

Output folders are created when missing.  A run appends everything its messages lead to,
so each load should be run once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators import audience as AU
from reelpulse.operators import buzz as B
from reelpulse.operators import toxicity as TO
from reelpulse.schemas import COMMENT_FIELDS, INTERACTION_FIELDS
from reelpulse.session import ensure_checkpoint_dir, use_utc
from reelpulse.sources import graph as G
from reelpulse.sources import messages as M
from reelpulse.sources import reels as R


def append(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def run_buzz_job(
    messages: DataFrame, graph_lines: DataFrame, output: str, alert_log: str | None = None, dead_letters: str | None = None
) -> None:
    """Append buzz notifications to ``output``, their alert lines to a text log, rejected messages to ``dead_letters``."""
    use_utc(messages.sparkSession)
    quality = M.dedupe(B.quality_filter(M.decode(messages, INTERACTION_FIELDS)))
    notes = B.count_notifications(B.contribution_counts(B.contribution_groups(quality, G.parse_edges(graph_lines)), F.sum("times")))
    _append_notifications(notes, output, alert_log)
    if dead_letters:
        append(M.interaction_dead_letters(messages), dead_letters)


def run_dated_buzz_job(messages: DataFrame, friendships: DataFrame, output: str, alert_log: str | None = None) -> None:
    """``run_buzz_job`` for past messages: tells those who were the actor's friends at the time, and stamps event times."""
    use_utc(messages.sparkSession)
    quality = M.dedupe(B.quality_filter(M.decode(messages, INTERACTION_FIELDS)))
    notes = B.notifications(B.running_counts(B.dated_contributions(quality, friendships), order=B.DATED_ORDER), clock="event")
    _append_notifications(notes, output, alert_log)


def _append_notifications(notes: DataFrame, output: str, alert_log: str | None) -> None:
    """Append notifications and their alert lines; with both to write, the notifications are computed once."""
    if not alert_log:
        append(notes, output)
        return
    ensure_checkpoint_dir(notes.sparkSession)
    stored = notes.checkpoint()
    append(stored, output)
    B.alert_lines(stored).write.mode("append").text(alert_log)


def run_toxicity_job(
    messages: DataFrame, output: str, dead_letters: str | None = None, reels: DataFrame | None = None, enriched: str | None = None
) -> None:
    """Append flagged post windows to ``output`` and rejected messages to ``dead_letters``.

    With the side table ``reels``, every valid comment goes to ``enriched`` with its reel's attributes.
    """
    use_utc(messages.sparkSession)
    comments = M.dedupe(M.decode(messages, COMMENT_FIELDS))
    append(TO.flagged(TO.post_windows(TO.score(comments))), output)
    if reels is not None and enriched:
        append(R.enrich(comments, R.latest(reels)), enriched)
    if dead_letters:
        append(M.dead_letters(messages, COMMENT_FIELDS), dead_letters)


def add_daily_audiences(quality: DataFrame, reels: DataFrame, output: str) -> None:
    """Append the audience summaries of one or more whole days to ``output``, which holds a folder for each day.

    Run it once for each day; earlier days are neither read nor changed.
    """
    use_utc(quality.sparkSession)
    AU.daily_audiences(quality, reels).write.mode("append").partitionBy("day").parquet(output)
