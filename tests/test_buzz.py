"""The buzz job on the hand-built sample and its edge cases."""

import datetime as dt

from reelpulse.operators import buzz as B
from reelpulse.schemas import INTERACTION_FIELDS
from reelpulse.sources import graph as G
from reelpulse.sources import messages as M
from tests import samples as S


def _notes(spark, messages, lines, clock="event", distinct=False):
    q = M.dedupe(B.quality_filter(M.decode(messages, INTERACTION_FIELDS)))
    contribs = B.contributions(q, G.parse_edges(lines))
    if distinct:
        contribs = B.distinct_contributions(contribs)
    return B.notifications(B.running_counts(contribs), clock=clock)


def test_golden_notifications(spark):
    notes = _notes(spark, S.buzz_messages(spark), S.graph_lines(spark))
    assert {tuple(r) for r in notes.collect()} == S.EXPECTED_BUZZ


def test_notifications_from_counts(spark):
    q = M.dedupe(B.quality_filter(M.decode(S.buzz_messages(spark), INTERACTION_FIELDS)))
    counts = B.contribution_counts(B.contributions(q, G.parse_edges(S.graph_lines(spark))))
    got = {(r.viewer_id, r.reel_id, r.unique_friend_likes) for r in B.count_notifications(counts).collect()}
    assert got == {row[:3] for row in S.EXPECTED_BUZZ}
    large = spark.createDataFrame([("v", "r", 25_001), ("w", "r", 1)], "viewer_id string, reel_id string, n long")
    rows = [r.unique_friend_likes for r in B.count_notifications(large).collect()]
    assert sorted(rows) == list(range(2, 25_002))


def test_processing_clock_is_iso_utc_now(spark):
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    notes = _notes(spark, S.buzz_messages(spark), S.graph_lines(spark), clock="processing").collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    for r in notes:
        stamp = dt.datetime.strptime(r.buzz_session_ended_at, "%Y-%m-%dT%H:%M:%S.%fZ")
        assert before - dt.timedelta(seconds=1) <= stamp <= after + dt.timedelta(seconds=1)


def _one_actor_messages(spark, events):
    rows = []
    for i, (event_type, reel, watch, actor) in enumerate(events, start=1):
        rows.append((i, S.T0 + dt.timedelta(minutes=i), S.interaction_payload(i, event_type, reel, watch, "x", actor=actor), None))
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, data string, attributes string")


def _lines(spark, pairs):
    rows = [("g.csv", 1, "actor_id,friend_id")] + [("g.csv", i + 2, l) for i, l in enumerate(pairs)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_quality_filter_thresholds(spark):
    events = [("like", "r", 2000, "a"), ("like", "r", 2001, "a"), ("comment", "r", 0, "a"),
              ("Like", "r", 9000, "a"), ("share", "r", 9000, "a"), ("like ", "r", 9000, "a")]
    q = B.quality_filter(M.decode(_one_actor_messages(spark, events), INTERACTION_FIELDS))
    assert sorted(r.message_id for r in q.collect()) == [2, 3]


def test_duplicate_edge_counts_twice_and_unknown_actor_adds_nothing(spark):
    msgs = _one_actor_messages(spark, [("like", "r1", 5000, "a"), ("like", "r1", 5000, "ghost")])
    notes = _notes(spark, msgs, _lines(spark, ["a,v", "a,v", "v,ghost"]))
    assert [(r.viewer_id, r.unique_friend_likes) for r in notes.collect()] == [("v", 2)]


def test_repeat_actor_counts_by_default_not_with_distinct_friends(spark):
    msgs = _one_actor_messages(spark, [("comment", "r1", 0, "a"), ("comment", "r1", 0, "a")])
    lines = _lines(spark, ["a,v"])
    assert _notes(spark, msgs, lines).count() == 1
    assert _notes(spark, msgs, lines, distinct=True).count() == 0


def test_ids_with_colons_and_redeliveries(spark):
    msgs = _one_actor_messages(spark, [("like", "a:b", 5000, "x"), ("like", "a:b", 5000, "y")])
    msgs = msgs.unionByName(msgs)  # every message delivered twice
    notes = _notes(spark, msgs, _lines(spark, ["x,v", "y,v"])).collect()
    assert [(r.reel_id, r.unique_friend_likes) for r in notes] == [("a:b", 2)]
