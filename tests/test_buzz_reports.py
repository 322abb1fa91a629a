"""Reports on buzz notifications, with results worked out by hand on rows made up here."""

import datetime as dt

from reelpulse.operators import buzz as B


def test_hourly_notifications_leave_out_the_first_contribution(spark):
    rows = [("v", "r", ms) for ms in (0, -1, 3_599_999, 3_600_000)]
    extreme = [("w", "r", ms) for ms in (-(2**63), 2**63 - 1, 2**63 - 1)]
    contribs = spark.createDataFrame(rows + extreme, "viewer_id string, reel_id string, event_timestamp long")
    got = {(r.hour, r.notifications, r.viewers, r.max_per_viewer) for r in B.hourly_notifications(contribs).collect()}
    assert got == {(dt.datetime(1970, 1, 1), 2, 1, 2), (dt.datetime(1970, 1, 1, 1), 1, 1, 1), (None, 2, 1, 2)}


def test_friendships_count_from_their_start_until_before_their_end(spark):
    at = [dt.datetime(2026, 3, 2, 0, 0, s) for s in range(3)]
    quality = spark.createDataFrame(
        [(i, f"e{i}", "a", "r", int(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)) for i, t in enumerate(at)],
        "message_id long, event_id string, actor_id string, reel_id string, event_timestamp long",
    )
    spells = [(1, "a", "lasts", at[1], None), (2, "a", "ended", at[0], at[2]), (3, "a", "never", at[1], at[1]), (4, "b", "other", at[0], None)]
    friendships = spark.createDataFrame(
        spells, "friendship_id long, actor_id string, friend_id string, created_at timestamp, removed_at timestamp"
    )
    contribs = B.dated_contributions(quality, friendships)
    assert sorted((r.viewer_id, r.message_id) for r in contribs.collect()) == [("ended", 0), ("ended", 1), ("lasts", 1), ("lasts", 2)]
    notes = B.notifications(B.running_counts(contribs, order=B.DATED_ORDER), clock="event").collect()
    assert sorted(tuple(r) for r in notes) == [
        ("ended", "r", 2, "2026-03-02T00:00:01.000Z"), ("lasts", "r", 2, "2026-03-02T00:00:02.000Z")
    ]


def test_conversions_tell_earlier_from_later_interest(spark):
    counted = spark.createDataFrame(
        [(v, "r", n, 10 * n) for v in ("before", "same", "after", "silent") for n in (1, 2)] + [("only", "s", 1, 0), ("x", "t", 2, 5)],
        "viewer_id string, reel_id string, n int, event_timestamp long",
    )
    own = spark.createDataFrame(
        [("before", "r", 1), ("before", "r", 99), ("same", "r", 20), ("after", "r", 21), ("x", "t", 5)],
        "actor_id string, reel_id string, event_timestamp long",
    )
    got = {tuple(r) for r in B.conversions(counted, own).collect()}
    assert got == {("r", 4, 2, 1, 0.5), ("t", 1, 1, 0, None)}
