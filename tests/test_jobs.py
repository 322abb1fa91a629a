"""The batch jobs append: two loads leave the rows of both."""

import datetime as dt

from reelpulse import jobs
from reelpulse.schemas import REEL
from tests import samples as S


def test_buzz_job_appends_and_logs(spark, scratch):
    broken = spark.createDataFrame([(99, S.T0, "{", None)], S.buzz_messages(spark).schema)
    out, log, dead = (f"{scratch}/{name}" for name in ("notes", "alerts", "dead"))
    for _ in range(2):
        jobs.run_buzz_job(S.buzz_messages(spark).union(broken), S.graph_lines(spark), out, log, dead)
    got = sorted((r.viewer_id, r.reel_id, r.unique_friend_likes) for r in spark.read.parquet(out).collect())
    assert got == sorted([row[:3] for row in S.EXPECTED_BUZZ] * 2)
    lines = [r.value for r in spark.read.text(log).collect()]
    assert lines.count("BUZZ ALERT: User v2 has 3 friends who interacted with reel clip_a") == 2 and len(lines) == len(got)
    assert [r.reason for r in spark.read.parquet(dead).collect()] == ["malformed"] * 2


def test_toxicity_job_appends(spark, scratch):
    for _ in range(2):
        jobs.run_toxicity_job(S.comment_messages(spark), f"{scratch}/out", f"{scratch}/dead")
    assert sorted(r.post_id for r in spark.read.parquet(f"{scratch}/out").collect()) == ["clip_a", "clip_a", "clip_b", "clip_b"]
    assert spark.read.parquet(f"{scratch}/dead").count() == 0


def test_toxicity_job_joins_the_side_table(spark, scratch):
    reels = spark.createDataFrame([("clip_a", "maker", None, 5, "art", "c", S.T0)], REEL)
    jobs.run_toxicity_job(S.comment_messages(spark), f"{scratch}/out", reels=reels, enriched=f"{scratch}/enriched")
    found = spark.read.parquet(f"{scratch}/enriched")
    assert found.count() == len(S.COMMENTS)
    assert {(r.post_id == "clip_a", r.category) for r in found.collect()} == {(True, "art"), (False, None)}


def test_dated_buzz_job_tells_the_friends_of_that_time(spark, scratch):
    day = dt.timedelta(days=1)
    friendships = spark.createDataFrame(
        [(1, "member_1", "v", S.T0 - day, None), (2, "member_2", "v", S.T0 - day, S.T0 + day), (3, "member_7", "v", S.T0 - day, S.T0)],
        "friendship_id long, actor_id string, friend_id string, created_at timestamp, removed_at timestamp",
    )
    jobs.run_dated_buzz_job(S.buzz_messages(spark), friendships, f"{scratch}/notes", f"{scratch}/alerts")
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/notes").collect()] == [("v", "clip_a", 2, "2026-03-02T00:01:30.000Z")]
    assert [r.value for r in spark.read.text(f"{scratch}/alerts").collect()] == ["BUZZ ALERT: User v has 2 friends who interacted with reel clip_a"]
