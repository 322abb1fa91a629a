"""Counts and first alerts without a row for every contribution, on rows made up here."""

import pytest

from reelpulse.operators import buzz as B
from reelpulse.plans import buzz as P
from tests import samples as S


def _busy(spark):
    acts = [(i, f"e{i % 7}", f"a{i % 3}", f"r{i % 2}", 1000 - i // 4) for i in range(60)]
    quality = spark.createDataFrame(acts, "message_id long, event_id string, actor_id string, reel_id string, event_timestamp long")
    pairs = [("a0", "v"), ("a0", "v"), ("a1", "v"), ("a1", "w"), ("a2", "a2"), ("a9", "v")]
    edges = spark.createDataFrame([("g", i, *p) for i, p in enumerate(pairs)], "source_file string, line_no long, actor_id string, friend_id string")
    return quality, edges


def test_repeated_contributions_share_a_row(spark):
    quality, edges = _busy(spark)
    got = sorted(tuple(r) for r in B.contribution_groups(quality, edges).where("reel_id = 'r0'").collect())
    assert got == [("a0", "v", "r0", 20), ("a1", "v", "r0", 10), ("a1", "w", "r0", 10), ("a2", "a2", "r0", 10)]


def test_first_two_are_those_of_all_contributions(spark):
    quality, edges = _busy(spark)
    columns = ["viewer_id", "reel_id", "n", "actor_id", "event_id", "message_id"]
    every = B.running_counts(B.contributions(quality, edges)).where("n <= 2").select(columns).collect()
    assert sorted(B.first_two(quality, edges).select(columns).collect()) == sorted(every)


@pytest.mark.parametrize("query", [P.buzz_notifications, P.buzz_distinct_friends, P.buzz_first_alerts, P.buzz_notifications_hourly])
def test_messages_are_decoded_once(spark, scratch, query):
    S.buzz_messages(spark).write.parquet(f"{scratch}/interaction_messages.parquet")
    S.graph_lines(spark).write.parquet(f"{scratch}/graph_lines.parquet")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # shared parts of a plan are seen before it runs
    try:
        plan = query(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("data#") and sum("FileScan" in line and "publish_time" in line for line in plan.splitlines()) == 1
