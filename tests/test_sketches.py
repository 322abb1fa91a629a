"""Approximate reports stay within their error bounds of the exact answers."""

import math
import os

from pyspark.sql import functions as F

from reelpulse.plans import buzz, sketches
from tests.compare import data_dir


def _folder():
    return os.path.join(data_dir(), "sf0.01")


def test_distinct_viewer_estimates(spark):
    wh = _folder()
    exact = buzz.friend_fanout(spark, wh).groupBy("reel_id").agg(F.count_distinct("viewer_id").alias("n"))
    est = sketches.approx_distinct_viewers_by_reel(spark, wh)
    rows = exact.join(est, "reel_id", "full").collect()
    assert rows
    for r in rows:
        bound = 0.05 if r.n <= 100 else 0.10
        assert abs(r.est_viewers - r.n) <= bound * r.n


def test_heavy_hitters(spark):
    wh = _folder()
    q = buzz.quality_interactions(spark, wh)
    total = q.count()
    exact = {r.reel_id: r["count"] for r in q.groupBy("reel_id").count().collect()}
    got = {r.reel_id: r.est_interactions for r in sketches.heavy_hitter_reels(spark, wh).collect()}
    for reel, n in exact.items():
        if n >= 0.01 * total:
            assert reel in got
        if n < 0.009 * total:
            assert reel not in got
    for reel, est in got.items():
        assert abs(est - exact[reel]) <= 0.001 * total


def test_quantile_ranks(spark):
    wh = _folder()
    likes = buzz.quality_interactions(spark, wh).where("event_type = 'like'")
    values = {}
    for r in likes.select("reel_id", "watch_time_ms").collect():
        values.setdefault(r.reel_id, []).append(r.watch_time_ms)
    for r in sketches.approx_watch_time_quantiles(spark, wh).collect():
        v = sorted(values[r.reel_id])
        assert r.likes == len(v) and r.p50 <= r.p90 <= r.p99
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            slack = max(1, int(0.01 * len(v)))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert any(abs(k - target) <= slack for k in ranks)
