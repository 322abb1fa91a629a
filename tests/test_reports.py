"""Reports on the friend graph, audiences and versions against plain computations."""

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from reelpulse import jobs
from reelpulse.operators import audience as AU
from reelpulse.operators import cascades as CA
from reelpulse.operators import engagement as EN
from reelpulse.operators import graph as GO
from reelpulse.operators.asof import as_of_join
from tests import samples as S

EDGE = "actor_id string, friend_id string"


def _edges(seed=1, users=60, links=300):
    rng = random.Random(seed)
    ids = [f"u{i}" for i in range(users)]
    # A hub that most list and that lists most, users on one side only, repeats and self-loops.
    found = [(rng.choice(ids), rng.choice(ids)) for _ in range(links)] + [(u, "hub") for u in ids[:50]] + [("hub", u) for u in ids[10:]]
    return found + found[:20] + [("lone", "lone"), ("only actor", "u1"), ("u1", "only friend")]


def test_suggestions_count_common_friends(spark):
    edges = _edges()
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    want = set()
    for u, friends in out.items():
        found = Counter(c for f in friends for c in out.get(f, ()) if c != u and c not in friends)
        for i, (c, n) in enumerate(sorted(found.items(), key=lambda x: (-x[1], x[0]))[:4]):
            want.add((u, c, n, i + 1))
    assert {tuple(r) for r in GO.friend_suggestions(spark.createDataFrame(edges, EDGE), k=4).collect()} == want


def test_influence_solves_its_equations(spark):
    edges = _edges()
    ids = sorted({x for e in edges for x in e})
    links = {(a, b) for a, b in edges if a != b}
    heard = Counter(b for _, b in links)
    n = len(ids)
    matrix = np.eye(n)
    for i, u in enumerate(ids):
        for j, v in enumerate(ids):
            flow = 1 / heard[v] if (u, v) in links else 0 if heard[v] else 1 / n
            matrix[i, j] -= 0.85 * flow
    want = np.linalg.solve(matrix, np.full(n, 0.15 / n))
    got = {r.user_id: r.influence for r in GO.influence(spark.createDataFrame(edges, EDGE)).collect()}
    assert sorted(got) == ids
    assert np.allclose([got[u] for u in ids], want, rtol=1e-4)
    assert GO.influence(spark.createDataFrame([], EDGE)).count() == 0


def test_each_row_gets_the_version_of_its_time(spark):
    rng = random.Random(2)
    at = lambda: S.T0 + dt.timedelta(minutes=30 * rng.randrange(200))
    versions = {(k, at(), n) for n in range(120) for k in ("hot", "hot", "cold")} | {("unused", S.T0, 1)}
    versions = {(k, t): n for k, t, n in versions}  # one version at a time
    rows = [(i, rng.choice(["hot", "hot", "cold", "unknown"]), at()) for i in range(600)]
    found = as_of_join(
        spark.createDataFrame(rows, "id int, key string, at timestamp"),
        spark.createDataFrame([(k, t, n) for (k, t), n in versions.items()], "key string, since timestamp, n int"),
        "key", at="at", since="since",
    )
    want = []
    for i, key, t in rows:
        past = [since for k, since in versions if k == key and since <= t]
        want.append((i, key, t, (max(past), versions[key, max(past)]) if past else None))
    assert sorted((r.id, r.key, r.at, tuple(r.version) if r.version else None) for r in found.collect()) == want


def test_long_cascades_are_traced_to_their_seed(spark):
    chain = [("r", f"u{i:03}", S.T0 + dt.timedelta(minutes=i)) for i in range(70)]
    # u070 hears of it from two friends at once, and "late" from nobody.
    adopted = spark.createDataFrame([*chain, ("r", "twin", chain[69][2]), ("r", "u070", S.T0 + dt.timedelta(days=1)), ("r", "late", S.T0)], "reel_id string, actor_id string, adopted_at timestamp")
    edges = [(f"u{i:03}", f"u{i + 1:03}") for i in range(70)] + [("twin", "u070"), ("u070", "u000"), ("late", "late")]
    passed = CA.sources(adopted, spark.createDataFrame(edges, EDGE))
    assert {r.actor_id: r.source_id for r in passed.collect()}["u070"] == "twin"
    nodes = CA.seeds_and_depths(passed)
    assert nodes.where("actor_id = 'u069'").first()["depth"] == 69
    assert [tuple(r) for r in CA.cascade_sizes(nodes).collect()] == [("r", 73, 3, 69, 70)]


def test_audiences_are_estimated_from_stored_days(spark, scratch):
    reels = spark.createDataFrame([("r1", "art"), ("r2", "food"), ("r3", None), ("r4", "games")], "reel_id string, category string")
    shown = spark.range(12_000).select(
        F.concat(F.lit("u"), F.col("id") % 9000).alias("actor_id"),
        F.when(F.col("id") % 2 == 0, "r1").when(F.col("id") % 3 == 0, "r2").otherwise("r3").alias("reel_id"),
        F.timestamp_seconds(F.lit(1_772_409_600) + (F.col("id") / 6000).cast("int") * 86_400).alias("publish_time"),
    )
    both = shown.unionByName(shown.select("actor_id", F.when(F.col("reel_id") == "r1", "r2").otherwise("r1").alias("reel_id"), "publish_time"))
    path = f"{scratch}/days"
    days = [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
    for day in days:
        jobs.add_daily_audiences(both.where(F.to_date("publish_time") == F.lit(day)), reels, path)
    stored = spark.read.parquet(path)
    assert stored.count() == 4
    for first, last in ((None, None), (days[0], days[0]), (days[1], None)):
        inside = both.where(F.to_date("publish_time").between(F.lit(first or days[0]), F.lit(last or days[1])))
        sets = {c: {r.actor_id for r in inside.where(f"reel_id = '{c}'").select("actor_id").distinct().collect()} for c in ("r1", "r2")}
        (row,) = AU.audience_overlap(stored, first, last).collect()
        assert (row.category_a, row.category_b) == ("art", "food")
        union = len(sets["r1"] | sets["r2"])
        assert abs(row.est_actors_a - len(sets["r1"])) <= 0.05 * len(sets["r1"])
        assert abs(row.est_actors_b - len(sets["r2"])) <= 0.05 * len(sets["r2"])
        assert abs(row.est_shared - len(sets["r1"] & sets["r2"])) <= 0.05 * union


def test_ranks_are_cut_before_the_shuffle(spark):
    rows = [("like", 5000, f"a{i % 7}", f"r{i % 5}", S.T0 + dt.timedelta(minutes=i)) for i in range(150)]
    quality = spark.createDataFrame(rows, "event_type string, watch_time_ms long, actor_id string, reel_id string, publish_time timestamp")
    found = EN.trending_reels(quality, k=2)
    assert found.groupBy("hour").count().where("count <> 2").count() == 0
    assert "WindowGroupLimit" in found._jdf.queryExecution().executedPlan().toString()
