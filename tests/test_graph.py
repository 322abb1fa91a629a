"""Edge parsing, rejects and connected components against a brute-force check."""

from reelpulse.operators import graph as GO
from reelpulse.sources import graph as G


def _lines(spark, lines):
    rows = [("f.csv", i + 1, l) for i, l in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_parse_and_reject(spark):
    lines = _lines(spark, ["actor_id,friend_id", "x", "z,", "u,v,w", " s ,t", "", "a,b\r", "\r", ",q", '"a","b"'])
    edges = {(r.line_no, r.actor_id, r.friend_id) for r in G.parse_edges(lines).collect()}
    assert edges == {(4, "u", "v"), (5, " s ", "t"), (7, "a", "b"), (10, '"a"', '"b"')}
    rejects = {(r.line_no, r.reason) for r in G.line_rejects(lines).collect()}
    assert rejects == {(1, "header"), (2, "missing_field"), (3, "missing_field"), (6, "blank"),
                       (8, "blank"), (9, "missing_field")}


def test_components_match_union_find(spark):
    pairs = [("a", "b"), ("b", "c"), ("d", "e"), ("e", "d"), ("f", "f"), ("g", "c"), ("h", "i"), ("i", "j"), ("j", "k")]
    edges = spark.createDataFrame(pairs, "actor_id string, friend_id string")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in {n for p in pairs for n in p}:
        groups.setdefault(find(node), []).append(node)
    want = {(n, min(g), len(g)) for g in groups.values() for n in g}
    got = {tuple(r) for r in GO.connected_components(edges).collect()}
    assert got == want


def test_a_long_chain_is_one_component(spark):
    # Ids in an order that sets the least beside the greatest.
    names = [f"u{i:03d}" for i in range(150)]
    chain = names[:1] + names[:0:-1]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "actor_id string, friend_id string")
    assert {(r.component_id, r.component_size) for r in GO.connected_components(edges).collect()} == {("u000", 150)}
