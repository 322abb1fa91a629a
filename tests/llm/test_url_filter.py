"""Addresses judged by rules and by an exact list in Bloom filters."""

import re

from pyspark.sql import functions as F

from reelpulse.llm import url_filter as UF


def test_the_cascade_tells_every_key_exactly(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("site"), "id").alias("key"), (F.col("id") % 7 == 0).alias("listed"))
    levels = UF.cascade(keys.where("listed").select("key"), keys.where("NOT listed").select("key"))
    assert len(levels) > 2
    assert keys.where(UF.is_listed(levels) != F.col("listed")).count() == 0


def test_lists_without_other_keys_or_without_any(spark):
    keys = spark.range(50).select(F.col("id").cast("string").alias("key"))
    assert keys.where(UF.is_listed(UF.cascade(keys, keys.limit(0)))).count() == 50
    assert keys.where(UF.is_listed(UF.cascade(keys.limit(0), keys))).count() == 0


def test_a_list_beyond_the_bound_gives_the_same_verdicts(spark, monkeypatch):
    keys = spark.range(300).select(F.concat(F.lit("k"), "id").alias("key"), (F.col("id") % 3 == 0).alias("listed"))
    rows = keys.select("key").union(keys.select("key"))
    filtered = sorted(UF.marked(rows, keys).collect())
    monkeypatch.setattr(UF, "MOST_BYTES", 0)
    assert sorted(UF.marked(rows, keys).collect()) == filtered


def _judged(url, rules):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host = "".join(c.lower() if c.isascii() else c for c in found[1]) if found else ""
    path = found[2] if found else ""
    fits = [r for r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_fit_subdomains_and_starts_of_paths(spark):
    allow, block = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
    urls = [
        "http://Example.ORG/es/5", "https://a.example.org/en/17?x=://b", "http://notexample.org/es/1", "http://org/es/", "http://borg/",
        "http://a.com/de/1#x", "http://a.com/de/2", "http://a.com/en/3", "http://b.com/fr/4", "http://b.com/en/5", "http://c.org?q=/es/",
        "mailto:someone", None, "", "://", "x://y://z/p", "http://a.com/de", "http://É.com/fr/é\n/x",
    ]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls * 2)], "page_id int, url string, path string")
    found = UF.judge(pages, allow, block)
    assert found.columns == ["page_id", "url", "path", "host", "rule", "verdict"]
    for r in found.collect():
        assert (r.host, r.path, r.rule) == _judged(r.url, allow + block)
        # Rules block both of a.com's other pages, so that its page without a rule goes too.
        assert r.verdict == ("block" if r.rule in block or r.host == "a.com" else "allow")
    assert UF.judge(pages.limit(0), allow, block).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
