"""Divergences of sources against plain counting with integers of any size."""

import random
import re
from collections import Counter, defaultdict

from reelpulse.llm import source_divergence as SD

SCHEMA = "lang string, source string, text string, part int"


def _expected(rows, least_docs=3, ranks=200):
    terms = defaultdict(list)
    for lang, source, text, _ in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        terms[lang or "", source or ""].append(Counter(re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)))
    out = set()
    for lang in {key[0] for key in terms}:
        groups = {source: sum(docs, Counter()) for (l, source), docs in terms.items() if l == lang}
        spread = Counter(t for (l, _), docs in terms.items() if l == lang for d in docs for t in d)
        kept = [t for t, docs in spread.items() if docs >= least_docs]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        whole = shares(sum(groups.values(), Counter()))
        p = {source: shares(counts) for source, counts in groups.items()}
        f = lambda a, b: (a - b) ** 2 // b
        for source, counts in groups.items():
            pairs = [(-sum(f(p[source][t], p[o][t]) for t in kept), o.encode()) for o in groups if o != source]
            own = [(-f(p[source][t], whole[t]), t.encode()) for t in kept if counts[t] and p[source][t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(own)[:ranks])):
                out |= {(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)}
    return out


def _rows(size=400):
    rng = random.Random(8)
    words = ["".join(rng.choice("abCdéß") for _ in range(rng.randint(1, 3))) for _ in range(150)]
    rows = []
    for i in range(size):
        picked = rng.sample(words, 30) if i % 3 else words[:20]
        text = rng.choice([None, "", "12 -- 7"]) if i % 20 == 0 else rng.choice(" .1_").join(rng.choices(picked, k=rng.randint(1, 60)))
        rows.append((rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", "Ä", None]), text, i))
    # A language whose one term is in too few documents, and one with a single source.
    return rows + [("xx", "a", "once", 0), ("xx", "b", None, 0), ("yy", "a", "term " * 9, 0), *[("zz", "a", "term", 0)] * 3]


def test_divergences_equal_plain_counts(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = SD.source_divergence(docs)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in found.collect()} == _expected(rows)
    assert {tuple(r) for r in SD.source_divergence(docs, least_docs=9, ranks=3).collect()} == _expected(rows, 9, 3)


def test_full_tables_of_stripes_are_handed_on_and_merged(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(SD, "CELLS", 4)
    texts = [b"a b c d e", b"a a b", b"A f", b""]
    batch = pa.record_batch([["en"] * 4, ["s"] * 4, texts], ["lang", "source", "text"])
    parts = list(SD._stripes([batch]))
    assert len(parts) > 1
    total = Counter()
    for row in pa.Table.from_batches(parts).to_pylist():
        total[row["term"]] += row["n"]
    assert total == Counter("aaaabbcdef") + Counter({"": 0})


def test_shares_are_exact_for_large_counts():
    import numpy as np

    rng = random.Random(9)
    for _ in range(500):
        total, terms = rng.randrange(10**15), rng.randrange(1, 10**9)
        n = rng.randrange(total + 1)
        assert SD._shares(np.array([n]), total, terms)[0] == 1 + 10**9 * (n + 1) // (total + terms)


def test_no_documents_give_no_rows(spark):
    assert SD.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
