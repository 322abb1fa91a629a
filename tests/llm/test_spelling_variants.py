"""Spelling variants against a comparison of all words with each other."""

import random
from collections import Counter

from pyspark.sql import functions as F

from reelpulse.llm import spelling_variants as SV


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def test_all_near_words_are_found(spark):
    rng = random.Random(5)
    counts = Counter()
    for letters, size in (("ab", 300), ("abcdé", 400)):
        for _ in range(size):
            word = "".join(rng.choice(letters) for _ in range(rng.randint(6, 9)))
            counts[word] = 5 ** rng.randint(1, 4) + rng.randint(0, 3)
            other = list(word)
            other[rng.randrange(len(other))] = rng.choice(letters)
            counts["".join(other)] += 5
    # A chain of forms, and a word that only just isn't frequent enough for the next.
    counts |= {"zzzzzz": 5, "zzzzzy": 25, "zzzzyy": 125, "zzzyyy": 625, "zzyyyy": 3124, "q" * 3000: 5, "q" * 2999 + "r": 30}
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    occurrences = rows.select(F.explode(F.expr("array_repeat(word, n)")).alias("word"))
    found = SV.variant_groups(occurrences)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in found.collect()} == _expected(counts)


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße ÀÉÎ-Übermut", None, "", "x1y Łódź naïve", "a b"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    found = SV.words(docs.drop("word")).collect()
    assert [r.word for r in found] == ["straße", "ÀÉÎ", "Übermut", "x", "y", "ód", "naïve", "a", "b"]


def test_rare_and_short_words_are_left_out(spark):
    docs = spark.createDataFrame([("planet planets " * 5,), ("planet sunset comet " * 4,), ("comet " * 9,)], "text string")
    assert {tuple(r) for r in SV.spelling_variants(docs).collect()} == {
        ("planet", None, "planet", 9, 1, None), ("planets", None, "planets", 5, 1, None)}
    assert SV.spelling_variants(docs.where("text IS NULL")).count() == 0


def test_pivots_are_the_cheapest_disjoint_grams():
    rng = random.Random(6)
    for _ in range(300):
        places = sorted(rng.sample(range(12), rng.randint(3, 6)))
        costs = [rng.randint(1, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = SV.pivots(places, costs)
        assert b - a >= 2
        assert cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)
