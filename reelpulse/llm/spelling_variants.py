"""Group words that differ by one letter with the common form they vary.

Two words are near if one inserted, deleted or replaced character turns one into the
other.  Near words are found through pivotal grams.  Of a word's pairs of neighbouring
letters, the three rarest are its prefix, and dynamic programming chooses from them two
that don't overlap and are rarest together: the pivots.  One edit leaves a pivot intact,
and of two near words the one with the rarer prefix has that pivot in the other's prefix.
The edit lies to one side of the pivot, so all to the other side agrees as well: an index
entry holds the word up to the pivot's end, or from its start on, which also fixes the
pivot's place.  Pairs that meet in the index are verified.

Null and empty texts have no words; repeated rows count again; an empty table gives an
empty result.  A word of any length is one row with a few index entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir

#: Letters of words: ASCII and Latin-1.  There are at most 90 of them in lower case, hence 8100 grams.
LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
_UPPER, _LOWER = (bytes(range(ord(first), ord(first) + 26)).decode() for first in "Aa")


def words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a row for each run of letters in a text, as ``word``, with A-Z in lower case; the text goes."""
    runs = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(LETTERS), F.lit(0))
    return docs.select(*(c for c in docs.columns if c not in (text, "word")), F.explode(runs).alias("word"))


def grams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def prefix(word: str, order: dict[str, int]) -> list[int]:
    """Places of a word's three rarest grams, and of further ones that equal the third."""
    ranks = [order[gram] for gram in grams(word)]
    last = sorted(ranks)[2]
    return [place for place, rank in enumerate(ranks) if rank <= last]


def pivots(places: list[int], costs: list[int]) -> tuple[int, int]:
    """Two of the ascending places that are two or more apart and cost least together."""
    best: tuple[int, int, int] | None = None
    single: list[tuple[int, int]] = []  # the cheapest place up to each one
    for i, (place, cost) in enumerate(zip(places, costs)):
        before = i - 1 if i and places[i - 1] <= place - 2 else i - 2
        if before >= 0:
            pair = (single[before][0] + cost, single[before][1], place)
            best = min(best or pair, pair)
        single.append(min([*single[-1:], (cost, place)]))
    return best[1:]


def _index(order: dict[str, int], frequency: dict[str, int], only_pivots: bool):
    """Index entries of words: the word, its count, the rank of its prefix's end, and a side that must agree."""

    def entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word, n in zip(*(c.to_pylist() for c in batch.columns)):
                places = prefix(word, order)
                last = max(order[word[i : i + 2]] for i in places)
                if only_pivots:
                    places = pivots(places, [frequency[word[i : i + 2]] for i in places])
                for i in places:
                    rows += [(word, n, last, "<" + word[: i + 2]), (word, n, last, ">" + word[i:])]
            columns = zip(*rows) if rows else ([],) * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.int64(), pa.int32(), pa.string()))], ["word", "n", "last", "side"])

    return entries


def near_words(counts: DataFrame) -> DataFrame:
    """Each ordered pair of near words, once: word, n, other, other_n.

    ``counts`` has distinct words of four characters or more, with n.
    """
    found = counts.select(F.explode(F.expr("array_distinct(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2)))")).alias("gram"))
    frequency = {r["gram"]: r["count"] for r in found.groupBy("gram").count().collect()}
    order = {gram: rank for rank, gram in enumerate(sorted(frequency, key=lambda g: (frequency[g], g)))}
    counts = counts.select("word", "n")
    schema = "word string, n long, last int, side string"
    chosen = counts.mapInArrow(_index(order, frequency, True), schema)
    indexed = counts.mapInArrow(_index(order, frequency, False), schema).toDF("other", "other_n", "other_last", "side")
    pairs = (
        chosen.join(indexed, "side")
        .where("last <= other_last AND abs(length(word) - length(other)) <= 1 AND levenshtein(word, other, 1) = 1")
        .select("word", "n", "other", "other_n")
    )
    return pairs.union(pairs.select("other", "other_n", "word", "n")).distinct()


def variant_groups(occurrences: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every ``word`` that occurs often enough, with the form it varies.

    Returns word, n, n_near (how many near words), form (the most frequent near word, the
    least of equals, if it is ``times`` as frequent), form_n, and root, where the forms of
    forms end: the word itself if it has none.
    """
    ensure_checkpoint_dir(occurrences.sparkSession)
    counts = (
        occurrences.where(F.length("word") >= least_length)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_count)
        .checkpoint()
    )
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best")
    )
    frequent = -F.col("best.n") >= times * F.col("n")
    found = counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.other")).alias("form"), F.when(frequent, -F.col("best.n")).alias("form_n"),
    ).checkpoint()
    # Each form is several times as frequent as the last, which bounds the chains; a round doubles the steps taken.
    most = found.agg(F.max("n")).first()[0] or 1
    steps = math.ceil(math.log(most, times)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.toDF("root", "next")
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``variant_groups`` of the words in a column ``text``."""
    return variant_groups(words(docs.select("text")))
