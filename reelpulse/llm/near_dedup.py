"""Near-duplicate documents by MinHash signatures, confirmed on whole shingle sets.

A document's set holds its distinct runs of ``words`` lower-cased words; a shorter
document is one shingle.  Documents with equal sets form a class, which is compared once.

* Each class is posted under every coordinate and value of its signature.  Classes at the
  threshold agree in ``least_matches`` coordinates at least (a pair fails that in one of
  10**12 cases), so one that shares fewer values with all others drops out.
* The lists of the others are merged by prefix: with shingles ordered from rare to
  frequent, two sets that overlap enough share one of their rarest.  Classes that meet
  there are compared with one leader first.  The second merge skips all that is linked by
  then, so a group of any number of alike copies costs a few comparisons each.
* A pair that agrees in enough coordinates is linked if its full sets are similar enough.

Texts without words have an empty set and are linked with nothing; null counts as empty.
``doc_id`` is a number, unique and not null; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import mixed, sequences, slices, small_batches, squeezed, unsqueezed, words_of
from reelpulse.operators.components import component_labels
from reelpulse.session import ensure_checkpoint_dir

COORDINATES = 32


def least_matches(percent: int, coordinates: int = COORDINATES) -> int:
    """In how many coordinates a pair at the threshold agrees, but for one pair in 10**12."""
    share, missed, agreed = percent / 100, 0.0, 0
    while True:
        missed += math.comb(coordinates, agreed) * share**agreed * (1 - share) ** (coordinates - agreed)
        if missed > 1e-12:
            return max(1, agreed)
        agreed += 1


def size_class(size: Column) -> Column:
    """Sizes in eight classes for each power of two."""
    return F.floor(F.log2(size) * 8).cast("int")


def by_partner_class(postings: DataFrame, percent: int) -> DataFrame:
    """Postings once for each class of partner sizes with which they can decide.

    Two sets that overlap enough share a shingle within a prefix of both.  The more alike the
    sizes, the shorter the prefix, so that most rows of half-alike sets end here, before the join.
    """
    size = F.col("size")
    least = F.ceil(size * percent / 100)
    partners = F.sequence(size_class(least), size_class(F.floor(size * 100 / percent)))
    smallest = F.greatest(least, F.floor(F.pow(F.lit(2.0), F.col("partner") / 8)))
    own = postings.withColumn("own", size_class(size)).withColumn("partner", F.explode(partners))
    return own.where(F.col("place") <= size - F.ceil((size + smallest) * percent / (100 + percent)))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in ascending order, one text after the other, and where each begins."""
    found = words_of(texts, lower=True)
    counts = found.counts
    starts = np.flatnonzero(found.left() >= words)
    shingles, owner = sequences(found.hashes, words)[starts] if len(starts) else np.zeros(0, np.uint64), found.owner()[starts]
    for n in range(1, words):
        short = np.flatnonzero(counts == n)
        if len(short):
            whole = mixed(sequences(found.hashes, n)[found.first[short]] + np.uint64(n))
            shingles, owner = np.concatenate([shingles, whole]), np.concatenate([owner, short])
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def _signatures(shingles: np.ndarray, first: np.ndarray, coordinates: int) -> np.ndarray:
    """The least value of each set under each of several hash functions; sets must not be empty."""
    out = np.empty((len(first) - 1, coordinates), np.uint64)
    for i in range(coordinates):
        a, b = int(mixed(np.array([2 * i + 1], np.uint64))[0]) | 1, mixed(np.array([2 * i + 2], np.uint64))[0]
        values = (shingles ^ b) * np.uint64(a)
        values ^= values >> np.uint64(32)
        values *= np.uint64(0xD6E8FEB86659FD93)
        out[:, i] = np.minimum.reduceat(values, first[:-1]) if len(values) else 0
    return out


def _lists(values: np.ndarray, first: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64)))


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, coordinates: int = COORDINATES) -> DataFrame:
    """Link documents with 100 * shared shingles >= percent * all shingles of both.

    Returns one row per document: doc_id, n_shingles, component_id (the least doc_id that
    links lead to, itself included) and kept (whether that is its own).
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(spark)
    matches = least_matches(percent, coordinates)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            shingles, first = shingle_sets(batch.column("text"), words)
            sizes = np.diff(first)
            full = np.flatnonzero(sizes)
            signature = np.zeros((len(sizes), coordinates), np.uint64)
            digest = np.zeros((2, len(sizes)), np.uint64)
            if len(full):
                signature[full] = _signatures(shingles, np.append(first[full], len(shingles)), coordinates)
                for i in range(2):
                    digest[i, full] = np.add.reduceat(mixed(shingles + np.uint64(i + 1)), first[full])
            bounds = np.arange(len(sizes) + 1) * coordinates
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *(pa.array(d.view(np.int64)) for d in digest), _lists(signature.ravel(), bounds)],
                ["doc_id", "n_shingles", "d1", "d2", "signature"],
            )

    sets = docs.mapInArrow(signed, "doc_id long, n_shingles long, d1 long, d2 long, signature array<long>").checkpoint()
    classes = (
        sets.groupBy("n_shingles", "d1", "d2")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    posted = classes.where("n_shingles > 0").select("id", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    involved = posted.join(shared, "value").groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= matches).select("id")

    def whole_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in unsqueezed(whole, 2)):
            shingles, first = shingle_sets(batch.column("text"), words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("signature"), _lists(shingles, first)], ["id", "signature", "shingles"])

    compared = (
        squeezed(docs).join(involved.join(classes, "id").select("id", "signature"), F.col("doc_id") == F.col("id"))
        .select("id", "signature", "text")
        .mapInArrow(whole_sets, "id long, signature array<long>, shingles array<long>")
        .checkpoint()
    )

    def similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[(c.flatten().to_numpy().view(np.uint64), c.offsets.to_numpy() - c.offsets[0].as_py()) for c in map(batch.column, names)] for names in (("s1", "x1"), ("s2", "x2"))]
            linked = np.zeros(batch.num_rows, bool)
            agree = (sides[0][0][0] == sides[1][0][0]).reshape(-1, coordinates).sum(axis=1) >= matches
            (a, at), (b, bt) = sides[0][1], sides[1][1]
            for i in np.flatnonzero(agree).tolist():
                x, y = a[at[i] : at[i + 1]], b[bt[i] : bt[i + 1]]
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                inner = int(np.count_nonzero(both[1:] == both[:-1]))
                linked[i] = 100 * inner >= percent * (len(both) - inner)
            yield batch.select(["a", "b"]).filter(pa.array(linked))

    def confirmed(pairs: DataFrame) -> DataFrame:
        first, second = (compared.select(F.col("id").alias(k), F.col("signature").alias(f"s{i}"), F.col("shingles").alias(f"x{i}")) for k, i in (("a", 1), ("b", 2)))
        return pairs.distinct().join(first, "a").join(second, "b").select("a", "b", "s1", "s2", "x1", "x2").mapInArrow(similar, "a long, b long")

    listed = compared.select("id", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    frequent = listed.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    ordered = F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(1)).alias("n"), "shingle")))
    reach = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    postings = (
        listed.join(frequent, "shingle", "left")
        .groupBy("id", "size")
        .agg(ordered.alias("rarest"))
        .select("id", "size", F.posexplode(F.slice("rarest", F.lit(1), reach.cast("int"))).alias("place", "s"))
        .where("s.n > 1")
        .select("id", "size", "place", "s.shingle")
        .checkpoint()
    )
    # First with the member that has the fewest rare shingles of its own: the others derive from it or alike.
    lead = postings.groupBy("shingle").agg(F.min(F.struct("place", "id")).alias("lead"))
    pairs = postings.join(lead, "shingle").where("id <> lead.id").select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b"))
    led = confirmed(pairs).checkpoint()
    labels = component_labels(led)
    labelled = postings.join(labels, F.col("id") == F.col("node"), "left").select("id", "size", "place", "shingle", F.coalesce("label", "id").alias("label")).checkpoint()
    dealt = by_partner_class(labelled, percent)
    x, y = dealt.alias("x"), dealt.alias("y")
    overlap = F.ceil((F.col("x.size") + F.col("y.size")) * percent / (100 + percent))
    pairs = x.join(
        y,
        (F.col("x.shingle") == F.col("y.shingle"))
        & (F.col("x.own") == F.col("y.partner"))
        & (F.col("x.partner") == F.col("y.own"))
        & (F.col("x.label") < F.col("y.label"))
        & (F.col("x.place") <= F.col("x.size") - overlap)
        & (F.col("y.place") <= F.col("y.size") - overlap),
    ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    labels = component_labels(led.union(confirmed(pairs)))
    named = classes.join(labels, F.col("id") == F.col("node"), "left").select("n_shingles", "d1", "d2", F.coalesce("label", "id").alias("_label"))
    component = F.when(F.col("n_shingles") > 0, F.col("_label")).otherwise(F.col("doc_id"))
    return sets.drop("signature").join(named, ["n_shingles", "d1", "d2"]).select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )
