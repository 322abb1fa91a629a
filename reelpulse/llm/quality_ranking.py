"""Document quality learned from preferences: a Bradley-Terry model over text measures.

Every pair of a document labelled good and one labelled bad says which is preferred.  The
chance of that is the logistic function of the difference of their scores, which are
linear in the measures of ``text_measures``; Newton steps fit the weights.  The bar
between good and bad is the quantile of scores that matches the share of bad labels.

Null and empty texts get a score like any other; rows without a label are not learned
from; without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import sequences, slices, small_batches, text_bytes, words_of

#: Labelled documents of each kind to learn from, at most; the first by a hash of doc_id.
LEARNED_FROM = 10_000
#: Scores at the bar between good and bad.
BAR = 0.3

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b".,;:", b"|<>{}[]=_\\/", b"#*$%&@^~+", b"\n"]


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of kinds of characters, word lengths and repetition."""
    data, offsets = text_bytes(texts)
    words = words_of(texts, lower=True)
    size, counts = np.diff(offsets), words.counts
    rows = [np.log1p(counts)]
    for members in _CLASSES:
        table = np.zeros(256, np.int64)
        table[list(members)] = 1
        sums = np.concatenate([[0], np.cumsum(table[data])])
        rows.append(np.sqrt((sums[offsets[1:]] - sums[offsets[:-1]]) / np.maximum(size, 1)))
    length = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
    rows.append((length[words.first[1:]] - length[words.first[:-1]]) / np.maximum(counts, 1))
    owner = words.owner()
    for run in (1, 3):
        at = np.flatnonzero(words.left() >= run)
        keys = sequences(words.hashes, run)[at] if len(at) else np.zeros(0, np.uint64)
        order = np.lexsort((keys, owner[at]))
        same = (keys[order][1:] == keys[order][:-1]) & (owner[at][order][1:] == owner[at][order][:-1])
        again = np.bincount(owner[at][order][1:][same], minlength=len(counts))
        rows.append(again / np.maximum(counts, 1))
    return np.column_stack(rows).astype(np.float64)


@dataclass(frozen=True)
class Ranking:
    """Weights over standardised measures; ``steepness`` turns the distance from ``bar`` into odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bar: float
    steepness: float

    def scores(self, measures: np.ndarray) -> np.ndarray:
        """Between 0 and 1, BAR at the bar."""
        margin = np.clip((measures - self.mean) / self.scale, -8, 8) @ self.weights - self.bar
        return 1 / (1 + np.exp(-np.clip(self.steepness * margin + np.log(BAR / (1 - BAR)), -30, 30)))


NEUTRAL = Ranking(np.zeros(1), np.ones(1), np.zeros(1), 0.0, 0.0)


def fit_ranking(measures: np.ndarray, good: np.ndarray, bad_share: float, ridge: float = 1e-3, pairs: int = 200_000) -> Ranking:
    """Fit weights on random pairs of a good and a bad document; ``bad_share`` sets the bar."""
    mean, scale = measures.mean(axis=0), measures.std(axis=0) + 1e-9
    x = np.clip((measures - mean) / scale, -8, 8)
    draw = np.random.default_rng(0)
    better, worse = (draw.choice(np.flatnonzero(side), pairs) for side in (good, ~good))
    difference = x[better] - x[worse]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        slope = difference.T @ (1 - chance) / pairs - ridge * weights
        curve = (difference * (chance * (1 - chance))[:, None]).T @ difference / pairs + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    score = x @ weights
    # Documents count as often as their kind occurs among all labels.
    weight = np.where(good, (1 - bad_share) / good.sum(), bad_share / (~good).sum())
    order = np.argsort(score, kind="stable")
    at = min(int(np.searchsorted(np.cumsum(weight[order]), bad_share)), len(order) - 2)
    bar = (score[order[at]] + score[order[at + 1]]) / 2
    return Ranking(mean, scale, weights, float(bar), 1.0)


def learn_ranking(docs: DataFrame, labels: DataFrame, most: int = LEARNED_FROM) -> Ranking:
    """Learn from ``labels`` (doc_id, quality 0 or 1) of ``docs``; ``most`` bounds the rows of each kind."""
    small_batches(docs.sparkSession)
    labels = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("_doc"), "quality")
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return NEUTRAL
    kinds = [labels.where(F.col("quality") == k).orderBy(F.xxhash64("_doc"), "_doc").limit(most) for k in (0, 1)]
    chosen = docs.join(F.broadcast(kinds[0].union(kinds[1])), F.col("doc_id") == F.col("_doc"))
    rows = chosen.select("quality", measures_column(F.col("text")).alias("m")).toPandas()
    good = rows["quality"].to_numpy() == 1
    if not 0 < good.sum() < len(good):
        return NEUTRAL
    return fit_ranking(np.stack(rows["m"]), good, counts[0] / (counts[0] + counts[1]))


def _in_slices(texts: pa.Array, of) -> np.ndarray:
    parts = [of(text_measures(b.column(0))) for b in slices(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return np.concatenate(parts) if parts else np.zeros((0,))


def measures_column(text: Column) -> Column:
    """The measures of a column of texts as an array."""

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        rows = _in_slices(texts, lambda m: m)
        return pa.array(list(rows), pa.list_(pa.float64()))

    return measured(text)


def score_column(text: Column, ranking: Ranking) -> Column:
    """The quality score of a column of texts, from 0 to 1; BAR and more counts as good."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        if ranking.steepness == 0:
            return pa.array(np.full(len(texts), 0.5))
        return pa.array(_in_slices(texts, ranking.scores), pa.float64())

    return scored(text)
