"""Find documents that hold benchmark passages, also reordered, by greedy string tiling.

Seeds, runs of ``seed`` words, are looked up among those of the benchmark.  What a document
shares lies within the stretches that its seeds cover; these alone go on and join the
benchmark's items by seed.  For each pair, the longest common run of words not yet marked
is marked in both, again and again, until none has ``seed`` words; Karp-Rabin hashes find
the runs.  The share of an item's words that these tiles cover says how much of it leaked.

Words are lower-cased and lose punctuation.  Null and empty texts match nothing; items with
fewer words than a seed can't be found.  Repeated items and documents are each reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import ALPHANUMERIC, sequences, slices, small_batches, words_of
from reelpulse.session import ensure_checkpoint_dir

SEED = 5
#: Distinct benchmark seeds that each worker may hold, 8 bytes each; more are joined by shuffle.
HELD_SEEDS = 4_000_000


def _seeds(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Each text's seeds and its words, as hashes."""
    for batch in (part for whole in batches for part in slices(whole)):
        words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
        for i in range(batch.num_rows):
            own = words.hashes[words.first[i] : words.first[i + 1]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, 1), *(pa.array([x.view(np.int64)], pa.list_(pa.int64())) for x in (own, sequences(own, seed)))],
                ["item_id", "item", "seeds"],
            )


def tiles(document: np.ndarray, item: np.ndarray, seed: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two arrays of word hashes: (start in document, start in item, words).

    Words of the document equal to 0 part its stretches and match nothing.
    """
    marked = [document == 0, np.zeros(len(item), bool)]
    found: list[tuple[int, int, int]] = []

    def common(length: int) -> list[tuple[int, int]]:
        """Starts of equal runs of so many unmarked words, by their hashes."""
        runs = []
        for words, taken in zip((document, item), marked):
            hashes = sequences(words, length)
            blocked = np.concatenate([[0], np.cumsum(taken)])
            free = np.flatnonzero(blocked[length:] == blocked[: len(blocked) - length]) if len(hashes) else np.zeros(0, int)
            runs.append((hashes[free] if len(free) else np.zeros(0, np.uint64), free))
        (a, at_a), (b, at_b) = runs
        keep = np.isin(a, b)
        places: dict[int, list[int]] = {}
        for h, p in zip(b.tolist(), at_b.tolist()):
            places.setdefault(h, []).append(p)
        return [(p, q) for h, p in zip(a[keep].tolist(), at_a[keep].tolist()) for q in places[h]]

    most = min(len(document), len(item))
    while most >= seed:
        low, high = seed - 1, most  # the longest common run, by halving
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if common(middle) else (low, middle - 1)
        if low < seed:
            break
        for p, q in common(low):
            if not marked[0][p : p + low].any() and not marked[1][q : q + low].any():
                marked[0][p : p + low] = marked[1][q : q + low] = True
                found.append((p, q, low))
        most = low
    return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, percent: int = 80, seed: int = SEED, held_seeds: int = HELD_SEEDS
) -> DataFrame:
    """Pairs of a document and an item of which it holds ``percent`` of the words or more.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns doc_id, item_id,
    n_words (of the item), n_shared and n_tiles.
    """
    kind, item_kind = docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)
    items = (
        benchmark.select("item_id", F.lower("text").alias("text"))
        .mapInArrow(lambda batches: _seeds(batches, seed), f"item_id {item_kind}, item array<long>, seeds array<long>")
        .withColumn("_item", F.monotonically_increasing_id())
        .checkpoint()
    )
    known = items.select(F.explode("seeds").alias("seed")).distinct()
    found = known.limit(held_seeds + 1).toPandas()["seed"].to_numpy(np.int64)
    held = np.sort(found.view(np.uint64)) if len(found) <= held_seeds else None
    shared = docs.sparkSession.sparkContext.broadcast(held)

    def stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words that seeds cover, a 0 between stretches, and the seeds, of documents that have any."""
        known = shared.value
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"), ALPHANUMERIC, lower=True)
            runs = sequences(words.hashes, seed)
            places = np.flatnonzero(words.left() >= seed)
            if known is not None:
                if not len(known):
                    continue
                at = np.minimum(np.searchsorted(known, runs[places]), len(known) - 1)
                places = places[known[at] == runs[places]]
            owner = np.searchsorted(words.first, places, "right") - 1
            docs_, first = np.unique(owner, return_index=True)
            bounds = np.append(first, len(places))
            texts, seeds = [], []
            for i in range(len(docs_)):
                own = places[bounds[i] : bounds[i + 1]]
                covered = np.unique(own[:, None] + np.arange(seed))
                gaps = np.flatnonzero(np.diff(covered) > 1) + 1
                texts.append(np.insert(words.hashes[covered], gaps, 0).view(np.int64))
                seeds.append(np.unique(runs[own]).view(np.int64))
            if texts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(docs_)), pa.array(texts, pa.list_(pa.int64())), pa.array(seeds, pa.list_(pa.int64()))],
                    ["doc_id", "words", "seeds"],
                )

    def tiled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words, item in zip(batch.column("words"), batch.column("item")):
                item = item.values.to_numpy().view(np.uint64)
                own = tiles(words.values.to_numpy().view(np.uint64), item, seed)
                rows.append((len(item), sum(t[2] for t in own), len(own)))
            n, shared_words, number = (np.array(c, np.int64) for c in zip(*rows)) if rows else (np.zeros(0, np.int64),) * 3
            out = [batch.column("doc_id"), batch.column("item_id"), pa.array(n), pa.array(shared_words), pa.array(number)]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "item_id", "n_words", "n_shared", "n_tiles"]).filter(
                pa.array(100 * shared_words >= percent * n)
            )

    # Numbered and stored once, so that repeated ids of documents or items stay apart.
    parts = (
        docs.select("doc_id", F.lower("text").alias("text"))
        .mapInArrow(stretches, f"doc_id {kind}, words array<long>, seeds array<long>")
        .withColumn("_part", F.monotonically_increasing_id())
        .checkpoint()
    )
    by_seed = items.select("_item", F.explode("seeds").alias("seed")).groupBy("_item", "seed").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        parts.select("_part", F.explode("seeds").alias("seed"))
        .join(by_seed, "seed")
        .groupBy("_part", "_item")
        .agg(F.sum("n").alias("n"))
        .join(items.select("_item", "item_id", "item"), "_item")
        # Tiles cover at most a seed's length for each place where a shared seed stands.
        .where(F.col("n") * seed * 100 >= F.size("item") * percent)
    )
    return (
        parts.select("_part", "doc_id", "words")
        .join(pairs, "_part")
        .select("doc_id", "item_id", "words", "item")
        .mapInArrow(tiled, f"doc_id {kind}, item_id {item_kind}, n_words long, n_shared long, n_tiles long")
    )


def without_leaks(docs: DataFrame, benchmark: DataFrame, percent: int = 80, seed: int = SEED) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = contaminated(docs, benchmark, percent, seed).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")
