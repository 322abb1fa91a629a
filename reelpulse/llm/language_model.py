"""Score texts by a smoothed n-gram model, run as a weighted backoff automaton.

States stand for the last two words, for the last one, and for none, which is the root.  A
state has an arc for each word that followed it in training, and a failure arc to the state
of a word less.  Of n occurrences of a state, an arc taken c times weighs c / (n + k) and
the failure arc k / (n + k); the root has an arc for every word, its smoothed share of the
corpus.  A word's probability sums up the ways to read it, so that weights after a state
add up to one.  A text is walked once from left to right, starting after an end.

States and arcs grow with the corpus, so no task holds them all.  Texts are stored as
blocks of word numbers, each with a dictionary of its own.  A block sends each distinct run
of up to three words once, with its training count, to the bucket of the run's hash, and
gets back how often other blocks have it.

A text is its words and one end; null and empty texts are an end alone.  Repeated
documents count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import mixed, slices, small_batches, words_of
from reelpulse.session import work_path

#: How many occurrences the failure arc counts for, by the number of words that a state stands for.
PRIORS = (64.0, 4.0)
#: Bits that tell runs of one bucket apart.
KEY_BITS = 48
#: Tokens in a block.
BLOCK = 2 << 20
#: The hash that stands for the end of a text.
END = np.uint64(0x0E0D0F0A11C0DE05)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and the end of each text as hashes, one text after the other, and each one's number of tokens."""
    words = words_of(texts, lower=True)
    counts = words.counts + 1
    tokens = np.full(int(counts.sum()), END, np.uint64)
    tokens[np.arange(len(words.hashes)) + words.owner()] = words.hashes
    return tokens, counts


def _blocks(docs: DataFrame, size: int) -> DataFrame:
    """Documents (doc_id, text, train) as blocks: a dictionary with training counts, and numbers into it."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, total = TaskContext.get().partitionId() << 32, [], 0

        def block() -> pa.RecordBatch:
            tokens, counts, train = (np.concatenate([h[i] for h in held]) for i in range(3))
            words, place, count = np.unique(tokens, return_inverse=True, return_counts=True)
            order = np.argsort(-count, kind="stable")  # small numbers for frequent words
            number_of = np.empty(len(order), np.uint32)
            number_of[order] = np.arange(len(order), dtype=np.uint32)
            numbers = number_of[place]
            learned = np.bincount(numbers[np.repeat(train, counts)], minlength=len(words))
            lists = [pa.array([x], pa.list_(pa.int64())) for x in (counts, words[order].view(np.int64), learned)]
            ids = pa.concat_arrays([h[3] for h in held])
            return pa.RecordBatch.from_arrays(
                [pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids), pa.array([train.tolist()]), *lists, pa.array([numbers.tobytes()])],
                ["block", "doc_ids", "train", "lengths", "words", "learned", "numbers"],
            )

        for batch in (part for whole in batches for part in slices(whole)):
            held.append((*_tokens(batch.column("text")), batch.column("train").to_numpy(zero_copy_only=False).astype(bool), batch.column("doc_id")))
            total += len(held[-1][0])
            if total >= size:
                yield block()
                number, held, total = number + 1, [], 0
        if held:
            yield block()

    return docs.select("doc_id", "text", "train").mapInArrow(
        packed,
        f"block long, doc_ids array<{kind}>, train array<boolean>, lengths array<long>, words array<long>, learned array<long>, numbers binary",
    )


def _numpy(batch: pa.RecordBatch, column: str, row: int) -> np.ndarray:
    return batch.column(column)[row].values.to_numpy(zero_copy_only=False)


def _numbers(batch: pa.RecordBatch, row: int) -> np.ndarray:
    return np.frombuffer(batch.column("numbers")[row].as_buffer(), np.uint32)


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: all lowest bytes, then all second ones and so on, compressed."""
    return pa.compress(values.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * count, codec="zstd", asbytes=True), np.uint8)
    return planes.reshape(8, -1).T.copy().view("<u8").ravel().astype(np.uint64)


def _runs(block: pa.RecordBatch | pa.Table, row: int, length: int, shift: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of so many tokens in a block, as ascending keys, that of each token, and their training counts.

    A run ends at its token and begins with an end at the start of a text.  The first token
    has no run of three.
    """
    numbers, lengths = _numbers(block, row), _numpy(block, "lengths", row)
    words = _numpy(block, "words", row).view(np.uint64)
    first = np.cumsum(lengths) - lengths
    hashes = own = words[numbers]
    for step in range(1, length):
        before = np.empty_like(own)
        before[step:] = own[:-step]
        for i in range(step):
            at = first[lengths > i] + i
            before[at] = END if i == step - 1 else 0
        hashes = mixed(hashes + before * np.uint64(2 * step + 1))
    keys, taken = np.unique(mixed(hashes) >> np.uint64(shift), return_inverse=True)
    train = np.repeat(_numpy(block, "train", row).astype(bool), lengths)
    return keys, taken, np.bincount(taken[train], minlength=len(keys))


def _sent(buckets: int, shift: int):
    """A block's runs for each bucket, which holds a range of keys."""

    def sent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                for length in range(1, len(PRIORS) + 2):
                    keys, _, learned = _runs(batch, i, length, shift)
                    bounds = np.searchsorted(keys, np.array([(b << 64 >> shift) // buckets for b in range(1, buckets)], np.uint64))
                    rows = []
                    for b, (k, n) in enumerate(zip(np.split(keys, bounds), np.split(learned, bounds))):
                        if len(k):
                            rows.append((batch.column("block")[i].as_py(), length, b, len(k), _packed(np.diff(k, prepend=np.uint64(0))), _packed(n)))
                    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["block", "length", "bucket", "size", "keys", "learned"])

    return sent


def _totals(runs: pa.Table) -> pa.Table:
    """For each block, how often others have its runs in this bucket; and the bucket's distinct runs and occurrences, once."""
    sizes = runs.column("size").to_pylist()
    keys = np.concatenate([np.cumsum(_unpacked(d, n), dtype=np.uint64) for d, n in zip(runs.column("keys").to_pylist(), sizes)])
    learned = np.concatenate([_unpacked(d, n) for d, n in zip(runs.column("learned").to_pylist(), sizes)])
    order = np.argsort(keys, kind="stable")
    new = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] + np.uint64(1)))
    sums = np.add.reduceat(learned[order], new)
    others = np.empty_like(learned)
    others[order] = np.repeat(sums, np.diff(np.append(new, len(order))))
    others -= learned
    found = np.zeros((2, len(sizes)), np.int64)
    found[:, 0] = np.count_nonzero(sums), sums.sum()
    packed = [_packed(part) for part in np.split(others, np.cumsum(sizes)[:-1])]
    return pa.Table.from_arrays(
        [runs.column("block"), runs.column("length"), runs.column("bucket"), runs.column("size"), pa.array(packed, pa.binary()), *map(pa.array, found)],
        ["block", "length", "bucket", "size", "others", "distinct", "occurrences"],
    )


def with_backoff(together: np.ndarray, before: np.ndarray, shorter: np.ndarray, prior: float) -> np.ndarray:
    """Probabilities of words after a state seen ``before`` times, ``together`` times with the word next.

    ``shorter`` are the words' probabilities after the state that the failure arc leads to.
    """
    return (together + prior * shorter) / (before + prior)


def score_texts(docs: DataFrame, train: Column, block: int = BLOCK) -> DataFrame:
    """Learn from the rows of ``docs`` (doc_id, text) where ``train`` holds, and score all.

    Returns doc_id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (log10 probability by word shares alone) and score (that of the automaton).
    """
    spark = docs.sparkSession
    small_batches(spark)
    kind = docs.schema["doc_id"].dataType.simpleString()
    path = work_path(spark, "language-model")
    _blocks(docs.withColumn("train", F.coalesce(train, F.lit(False))), block).write.option("compression", "zstd").parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks")
    tokens = blocks.agg(F.sum(F.octet_length("numbers") / 4)).first()[0] or 0
    buckets = 1 + int(tokens) // block
    shift = max(0, 64 - KEY_BITS - buckets.bit_length())
    runs = blocks.select("block", "words", "lengths", "train", "numbers").mapInArrow(
        _sent(buckets, shift), "block long, length int, bucket int, size long, keys binary, learned binary"
    )
    runs.groupBy("length", "bucket").applyInArrow(
        _totals, "block long, length int, bucket int, size long, others binary, distinct long, occurrences long"
    ).write.parquet(f"{path}/totals")
    totals = spark.read.parquet(f"{path}/totals")
    distinct, total = totals.where("length = 1").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("distinct", "occurrences"))).first()

    def scored(own: pa.Table, found: pa.Table) -> pa.Table:
        lengths = _numpy(own, "lengths", 0)
        first = np.cumsum(lengths) - lengths
        found = found.sort_by([("length", "ascending"), ("bucket", "ascending")])
        columns = zip(*(found.column(c).to_pylist() for c in ("length", "others", "size")))
        others: dict[int, list[np.ndarray]] = {}
        for length, data, size in columns:
            others.setdefault(length, []).append(_unpacked(data, size).astype(np.int64))
        before, weights = None, None
        for length in range(1, len(PRIORS) + 2):
            _, taken, learned = _runs(own, 0, length, shift)
            count = (learned + np.concatenate(others[length]))[taken]
            if length == 1:
                known = np.add.reduceat((count > 0).astype(np.int64), first)
                share = weights = (count + 0.5) / (total + 0.5 * (distinct + 1))
                start = count[-1]  # every text ends with an end
            else:
                state = np.concatenate([[0], before[:-1]])
                state[first] = start if length == 2 else 0
                weights = with_backoff(np.where(state > 0, count, 0), state, weights, PRIORS[length - 2])
            before = count
        base, score = (np.add.reduceat(np.log10(w), first) for w in (share, weights))
        return pa.Table.from_arrays(
            [own.column("doc_ids")[0].values, *map(pa.array, (lengths, known, np.full(len(lengths), total), base, score))],
            ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
        )

    return (
        blocks.groupBy("block")
        .cogroup(totals.select(F.col("block").alias("_block"), "length", "bucket", "size", "others").groupBy("_block"))
        .applyInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )
