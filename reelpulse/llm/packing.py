"""Best-fit packing of documents into training sequences of a fixed length.

The plan is made over a histogram of piece lengths, which has at most as many rows as a
sequence has tokens, however large the corpus.  Best-fit decreasing places all pieces of
one length at once.  Each piece then takes the slot of its rank among those of its length.

Null and empty texts are pieces that hold the end id alone; repeated documents are packed
as often as they occur; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.encoding import encoder, with_end
from reelpulse.llm.wordarrays import slices, small_batches
from reelpulse.session import ensure_checkpoint_dir


class Slots(NamedTuple):
    """Places for ``count`` pieces of one length, by rank from ``first_rank`` on.

    They fill sequences from ``sequence_id`` on, ``each`` to a sequence, from ``offset``.
    """

    length: int
    first_rank: int
    count: int
    sequence_id: int
    each: int
    offset: int


def best_fit_plan(histogram: dict[int, int], capacity: int) -> list[Slots]:
    """Best-fit decreasing over counts: longest first, each into the fullest sequence with room."""
    plan: list[Slots] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left: (first sequence, number of sequences)
    rooms: list[int] = []
    sequences = 0

    def put(room: int, first: int, number: int) -> None:
        if number and room:
            if room not in open_runs:
                open_runs[room] = []
                insort(rooms, room)
            open_runs[room].append((first, number))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                number = -(-left // (capacity // length))
                put(capacity, sequences, number)
                sequences += number
                continue
            room = rooms[at]
            first, number = open_runs[room].pop()
            if not open_runs[room]:
                del open_runs[room], rooms[at]
            each = room // length
            count = min(left, number * each)
            plan.append(Slots(length, rank, count, first, each, capacity - room))
            full, part = divmod(count, each)
            put(room - each * length, first, full)
            put(room - part * length, first + full, 1 if part else 0)
            used = full + (part > 0)
            put(room, first + used, number - used)
            left, rank = left - count, rank + count
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Encode documents, end each with ``end_id`` and cut those longer than a sequence.

    ``docs`` has ``doc_id`` and ``text``.  Returns doc_id, piece, start (its document's
    ids before it), length, ids (little-endian unsigned 32-bit), and task and place, which
    number the pieces of each length.  One Python worker a task does both, as each worker
    keeps an encoder in memory.
    """
    small_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            encoded = with_end(encoder(tokenizer).encode(batch.column("text")), end_id)
            lengths = np.diff(encoded.first)
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, lengths[doc] - piece * capacity)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int32)
            ids = pa.Array.from_buffers(
                pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(encoded.ids.astype("<u4"))]
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), *map(pa.array, (piece.astype(np.int32), piece * capacity, length)), ids],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _numbered(cut(batches)),
        f"doc_id {kind}, piece int, start long, length long, ids binary, task int, place long",
    )


def _numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each length within this partition."""
    task = TaskContext.get().partitionId()
    seen: dict[int, int] = {}
    for batch in batches:
        length = batch.column("length").to_numpy()
        order = np.argsort(length, kind="stable")
        values, first, counts = np.unique(length[order], return_index=True, return_counts=True)
        base = np.array([seen.get(v, 0) for v in values.tolist()], np.int64)
        rank = np.empty(len(length), np.int64)
        rank[order] = np.arange(len(length)) - np.repeat(first, counts) + np.repeat(base, counts)
        seen.update(zip(values.tolist(), (base + counts).tolist()))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(rank)],
            [*batch.schema.names, "task", "place"],
        )


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Put ``sequence_id`` and ``offset`` for ``task`` and ``place`` in pieces of ``token_pieces``.

    The pieces are stored once in the checkpoint folder, so that ranks stay as they are
    when an executor is lost.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = spark.createDataFrame(
        best_fit_plan(histogram, capacity),
        "_length long, _first long, _count long, _sequence long, _each long, _offset long",
    )
    nth = F.col("_rank") - F.col("_first")
    return (
        pieces.join(bases, ["length", "task"])
        .withColumn("_rank", F.col("_base") + F.col("place"))
        # The plan's size depends on the capacity alone.
        .join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (nth >= 0) & (nth < F.col("_count")))
        .select(
            *(F.col(f"`{c}`") for c in pieces.columns if c not in ("task", "place")),
            (F.col("_sequence") + F.floor(nth / F.col("_each"))).cast("long").alias("sequence_id"),
            (F.col("_offset") + nth % F.col("_each") * F.col("length")).alias("offset"),
        )
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its ids and, in order, the documents whose pieces it holds."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
    )
