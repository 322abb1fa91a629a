"""Token-id archives: documents as compressed ids, coded by a range asymmetric numeral system.

An archive is a folder with two Parquet tables.  ``frequencies`` holds the one static
table that all blocks share.  ``blocks`` holds independent blocks of consecutive
documents in ascending doc_id order.  A block interleaves many coder states, so that
whole arrays of ids are coded in a step, and carries checkpoints from which decoding can
start midway and a checksum of its ids.

Null and empty texts hold the end id alone; repeated documents are all kept; an empty
table gives an archive without blocks.  ``doc_id`` is a number; nulls come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.encoding import encoder, with_end
from reelpulse.llm.wordarrays import slices, small_batches
from reelpulse.session import ensure_checkpoint_dir

BITS = 20
LANES = 1024
#: Coding steps between checkpoints, each of LANES ids.
EVERY = 256
BLOCK_IDS = 1 << 20
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 2**BITS, at least 1 for each id that occurs."""
    total = int(counts.sum())
    if not total:
        return np.zeros(len(counts), np.int64)
    scaled = np.where(counts > 0, np.maximum(1, counts.astype(np.float64) * (1 << BITS) / total), 0).astype(np.int64)
    excess = int(scaled.sum()) - (1 << BITS)
    for i in np.argsort(-scaled, kind="stable"):
        if excess == 0:
            break
        change = min(excess, int(scaled[i]) - 1) if excess > 0 else excess
        scaled[i] -= change
        excess -= change
    if excess:
        raise ValueError(f"more than {1 << BITS} distinct ids")
    return scaled


class Coder:
    """Encodes and decodes arrays of ids by one table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.below = (np.cumsum(frequencies) - frequencies).astype(np.uint64)
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The stream of 32-bit words; for each checkpoint the states and the place in the stream."""
        frequency, below = self.frequency[ids], self.below[ids]
        states, parts, written, marks = np.full(LANES, _LEAST), [], 0, []
        for step in range(-(-len(ids) // LANES) - 1, -1, -1):
            a, b = step * LANES, min(len(ids), (step + 1) * LANES)
            x, f = states[: b - a], frequency[a:b]
            full = x >= f << np.uint64(63 - BITS)
            if full.any():
                parts.append(x[full].astype(np.uint32))
                written += len(parts[-1])
                x[full] >>= _WORD
            q, r = np.divmod(x, f)
            x[:] = (q << np.uint64(BITS)) + r + below[a:b]
            if step % EVERY == 0:
                marks.append((states.copy(), written))
        stream = np.concatenate(parts[::-1]) if parts else np.zeros(0, np.uint32)
        marks.reverse()
        return stream, np.array([m[0] for m in marks], np.uint64), written - np.array([m[1] for m in marks], np.int64)

    def decode(self, stream: np.ndarray, count: int, states: np.ndarray, places: np.ndarray, checkpoint: int = 0) -> np.ndarray:
        """The ids from a checkpoint on, of ``count`` in the block."""
        begin = checkpoint * EVERY * LANES
        out, x_all, at = np.empty(count - begin, np.uint32), states[checkpoint].copy(), int(places[checkpoint])
        for a in range(begin, count, LANES):
            b = min(count, a + LANES)
            x = x_all[: b - a]
            slot = x & np.uint64((1 << BITS) - 1)
            ids = self.id_at[slot]
            out[a - begin : b - begin] = ids
            x[:] = self.frequency[ids] * (x >> np.uint64(BITS)) + slot - self.below[ids]
            low = x < _LEAST
            n = int(np.count_nonzero(low))
            if n:
                x[low] = (x[low] << _WORD) | stream[at : at + n]
                at += n
        return out


@lru_cache(2)
def _coder(table: bytes) -> Coder:
    """One coder for each worker process and table."""
    return Coder(np.frombuffer(table, np.int64))


def _ids(batch: pa.RecordBatch) -> np.ndarray:
    """The ids of all rows, one after the other."""
    column = batch.column("ids").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    count = sum(batch.column("n").to_pylist())
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].view(f"<u{(bounds[-1] - bounds[0]) // count}") if count else np.zeros(0, np.uint32)


def _binaries(parts: list[np.ndarray]) -> pa.Array:
    return pa.array([x.tobytes() for x in parts], pa.binary())


def write_archive(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode ``text``, end each document with ``end_id`` and write the archive to a new folder."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    small_batches(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    # Ranges of doc_id, cut at quantiles; sampling the encoded rows would encode them twice.
    shares = [i / parts for i in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 20 * parts)).first()[0] if shares else None
    cuts = np.array(sorted(set(found or [])))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            encoded = with_end(encoder(tokenizer).encode(batch.column("text")), end_id)
            ends, width = encoded.first, 2 if encoder(tokenizer).tokenizer.get_vocab_size() <= 1 << 16 else 4
            data = pa.py_buffer(encoded.ids.astype(f"<u{width}"))
            ids = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * width).astype(np.int32)), data])
            ranges = np.searchsorted(cuts, batch.column("doc_id").fill_null(0).to_numpy()).astype(np.int32)
            ranges[batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)] = 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ranges), pa.array(np.diff(ends)), ids], ["doc_id", "_range", "n", "ids"]
            )

    tokens = (
        docs.select("doc_id", "text")
        .mapInArrow(encode, f"doc_id {kind}, _range int, n long, ids binary")
        .repartitionById(len(cuts) + 1, "_range")
        .sortWithinPartitions("_range", "doc_id", "n", "ids")
        .checkpoint()
    )

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_ids(batch))
            if len(found) > len(total):
                total = np.concatenate([total, np.zeros(len(found) - len(total), np.int64)])
            total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    # As many rows as the tokenizer has ids.
    counts = tokens.select("n", "ids").mapInArrow(counted, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    table[counts["id"]] = counts["n"]
    table = scaled_frequencies(table)
    spark.createDataFrame([(table.tobytes(),)], "table binary").write.parquet(f"{path}/frequencies")
    # As many rows as there are ranges.
    sizes = {r["_range"]: r["n"] for r in tokens.groupBy("_range").agg(F.sum("n").alias("n")).collect()}
    begins = {k: sum(n for j, n in sizes.items() if j < k) for k in sizes}
    packed = table.tobytes()

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, held, size, start, now = _coder(packed), [], 0, 0, None

        def block() -> pa.RecordBatch:
            docs, lengths, ids = zip(*held)
            ids = np.concatenate(ids).astype(np.uint32)
            stream, states, places = coder.encode(ids)
            docs = pa.concat_arrays(docs)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([start]), pa.array([len(ids)]), pa.array([zlib.crc32(ids.astype("<u4"))]),
                    pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
                    *(_binaries([x]) for x in (np.concatenate(lengths), stream, states, places)),
                ],
                ["start", "n_ids", "crc32", "doc_ids", "lengths", "stream", "states", "places"],
            )

        for batch in batches:
            ids, n, where = _ids(batch), batch.column("n").to_numpy(), batch.column("_range").to_numpy()
            ends = np.append(0, np.cumsum(n))
            row = 0
            while row < batch.num_rows:
                if held and (where[row] != now or size + n[row] > BLOCK_IDS):
                    yield block()
                    start, size, held = start + size, 0, []
                if where[row] != now:
                    start, now = begins[where[row]], where[row]
                # All that fit into the block, of this range; at least one document, however long.
                fit = int(np.searchsorted(ends, ends[row] + BLOCK_IDS - size, "right")) - 1
                last = min(max(fit, row + 1), int(np.searchsorted(where, now, "right")))
                held.append((batch.column("doc_id").slice(row, last - row), n[row:last], ids[ends[row] : ends[last]]))
                size, row = size + int(ends[last] - ends[row]), last
        if held:
            yield block()

    tokens.mapInArrow(
        coded,
        f"start long, n_ids long, crc32 long, doc_ids array<{kind}>, lengths binary, stream binary, states binary, places binary",
    ).write.option("compression", "none").parquet(f"{path}/blocks")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Each document of an archive: doc_id, start (ids of all before it), n_tokens and ids.

    Ids are little-endian unsigned 32-bit; a block whose checksum fails raises an error.
    """
    packed = bytes(spark.read.parquet(f"{path}/frequencies").first()["table"])
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()

    def decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(packed)
        for batch in batches:
            for i in range(batch.num_rows):
                own = {c: batch.column(c)[i] for c in batch.schema.names}
                lengths, stream, states, places = (
                    np.frombuffer(own[c].as_buffer(), t)
                    for c, t in (("lengths", np.int64), ("stream", np.uint32), ("states", np.uint64), ("places", np.int64))
                )
                ids = coder.decode(stream, own["n_ids"].as_py(), states.reshape(-1, LANES), places).astype("<u4")
                if zlib.crc32(ids) != own["crc32"].as_py():
                    raise ValueError(f"damaged block at id {own['start'].as_py()} of {path}")
                ends = np.concatenate([[0], np.cumsum(lengths)])
                data = pa.Array.from_buffers(
                    pa.large_binary(), len(lengths), [None, pa.py_buffer(ends * 4), pa.py_buffer(ids)]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [own["doc_ids"].values, pa.array(own["start"].as_py() + ends[:-1]), pa.array(lengths), data],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    return blocks.mapInArrow(decoded, f"doc_id {kind}, start long, n_tokens long, ids binary")
