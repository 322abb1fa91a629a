"""Whole batches of texts as numpy arrays of word hashes.

Operators that look at every word of a corpus hash words in bulk here instead of
making a Python string of each.  A word is a maximal run of bytes of a given class;
texts are UTF-8, so a class over ASCII bytes that treats all others alike never cuts
a character.  Memory is bounded by ``SLICE_BYTES`` of text, or by one longer text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Text handled at once, in bytes.
SLICE_BYTES = 1 << 19
_PIECE_BYTES = 1 << 18
_BYTE_BASE = np.uint64(0x9E3779B97F4A7C15)
_WORD_BASE = 0xD1342543DE82EF95


def byte_class(excluded: str) -> np.ndarray:
    """A table of the bytes that words consist of: all but the ASCII characters given."""
    table = np.ones(256, bool)
    table[list(excluded.encode("ascii"))] = False
    return table


#: Words between spaces, tabs, line feeds, vertical tabs, form feeds and carriage returns.
SPACED = byte_class(" \t\n\v\f\r")
#: Words of digits, letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class("".join(chr(c) for c in range(128) if not chr(c).isalnum()))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of unsigned 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


@cache
def _byte_values(lower: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if lower:
        codes[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mixed(codes + np.uint64(1))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BYTE_BASE), -1, 1 << 64))
    out = []
    for base in (_BYTE_BASE, inverse):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool) -> np.ndarray:
    """A hash of the bytes of each word, which must be ordered and not overlap."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + _PIECE_BYTES, "right")))
        piece = data[origin : ends[last - 1]]
        size = max(_PIECE_BYTES, 1 << int(len(piece)).bit_length())
        powers, inverses = _powers(size)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_byte_values(lower)[piece] * powers[: len(piece)], out=sums[1:])
        a, b = starts[first:last] - origin, ends[first:last] - origin
        out[first:last] = (sums[b] - sums[a]) * inverses[a]
        first = last
    return mixed(out)


@dataclass
class Words:
    """The words of some texts: byte ranges in ``data`` and hashes; text i has words first[i] to first[i+1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def left(self) -> np.ndarray:
        """For each word, how many words its text has from there on, itself included."""
        return np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))

    def owner(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and where each begins; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array, kind: np.ndarray = SPACED, lower: bool = False) -> Words:
    data, offsets = text_bytes(texts)
    inside = kind[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    begins[offsets[full]] = inside[offsets[full]]
    stops[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    return Words(data, starts, ends, _hashes(data, starts, ends, lower), np.searchsorted(starts, offsets), offsets)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of so many consecutive words, for every start that leaves room for one."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    total: np.ndarray | None = None
    done, step, block = 0, 1, hashes
    while True:
        if length & step:
            part = block[done:]
            total = part if total is None else total[: len(part)] + part * np.uint64(pow(_WORD_BASE, done, 1 << 64))
            done += step
        if done == length:
            return mixed(total[: len(hashes) - length + 1])
        block = block[:-step] + block[step:] * np.uint64(pow(_WORD_BASE, step, 1 << 64))
        step *= 2


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most so many bytes of text each, or one row."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def squeezed(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with its text compressed, to cross a shuffle; ``unsqueezed`` undoes it in a task."""
    at = docs.columns.index(text)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [zlib.compress(t.as_buffer(), 1) if t.is_valid else None for t in batch.column(at)]
            yield batch.set_column(at, text, pa.array(packed, pa.binary()))

    kinds = ", ".join(f"`{f.name}` {'binary' if f.name == text else f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(pack, kinds)


def unsqueezed(batch: pa.RecordBatch, at: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch with its texts back, in runs of rows with about so many bytes of text."""
    first, texts, size = 0, [], 0
    for i, packed in enumerate(batch.column(at), 1):
        texts.append(zlib.decompress(packed.as_buffer()) if packed.is_valid else None)
        size += len(texts[-1] or b"")
        if size >= most or i == batch.num_rows:
            plain = pa.array(texts, pa.binary()).cast(pa.string())
            yield batch.slice(first, i - first).set_column(at, batch.schema.names[at], plain)
            first, texts, size = i, [], 0


def small_batches(spark: SparkSession, most: int = 8 * SLICE_BYTES) -> None:
    """Have Spark hand texts to Python in batches of at most so many bytes, or one row.

    Its own default is many times that, and each task holds several copies of a batch.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(setting, None) != str(most):
        spark.conf.set(setting, str(most))
