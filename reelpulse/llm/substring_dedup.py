"""Remove long passages that an earlier document already holds.

Windows of ``length`` words are the edges of a De Bruijn graph, in which texts that share a
passage share a path.  Each window belongs to its anchor: of its k-mers, runs of ``k``
words, the one with the least hash.  Consecutive windows with one anchor form a path piece,
so that two documents that share a window share its anchor, and the pieces of an anchor
tell all:

* Pieces with equal words are one.  Where the same piece follows it in every document that
  has it, and nothing else comes before that one, the path doesn't branch and both become
  one.  So a passage of any length that documents share is a single path, of which all
  documents but the first lose their copy.
* Where an anchor has several different pieces, it branches.  Only there are
  single windows compared, once for each distinct piece.  What an earlier document has
  of them goes from all places where the piece's first document holds it.

Joins run over paths and never over pairs of documents, so a passage that any number
of documents share costs each of them a row.  Words are compared by 64-bit hashes,
windows by an anchor and a window hash together.

Null and empty texts have no words and stay; a repeated document loses all it repeats;
documents under ``length`` words lose nothing; an empty table stays empty.  ``doc_id`` is a
number; rows without one lose nothing and no other row loses words to them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.llm.wordarrays import Words, sequences, slices, small_batches, squeezed, unsqueezed, words_of
from reelpulse.session import ensure_checkpoint_dir, work_path

K = 16
_PLACE_BITS = np.uint64(30)


def _pieces(words: Words, length: int, k: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor's hash and whole-piece hash of each path piece."""
    starts = np.flatnonzero(words.left() >= length)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    kmers = sequences(words.hashes, k)
    # Hash above, place below: of equal hashes the leftmost wins, in every document alike.
    ranked = (kmers >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(kmers), dtype=np.uint64)
    span, width = length - k + 1, 1
    while width < span:
        step = min(width, span - width)
        ranked = np.minimum(ranked[:-step], ranked[step:])
        width += step
    anchor = (ranked[starts] & np.uint64((1 << 30) - 1)).astype(np.int64)
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (starts[1:] != starts[:-1] + 1)
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    windows = sequences(words.hashes, length)[starts]
    # A piece's words follow from its windows in order.
    order = np.arange(len(starts)) - np.repeat(first, count)
    whole = np.add.reduceat(windows * (np.uint64(2) * order.astype(np.uint64) + np.uint64(1)), first)
    return starts[first], count, kmers[anchor[first]], whole ^ count.astype(np.uint64)


def repeated_spans(docs: DataFrame, length: int = 50, k: int = K) -> DataFrame:
    """For each document that repeats earlier ones: doc_id and spans, a list of (first word, end)."""
    ensure_checkpoint_dir(docs.sparkSession)
    small_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = words_of(batch.column("text"))
            start, count, anchor, whole = _pieces(words, length, k)
            owner = np.searchsorted(words.first, start, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)), pa.array((start - words.first[owner]).astype(np.int32)),
                    pa.array(count.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                ],
                ["doc_id", "start", "n", "anchor", "whole"],
            )

    known = docs.where("doc_id IS NOT NULL")
    found = known.mapInArrow(pieces, "doc_id long, start int, n int, anchor long, whole long")

    def distinct_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each distinct piece of a document once, with all its starts: a line repeated many times has few."""
        for batch in pieces(batches):
            doc, start, _, anchor, whole = (c.to_numpy() for c in batch.columns)
            order = np.lexsort((start, whole, anchor, doc))
            keys = np.stack([doc, anchor, whole])[:, order]
            first = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: len(order)])
            starts = pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), pa.array(start[order]))
            yield pa.RecordBatch.from_arrays([*(pa.array(k[first]) for k in keys), starts], ["doc_id", "anchor", "whole", "starts"])

    # Pieces that begin where another ends, in the same places of the same documents, have equal marks.
    mark = lambda place: F.bit_xor(F.xxhash64("doc_id", place))
    path = work_path(docs.sparkSession, "repeated-passages")
    found.groupBy("anchor", "whole").agg(
        F.min(F.struct("doc_id", "start", "n")).alias("first"), F.max("doc_id").alias("last"),
        mark(F.col("start")).alias("begins"), mark(F.col("start") + F.col("n")).alias("ends"),
    ).write.option("compression", "zstd").parquet(path)
    paths = docs.sparkSession.read.parquet(path)
    # Only anchors of two documents or more matter; most others end here.
    anchors = paths.groupBy("anchor").agg(
        F.min("first.doc_id").alias("earliest"), F.max("last").alias("latest"), F.count(F.lit(1)).alias("branches")
    ).where("earliest < latest")
    shared = paths.join(anchors, "anchor").checkpoint()
    copied = compacted(shared.where("first.doc_id < last")).select(
        "anchor", "whole", "_first", "_length", F.lit(None).cast("array<int>").alias("_offsets")
    )
    # Branches: the windows of each distinct piece, from the first document that has it.
    branching = shared.where("branches > 1").groupBy(F.col("first.doc_id").alias("_doc")).agg(
        F.collect_list(F.struct("first.start", "first.n", "anchor")).alias("_parts")
    )

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in unsqueezed(whole, 1)):
            words = words_of(batch.column("text"))
            hashes = sequences(words.hashes, length)
            parts = batch.column("_parts")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(parts.offsets.to_numpy()))
            start, n, anchor = (parts.flatten().field(i).to_numpy() for i in range(3))
            at = np.repeat(start, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            owner, piece = np.repeat(doc, n), np.repeat(start, n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(owner)), pa.array(piece.astype(np.int32)), pa.array((at - piece).astype(np.int32)),
                    pa.array(np.repeat(anchor, n)), pa.array(hashes[words.first[owner] + at].view(np.int64)),
                ],
                ["doc_id", "start", "offset", "anchor", "hash"],
            )

    single = (
        squeezed(docs).join(branching, F.col("doc_id") == F.col("_doc"))
        .select("doc_id", "text", "_parts")
        .mapInArrow(windows, "doc_id long, start int, offset int, anchor long, hash long")
    )
    first = single.groupBy("anchor", "hash").agg(F.min("doc_id").alias("_keeper"), F.max("doc_id").alias("_last")).where("_keeper < _last")
    lone = (
        single.join(first, ["anchor", "hash"])
        .where("doc_id > _keeper")
        .groupBy("anchor", F.struct("doc_id", "start").alias("_place"))
        .agg(F.collect_list("offset").alias("_offsets"))
    )
    # Parts of a piece: its first document loses them wherever it holds the piece.
    places = shared.where("branches > 1").select("anchor", "whole", F.struct("first.doc_id", "first.start").alias("_place"))
    partly = places.join(lone, ["anchor", "_place"]).select("anchor", "whole", F.col("_place.doc_id").alias("_first"), F.lit(None).cast("long").alias("_length"), "_offsets")
    span = lambda start, n: F.struct(start.cast("int").alias("start"), n.cast("int").alias("n"))
    spans = F.when(F.col("_offsets").isNull(), F.transform("starts", lambda start: span(start, F.col("_length")))).otherwise(
        F.flatten(F.transform("starts", lambda start: F.transform("_offsets", lambda offset: span(start + offset, F.lit(1)))))
    )
    lost = (
        known.mapInArrow(distinct_pieces, "doc_id long, anchor long, whole long, starts array<int>")
        .join(copied.unionByName(partly), ["anchor", "whole"])
        .where("IF(_offsets IS NULL, doc_id > _first, doc_id = _first)")
        .select("doc_id", spans.alias("spans"))
    )

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Join spans that touch; a document's spans are as many as its words allow."""
        for batch in batches:
            out = []
            for spans in batch.column("spans").to_pylist():
                joined: list[list[int]] = []
                for span in spans:
                    a, b = span["start"], span["start"] + span["n"] + length - 1
                    if joined and a <= joined[-1][1]:
                        joined[-1][1] = max(b, joined[-1][1])
                    else:
                        joined.append([a, b])
                out.append(joined)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(pa.list_(pa.int32())))], ["doc_id", "spans"])

    return (
        lost.groupBy("doc_id")
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
        .mapInArrow(merged, "doc_id long, spans array<array<int>>")
    )


def compacted(pieces: DataFrame) -> DataFrame:
    """Paths that don't branch, as their first piece, the windows in all of them (_length) and the first document.

    All pieces of such a path lie side by side in its first document, so that one pass over
    that document's pieces joins them.
    """
    along = Window.partitionBy("first.doc_id").orderBy("first.start")
    before = lambda column: F.lag(column).over(along)
    joined = (before(F.col("first.start") + F.col("first.n")) == F.col("first.start")) & (before(F.col("ends")) == F.col("begins"))
    starts = pieces.withColumn("_new", (~F.coalesce(joined, F.lit(False))).cast("int")).withColumn("_path", F.sum("_new").over(along))
    return (
        starts.groupBy(F.col("first.doc_id").alias("_first"), "_path")
        .agg(F.min(F.struct("first.start", "anchor", "whole")).alias("head"), F.sum("first.n").alias("_length"))
        .select("head.anchor", "head.whole", "_first", "_length")
    )


def without_repeats(docs: DataFrame, length: int = 50, k: int = K) -> DataFrame:
    """Documents with the passages cut that earlier ones hold.

    Keeps every row and column; ``text`` loses each covered word and the blanks after it
    (texts without repeats stay as they are).  Adds n_words and n_removed.
    """
    spans = repeated_spans(docs, length, k).select(F.col("doc_id").alias("_doc"), F.col("spans").alias("_spans"))
    # The counts come last, also where documents have columns of these names, which they replace.
    docs = docs.drop("n_words", "n_removed")
    joined = squeezed(docs).join(spans, F.col("doc_id") == F.col("_doc"), "left").drop("_doc")
    text, width = docs.columns.index("text"), len(docs.columns)
    names = [*docs.columns, "n_words", "n_removed"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in unsqueezed(whole, text)):
            words = words_of(batch.column(text))
            texts, removed = batch.column(text).to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i, spans in enumerate(batch.column("_spans").to_pylist()):
                if spans:
                    a, b = words.first[i], words.first[i + 1]
                    bounds = np.append(words.starts[a:b], words.offsets[i + 1])
                    kept, at = [], words.offsets[i]
                    for first, end in spans:
                        kept.append(words.data[at : bounds[first]].tobytes())
                        at = bounds[end]
                        removed[i] += end - first
                    texts[i] = b"".join([*kept, words.data[at : words.offsets[i + 1]].tobytes()]).decode()
            columns = batch.columns[:width]
            columns[text] = pa.array(texts, batch.schema.field(text).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(words.counts), pa.array(removed)], names)

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return joined.mapInArrow(cut, f"{kinds}, n_words long, n_removed long")
