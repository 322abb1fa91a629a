"""Find out how the vocabulary of each source differs from its language and from other sources.

Tasks fold whole documents into stripes: for each language and term, the number of documents
and a count for each source.  A task hands its stripes on whenever they fill its table, and
one shuffle merges them by language and term.  The merged stripes directly give the
divergences, since a stripe has the counts of all sources.

Shares are whole billionths with add-one smoothing, and all arithmetic is on integers, so
that results don't depend on order or machine.  Null texts, languages and sources count as
empty ones; a source without terms takes part with counts of 0; repeated rows count again;
an empty table gives an empty result.  One text is in memory at a time, whatever its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.session import ensure_checkpoint_dir

#: Letters of ASCII and all characters beyond it, as UTF-8 in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")
#: Stripe cells that a task keeps before it hands them on.
CELLS = 400_000
SCALE = 1_000_000_000
_CELL = "lang string, term string, source string, n long, docs long"
_FOUND = "lang string, source string, part string, item string, value long"


def _stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cells of stripes: occurrences and documents by language, term and source.

    An empty term stands for the source itself, so that sources without terms are known.
    """
    stripes: dict[tuple[str, str], dict[bytes, list[int]]] = {}
    size = 0

    def cells() -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in stripes.items():
            n, docs = zip(*terms.values())
            names = pa.array(terms.keys(), pa.binary()).cast(pa.string())
            same = lambda value: pa.array([value], pa.string()).take(pa.array(np.zeros(len(terms), np.int32)))
            yield pa.RecordBatch.from_arrays([same(lang), names, same(source), pa.array(n, pa.int64()), pa.array(docs, pa.int64())], ["lang", "term", "source", "n", "docs"])
        stripes.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            terms = stripes.setdefault((lang.as_py(), source.as_py()), {b"": [0, 0]})
            size -= len(terms)
            # Lower-casing bytes changes A-Z alone.
            for term, n in Counter(TERM.findall(text.as_py().lower())).items():
                cell = terms.get(term)
                if cell is None:
                    terms[term] = [n, 1]
                else:
                    cell[0] += n
                    cell[1] += 1
            size += len(terms)
            if size >= CELLS:
                yield from cells()
                size = 0
    yield from cells()


def merged_stripes(docs: DataFrame) -> DataFrame:
    """For each language and term: docs, its number of documents, and counts, an array of (source, n)."""
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    cells = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), text)
    # Both aggregates use this one shuffle.
    dealt = cells.mapInArrow(_stripes, _CELL).repartition("lang", "term")
    summed = dealt.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return summed.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))


def _shares(counts: np.ndarray, totals: np.ndarray | int, terms: int) -> np.ndarray:
    """1 + floor(SCALE * (count + 1) / (total + terms)), three decimal digits at a time to stay within 64 bits."""
    whole, rest = np.divmod(counts + 1, totals + terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals + terms)
        whole = whole * 1000 + digits
    return whole + 1


def _divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _divergences(languages: dict[str, tuple[list[str], np.ndarray, int]], cells: int = 1 << 21):
    """From merged stripes, rows of two parts.

    ``term``: terms that a source uses more than its language does.  ``pair``: divergences
    of two sources, summed over the stripes that the task has read.
    """

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, _, _) in languages.items()}

        def rows(lang: str, source: np.ndarray, part: str, item: pa.Array, value: np.ndarray) -> pa.RecordBatch:
            names = pa.array(languages[lang][0], pa.string())
            same = lambda text: pa.array([text], pa.string()).take(pa.array(np.zeros(len(value), np.int32)))
            return pa.RecordBatch.from_arrays([same(lang), names.take(pa.array(source)), same(part), item, pa.array(value)], ["lang", "source", "part", "item", "value"])

        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                sources, totals, terms = languages[lang]
                stripes = batch.filter(pc.equal(batch.column("lang"), lang))
                step = max(1, cells // len(sources))
                for part in (stripes.slice(i, step) for i in range(0, stripes.num_rows, step)):
                    lists = part.column("counts")
                    row = np.repeat(np.arange(part.num_rows), pc.list_value_length(lists).to_numpy())
                    entries = lists.flatten()
                    at = pc.index_in(entries.field(0), pa.array(sources, pa.string())).to_numpy()
                    counts = np.zeros((part.num_rows, len(sources)), np.int64)
                    counts[row, at] = entries.field(1).to_numpy()
                    p, q = _shares(counts, totals, terms), _shares(counts.sum(1), totals.sum(), terms)[:, None]
                    row, at = np.nonzero((counts > 0) & (p > q))
                    yield rows(lang, at, "term", part.column("term").take(pa.array(row)), _divergence(p, q)[row, at])
                    for i in range(len(sources)):
                        sums[lang][i] += _divergence(p[:, i : i + 1], p).sum(0)
        for lang, values in sums.items():
            source, other = np.nonzero(values)
            yield rows(lang, source, "pair", pa.array(languages[lang][0], pa.string()).take(pa.array(other)), values[source, other])

    return found


def source_divergence(docs: DataFrame, least_docs: int = 3, ranks: int = 200) -> DataFrame:
    """How far each source's vocabulary is from others, and the terms that set it apart.

    ``docs`` has lang, source and text.  Terms in at least ``least_docs`` documents of a
    language count.  Returns lang, source, part, item, value and rank (from 1 within source
    and part, greatest value first).  Part ``pair`` has each other source of the language as
    item.  Part ``term`` has the ``ranks`` terms with the greatest divergence from the language.

    The names and totals of all sources go to every task.  They are small whenever the result
    can be stored at all, as it has a row for each pair of sources.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stripes = merged_stripes(docs).where((F.col("docs") >= least_docs) | (F.col("term") == "")).checkpoint()
    kept = F.col("term") != ""
    cells = stripes.select("lang", kept.alias("kept"), F.explode("counts").alias("c"))
    totals = cells.groupBy("lang", "c.source").agg(F.sum(F.when(F.col("kept"), F.col("c.n")).otherwise(0)).alias("n"))
    terms = {r["lang"]: r["count"] for r in stripes.where(kept).groupBy("lang").count().collect()}
    sources: dict[str, list[tuple[str, int]]] = {}
    for r in totals.collect():
        sources.setdefault(r["lang"], []).append((r["source"], r["n"]))
    languages = {lang: ([s for s, _ in found], np.array([n for _, n in found]), terms.get(lang, 0)) for lang, found in sources.items()}

    rows = stripes.where(kept).select("lang", "term", "counts").mapInArrow(_divergences(languages), _FOUND)
    names = stripes.where(~kept).select("lang", F.explode("counts.source").alias("source"))
    others = names.toDF("lang", "item")
    # Languages without a kept term have pairs too, at a distance of 0.
    pairs = names.join(others, "lang").where("source <> item").select("lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value"))
    pairs = pairs.unionByName(rows.where("part = 'pair'")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).unionByName(rows.where("part = 'term'").select("*", rank).where(F.col("rank") <= ranks))
