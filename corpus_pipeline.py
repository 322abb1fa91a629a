"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, warehouse folder) and returns what the next one reads; all
but the last keep the columns of documents, whatever further ones there are.  Every stage
takes an empty table.  Documents without a doc_id are judged by quality and benchmark alone,
since the other stages compare documents by doc_id, and are packed like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import decontamination, near_dedup, packing, quality_ranking, substring_dedup
from reelpulse.llm.reports import tokenizer_file
from reelpulse.session import ensure_checkpoint_dir, work_path
from reelpulse.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that a ranking learned from the quality labels puts below the bar.

    Null and empty texts get a score too.  Without labels of both kinds all documents stay.
    """
    ranking = quality_ranking.learn_ranking(docs, read_table(spark, warehouse, "labels"))
    return docs.where(quality_ranking.score_column(F.col("text"), ranking) >= quality_ranking.BAR)


def one_of_each(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least doc_id.

    Of rows that repeat a doc_id one stays.  Texts without words resemble nothing and stay.
    """
    ensure_checkpoint_dir(spark)
    known = docs.where("doc_id IS NOT NULL")
    kept = near_dedup.near_duplicates(known).where("kept").groupBy("doc_id").count().checkpoint()

    def among(ids: DataFrame) -> DataFrame:
        return known.join(ids, "doc_id", "left_semi").select(*docs.columns)

    # Repeated ids are few, if any, so that only their rows need comparing.
    once, again = among(kept.where("count = 1")), among(kept.where("count > 1")).dropDuplicates(["doc_id"])
    return once.unionByName(again).unionByName(docs.where("doc_id IS NULL"))


def new_passages(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Cut runs of 50 words that an earlier document holds, and drop documents left without a word by that.

    ``n_chars`` follows the text.  Texts without words stay as they are.
    """
    # Names of their own keep further columns apart from those that the cut adds.
    own = {c: c if c in ("doc_id", "text") else f"_column_{i}" for i, c in enumerate(docs.columns)}
    cut = substring_dedup.without_repeats(docs.toDF(*own.values())).where("n_removed = 0 OR n_removed < n_words")
    out = cut.select(*(F.col(inner).alias(name) for name, inner in own.items()))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in own else out


def unleaked_documents(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that hold a benchmark item; null and empty texts, and repeated rows, stay."""
    return decontamination.without_leaks(docs, read_table(spark, warehouse, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Token sequences of up to 4096 ids, with the documents in each; null and empty texts are an end id alone."""
    return packing.packed_sequences(packing.pack(packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark decontamination", unleaked_documents),
    ("sequence packing", training_sequences),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the checkpoint folder."""
    docs, path = read_table(spark, warehouse, "documents"), work_path(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, warehouse).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
