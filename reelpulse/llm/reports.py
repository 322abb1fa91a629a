"""The corpus operators applied to whole tables of a warehouse folder.

Each function takes the session and the folder and returns one row per document, page
or pair, with digests in place of long contents.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import (
    decontamination,
    language_model,
    license_templates,
    near_dedup,
    packing,
    quality_ranking,
    quality_rules,
    source_divergence,
    substring_dedup,
    token_archive,
    url_filter,
    web_archive,
)
from reelpulse.session import ensure_checkpoint_dir, work_path
from reelpulse.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Where each piece of each document lies when all are packed into sequences of 4096 tokens."""
    pieces = packing.token_pieces(read_table(spark, warehouse, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def archived_tokens(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write all documents to a token archive, read it back and give each one's place and checksum."""
    path = work_path(spark, "token-archive")
    token_archive.write_archive(read_table(spark, warehouse, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_archive.read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def documents_without_repeats(spark: SparkSession, warehouse: str) -> DataFrame:
    """Words of each document, how many of them earlier documents hold in runs of 50, and a digest of the rest."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    return substring_dedup.without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(spaced_words("text"), 256).alias("kept_sha256")
    )


def spaced_words(text: str) -> Column:
    """A text's words with one space between them; null counts as empty."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+", " "))


def near_duplicate_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Groups of documents that links of 85 % shared five-word shingles connect."""
    return near_dedup.near_duplicates(read_table(spark, warehouse, "documents"), percent=85)


def quality_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, warehouse, "documents").select("doc_id", "text")
    ranking = quality_ranking.learn_ranking(docs, read_table(spark, warehouse, "labels").where(~held_out(0)))
    score = quality_ranking.score_column(F.col("text"), ranking)
    return docs.select("doc_id", held_out(0).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= quality_ranking.BAR).cast("int")
    )


def held_out(fold: int) -> Column:
    """Whether a document is in this one of five folds, by its doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold


def license_statements(spark: SparkSession, warehouse: str) -> DataFrame:
    """Licences that each document names or states."""
    return license_templates.license_marks(read_table(spark, warehouse, "documents"))


def leaked_benchmark_items(spark: SparkSession, warehouse: str) -> DataFrame:
    """Documents with the benchmark items that they hold at least four fifths of."""
    return decontamination.contaminated(read_table(spark, warehouse, "documents"), read_table(spark, warehouse, "benchmark"))


def archived_pages(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write all pages to web archives, read these back and say how each page is stored."""
    path = work_path(spark, "web-archive")
    web_archive.write_archive(read_table(spark, warehouse, "pages"), path)
    size = F.octet_length("payload").cast("long").alias("payload_bytes")
    return web_archive.resolved(web_archive.read_archive(spark, path), size).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def rule_checked_documents(spark: SparkSession, warehouse: str) -> DataFrame:
    """Text statistics of every document and whether fixed and learned quality rules keep it."""
    ensure_checkpoint_dir(spark)
    statistics = quality_rules.text_statistics(read_table(spark, warehouse, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    statistics = statistics.withColumn("base_failed", failed).checkpoint()
    labels = read_table(spark, warehouse, "labels").select("doc_id", "quality")
    rules = quality_rules.learn_rules(statistics.where("NOT base_failed").join(labels, "doc_id"))
    return statistics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & quality_rules.verdict(rules)).alias("kept"),
    )


def language_model_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """The log10 probability of every document under a model of four fifths of them."""
    docs = read_table(spark, warehouse, "documents")
    return language_model.score_texts(docs, ~held_out(1)).select(
        "doc_id", held_out(1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_vocabularies(spark: SparkSession, warehouse: str) -> DataFrame:
    """How far the vocabularies of sources are apart, and the terms that set each one off from its language."""
    return source_divergence.source_divergence(read_table(spark, warehouse, "documents").select("lang", "source", "text"))


#: Parts of the web to take pages from or not, as hosts and starts of paths.
ALLOWED_SITES = ["org/", "com/fr/"]
BLOCKED_SITES = ["example.org/es/", "example.org/en/1", "com/de/"]


def judged_addresses(spark: SparkSession, warehouse: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    pages = read_table(spark, warehouse, "pages").select("page_id", "url")
    return url_filter.judge(pages, ALLOWED_SITES, BLOCKED_SITES).drop("url")
