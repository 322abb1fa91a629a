"""A learned toxicity classifier trained on human consensus labels.

Text features are word unigrams and bigrams plus character 3-grams of the
lower-cased text (so "whatever" and "hate" share little beyond the trigram
"hat"), hashed into fixed-size vectors, IDF-weighted, and joined by the
heuristic's own measures (capitals, exclamation marks, keyword hits).  A
logistic regression on top gives a probability.  Everything is MLlib, so
feature extraction is a row-wise map and training is a distributed
tree-aggregate over the executors.  Features depend only on the text, so
equal texts score alike.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import text as TX
from reelpulse.session import ensure_checkpoint_dir

HASH_FEATURES = 1 << 15
REG_PARAM = 1.0
MAX_ITER = 100


def text_features(df: DataFrame) -> DataFrame:
    """Numeric text measures next to the raw text, for the assembler."""
    text = F.coalesce(F.col("comment_text"), F.lit(""))
    length = TX.utf16_length(text)
    safe_len = F.greatest(length, F.lit(1))
    return df.select(
        "*",
        F.lower(text).alias("_lowered"),
        (TX.uppercase_count(text) / safe_len).alias("_caps"),
        (TX.char_count(text, "!") / safe_len).alias("_excl"),
        TX.keyword_hits(text).cast("double").alias("_hits"),
        F.log1p(length.cast("double")).alias("_loglen"),
    )


def feature_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="_lowered", outputCol="_words", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1)
    bigrams = NGram(n=2, inputCol="_words", outputCol="_bigrams")
    chars = RegexTokenizer(inputCol="_lowered", outputCol="_chars", pattern="", gaps=True, minTokenLength=1)
    trigrams = NGram(n=3, inputCol="_chars", outputCol="_trigrams")
    tf_w = HashingTF(inputCol="_words", outputCol="_tf_w", numFeatures=HASH_FEATURES)
    tf_b = HashingTF(inputCol="_bigrams", outputCol="_tf_b", numFeatures=HASH_FEATURES)
    tf_c = HashingTF(inputCol="_trigrams", outputCol="_tf_c", numFeatures=HASH_FEATURES)
    idf_w = IDF(inputCol="_tf_w", outputCol="_idf_w", minDocFreq=2)
    idf_b = IDF(inputCol="_tf_b", outputCol="_idf_b", minDocFreq=2)
    idf_c = IDF(inputCol="_tf_c", outputCol="_idf_c", minDocFreq=2)
    assemble = VectorAssembler(
        inputCols=["_idf_w", "_idf_b", "_idf_c", "_caps", "_excl", "_hits", "_loglen"], outputCol="_features"
    )
    return Pipeline(stages=[words, bigrams, chars, trigrams, tf_w, tf_b, tf_c, idf_w, idf_b, idf_c, assemble])


def feature_vectors(features: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``_features``, without the names that the assembler gives to each of its 98,000 places.

    Spark would send them with every task that handles the column.
    """
    return features.transform(rows).withMetadata("_features", {})


def regression() -> LogisticRegression:
    return LogisticRegression(
        featuresCol="_features", labelCol="_label", probabilityCol="_prob", rawPredictionCol="_raw",
        predictionCol="_pred", regParam=REG_PARAM, elasticNetParam=0.0, maxIter=MAX_ITER, standardization=True,
    )


def training_set(comments: DataFrame, consensus_labels: DataFrame) -> DataFrame:
    """Distinct comment texts with their consensus label (non-null labels only).

    Training on distinct (event, text) pairs keeps re-sent comments from
    counting twice.
    """
    lab = consensus_labels.where(F.col("label").isNotNull()).select(
        F.col("comment_event_id").alias("event_id"), F.col("label").cast("double").alias("_label")
    )
    texts = comments.select("event_id", "comment_text").dropDuplicates(["event_id"])
    return texts.join(lab, "event_id")


def train(train_df: DataFrame) -> PipelineModel:
    """Fit the classifier; the rows are stored for the fit, which passes over them many times.

    The regression starts from stored feature vectors, so that its passes don't send the
    whole plan that made them to every task.
    """
    ensure_checkpoint_dir(train_df.sparkSession)
    rows = text_features(train_df).persist()
    try:
        features = feature_pipeline().fit(rows)
        vectors = feature_vectors(features, rows).select("_features", "_label").checkpoint()
    finally:
        rows.unpersist()
    return PipelineModel([*features.stages, regression().fit(vectors)])


def predict(model: PipelineModel, comments: DataFrame) -> DataFrame:
    """Add ``toxic_probability`` and ``is_toxic`` (probability > 0.5)."""
    *features, regression = model.stages
    out = regression.transform(feature_vectors(PipelineModel(features), text_features(comments)))
    prob = vector_to_array(F.col("_prob"))[1]
    keep = [c for c in comments.columns]
    return out.select(*keep, prob.alias("toxic_probability")).withColumn(
        "is_toxic", F.col("toxic_probability") > F.lit(0.5)
    )
