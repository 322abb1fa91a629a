"""The learned toxicity classifier: training, scoring and the toxicity job on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import model as MO
from reelpulse.operators import toxicity as TO
from reelpulse.plans.labels import label_consensus
from reelpulse.plans.messages import decode_comments
from reelpulse.session import work_path


def trained_model(spark: SparkSession, warehouse: str, save_to: str | None = None):
    """Fit the classifier on consensus labels and save it for the streaming job."""
    comments = decode_comments(spark, warehouse)
    model = MO.train(MO.training_set(comments, label_consensus(spark, warehouse)))
    path = save_to or work_path(spark, "models", "toxicity")
    model.write().overwrite().save(path)
    return model, path


def toxicity_model_scores(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every valid comment with the learned toxic probability."""
    model, _ = trained_model(spark, warehouse)
    scored = MO.predict(model, decode_comments(spark, warehouse))
    return scored.select("message_id", "event_id", "post_id", "toxic_probability", "is_toxic")


def toxic_posts_learned(spark: SparkSession, warehouse: str) -> DataFrame:
    """The toxicity job with the learned classifier in place of the heuristic."""
    model, _ = trained_model(spark, warehouse)
    scored = MO.predict(model, decode_comments(spark, warehouse))
    return TO.flagged(TO.post_windows(scored))
