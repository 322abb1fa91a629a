"""The learned classifier: held-out ROC AUC on consensus labels."""

import os

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from reelpulse.operators import model as MO
from reelpulse.plans.labels import label_consensus
from reelpulse.plans.messages import decode_comments
from tests.compare import data_dir


def test_held_out_auc(spark):
    wh = os.path.join(data_dir(), "sf0.1")
    comments = decode_comments(spark, wh)
    all_labels = label_consensus(spark, wh)
    labelled = all_labels.where("label IS NOT NULL")
    held = labelled.where(F.pmod(F.xxhash64("comment_event_id"), F.lit(5)) == 0).select("comment_event_id")
    model = MO.train(MO.training_set(comments, all_labels.join(held, "comment_event_id", "left_anti")))
    scored = MO.predict(model, comments)
    truth = labelled.join(held, "comment_event_id").select(
        F.col("comment_event_id").alias("event_id"), F.col("label").cast("double").alias("y"))
    test = scored.join(truth, "event_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="toxic_probability", labelCol="y").evaluate(test)
    assert auc >= 0.80
    probs = [r.toxic_probability for r in scored.select("toxic_probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_feature_vectors_carry_no_names(spark):
    # Texts are made up for the test.
    rows = [(str(i), text, float(i % 2)) for i, text in enumerate(["what a lovely reel", "you are an idiot", "so lovely", "idiot!!"] * 5)]
    train = spark.createDataFrame(rows, "event_id string, comment_text string, _label double")
    model = MO.train(train)
    vectors = MO.feature_vectors(PipelineModel(model.stages[:-1]), MO.text_features(train))
    assert vectors.schema["_features"].metadata == {}
    scored = {r.comment_text: r.is_toxic for r in MO.predict(model, train).collect()}
    assert scored == {text: bool(label) for _, text, label in rows}
