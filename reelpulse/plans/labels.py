"""Moderation-label queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import labels as L
from reelpulse.plans.sqlparts import LABEL_CONSENSUS_CTE, SCORED_COMMENTS_CTE
from reelpulse.plans.toxicity import scored_comments
from reelpulse.sources.tables import MODERATION_LABELS, read_table


def label_consensus(spark: SparkSession, warehouse: str) -> DataFrame:
    """Votes and consensus label per reviewed comment."""
    return L.consensus(read_table(spark, warehouse, MODERATION_LABELS))


LABEL_CONSENSUS_SQL = f"""WITH {LABEL_CONSENSUS_CTE}
SELECT * FROM label_consensus"""


def heuristic_vs_labels(spark: SparkSession, warehouse: str) -> DataFrame:
    """Agreement counts between the keyword heuristic and human labels."""
    return L.agreement(label_consensus(spark, warehouse), scored_comments(spark, warehouse))


HEURISTIC_VS_LABELS_SQL = f"""WITH {SCORED_COMMENTS_CTE}, {LABEL_CONSENSUS_CTE},
  e AS (SELECT DISTINCT event_id, is_toxic AS predicted FROM toxicity)
SELECT l.label, e.predicted, count(*)::BIGINT AS comments
FROM e JOIN label_consensus l ON l.comment_event_id = e.event_id
WHERE l.label IS NOT NULL GROUP BY 1, 2"""


def reviewer_agreement(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per reviewer: reviews, skipped ones and agreement with other reviewers of the same comments."""
    return L.reviewer_agreement(read_table(spark, warehouse, MODERATION_LABELS))


REVIEWER_AGREEMENT_SQL = """WITH
  p AS (SELECT a.reviewer_id, count(*) AS comparisons, count_if(a.is_toxic = b.is_toxic) AS agreements
        FROM moderation_labels a JOIN moderation_labels b
          ON a.comment_event_id = b.comment_event_id AND a.reviewer_id <> b.reviewer_id
        WHERE a.is_toxic IS NOT NULL AND b.is_toxic IS NOT NULL GROUP BY 1),
  r AS (SELECT reviewer_id, count(*) AS reviews, count_if(is_toxic IS NULL) AS skipped FROM moderation_labels GROUP BY 1)
SELECT reviewer_id, reviews::BIGINT AS reviews, skipped::BIGINT AS skipped, coalesce(comparisons, 0)::BIGINT AS comparisons,
       coalesce(agreements, 0)::BIGINT AS agreements, agreements::DOUBLE / comparisons AS agreement_ratio
FROM r LEFT JOIN p USING (reviewer_id)"""
