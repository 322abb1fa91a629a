"""Tables that are updated in place."""

import datetime as dt
import os

import pytest

from reelpulse.sources import reels as R


def _rows(spark, rows):
    return spark.createDataFrame(rows, "id string, value string, at int")


def test_reel_exports_are_merged_by_reel(spark, scratch):
    at = lambda day: dt.datetime(2026, 3, day)
    schema = "reel_id string, author_id string, published_at timestamp, duration_ms long, category string, caption string, updated_at timestamp"
    first = [("r1", "u", None, 1, "a", "c", at(1)), ("r2", "u", None, 1, "b", "c", at(3))]
    table = R.current_table(spark, f"{scratch}/reels")
    table.merge(spark.createDataFrame(first, schema))
    table.merge(spark.createDataFrame([("r1", "u", None, 1, None, "edited", at(2)), ("r2", "u", None, 1, "x", "stale", at(2))], schema))
    assert sorted((r.reel_id, r.category, r.caption) for r in table.read().collect()) == [("r1", None, "edited"), ("r2", "b", "c")]
