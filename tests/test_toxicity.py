"""Scoring and post windows on the hand-built sample and edge cases."""

import pytest
from pyspark.sql import functions as F

from reelpulse.operators import toxicity as TO
from reelpulse.sources import messages as M
from tests import samples as S


def _scores(spark, texts):
    rows = [(i + 1, "p", t) for i, t in enumerate(texts)]
    scored = TO.score(M.decode_comments(S.comment_messages(spark, rows)))
    return {r.message_id: r for r in scored.collect()}


def test_golden_scores(spark):
    got = _scores(spark, [c[2] for c in S.COMMENTS])
    for n, _, _, score, toxic in S.COMMENTS:
        assert got[n].toxicity_score == pytest.approx(score, abs=5e-7)
        assert got[n].is_toxic == toxic


def test_golden_flagged_windows(spark):
    scored = TO.score(M.decode_comments(S.comment_messages(spark)))
    scored = scored.withColumn("_t", F.timestamp_millis("event_timestamp"))
    rows = {tuple(r) for r in TO.flagged(TO.post_windows(scored, time_col="_t")).collect()}
    assert rows == {
        ("clip_a", "2026-03-02T12:00:00.000Z", "2026-03-02T12:03:00.000Z", 4, 2, 0.5, True),
        ("clip_b", "2026-03-02T12:05:00.000Z", "2026-03-02T12:07:00.000Z", 3, 1, 1 / 3, True),
    }


def test_edge_scores(spark):
    texts = ["hate hate hate", "hate stupid", "whatever, nice skills", "HATE", "!!!!", "",
             "hate stupid idiot moron kill die worst terrible awful disgusting pathetic loser trash garbage", "É😀"]
    got = _scores(spark, texts)
    assert got[1].keyword_hits == 1 and got[1].toxicity_score == pytest.approx(0.4)
    assert got[2].toxicity_score == 0.5 and not got[2].is_toxic
    assert got[3].keyword_hits == 2 and got[3].toxicity_score == 0.5 and not got[3].is_toxic
    assert got[4].toxicity_score == pytest.approx(0.6) and got[4].is_toxic
    assert got[5].toxicity_score == pytest.approx(0.1)
    assert got[6].toxicity_score == 0.0 and not got[6].is_toxic and got[6].caps_ratio is None
    assert got[7].toxicity_score == 1.0
    assert got[8].text_length == 3 and got[8].uppercase_count == 1


def test_jitter_is_repeatable_across_partitionings(spark):
    comments = M.decode_comments(S.comment_messages(spark))
    a = TO.score(comments, jitter_seed=7).select("message_id", "toxicity_score")
    b = TO.score(comments.repartition(5), jitter_seed=7).select("message_id", "toxicity_score")
    assert sorted(a.collect()) == sorted(b.collect())
    assert all(0.0 <= r.toxicity_score <= 1.0 for r in a.collect())


def test_window_bounds_and_flag_threshold(spark):
    # 3 toxic of 10 is not flagged; a window boundary splits 299,999 ms and 300,000 ms.
    rows = [(i, "p", "hate stupid idiot" if i <= 3 else "fine") for i in range(1, 11)]
    scored = TO.score(M.decode_comments(S.comment_messages(spark, rows)))
    scored = scored.withColumn("_t", F.lit("2026-03-02 00:01:00").cast("timestamp"))
    w = TO.post_windows(scored, time_col="_t").collect()
    assert len(w) == 1 and w[0].toxic_comments == 3 and not w[0].flagged
    edge = spark.createDataFrame([(1, 299_999), (2, 300_000)], "message_id long, event_timestamp long")
    edge = edge.withColumn("post_id", F.lit("p")).withColumn("is_toxic", F.lit(True)).withColumn(
        "_t", F.timestamp_millis("event_timestamp"))
    assert TO.post_windows(edge, time_col="_t").count() == 2
