"""Strict decoding, dead-letter reasons and the JSON round trip."""

import datetime as dt

import pytest

from reelpulse.schemas import COMMENT_FIELDS
from reelpulse.sources import messages as M

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)
GOOD = '"event_id": "e1", "user_id": "u1", "post_id": "p1", "comment_text": "hi"'

# (payload, expected reason or None when valid, expected event_timestamp)
CASES = [
    ('{%s, "event_timestamp": 12}' % GOOD, None, 12),
    ('{%s, "event_timestamp": "12"}' % GOOD, None, 12),
    ('{%s, "event_timestamp": 12.0}' % GOOD, None, 12),
    ('{%s, "event_timestamp": 1e3}' % GOOD, None, 1000),
    ('{%s, "event_timestamp": 5, "extra": {"a": [1, 2]}}' % GOOD, None, 5),
    ('{%s, "event_timestamp": 7}\n  ' % GOOD, None, 7),
    ('{%s, "event_timestamp": 1.5}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 9223372036854775808}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": " 12"}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": true}' % GOOD, "bad_type", None),
    ('{"event_id": 5, "user_id": "u1", "post_id": "p1", "comment_text": "hi", "event_timestamp": 1}', "bad_type", None),
    ('{"user_id": "u1", "post_id": "p1", "comment_text": "hi", "event_timestamp": 1}', "missing_field", None),
    ('{"Event_id": "e", "user_id": "u1", "post_id": "p1", "comment_text": "hi", "event_timestamp": 1}', "missing_field", None),
    ('{"event_id": null, "user_id": "u1", "post_id": "p1", "comment_text": "hi", "event_timestamp": 1}', "missing_field", None),
    ('{%s, "event_timestamp": 12} trailing' % GOOD, "malformed", None),
    ('{%s, "event_timestamp": 12}]' % GOOD, "malformed", None),
    ('{%s, "event_timestamp": 12}] junk' % GOOD, "malformed", None),
    ('{%s, "event_timestamp": 12}, {}' % GOOD, "malformed", None),
    ('{%s, "event_timestamp": 1e-30}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 1.00000000000000000001}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": "12\\n"}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 9.223372036854775807e18}' % GOOD, None, 9223372036854775807),
    ('{%s, "event_timestamp": 9.223372036854775808e18}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 1200e-2}' % GOOD, None, 12),
    ('{%s, "event_timestamp": 3, "x": 1, "x": 2}' % GOOD, None, 3),
    ('{%s, "event_timestamp": 1.0000000000000000000001e0}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 1234567890123456789.5e0}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 12345678901234567.4e0}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": 1234567890123456789.0e0}' % GOOD, None, 1234567890123456789),
    ('{%s, "event_timestamp": 9.223372036854775807e18, "x": "a \\" , 1e5, \\\\"}' % GOOD, None, 9223372036854775807),
    ('{"x": ": 1e5,", %s, "event_timestamp": -9.223372036854775808E+18}' % GOOD, None, -9223372036854775808),
    ('{%s, "event_timestamp": -0.00e99999999999}' % GOOD, None, 0),
    ('{%s, "event_timestamp": 5e99999999999}' % GOOD, "bad_type", None),
    ('{%s, "event_timestamp": "150e-1"}' % GOOD, None, 15),
    ('{%s, "event_timestamp": 12%s}' % (GOOD, "0" * 40 + "e-40"), None, 12),
    ('{%s, "event_timestamp": 12.%s1}' % (GOOD, "0" * 40), "bad_type", None),
    ("{'event_id': 'e1'}", "malformed", None),
    ('[{%s, "event_timestamp": 12}]' % GOOD, "malformed", None),
    ("null", "malformed", None),
    ("", "malformed", None),
    ('{"event_id": ', "malformed", None),
]


def _frame(spark, payloads):
    rows = [(i, T0, p, None) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, data string, attributes string")


def test_decode_cases(spark):
    df = _frame(spark, [c[0] for c in CASES])
    got = {r.message_id: r for r in M.with_decoded(df, COMMENT_FIELDS).collect()}
    for i, (payload, reason, ts) in enumerate(CASES):
        assert got[i]._reject_reason == reason, payload
        if reason is None:
            assert got[i].event_timestamp == ts, payload


def test_every_message_is_decoded_or_rejected_once(spark):
    payloads = [c[0] for c in CASES]
    df = _frame(spark, payloads).unionByName(_frame(spark, payloads))  # every message delivered twice
    good = M.decode_comments(df).count()
    bad = M.comment_dead_letters(df).count()
    assert good + bad == len(payloads)
    assert good == sum(1 for c in CASES if c[1] is None)


def test_text_kept_exactly(spark):
    texts = ["", "   ", " padded ", "É😀", "tab\there", 'quote " and \\ backslash', "ｆｕｌｌ"]
    import json

    payloads = [json.dumps({"event_id": "e", "event_timestamp": 1, "user_id": "u", "post_id": "p", "comment_text": t})
                for t in texts]
    got = [r.comment_text for r in M.decode_comments(_frame(spark, payloads)).orderBy("message_id").collect()]
    assert got == texts


@pytest.mark.parametrize("fields", [COMMENT_FIELDS])
def test_encode_round_trip(spark, fields):
    import json

    texts = ["", "  ", "naïve café", "emoji 😀", "line\nbreak", 'q"uote']
    payloads = [json.dumps({"event_id": f"e{i}", "event_timestamp": i * 1000 - 5, "user_id": "u", "post_id": "p",
                            "comment_text": t}) for i, t in enumerate(texts)]
    decoded = M.decode_comments(_frame(spark, payloads))
    encoded = M.encode_comments(decoded)
    again = M.decode_comments(
        encoded.select("message_id", encoded.value.alias("data")).selectExpr(
            "message_id", "timestamp'2026-03-02 00:00:00' AS publish_time", "data", "CAST(NULL AS STRING) AS attributes"
        )
    )
    cols = [n for n, _ in fields]
    a = sorted(tuple(r) for r in decoded.select(*cols).collect())
    b = sorted(tuple(r) for r in again.select(*cols).collect())
    assert a == b and len(a) == len(texts)
