"""Small inputs made up for the tests, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# n, event_type, reel, watch_time_ms, surface, friends of the actor, member_n
INTERACTIONS = [
    (1, "comment", "clip_a", 0, "search", ["v1", "v2"]),
    (2, "like", "clip_a", 2001, "explore", ["v2", "v3"]),
    (3, "share", "clip_a", 9000, "explore", ["v2"]),  # neither like nor comment
    (4, "like", "clip_b", 2000, "profile", ["v1", "v4"]),  # not watched for longer than 2 s
    (5, "comment", "clip_b", 150, "profile", ["v4", "v5"]),
    (6, "like", "clip_b", 7300, "home_feed", ["v5", "v1"]),
    (7, "like", "clip_a", 12000, "search", ["v2", "v3"]),
]
# 2026-03-02T00:00Z; an interaction every 90 s.
BUZZ_START_MS = 1_772_409_600_000

# v2 hears of clip_a from members 1, 2 and 7, v3 from 2 and 7; v5 of clip_b from 5 and 6.
EXPECTED_BUZZ = {
    ("v2", "clip_a", 2, "2026-03-02T00:01:30.000Z"),
    ("v2", "clip_a", 3, "2026-03-02T00:09:00.000Z"),
    ("v3", "clip_a", 2, "2026-03-02T00:09:00.000Z"),
    ("v5", "clip_b", 2, "2026-03-02T00:07:30.000Z"),
}


def interaction_payload(n, event_type, reel, watch, surface, actor=None, ts=None, event_id=None):
    return json.dumps({
        "event_id": event_id or f"tap-{n}",
        "event_timestamp": ts if ts is not None else BUZZ_START_MS + (n - 1) * 90_000,
        "event_type": event_type,
        "actor_id": actor or f"member_{n}",
        "reel_id": reel,
        "author_id": f"maker of {reel}",
        "watch_time_ms": watch,
        "surface": surface,
    })


def buzz_messages(spark):
    rows = [
        (n, T0 + dt.timedelta(minutes=n), interaction_payload(n, t, r, w, s), None)
        for n, t, r, w, s, _ in INTERACTIONS
    ]
    return spark.createDataFrame(rows, "message_id long, publish_time timestamp, data string, attributes string")


def graph_lines(spark):
    lines = ["actor_id,friend_id"]
    for n, *_rest, friends in INTERACTIONS:
        lines += [f"member_{n},{f}" for f in friends]
    rows = [("edges.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


# n, post, text, score, toxic.  A text with k insults scores 0.3 + 0.1 k, then 0.2 times its
# share of capitals and 0.1 times that of exclamation marks; it is toxic above 0.5.
COMMENTS = [
    (1, "clip_a", "Lovely light in this clip", 0.2 / 25, False),
    (2, "clip_a", "what a stupid, awful loser", 0.6, True),
    (3, "clip_a", "PATHETIC trash!!", 0.5 + 0.2 * 8 / 16 + 0.1 * 2 / 16, True),
    (4, "clip_a", "Which song is it?", 0.2 / 17, False),
    (5, "clip_b", "idiot moron", 0.5, False),
    (6, "clip_b", "Idiot moron", 0.5 + 0.2 / 11, True),
    (7, "clip_b", "die laughing, so good", 0.4, False),
    (8, "clip_b", "terrible garbage take", 0.5, False),
]
# 2026-03-02T12:00Z; a comment every minute.
TOX_START_MS = 1_772_452_800_000


def comment_payload(n, post, text, ts=None, user=None, event_id=None):
    return json.dumps({
        "event_id": event_id or f"note-{n}",
        "event_timestamp": ts if ts is not None else TOX_START_MS + (n - 1) * 60000,
        "user_id": user or f"writer_{n}",
        "post_id": post,
        "comment_text": text,
    })


def comment_messages(spark, rows=None, publish=None):
    rows = rows or [(n, p, t) for n, p, t, _, _ in COMMENTS]
    out = []
    for n, post, text in rows:
        ts = TOX_START_MS + (n - 1) * 60000
        when = publish(n) if publish else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
        out.append((n, when, comment_payload(n, post, text), None))
    return spark.createDataFrame(out, "message_id long, publish_time timestamp, data string, attributes string")
