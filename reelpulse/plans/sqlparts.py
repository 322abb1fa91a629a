"""Shared SQL fragments (DuckDB dialect) for the reference SQL of the queries.

The fragments restate, independently of the Spark code, how payloads decode:
a payload is valid when it is one JSON object with every field present,
non-null and of the right JSON kind, longs being integral numbers (or strings
holding one) within the signed 64-bit range.
"""

from __future__ import annotations

from reelpulse.schemas import COMMENT_FIELDS, INTERACTION_FIELDS

JSON_NUMBER_RE = r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _decode_sql(table: str, fields) -> str:
    kinds = []
    values = []
    missing = []
    bad = []
    for name, kind in fields:
        kinds.append(
            f"json_type(j, '$.{name}') AS k_{name}, json_extract_string(j, '$.{name}') AS s_{name}"
        )
        missing.append(f"k_{name} IS NULL OR k_{name} = 'NULL'")
        if kind == "string":
            values.append(f"CASE WHEN k_{name} = 'VARCHAR' THEN s_{name} END AS {name}")
            bad.append(f"k_{name} <> 'VARCHAR'")
        else:
            dec = (
                f"CASE WHEN k_{name} IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'VARCHAR') "
                f"AND regexp_full_match(s_{name}, '{JSON_NUMBER_RE}') "
                f"THEN try_cast(s_{name} AS DECIMAL(38,18)) END"
            )
            values.append(
                f"CASE WHEN ({dec}) = floor({dec}) AND ({dec}) BETWEEN -9223372036854775808 "
                f"AND 9223372036854775807 THEN CAST({dec} AS BIGINT) END AS {name}"
            )
            bad.append(f"{name} IS NULL")
    names = ", ".join(name for name, _ in fields)
    return f"""
  __m AS (SELECT DISTINCT message_id, publish_time, data FROM {table}),
  __p AS (SELECT message_id, publish_time, data,
                 CASE WHEN json_valid(data) THEN data END AS j FROM __m),
  __k AS (SELECT message_id, publish_time, data, j, json_type(j) AS root,
                 {', '.join(kinds)} FROM __p),
  __v AS (SELECT *, {', '.join(values)} FROM __k),
  __r AS (SELECT *, CASE
            WHEN j IS NULL OR root <> 'OBJECT' THEN 'malformed'
            WHEN {' OR '.join(missing)} THEN 'missing_field'
            WHEN {' OR '.join(bad)} THEN 'bad_type'
          END AS reason FROM __v),
  {table}_outcome AS (SELECT message_id, publish_time, data, reason, {names} FROM __r)"""


INTERACTION_OUTCOME_CTE = _decode_sql("interaction_messages", INTERACTION_FIELDS)
COMMENT_OUTCOME_CTE = _decode_sql("comment_messages", COMMENT_FIELDS).replace("__", "__c")

DECODED_INTERACTIONS_CTE = INTERACTION_OUTCOME_CTE + """,
  decoded_interactions AS (
    SELECT message_id, publish_time, event_id, event_timestamp, event_type, actor_id, reel_id,
           author_id, watch_time_ms, surface
    FROM interaction_messages_outcome WHERE reason IS NULL)"""

DECODED_COMMENTS_CTE = COMMENT_OUTCOME_CTE + """,
  decoded_comments AS (
    SELECT message_id, publish_time, event_id, event_timestamp, user_id, post_id, comment_text
    FROM comment_messages_outcome WHERE reason IS NULL)"""

QUALITY_INTERACTIONS_CTE = DECODED_INTERACTIONS_CTE + """,
  quality_interactions AS (
    SELECT * FROM decoded_interactions
    WHERE (event_type = 'like' AND watch_time_ms > 2000) OR event_type = 'comment')"""

GRAPH_EDGES_CTE = """
  __gl AS (SELECT source_file, line_no, line,
                  string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM graph_lines),
  graph_edges AS (
    SELECT source_file, line_no, parts[1] AS actor_id, parts[2] AS friend_id FROM __gl
    WHERE line_no <> 1 AND len(parts) >= 2 AND parts[1] <> '' AND parts[2] <> '')"""

FANOUT_CTE = QUALITY_INTERACTIONS_CTE + "," + GRAPH_EDGES_CTE + """,
  friend_fanout AS (
    SELECT q.message_id, e.source_file, e.line_no, e.friend_id AS viewer_id, q.reel_id,
           q.actor_id, q.event_id, q.event_timestamp
    FROM quality_interactions q JOIN graph_edges e ON q.actor_id = e.actor_id)"""

RUNNING_COUNTS_CTE = FANOUT_CTE + """,
  buzz_running AS (
    SELECT *, row_number() OVER (
        PARTITION BY viewer_id, reel_id
        ORDER BY event_timestamp, event_id, message_id, source_file, line_no) AS n
    FROM friend_fanout)"""

# Scored comments.  Uppercase counts BMP characters with the Unicode Uppercase
# property: letters of category Lu plus the Other_Uppercase ranges U+2160-216F
# (Roman numerals) and U+24B6-24CF (circled capitals); supplementary
# characters are removed first since their surrogate halves never count.
SCORED_COMMENTS_CTE = DECODED_COMMENTS_CTE + """,
  __f AS (
    SELECT *,
      (length(comment_text) + len(regexp_extract_all(comment_text, '[\\x{10000}-\\x{10FFFF}]')))::INTEGER AS text_length,
      ((contains(lower(comment_text), 'hate'))::INT + (contains(lower(comment_text), 'stupid'))::INT
       + (contains(lower(comment_text), 'idiot'))::INT + (contains(lower(comment_text), 'moron'))::INT
       + (contains(lower(comment_text), 'kill'))::INT + (contains(lower(comment_text), 'die'))::INT
       + (contains(lower(comment_text), 'worst'))::INT + (contains(lower(comment_text), 'terrible'))::INT
       + (contains(lower(comment_text), 'awful'))::INT + (contains(lower(comment_text), 'disgusting'))::INT
       + (contains(lower(comment_text), 'pathetic'))::INT + (contains(lower(comment_text), 'loser'))::INT
       + (contains(lower(comment_text), 'trash'))::INT + (contains(lower(comment_text), 'garbage'))::INT)::INTEGER AS keyword_hits,
      len(regexp_extract_all(regexp_replace(comment_text, '[\\x{10000}-\\x{10FFFF}]', '', 'g'),
          '[\\p{Lu}\\x{2160}-\\x{216F}\\x{24B6}-\\x{24CF}]'))::INTEGER AS uppercase_count,
      (length(comment_text) - length(replace(comment_text, '!', '')))::INTEGER AS exclamation_count
    FROM decoded_comments),
  comment_features AS (
    SELECT *,
      CASE WHEN text_length > 0 THEN uppercase_count::DOUBLE / text_length END AS caps_ratio,
      CASE WHEN text_length > 0 THEN exclamation_count::DOUBLE / text_length END AS exclamation_ratio,
      CASE WHEN keyword_hits > 0 THEN 3e-1 + keyword_hits * 1e-1 ELSE 0e0 END AS keyword_score
    FROM __f),
  scored_comments AS (
    SELECT *, CASE WHEN text_length > 0
                THEN least(1e0, greatest(0e0, keyword_score + caps_ratio * 2e-1 + exclamation_ratio * 1e-1))
                ELSE 0e0 END AS toxicity_score
    FROM comment_features),
  toxicity AS (SELECT *, toxicity_score > 5e-1 AS is_toxic FROM scored_comments)"""

POST_WINDOWS_CTE = SCORED_COMMENTS_CTE + """,
  post_windows AS (
    SELECT post_id,
      strftime(make_timestamp(min(event_timestamp) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS window_start,
      strftime(make_timestamp(max(event_timestamp) * 1000), '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS window_end,
      count(*)::BIGINT AS total_comments, count_if(is_toxic)::BIGINT AS toxic_comments,
      count_if(is_toxic)::DOUBLE / count(*) AS toxicity_ratio,
      count_if(is_toxic)::DOUBLE / count(*) > 3e-1 AS flagged
    FROM toxicity
    GROUP BY post_id, time_bucket(INTERVAL 5 MINUTE, publish_time))"""

REELS_LATEST_CTE = """
  reels_latest AS (
    SELECT DISTINCT r.* FROM reels r
    WHERE r.updated_at = (SELECT max(updated_at) FROM reels x WHERE x.reel_id = r.reel_id))"""

LABEL_CONSENSUS_CTE = """
  label_consensus AS (
    SELECT comment_event_id, count(*)::BIGINT AS reviews,
           coalesce(count_if(is_toxic), 0)::BIGINT AS toxic_votes,
           coalesce(count_if(NOT is_toxic), 0)::BIGINT AS clean_votes,
           count_if(is_toxic IS NULL)::BIGINT AS skipped,
           CASE WHEN count_if(is_toxic) > count_if(NOT is_toxic) THEN true
                WHEN count_if(is_toxic) < count_if(NOT is_toxic) THEN false END AS label
    FROM moderation_labels GROUP BY comment_event_id)"""
