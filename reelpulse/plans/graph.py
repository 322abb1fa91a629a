"""Friend-graph queries: parsed edges, rejected lines, adjacency, degrees and
connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.operators import graph as GO
from reelpulse.plans.sqlparts import GRAPH_EDGES_CTE
from reelpulse.sources import graph as G
from reelpulse.sources.tables import GRAPH_LINES, read_table


def graph_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    return read_table(spark, warehouse, GRAPH_LINES)


def graph_edges_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Directed actor -> friend edges parsed from the exported CSV lines."""
    return G.parse_edges(graph_lines(spark, warehouse))


GRAPH_EDGES_CSV_SQL = f"""WITH {GRAPH_EDGES_CTE}
SELECT * FROM graph_edges"""


def graph_line_rejects(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines the edge parser drops, with the reason."""
    return G.line_rejects(graph_lines(spark, warehouse))


GRAPH_LINE_REJECTS_SQL = """
WITH l AS (SELECT source_file, line_no, line, regexp_replace(line, '\\r$', '') AS clean,
                  string_split(regexp_replace(line, '\\r$', ''), ',') AS parts FROM graph_lines)
SELECT source_file, line_no, line,
       CASE WHEN line_no = 1 THEN 'header' WHEN clean = '' THEN 'blank' ELSE 'missing_field' END AS reason
FROM l
WHERE line_no = 1 OR len(parts) < 2 OR parts[1] = '' OR parts[2] = ''"""


def graph_adjacency(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every actor with the sorted list of all its friends."""
    return GO.adjacency(graph_edges_csv(spark, warehouse))


GRAPH_ADJACENCY_SQL = f"""WITH {GRAPH_EDGES_CTE}
SELECT actor_id, list_sort(list(friend_id)) AS friend_ids, count(*)::INTEGER AS friend_count
FROM graph_edges GROUP BY actor_id"""


def graph_degrees(spark: SparkSession, warehouse: str) -> DataFrame:
    """Out- and in-degree of every id in the graph."""
    return GO.degrees(graph_edges_csv(spark, warehouse))


GRAPH_DEGREES_SQL = f"""WITH {GRAPH_EDGES_CTE},
  o AS (SELECT actor_id AS user_id, count(*) AS out_edges, count(DISTINCT friend_id) AS out_friends FROM graph_edges GROUP BY 1),
  i AS (SELECT friend_id AS user_id, count(*) AS in_edges, count(DISTINCT actor_id) AS in_friends FROM graph_edges GROUP BY 1)
SELECT coalesce(o.user_id, i.user_id) AS user_id,
       coalesce(out_edges, 0)::BIGINT AS out_edges, coalesce(in_edges, 0)::BIGINT AS in_edges,
       coalesce(out_friends, 0)::BIGINT AS out_friends, coalesce(in_friends, 0)::BIGINT AS in_friends
FROM o FULL JOIN i ON o.user_id = i.user_id"""


def friend_graph_components(spark: SparkSession, warehouse: str) -> DataFrame:
    """Connected components of the friend graph, ignoring direction."""
    return GO.connected_components(graph_edges_csv(spark, warehouse))


def friend_suggestions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Up to ten people for each user whom most of their friends list, but they don't."""
    return GO.friend_suggestions(graph_edges_csv(spark, warehouse))


FRIEND_SUGGESTIONS_SQL = f"""WITH {GRAPH_EDGES_CTE},
  links AS (SELECT DISTINCT actor_id, friend_id FROM graph_edges WHERE actor_id <> friend_id),
  found AS (SELECT a.actor_id AS user_id, b.friend_id AS suggested_id, count(*) AS common_friends
            FROM links a JOIN links b ON a.friend_id = b.actor_id
            WHERE a.actor_id <> b.friend_id AND (a.actor_id, b.friend_id) NOT IN (SELECT (actor_id, friend_id) FROM links)
            GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, suggested_id)::INTEGER AS rank
FROM found QUALIFY rank <= 10"""


def friend_influence(spark: SparkSession, warehouse: str) -> DataFrame:
    """Users by influence: whose interactions reach influential viewers who hear of few others."""
    return GO.influence(graph_edges_csv(spark, warehouse))
