"""DuckDB SQL for the final results in ``streams``, each computed as a single batch over all rows."""

from coterie.plans.inputs import LOCKSTEP_USERS
from coterie.plans.inputs_sql import (
    CHANGED_FRIEND_GRAPH,
    CLOSED_SETS,
    COMPONENTS,
    EXPORT_GRAPH,
    LABELS,
    LINE_PAIRS,
    LINK_GRAPH,
    THRESHOLD,
    VISIT_GRAPH,
    similarity_graph_sql,
)

_IS_HISTORY = "epoch(logged_at) < epoch(DATE '2024-01-01')"

STREAM_MEMBERSHIP_INGEST = f"""WITH {LINE_PAIRS}
SELECT user_id, business_id, count(*) AS line_count, min(file_name) AS first_file
FROM line_pairs GROUP BY ALL"""

_FIRST_VISITS = """firsts AS (
    SELECT user_id, business_id, min(coalesce(visited_at, logged_at)) AS since
    FROM visits WHERE user_id <> '' AND business_id <> '' GROUP BY ALL)"""

STREAM_SIMILAR_PAIRS = f"""WITH {_FIRST_VISITS},
common AS (
    SELECT x.user_id AS a, y.user_id AS b, greatest(x.since, y.since) AS since
    FROM firsts x JOIN firsts y USING (business_id) WHERE x.user_id < y.user_id),
edges AS (SELECT a, b, count(*) AS shared FROM common GROUP BY a, b HAVING shared >= {THRESHOLD})
SELECT a, b, shared, list(since ORDER BY since)[{THRESHOLD}] AS similar_since
FROM common JOIN edges USING (a, b) GROUP BY ALL"""

STREAM_LOCKSTEP_GROUPS = f"""WITH RECURSIVE {VISIT_GRAPH}, {CLOSED_SETS}, {_FIRST_VISITS},
joined AS (
    SELECT businesses, user_id, max(since) AS since
    FROM (SELECT *, unnest(businesses) AS business_id FROM closed) JOIN firsts USING (user_id, business_id)
    GROUP BY ALL)
SELECT count(*) AS size, list(user_id ORDER BY user_id) AS members, businesses,
       list(since ORDER BY since)[{LOCKSTEP_USERS}] AS formed_at, max(since) AS grown_at
FROM joined GROUP BY businesses HAVING size >= {LOCKSTEP_USERS}"""

STREAM_LABEL_COMMUNITIES = f"WITH {EXPORT_GRAPH}, {LABELS} SELECT * FROM labels"

STREAM_VERTEX_DEGREE = f"""WITH {LINK_GRAPH}
SELECT id, count(*) AS degree, count(*) FILTER (ways = 2) AS mutual FROM arcs GROUP BY id"""

STREAM_COMPONENTS = (
    f"WITH RECURSIVE {LINK_GRAPH}, {COMPONENTS} SELECT * FROM components"
)

STREAM_UNFRIENDING = f"""WITH RECURSIVE {CHANGED_FRIEND_GRAPH}, {COMPONENTS},
users AS (
    SELECT DISTINCT unnest([a, b]) AS id
    FROM (FROM friends UNION ALL SELECT a, b FROM changes WHERE op = 'add'))
SELECT id, coalesce(component, id) AS component FROM users LEFT JOIN components USING (id)"""

STREAM_COMMUNITY_ACTIVITY = f"""WITH {similarity_graph_sql(f"(FROM visits WHERE {_IS_HISTORY})")}, {LABELS}
SELECT label,
       date_trunc('month', make_timestamp(epoch_us(coalesce(visited_at, logged_at))))::DATE AS month_start,
       count(DISTINCT visit_id) AS visit_count, count(DISTINCT user_id) AS active_users,
       count(DISTINCT business_id) AS businesses
FROM visits JOIN labels ON id = user_id WHERE NOT {_IS_HISTORY} AND business_id <> '' GROUP BY ALL"""
