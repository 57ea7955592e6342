"""DuckDB reference queries for the analyses in ``communities``."""

from coterie.plans.inputs import LOCKSTEP_USERS
from coterie.plans.inputs_sql import (
    CLOSED_SETS,
    LABELS,
    LINK_GRAPH,
    VISIT_GRAPH,
    label_propagation_sql,
    similarity_graph_sql,
    propagation_round_sql,
)

LABEL_PROPAGATION = f"WITH {LINK_GRAPH}, {LABELS} SELECT id, label FROM labels"

_HISTORY = " UNION ALL ".join(
    f"SELECT *, {n} AS round_no FROM labels_{n}" for n in range(11)
)

LABEL_PROPAGATION_ROUNDS = f"""WITH {VISIT_GRAPH}, {label_propagation_sql(rounds=10)},
history AS (
    SELECT *, lag(label) OVER own AS before, lag(label, 2) OVER own AS before_that,
           count(*) OVER (PARTITION BY round_no, label) AS size
    FROM ({_HISTORY}) WINDOW own AS (PARTITION BY id ORDER BY round_no))
SELECT round_no, count(DISTINCT label) AS communities, max(size) AS largest,
       count(*) FILTER (label <> before) AS changed,
       count(*) FILTER (label <> before AND label = before_that) AS reverted
FROM history WHERE round_no > 0 GROUP BY round_no"""

WEIGHTED_LABEL_PROPAGATION = f"""WITH {VISIT_GRAPH}, {label_propagation_sql(weight="shared")}
SELECT id, label FROM labels"""

_SEED_PROPAGATION_CTES = ",\n".join(
    f"spread_{n + 1} AS (FROM spread_0 UNION ALL FROM ({propagation_round_sql(f'spread_{n}')}) ANTI JOIN spread_0 USING (id))"
    for n in range(5)
)

SEEDED_LABEL_PROPAGATION = f"""WITH {LINK_GRAPH},
spread_0 AS (SELECT user_id AS id, club AS label FROM user_profiles WHERE club <> ''),
{_SEED_PROPAGATION_CTES}
SELECT id, label AS club, id IN (SELECT id FROM spread_0) AS declared
FROM degrees LEFT JOIN spread_5 USING (id)"""

CONNECTED_LABEL_COMMUNITIES = f"""WITH RECURSIVE {VISIT_GRAPH}, {LABELS},
reach(start, id, label) AS (
    SELECT id, id, label FROM labels
    UNION
    SELECT start, neighbour, far.label
    FROM reach JOIN arcs USING (id) JOIN labels far ON far.id = neighbour AND far.label = reach.label)
SELECT id, label, min(start) AS community FROM reach GROUP BY ALL"""

OUTSIDER_COMMUNITIES = f"""WITH members AS (WITH {VISIT_GRAPH}, {LABELS} FROM labels),
{similarity_graph_sql(threshold=4)}
SELECT * FROM ({propagation_round_sql("members", weight="shared")}) ANTI JOIN members USING (id)"""

_SWAPPED_VISITS = (
    "(SELECT business_id, user_id FROM visits) swapped(user_id, business_id)"
)

BUSINESS_COMMUNITIES = f"""WITH {similarity_graph_sql(_SWAPPED_VISITS)}, {LABELS}
SELECT id AS business_id, degree, label, size FROM labels JOIN degrees USING (id)"""

_PURCHASES = """(SELECT o_custkey::VARCHAR AS user_id, l_partkey::VARCHAR AS business_id
    FROM orders JOIN lineitem ON o_orderkey = l_orderkey)"""

COPURCHASE_COMMUNITIES = f"WITH {similarity_graph_sql(_PURCHASES, threshold=4)}, {LABELS} SELECT * FROM labels"

TOWN_COMMUNITIES = f"""WITH residents AS (
    SELECT town, v.user_id AS person, business_id, md5(town) || v.user_id AS user_id
    FROM visits v JOIN businesses USING (business_id) WHERE town <> '' AND v.user_id <> ''),
{similarity_graph_sql("residents")}, {LABELS},
people AS (SELECT DISTINCT user_id, town, person FROM residents)
SELECT x.town, x.person AS id, y.person AS label
FROM labels JOIN people x ON x.user_id = labels.id JOIN people y ON y.user_id = labels.label"""

TRIANGLE_CLUSTERING = f"""WITH {LINK_GRAPH},
closed AS (
    SELECT x.neighbour AS id, count(*) AS n
    FROM edges JOIN arcs x ON x.id = a JOIN arcs y ON y.id = b AND y.neighbour = x.neighbour
    GROUP BY x.neighbour)
SELECT id, degree, coalesce(n, 0) AS triangles,
       if(degree = 1, 0, 2 * triangles / (degree * (degree - 1))) AS clustering
FROM degrees LEFT JOIN closed USING (id)"""

WEAK_TIES = f"""WITH {LINK_GRAPH},
closed AS (
    SELECT a, b, count(*) AS n
    FROM edges JOIN arcs x ON x.id = a JOIN arcs y ON y.id = b AND y.neighbour = x.neighbour
    GROUP BY a, b)
SELECT a, b, coalesce(n, 0) AS triangles, (least(x.degree, y.degree) - 1) / (triangles + 1) AS weakness
FROM edges LEFT JOIN closed USING (a, b) JOIN degrees x ON x.id = a JOIN degrees y ON y.id = b"""

LOCKSTEP_GROUPS = f"""WITH RECURSIVE {VISIT_GRAPH}, {CLOSED_SETS}
SELECT row_number() OVER (ORDER BY size, members) AS place, * FROM (
    SELECT count(*) AS size, list(user_id ORDER BY user_id) AS members, businesses
    FROM closed GROUP BY businesses HAVING size >= {LOCKSTEP_USERS})"""
