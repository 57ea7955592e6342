"""DuckDB SQL equivalents of the queries in ``similarity``."""

from coterie.plans.inputs_sql import (
    COMPONENTS,
    LABELS,
    THRESHOLD,
    VISIT_GRAPH,
    similarity_graph_sql,
)

USER_BUSINESS_SETS = f"""WITH {VISIT_GRAPH}
SELECT user_id, count(*) AS business_count, list(business_id ORDER BY business_id) AS businesses
FROM pairs GROUP BY user_id"""

SIMILAR_PAIRS = f"WITH {VISIT_GRAPH} SELECT a, b, shared FROM edges"

EDGE_EVIDENCE = f"""WITH {VISIT_GRAPH}
SELECT a, b, list(business_id ORDER BY business_id) AS businesses,
       x.size + y.size - 2 * shared AS unshared, sum(1 / users) AS rarity
FROM edges JOIN common USING (a, b) JOIN popularity USING (business_id)
JOIN sizes x ON x.user_id = a JOIN sizes y ON y.user_id = b
GROUP BY ALL"""

NEIGHBOUR_LISTS = f"""WITH {VISIT_GRAPH}
SELECT id, count(*) AS degree, list(neighbour ORDER BY neighbour) AS neighbours FROM arcs GROUP BY id"""

GRAPH_SUMMARY = f"""WITH {VISIT_GRAPH}
SELECT (SELECT count(*) FROM pairs) AS memberships,
       (SELECT count(*) FROM sizes) AS users,
       (SELECT count(*) FROM popularity) AS businesses,
       (SELECT count(*) FROM sizes WHERE size >= {THRESHOLD}) AS eligible_users,
       count(*) AS vertices,
       (SELECT count(*) FROM edges) AS edges,
       coalesce(max(degree), 0) AS max_degree,
       avg(degree) AS mean_degree
FROM degrees"""

THRESHOLD_SWEEP = "\nUNION ALL\n".join(
    f"""SELECT * FROM (WITH RECURSIVE {similarity_graph_sql(threshold=threshold)}, {COMPONENTS}
SELECT {threshold} AS threshold, (SELECT count(*) FROM degrees) AS vertices,
       (SELECT count(*) FROM edges) AS edges, count(*) AS components, coalesce(max(n), 0) AS largest
FROM (SELECT count(*) AS n FROM components GROUP BY component))"""
    for threshold in range(4, 13)
)

_LABELS_BY_THRESHOLD = "\nUNION ALL\n".join(
    f"SELECT {t} AS threshold, id, label FROM (WITH {similarity_graph_sql(threshold=t)}, {LABELS} FROM labels)"
    for t in range(4, 13)
)

THRESHOLD_STABILITY = f"""WITH runs AS ({_LABELS_BY_THRESHOLD}),
members AS (
    SELECT x.threshold, count(*) OVER (PARTITION BY x.threshold) AS n,
           count(*) OVER (PARTITION BY x.threshold, x.label, y.label) AS in_both,
           count(*) OVER (PARTITION BY x.threshold, x.label) AS in_x,
           count(*) OVER (PARTITION BY x.threshold, y.label) AS in_y
    FROM runs x JOIN runs y ON y.id = x.id AND y.threshold = x.threshold - 1),
sums AS (
    SELECT threshold, count(*) AS users, avg(ln(n * in_both / (in_x * in_y))) AS information,
           avg(ln(n / in_x) + ln(n / in_y)) / 2 AS mean_entropy,
           sum(in_both - 1) AS agreeing, sum(in_x + in_y - 2) / 2 AS most,
           sum(in_x - 1) * sum(in_y - 1) / nullif(sum(n - 1), 0) AS by_chance
    FROM members GROUP BY threshold)
SELECT threshold, users, information / nullif(mean_entropy, 0) AS nmi,
       (agreeing - by_chance) / nullif(most - by_chance, 0) AS ari
FROM sums"""

JACCARD_PAIRS = f"""WITH {VISIT_GRAPH}
SELECT a, b, shared, shared / (x.size + y.size - shared) AS jaccard
FROM overlap JOIN sizes x ON x.user_id = a JOIN sizes y ON y.user_id = b
WHERE least(x.size, y.size) >= {THRESHOLD} AND jaccard >= 0.5"""

TOP_SIMILAR_USERS = f"""WITH {similarity_graph_sql(threshold=4)}
SELECT id AS user_id, row_number() OVER (PARTITION BY id ORDER BY shared DESC, neighbour)::INT AS place,
       neighbour AS other_id, shared
FROM arcs QUALIFY place <= 5"""

SIMILAR_PAIRS_WITHOUT_HUBS = f"""WITH {VISIT_GRAPH},
hubs AS (SELECT business_id, 10 * users > (SELECT count(*) FROM sizes) AS is_hub FROM popularity)
SELECT a, b, count(*) FILTER (NOT is_hub) AS shared, count(*) FILTER (is_hub) AS shared_hubs
FROM common JOIN hubs USING (business_id) GROUP BY a, b HAVING shared >= {THRESHOLD}"""

BUSINESS_PAIR_LOAD = f"""WITH {VISIT_GRAPH},
eligible AS (
    SELECT business_id, count(*) AS users, count(*) FILTER (size >= {THRESHOLD}) AS eligible_users
    FROM pairs JOIN sizes USING (user_id) GROUP BY business_id),
carried AS (SELECT business_id, count(*) AS n FROM common JOIN edges USING (a, b) GROUP BY business_id)
SELECT eligible.*, eligible_users * (eligible_users - 1) // 2 AS user_pairs, coalesce(n, 0) AS edges
FROM eligible LEFT JOIN carried USING (business_id)"""
