"""DuckDB SQL equivalents of the queries in ``updates``, fully recomputed before and after each update."""

from coterie.plans.inputs_sql import (
    BETWEENNESS,
    CHANGED_FRIEND_GRAPH,
    CHANGED_VISITS,
    FRIEND_CHANGES,
    FRIEND_GRAPH,
    LABELS,
    LEVELS,
    LINK_GRAPH,
    THRESHOLD,
    VISIT_GRAPH,
    link_graph_sql,
    similarity_graph_sql,
)

_UPDATED_VISIT_GRAPH = f"{CHANGED_VISITS}, {similarity_graph_sql('changed_visits')}"
_IS_BEFORE_CUTOFF = "coalesce(epoch(linked_at) < epoch(DATE '2024-12-01'), true)"
_OLD_FRIEND_GRAPH = link_graph_sql(f"relationship = 'friend' AND {_IS_BEFORE_CUTOFF}")

VISITS_MERGE = f"WITH {CHANGED_VISITS} SELECT * FROM changed_visits"

SIMILARITY_GRAPH_REFRESH = f"""WITH earlier AS (WITH {VISIT_GRAPH} FROM overlap),
later AS (WITH {_UPDATED_VISIT_GRAPH} FROM overlap)
SELECT a, b, coalesce(earlier.shared, 0) AS shared_before, coalesce(later.shared, 0) AS shared_after,
       CASE WHEN shared_before < {THRESHOLD} THEN 'added'
            WHEN shared_after < {THRESHOLD} THEN 'removed' ELSE 'reweighted' END AS effect
FROM earlier FULL JOIN later USING (a, b)
WHERE shared_before <> shared_after AND greatest(shared_before, shared_after) >= {THRESHOLD}"""

COMMUNITY_TABLE_REFRESH = f"""WITH earlier AS (WITH {VISIT_GRAPH}, {LABELS} FROM labels),
later AS (WITH {_UPDATED_VISIT_GRAPH}, {LABELS} FROM labels)
SELECT id, earlier.label AS old_label, later.label AS new_label,
       CASE WHEN old_label IS NULL THEN 'joined' WHEN new_label IS NULL THEN 'left'
            WHEN old_label <> new_label THEN 'relabelled' ELSE 'same' END AS effect
FROM earlier FULL JOIN later USING (id)"""

BETWEENNESS_REFRESH = f"""WITH earlier AS (WITH RECURSIVE {_OLD_FRIEND_GRAPH}, {BETWEENNESS} FROM scores),
later AS (WITH RECURSIVE {FRIEND_GRAPH}, {BETWEENNESS} FROM scores)
SELECT a, b, earlier.betweenness AS old_betweenness, later.betweenness
FROM later LEFT JOIN earlier USING (a, b)"""

LABELS_AFTER_UNFRIENDING = f"""SELECT id, old_label, label, size
FROM (WITH {FRIEND_GRAPH}, {LABELS} SELECT id, label AS old_label FROM labels)
FULL JOIN (WITH {CHANGED_FRIEND_GRAPH}, {LABELS} FROM labels) USING (id)"""

DISTANCES_AFTER_NEW_LINKS = f"""WITH {FRIEND_CHANGES},
earlier(a, b, old_hops) AS (WITH RECURSIVE {link_graph_sql(_IS_BEFORE_CUTOFF)}, {LEVELS} FROM levels),
later(a, b, hops) AS (WITH RECURSIVE {LINK_GRAPH}, {LEVELS} FROM levels)
SELECT DISTINCT a, b, old_hops, hops
FROM changes LEFT JOIN earlier USING (a, b) LEFT JOIN later USING (a, b)"""
