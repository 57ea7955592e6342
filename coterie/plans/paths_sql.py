"""DuckDB reference queries for the analyses in ``paths``."""

from coterie.plans.inputs_sql import (
    BETWEENNESS,
    FRIEND_CHANGES,
    FRIEND_GRAPH,
    LEVELS,
    LINK_GRAPH,
    VISIT_GRAPH,
    shares,
)

BFS_LEVELS = (
    f"WITH RECURSIVE {VISIT_GRAPH}, {LEVELS} SELECT root, node, level FROM levels"
)

BFS_PARENTS = f"""WITH RECURSIVE {FRIEND_GRAPH}, {LEVELS}
SELECT root, node, list(parent ORDER BY parent) AS parents, count(*) AS parent_count, paths AS path_count
FROM parents GROUP BY ALL"""

DIRECTED_CREDIT = f"WITH RECURSIVE {FRIEND_GRAPH}, {BETWEENNESS} SELECT * FROM credits"

EDGE_BETWEENNESS = f"WITH RECURSIVE {FRIEND_GRAPH}, {BETWEENNESS} SELECT * FROM scores"

VERTEX_LOAD = f"""WITH RECURSIVE {VISIT_GRAPH}, {shares()}
SELECT parent AS id, fsum(if(parent = root, 0, share)) AS relayed FROM shares GROUP BY parent"""

PATH_WEIGHTED_BETWEENNESS = f"""WITH RECURSIVE {FRIEND_GRAPH}, {shares("path_part")}
SELECT least(child, parent) AS a, greatest(child, parent) AS b, fsum(share) / 2 AS betweenness
FROM shares GROUP BY ALL"""

CLOSENESS_CENTRALITY = f"""WITH RECURSIVE {VISIT_GRAPH}, {LEVELS}
SELECT root AS id, count(*) AS reach, count(*) / sum(level) AS closeness,
       fsum(1 / level) AS harmonic, max(level) AS eccentricity
FROM levels WHERE level > 0 GROUP BY root"""

COMPONENT_SHAPE = f"""WITH RECURSIVE {FRIEND_GRAPH}, {LEVELS},
seen AS (
    SELECT root AS id, min(node) AS component, max(level) AS eccentricity,
           sum(level) / (count(*) - 1) AS distance
    FROM levels GROUP BY root)
SELECT component, count(*) AS vertices, (sum(degree) // 2)::BIGINT AS edges,
       max(eccentricity) AS diameter, min(eccentricity) AS radius, avg(distance) AS mean_distance
FROM seen JOIN degrees USING (id) GROUP BY component"""

LANDMARK_DISTANCES = f"""WITH RECURSIVE {LINK_GRAPH},
distances(landmark, id, hops) USING KEY (landmark, id) AS (
    SELECT id, id, 0 FROM (FROM degrees ORDER BY degree DESC, id LIMIT 8)
    UNION ALL
    SELECT DISTINCT d.landmark, neighbour, hops + 1 FROM distances d JOIN arcs USING (id)
    WHERE NOT EXISTS (
        FROM recurring.distances seen WHERE seen.landmark = d.landmark AND seen.id = neighbour))
SELECT * FROM distances"""

PAIR_DISTANCES = f"""WITH RECURSIVE {LINK_GRAPH}, {LEVELS}, {FRIEND_CHANGES}
SELECT DISTINCT a, b, level AS hops FROM changes LEFT JOIN levels ON root = a AND node = b"""

STRONG_COMPONENTS = """WITH RECURSIVE follows AS (
    SELECT src, dst FROM user_links
    WHERE relationship = 'follows' AND src <> '' AND dst <> '' AND src <> dst),
reach(id, other) AS (
    SELECT id, id FROM (SELECT DISTINCT unnest([src, dst]) AS id FROM follows)
    UNION SELECT id, dst FROM reach JOIN follows ON src = other)
SELECT x.id, min(x.other) AS component, count(*) AS size
FROM reach x JOIN reach y ON x.id = y.other AND x.other = y.id GROUP BY x.id"""
