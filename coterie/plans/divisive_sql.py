"""DuckDB reference queries for the analyses in ``divisive``."""

from coterie.plans.inputs_sql import (
    BETWEENNESS,
    COMPONENTS,
    FRIEND_GRAPH,
    LINK_GRAPH,
    VISIT_GRAPH,
)

CONNECTED_COMPONENTS = f"""WITH RECURSIVE {LINK_GRAPH}, {COMPONENTS},
everyone AS (
    FROM components
    UNION ALL
    SELECT user_id, user_id FROM user_profiles ANTI JOIN degrees ON id = user_id WHERE user_id <> '')
SELECT *, count(*) OVER (PARTITION BY component) AS size FROM everyone"""

ADJACENCY_ENTRIES = f"""WITH RECURSIVE {VISIT_GRAPH}, {COMPONENTS},
members AS (FROM components JOIN degrees USING (id))
SELECT x.id AS a, y.id AS b, (edges.a IS NOT NULL)::DOUBLE AS adjacency,
       x.degree * y.degree / (SELECT count(*) FROM arcs) AS expected
FROM members x JOIN members y ON x.component = y.component AND x.id <= y.id
LEFT JOIN edges ON edges.a = x.id AND edges.b = y.id"""

REMOVAL_SCHEDULE = f"""WITH RECURSIVE {FRIEND_GRAPH}, {BETWEENNESS},
schedule AS (SELECT a, b, dense_rank() OVER (ORDER BY round(betweenness, 9) DESC) AS step FROM scores),
ends AS (SELECT unnest([a, b]) AS id, step FROM schedule)
SELECT *, (SELECT count(*) FROM ends WHERE id = a AND ends.step > schedule.step) AS degree_a,
          (SELECT count(*) FROM ends WHERE id = b AND ends.step > schedule.step) AS degree_b
FROM schedule"""

PARTITION_MODULARITY = f"""WITH {FRIEND_GRAPH},
members AS (
    SELECT id, degree, (SELECT count(*) FROM arcs) AS ends, unnest(['club', 'home_town']) AS scheme,
           coalesce('in ' || nullif(unnest([club, home_town]), ''), 'alone ' || id) AS name
    FROM degrees LEFT JOIN user_profiles ON user_id = id),
terms AS (
    SELECT scheme, name, x.id < y.id AS once, arcs.id IS NOT NULL AS linked,
           (linked::INT - x.degree * y.degree / x.ends) / x.ends AS term
    FROM members x JOIN members y USING (scheme, name)
    LEFT JOIN arcs ON arcs.id = x.id AND neighbour = y.id)
SELECT scheme, count(DISTINCT name) AS communities, count(*) FILTER (once AND linked) AS inside_edges,
       fsum(if(once, term, 0)) AS q, fsum(term) AS standard_q
FROM terms GROUP BY scheme"""
