"""DuckDB SQL equivalents of the queries in ``profiles``."""

from coterie.plans.inputs_sql import (
    LABELS,
    LINK_GRAPH,
    VISIT_GRAPH,
    similarity_graph_sql,
)

_LABELLED_ARCS = """ties AS (
    SELECT own.*, neighbour, far.label AS other
    FROM labels own JOIN arcs USING (id) JOIN labels far ON far.id = neighbour)"""

_BUSINESS_MEMBER_COUNTS = """likes AS (
    SELECT label, size, business_id, count(*) AS members
    FROM labels JOIN pairs ON user_id = id GROUP BY ALL)"""

COMMUNITY_QUALITY = f"""WITH RECURSIVE {VISIT_GRAPH}, {LABELS}, {_LABELLED_ARCS},
reach(start, id) AS (
    SELECT id, id FROM labels
    UNION SELECT start, neighbour FROM reach JOIN ties USING (id) WHERE label = other),
piece_names AS (SELECT id, min(start) AS piece FROM reach GROUP BY id)
SELECT label, size, count(*) FILTER (label = other) // 2 AS inside_edges,
       count(*) FILTER (label <> other) AS cut_edges,
       2 * inside_edges / nullif(size * (size - 1), 0) AS density,
       cut_edges / count(*) AS leakage, count(DISTINCT piece) AS pieces
FROM ties JOIN piece_names USING (id) GROUP BY label, size"""

COMMUNITY_GRAPH = f"""WITH {LINK_GRAPH}, {LABELS}, {_LABELLED_ARCS}
SELECT least(label, other) AS label_a, greatest(label, other) AS label_b, count(*) AS edges
FROM ties WHERE id < neighbour GROUP BY ALL"""

COMMUNITY_SIZE_DISTRIBUTION = f"""WITH {VISIT_GRAPH}, {LABELS}
SELECT size, count(DISTINCT label) AS communities, count(*) AS users,
       sum(count(*)) OVER (ORDER BY size) / sum(count(*)) OVER () AS cumulative_share
FROM labels GROUP BY size"""

COMMUNITY_TOP_BUSINESSES = f"""WITH {VISIT_GRAPH}, {LABELS}, {_BUSINESS_MEMBER_COUNTS}
SELECT label, row_number() OVER (PARTITION BY label ORDER BY members DESC, business_id)::INT AS place,
       business_id, members, members / size AS coverage, business_name
FROM likes LEFT JOIN businesses USING (business_id) QUALIFY place <= 5"""

COMMUNITY_CATEGORY_LIFT = f"""WITH {VISIT_GRAPH}, {LABELS},
held AS (
    SELECT label, business_id, count(*) OVER (PARTITION BY label) AS own, count(*) OVER () AS total
    FROM labels JOIN pairs ON user_id = id),
tags AS (SELECT DISTINCT business_id, unnest(categories) AS category FROM businesses)
SELECT label, category, count(*) AS memberships, count(*) / own AS share,
       count(*) / own / (sum(count(*)) OVER (PARTITION BY category) / total) AS lift
FROM held JOIN tags USING (business_id) WHERE category <> '' GROUP BY label, category, own, total"""

BOUNDARY_USERS = f"""WITH {VISIT_GRAPH}, {LABELS}, {_LABELLED_ARCS},
spread AS (SELECT id, label, other, count(*) AS n FROM ties GROUP BY ALL)
SELECT id, label, degree, sum(if(other <> label, n, 0))::BIGINT AS outside,
       count(*) FILTER (other <> label) AS other_communities,
       1 - sum((n / degree) ** 2) AS participation
FROM spread JOIN degrees USING (id) GROUP BY id, label, degree HAVING outside > 0"""

COMMUNITY_LEADERS = f"""WITH {LINK_GRAPH}, {LABELS}, {_LABELLED_ARCS},
members AS (
    SELECT label, id, count(*) FILTER (other = label) AS inside_degree, count(*) AS degree, size
    FROM ties GROUP BY ALL)
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY inside_degree DESC, degree DESC, id)::INT AS place,
       id, inside_degree, degree, size
FROM members QUALIFY place <= 3"""

COMMUNITY_RECOMMENDATIONS = f"""WITH {VISIT_GRAPH}, {LABELS}, {_BUSINESS_MEMBER_COUNTS},
offers AS (
    SELECT id AS user_id, business_id, members FROM labels JOIN likes USING (label) WHERE members >= 2)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY members DESC, business_id)::INT AS place,
       business_id, members
FROM offers ANTI JOIN pairs USING (user_id, business_id) QUALIFY place <= 10"""

COMMUNITY_CLUB_AGREEMENT = f"""WITH {VISIT_GRAPH}, {LABELS},
members AS (
    SELECT label, club, count(*) OVER () AS n, count(*) OVER (PARTITION BY label, club) AS in_both,
           count(*) OVER (PARTITION BY label) AS in_label, count(*) OVER (PARTITION BY club) AS in_club
    FROM labels JOIN user_profiles ON user_id = id WHERE club <> ''),
sums AS (
    SELECT count(*) AS users, count(DISTINCT label) AS communities, count(DISTINCT club) AS clubs,
           avg(ln(n * in_both / (in_label * in_club))) AS information,
           avg(ln(n / in_label) + ln(n / in_club)) / 2 AS mean_entropy,
           sum(in_both - 1) AS agreeing, sum(in_label + in_club - 2) / 2 AS most,
           sum(in_label - 1) * sum(in_club - 1) / nullif(sum(n - 1), 0) AS by_chance
    FROM members)
SELECT users, communities, clubs,
       (SELECT sum(top) FROM (SELECT max(in_both) AS top FROM members GROUP BY label)) / users AS purity,
       information / nullif(mean_entropy, 0) AS nmi,
       (agreeing - by_chance) / nullif(most - by_chance, 0) AS ari
FROM sums"""

_SNAPSHOTS = "\nUNION ALL\n".join(f"""SELECT * FROM (
WITH {similarity_graph_sql(f"(FROM visits WHERE epoch(logged_at) < epoch(DATE '{year + 1}-01-01'))")}, {LABELS}
SELECT {year} AS snapshot_year, * FROM labels)""" for year in (2022, 2023, 2024))

COMMUNITY_EVOLUTION = f"""WITH snapshots AS ({_SNAPSHOTS}),
flows AS (
    SELECT later.snapshot_year, later.label, later.size, earlier.label AS origin, count(*) AS n
    FROM snapshots later
    LEFT JOIN snapshots earlier ON earlier.id = later.id AND earlier.snapshot_year = later.snapshot_year - 1
    GROUP BY ALL)
SELECT snapshot_year, label, size,
       first(origin ORDER BY n DESC, origin) FILTER (origin IS NOT NULL) AS predecessor,
       max(if(origin IS NULL, 0, n)) AS carried, max(if(origin IS NULL, n, 0)) AS newcomers
FROM flows GROUP BY ALL"""
