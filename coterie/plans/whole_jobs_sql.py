"""DuckDB SQL equivalents of the queries in ``whole_jobs``."""

from coterie.plans.inputs_sql import (
    BETWEENNESS,
    EXPORT_GRAPH,
    LABELS,
    LINE_PAIRS,
    VISIT_GRAPH,
)

LABEL_PROPAGATION_JOB = f"""WITH {EXPORT_GRAPH}, {LABELS}
SELECT row_number() OVER (ORDER BY size, min(id)) AS place, size,
       string_agg('''' || id || '''', ', ' ORDER BY id) AS line
FROM labels GROUP BY label, size"""

BETWEENNESS_JOB = f"""WITH RECURSIVE {EXPORT_GRAPH}, {BETWEENNESS}
SELECT *, row_number() OVER (ORDER BY round(betweenness, 9) DESC, a, b) AS place FROM scores"""

MEMBERSHIP_INGEST = (
    f"WITH {LINE_PAIRS} SELECT DISTINCT user_id, business_id FROM line_pairs"
)

INGEST_AUDIT = """WITH split AS (SELECT *, string_split(line, ',') AS f FROM visit_lines),
classified AS (
    SELECT *, CASE WHEN line = '' THEN 'blank'
                   WHEN f[1] = 'user_id' THEN 'header'
                   WHEN len(f) = 1 THEN 'one_field'
                   WHEN '' IN (f[1], f[2]) THEN 'empty_id'
                   WHEN row_number() OVER (PARTITION BY f[1], f[2] ORDER BY file_name, line_no) > 1
                        THEN 'repeated'
                   ELSE 'accepted' END AS kind
    FROM split)
SELECT file_name, count(*) AS line_count,
       count(*) FILTER (kind = 'blank') AS blank,
       count(*) FILTER (kind = 'header') AS headers,
       count(*) FILTER (kind = 'one_field') AS one_field,
       count(*) FILTER (kind = 'empty_id') AS empty_id,
       count(*) FILTER (kind = 'repeated') AS repeated,
       count(*) FILTER (kind = 'accepted') AS accepted,
       count(*) FILTER (kind IN ('accepted', 'repeated') AND len(f) > 2) AS extra_fields,
       arg_min(kind, line_no) = 'header' AS has_header
FROM classified GROUP BY file_name"""

LINK_AUDIT = """WITH links AS (
    SELECT relationship, src, dst, count(*) AS n,
           coalesce(src <> '' AND dst <> '', false) AS complete, complete AND src <> dst AS usable
    FROM user_links GROUP BY relationship, src, dst),
checked AS (
    SELECT *,
           EXISTS (FROM links back WHERE back.src = l.dst AND back.dst = l.src
                   AND back.relationship IS NOT DISTINCT FROM l.relationship) AS answered,
           src IN (SELECT user_id FROM user_profiles)
           AND dst IN (SELECT user_id FROM user_profiles) AS known
    FROM links l)
SELECT relationship, sum(n)::BIGINT AS link_rows,
       sum(if(complete, 0, n))::BIGINT AS missing_end,
       sum(if(complete AND src = dst, n, 0))::BIGINT AS self_links,
       count(*) FILTER (usable) AS pairs,
       sum(if(usable, n - 1, 0))::BIGINT AS repeats,
       count(*) FILTER (usable AND NOT answered) AS one_way,
       count(*) FILTER (usable AND NOT known) AS unknown_user
FROM checked GROUP BY relationship"""

SIMILARITY_GRAPH_BUILD = f"""WITH {VISIT_GRAPH}
SELECT id AS src, neighbour AS dst, 'similar' AS relationship FROM arcs"""

LABEL_PROPAGATION_RESUME = f"""WITH {VISIT_GRAPH}, {LABELS}
SELECT id, labels_2.label AS label_at_stop, labels.label FROM labels_2 JOIN labels USING (id)"""

BETWEENNESS_RESUME = f"WITH RECURSIVE {VISIT_GRAPH}, {BETWEENNESS} SELECT * FROM scores"
