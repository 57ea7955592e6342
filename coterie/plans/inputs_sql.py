"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour clarity over performance. A graph is represented as ``edges(a, b)``
with ``arcs(id, neighbour)`` and ``degrees(id, degree)``.
"""

from coterie.plans.inputs import THRESHOLD

LINE_PAIRS = """line_pairs AS (
    SELECT file_name, split_part(line, ',', 1) AS user_id, split_part(line, ',', 2) AS business_id
    FROM visit_lines
    WHERE user_id NOT IN ('', 'user_id') AND business_id <> '')"""

CHANGED_VISITS = """latest_changes AS (
    SELECT * FROM visit_changes
    WHERE visit_id IS NOT NULL AND op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY change_id DESC) = 1),
changed_visits AS (
    SELECT DISTINCT visit_id, user_id, business_id, visited_at, 'kept' AS origin
    FROM visits ANTI JOIN latest_changes USING (visit_id)
    UNION ALL
    SELECT visit_id, user_id, business_id, visited_at,
           if(visit_id IN (SELECT visit_id FROM visits), 'updated', 'inserted')
    FROM latest_changes WHERE op = 'upsert')"""

_ARCS = """arcs AS (
    SELECT a AS id, b AS neighbour, * EXCLUDE (a, b) FROM edges
    UNION ALL SELECT b, a, * EXCLUDE (a, b) FROM edges),
degrees AS (SELECT id, count(*) AS degree FROM arcs GROUP BY id)"""


def similarity_graph_sql(source: str = "visits", threshold: int = THRESHOLD) -> str:
    """Build the ``pairs``, ``sizes``, ``popularity``, ``common``, ``overlap`` and graph CTEs for ``source``."""
    return f"""pairs AS (
    SELECT DISTINCT user_id, business_id FROM {source} WHERE user_id <> '' AND business_id <> ''),
sizes AS (SELECT user_id, count(*) AS size FROM pairs GROUP BY user_id),
popularity AS (SELECT business_id, count(*) AS users FROM pairs GROUP BY business_id),
common AS (
    SELECT x.user_id AS a, y.user_id AS b, business_id
    FROM pairs x JOIN pairs y USING (business_id) WHERE x.user_id < y.user_id),
overlap AS (SELECT a, b, count(*) AS shared FROM common GROUP BY a, b),
edges AS (SELECT * FROM overlap WHERE shared >= {threshold}),
{_ARCS}"""


def link_graph_sql(condition: str = "true") -> str:
    """Build the graph CTEs for the ``user_links`` rows matching ``condition``."""
    return f"""edges AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, count(DISTINCT src) AS ways
    FROM user_links WHERE src <> '' AND dst <> '' AND src <> dst AND {condition} GROUP BY a, b),
{_ARCS}"""


def propagation_round_sql(labels_table: str, weight: str = "1") -> str:
    """Build the query for one round of label propagation, starting from ``labels_table``."""
    return f"""SELECT arcs.id, label FROM arcs JOIN {labels_table} voters ON voters.id = neighbour
    GROUP BY arcs.id, label
    QUALIFY row_number() OVER (PARTITION BY arcs.id ORDER BY sum({weight}) DESC, label) = 1"""


def label_propagation_sql(rounds: int = 5, weight: str = "1") -> str:
    """Build the initial ``labels_0`` CTE, one CTE per round, and the final ``labels(id, label, size)``."""
    round_ctes = [
        f"labels_{n + 1} AS ({propagation_round_sql(f'labels_{n}', weight)})"
        for n in range(rounds)
    ]
    final_cte = f"labels AS (SELECT *, count(*) OVER (PARTITION BY label) AS size FROM labels_{rounds})"
    return ",\n".join(
        ["labels_0 AS (SELECT id, id AS label FROM degrees)", *round_ctes, final_cte]
    )


VISIT_GRAPH = similarity_graph_sql()
EXPORT_GRAPH = f"{LINE_PAIRS},\n{similarity_graph_sql('line_pairs')}"
LINK_GRAPH = link_graph_sql()
FRIEND_GRAPH = link_graph_sql("relationship = 'friend'")
LABELS = label_propagation_sql()

# Each user's closed itemsets (intersections of users' business sets) with at least THRESHOLD businesses.
CLOSED_SETS = f"""owned AS (
    SELECT user_id, list(business_id ORDER BY business_id) AS businesses FROM pairs GROUP BY user_id),
closed(user_id, businesses) AS (
    FROM owned WHERE len(businesses) >= {THRESHOLD}
    UNION
    SELECT closed.user_id, list_sort(list_intersect(closed.businesses, owned.businesses)) AS narrowed
    FROM closed JOIN arcs ON id = closed.user_id JOIN owned ON owned.user_id = neighbour
    WHERE len(narrowed) >= {THRESHOLD})"""

FRIEND_CHANGES = """changes AS (
    SELECT least(src, dst) AS a, greatest(src, dst) AS b, op, change_id FROM friend_changes
    WHERE src <> '' AND dst <> '' AND src <> dst)"""

CHANGED_FRIEND_GRAPH = f"""{FRIEND_CHANGES},
friends AS (WITH {FRIEND_GRAPH} SELECT a, b FROM edges),
decided AS (SELECT a, b, max_by(op, change_id) AS op FROM changes WHERE op IN ('add', 'remove') GROUP BY ALL),
edges AS (FROM friends ANTI JOIN decided USING (a, b) UNION SELECT a, b FROM decided WHERE op = 'add'),
{_ARCS}"""

COMPONENTS = """components(id, component) USING KEY (id) AS (
    SELECT id, id FROM degrees
    UNION ALL
    SELECT neighbour, min(c.component)
    FROM components c JOIN arcs USING (id) JOIN recurring.components known ON known.id = neighbour
    WHERE c.component < known.component GROUP BY neighbour)"""

LEVELS = """levels(root, node, level, paths) USING KEY (root, node) AS (
    SELECT id, id, 0, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT l.root, neighbour, level + 1, sum(paths) FROM levels l JOIN arcs ON id = l.node
    WHERE NOT EXISTS (FROM recurring.levels seen WHERE seen.root = l.root AND seen.node = neighbour)
    GROUP BY ALL),
parents AS (
    SELECT child.root, child.node, above.node AS parent, child.paths,
           1 / count(*) OVER (PARTITION BY child.root, child.node) AS equal_part,
           above.paths / child.paths AS path_part
    FROM levels child JOIN arcs ON id = child.node
    JOIN levels above
      ON above.root = child.root AND above.node = neighbour AND above.level = child.level - 1)"""


def shares(fraction_col: str = "equal_part") -> str:
    """Build CTEs for ``shares(root, child, parent, share)``, propagating each vertex's unit credit to the root."""
    return f"""{LEVELS},
flow(root, node, amount) AS (
    SELECT root, node, 1::DOUBLE FROM levels
    UNION ALL
    SELECT root, parent, sum(amount * {fraction_col}) FROM flow JOIN parents USING (root, node) GROUP BY ALL),
shares AS (
    SELECT root, node AS child, parent, credit * {fraction_col} AS share
    FROM (SELECT root, node, fsum(amount) AS credit FROM flow GROUP BY ALL)
    JOIN parents USING (root, node))"""


BETWEENNESS = f"""{shares()},
credits AS (SELECT child, parent, fsum(share) AS credit FROM shares GROUP BY ALL),
scores AS (
    SELECT least(child, parent) AS a, greatest(child, parent) AS b, min(credit) / 2 AS betweenness
    FROM credits GROUP BY ALL)"""
