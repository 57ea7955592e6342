"""Input tables and graphs shared by the named analyses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from coterie.functions.ids import canonical_edge_columns
from coterie.functions.times import utc_midnight
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.partition import Partition
from coterie.operators.propagation import propagate_labels
from coterie.operators.similarity import build_similarity_graph
from coterie.scratch import materialize, new_scratch_path
from coterie.sources.exports import restore_exports
from coterie.sources.tables import read_table

# Minimum number of shared businesses for two users to be similar.
THRESHOLD = 7

# Minimum lockstep group size; two users with the same businesses only count as similar.
LOCKSTEP_USERS = 3

# Minimum number of co-purchased parts for two customers to be similar.
COPURCHASE_THRESHOLD = 4

# Range of similarity thresholds to compare; the lowest is also used to find weaker matches.
LOWEST_THRESHOLD = 4
HIGHEST_THRESHOLD = 12

# Exclusive cutoff for time-based splits: history ends at the start of this day.
HISTORY_END_DATE = "2024-01-01"


def load_visit_memberships(spark: SparkSession, data_dir: str) -> Memberships:
    """Load the distinct user-business pairs from the visit log."""
    return Memberships.from_table(read_table(spark, data_dir, "visits"))


def load_visit_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the user similarity graph from the visit log."""
    return build_similarity_graph(load_visit_memberships(spark, data_dir), THRESHOLD)


def load_copurchase_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the similarity graph of customers who bought the same parts, from the warehouse tables."""
    orders, line_items = (
        read_table(spark, data_dir, name) for name in ("orders", "lineitem")
    )
    purchases = orders.join(line_items, expr("o_orderkey = l_orderkey"))
    purchases = materialize(purchases.select("o_custkey", "l_partkey"))
    # Join on the numeric keys and cast only the resulting edges, since labels are ordered as strings.
    pairs = find_overlap_pairs(
        Memberships.from_table(purchases, *purchases.columns), COPURCHASE_THRESHOLD
    )
    return Graph(
        pairs.selectExpr("string(a) a", "string(b) b").select(
            *canonical_edge_columns("a", "b")
        )
    )


def load_friend_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the friendship rows from ``user_links``."""
    return read_table(spark, data_dir, "user_links").filter("relationship = 'friend'")


def load_friend_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the graph of declared friendships, whose connected components align with towns."""
    return Graph.from_links(load_friend_links(spark, data_dir))


def load_link_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the graph of all declared links, which has hubs and a giant component."""
    return Graph.from_links(read_table(spark, data_dir, "user_links"))


def build_label_partition(graph: Graph) -> Partition:
    """Partition ``graph`` into communities using label propagation."""
    return Partition(graph, propagate_labels(graph))


def is_linked_before(cutoff_date: str) -> Column:
    """Return a predicate matching links declared before ``cutoff_date`` or with a null timestamp."""
    return coalesce(col("linked_at") < utc_midnight(cutoff_date), lit(True))


def is_logged_before(cutoff_date: str) -> Column:
    """Return a predicate matching visits logged before ``cutoff_date``."""
    return col("logged_at") < utc_midnight(cutoff_date)


def unpack_exports(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived export lines into CSV files and return their directory."""
    export_dir = new_scratch_path(spark, "exports")
    restore_exports(read_table(spark, data_dir, "visit_lines"), export_dir)
    return export_dir
