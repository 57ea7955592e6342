"""End-to-end batch jobs and input audits. Outputs are written to the scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from coterie.jobs.communities import (
    run_betweenness,
    run_divisive,
    run_label_propagation,
)
from coterie.jobs.loading import build_graph_tables, ingest_memberships
from coterie.jobs.resumable import resume_betweenness, resume_label_propagation
from coterie.jobs.shards import (
    write_assigned_shards,
    update_shards,
    partition_and_write_shards,
)
from coterie.operators.audits import audit_exports, audit_links
from coterie.operators.graph import Graph
from coterie.operators.ordering import with_row_number
from coterie.operators.overlap import find_overlap_pairs
from coterie.operators.sharding import assign_shards_by_community
from coterie.plans.inputs import (
    HISTORY_END_DATE,
    THRESHOLD,
    unpack_exports,
    load_link_graph,
    is_linked_before,
    load_visit_memberships,
)
from coterie.scratch import new_scratch_path
from coterie.sources.reports import betweenness_sort_order, community_sort_order
from coterie.sources.tables import read_table


def label_propagation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label propagation report from CSV exports and return its numbered lines."""
    exports_path = unpack_exports(spark, data_dir)
    lines = run_label_propagation(
        spark, THRESHOLD, exports_path, new_scratch_path(spark, "communities")
    )
    return with_row_number(lines, community_sort_order()).select(
        "place", "size", "line"
    )


def betweenness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the betweenness report from CSV exports and return its ranked edges."""
    exports_path = unpack_exports(spark, data_dir)
    scores = run_betweenness(
        spark, THRESHOLD, exports_path, new_scratch_path(spark, "betweenness")
    )
    return with_row_number(scores, betweenness_sort_order())


def divisive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both divisive clustering reports from CSV exports and return the numbered community lines."""
    report_paths = [
        new_scratch_path(spark, name) for name in ("betweenness", "communities")
    ]
    lines = run_divisive(
        spark, THRESHOLD, unpack_exports(spark, data_dir), *report_paths
    )
    return with_row_number(lines, community_sort_order()).select(
        "place", "size", "line"
    )


def membership_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into a table of distinct pairs and quarantine malformed lines."""
    table_paths = [
        new_scratch_path(spark, name) for name in ("memberships", "quarantine")
    ]
    return ingest_memberships(spark, unpack_exports(spark, data_dir), *table_paths)


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, duplicate and malformed lines in each CSV export."""
    return audit_exports(read_table(spark, data_dir, "visit_lines"))


def link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the links of each relationship type against the user table."""
    links = read_table(spark, data_dir, "user_links")
    return audit_links(links, read_table(spark, data_dir, "user_profiles"))


def similarity_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the visit similarity graph and return its edges in both directions."""
    table_paths = [new_scratch_path(spark, name) for name in ("vertices", "edges")]
    return build_graph_tables(
        read_table(spark, data_dir, "visits"), THRESHOLD, *table_paths
    )


def label_propagation_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop label propagation after two iterations, then resume from the checkpointed labels."""

    def build_edges() -> DataFrame:
        return find_overlap_pairs(load_visit_memberships(spark, data_dir), THRESHOLD)

    run_dir = new_scratch_path(spark, "label-run")
    labels_at_stop = resume_label_propagation(
        spark, run_dir, build_edges, rounds=2
    ).toDF("id", "label_at_stop")
    return labels_at_stop.join(
        resume_label_propagation(spark, run_dir, build_edges), "id"
    )


def betweenness_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a betweenness run after half of its source vertices, then resume it to completion."""

    def build_edges() -> DataFrame:
        return find_overlap_pairs(load_visit_memberships(spark, data_dir), THRESHOLD)

    run_dir = new_scratch_path(spark, "betweenness-run")
    resume_betweenness(spark, run_dir, build_edges, batches=2, stop_after=1)
    return resume_betweenness(spark, run_dir, build_edges, batches=2)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full link graph as eight shards of nearly equal size and return each user's shard."""
    paths = new_scratch_path(spark, "shard-vertices"), new_scratch_path(
        spark, "shard-edges"
    )
    return partition_and_write_shards(load_link_graph(spark, data_dir), 8, *paths)


def reshard_after_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write historical links as eight shards, then add newer links and rebalance into twelve shards."""
    links = read_table(spark, data_dir, "user_links")
    paths = new_scratch_path(spark, "shard-vertices"), new_scratch_path(
        spark, "shard-edges"
    )
    historical_graph = Graph.from_links(
        links.filter(is_linked_before(HISTORY_END_DATE))
    )
    write_assigned_shards(
        historical_graph, assign_shards_by_community(historical_graph, 8), *paths
    )
    return update_shards(links.filter(~is_linked_before(HISTORY_END_DATE)), 12, *paths)
