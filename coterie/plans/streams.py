"""Streaming jobs, backfilled from stored tables in two batches with a restart in between."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from coterie.operators.memberships import Memberships
from coterie.operators.similarity import build_similarity_graph
from coterie.plans.inputs import (
    HISTORY_END_DATE,
    LOCKSTEP_USERS,
    THRESHOLD,
    load_friend_graph,
    build_label_partition,
    is_linked_before,
    is_logged_before,
)
from coterie.scratch import new_scratch_path
from coterie.sources.replay import replay_as_stream
from coterie.sources.tables import read_table
from coterie.streaming.connectivity import UnfriendingStream
from coterie.streaming.counters import ActivityStream, DegreeStream, MembershipStream
from coterie.streaming.graphs import CommunityStream, ComponentStream, SimilarPairStream
from coterie.streaming.groups import LockstepStream

# Cutoff date that splits the visits after the historical period into two batches.
MIDYEAR = "2024-07-01"


def _is_in_first_export(lines: DataFrame) -> Column:
    return col("file_name") == lines.agg(F.min("file_name")).first()[0]


def stream_membership_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exports and return each user-business pair with its line count and first source file."""
    lines = read_table(spark, data_dir, "visit_lines")
    job = MembershipStream(spark, new_scratch_path(spark, "membership-stream"))
    replay_as_stream(lines, job.writer, [_is_in_first_export(lines)])
    return job.table.read()


def stream_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visits and return similar pairs with the time each reached the threshold."""
    job = SimilarPairStream(spark, new_scratch_path(spark, "pair-stream"), THRESHOLD)
    replay_as_stream(
        read_table(spark, data_dir, "visits"),
        job.writer,
        [is_logged_before(HISTORY_END_DATE)],
    )
    return job.table.read()


def stream_lockstep_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream visits and return lockstep groups with the times each formed and last grew."""
    job = LockstepStream(
        spark, new_scratch_path(spark, "lockstep-stream"), LOCKSTEP_USERS, THRESHOLD
    )
    replay_as_stream(
        read_table(spark, data_dir, "visits"),
        job.writer,
        [is_logged_before(HISTORY_END_DATE)],
    )
    groups = job.table.read().withColumn("size", size("members").cast("bigint"))
    return groups.selectExpr(
        "size", "members", "items AS businesses", "formed_at", "grown_at"
    )


def stream_label_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exports and republish the label propagation communities as batches arrive."""
    lines = read_table(spark, data_dir, "visit_lines")
    job = CommunityStream(spark, new_scratch_path(spark, "community-stream"), THRESHOLD)
    replay_as_stream(lines, job.writer, [_is_in_first_export(lines)])
    return job.table.read()


def stream_vertex_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream links and return each user's degree and reciprocal neighbour count."""
    job = DegreeStream(spark, new_scratch_path(spark, "degree-stream"))
    replay_as_stream(
        read_table(spark, data_dir, "user_links"),
        job.writer,
        [is_linked_before(HISTORY_END_DATE)],
    )
    return job.table.read()


def stream_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream links, merging connected components incrementally, and return each linked user's component."""
    job = ComponentStream(spark, new_scratch_path(spark, "component-stream"))
    replay_as_stream(
        read_table(spark, data_dir, "user_links"),
        job.writer,
        [is_linked_before(HISTORY_END_DATE)],
    )
    return job.table.read()


def stream_unfriending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update connected components as friendships are added and removed. Odd change IDs arrive late."""
    job = UnfriendingStream(spark, new_scratch_path(spark, "unfriending-stream"))
    job.start(load_friend_graph(spark, data_dir))
    replay_as_stream(
        read_table(spark, data_dir, "friend_changes"),
        job.writer,
        [col("change_id") % 2 == 0],
    )
    return job.table.read()


def stream_community_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream new visits and aggregate monthly activity for communities detected in historical data."""
    visits = read_table(spark, data_dir, "visits")
    history = Memberships.from_table(visits.filter(is_logged_before(HISTORY_END_DATE)))
    labels = build_label_partition(build_similarity_graph(history, THRESHOLD)).labels
    job = ActivityStream(
        spark,
        new_scratch_path(spark, "activity-stream"),
        labels,
        history.frequent.heavy_users,
    )
    replay_as_stream(
        visits.filter(~is_logged_before(HISTORY_END_DATE)),
        job.writer,
        [is_logged_before(MIDYEAR)],
    )
    return job.table.read()
