"""Check that large-scale plans limit intermediate writes and row width without changing their results."""

import random
from collections import Counter
from datetime import UTC, datetime
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pytest

from coterie import scratch
from coterie.kernels import search as search_kernel
from coterie.kernels.blocks import Block
from coterie.kernels.swaps import xxhash64
from coterie.learning.interests import predict_labels
from coterie.learning.mixtures import ITEM_SMOOTHING, USER_SMOOTHING, TasteModel
from coterie.learning.recommender import recommend
from coterie.operators import splits
from coterie.operators.biconnected import BlockCutTree
from coterie.operators.bridges import bridges
from coterie.operators.components import Components
from coterie.operators.consensus import compute_edge_agreement
from coterie.operators.distances import compute_landmark_distances
from coterie.operators.graph import Graph
from coterie.operators.influence import compute_influence
from coterie.operators.join_search import search_by_joins
from coterie.operators.lockstep import find_lockstep_groups, with_formation_times
from coterie.operators.louvain import louvain_communities
from coterie.operators.memberships import Memberships
from coterie.operators.overlap_reports import compute_threshold_stability
from coterie.operators.search import ShortestPathSearch
from coterie.operators.significance import rewire_graph
from coterie.operators.similarity import find_nearest_users
from coterie.operators.walks import find_walk_ends
from coterie.settings import HOT_KEY_ROWS, POPULAR_ITEM_ROWS, TASK_EDGES
from coterie.sources.store import KeyedTable
from coterie.sources.tables import SCHEMAS
from coterie.streaming.connectivity import UnfriendingStream
from coterie.streaming.graphs import SimilarPairStream
from coterie.streaming.labels import LabelStore
from coterie.streaming.overlaps import OverlapIndex
from tests import brute, laws
from tests.support import (
    assert_rows_equal,
    spy_on_results,
    make_df,
    make_graph,
    parse_edges,
    make_memberships,
    overridden,
    random_edges,
    count_scanned_rows,
    collect_rows,
)

BARBELL = parse_edges("ab ac bc cd de df ef")


class TableStats(NamedTuple):
    types: dict[str, str]
    rows: int


@pytest.fixture
def written(monkeypatch) -> list[TableStats]:
    """Record the schema and row count of each scratch table written during the test."""
    tables, original_write = [], scratch._write

    def record_write(df, path):
        written_df = original_write(df, path)
        tables.append(
            TableStats(dict(written_df.dtypes), count_scanned_rows([written_df]))
        )
        return written_df

    monkeypatch.setattr(scratch, "_write", record_write)
    return tables


def count_string_cells(tables: list[TableStats], but: str = "") -> int:
    """Count the string cells in ``tables``, excluding the column named by ``but``."""
    return sum(
        t.rows * dtype.count("string")
        for t in tables
        for name, dtype in t.types.items()
        if name != but
    )


@pytest.mark.parametrize("by_paths", [False, True])
def test_large_block_shares_arc_traversal_across_roots(monkeypatch, by_paths):
    rng, size = np.random.default_rng(1), 3_000
    edges = np.unique(np.sort(rng.integers(size, size=(12_000, 2))), axis=0)
    block = Block(
        size,
        *edges[edges[:, 0] < edges[:, 1]].T,
        weight=rng.integers(1, 9, size).astype(float),
    )
    roots = np.flatnonzero(block.degree)[:150]
    traversals = spy_on_results("leaving", block)
    banded_credit = search_kernel.compute_arc_credit(block, roots, by_paths)
    assert sum(len(arcs) for arcs, _ in traversals) < len(roots) * len(block.target) / 8
    monkeypatch.setattr(search_kernel, "BAND_ARCS", len(block.target))
    np.testing.assert_allclose(
        banded_credit,
        search_kernel.compute_arc_credit(block, roots, by_paths),
        rtol=1e-13,
    )


def test_join_based_credit_does_not_materialize_root_vertex_pairs(spark, written):
    def compute_credit() -> list[tuple]:
        shares = (
            ShortestPathSearch(Components(graph))
            .shares(by_paths=True)
            .selectExpr("*", "coarse + fine AS share")
        )
        return collect_rows(shares.groupBy("child", "parent").sum("share", "squares"))

    graph = make_graph(spark, random_edges(2, [70], 0.12))
    task_local_credit = compute_credit()
    with overridden(spark, {TASK_EDGES: 200}):
        assert_rows_equal(compute_credit(), task_local_credit)
    assert sum(table.rows for table in written if "root" in table.types) == 70


def test_influence_iterates_only_over_intermediate_vertices(spark, written):
    follows = [*pairwise("abcdefa"), *parse_edges("ad da bs")] + [
        (f"fan {n}", "a") for n in range(100)
    ]
    links_df = make_df(spark, follows, "src string, dst string")
    with overridden(spark, {TASK_EDGES: 6, HOT_KEY_ROWS: 50}):
        join_based_scores = collect_rows(compute_influence(links_df, 0.2))
    assert sum(table.rows > 100 for table in written) <= 4
    assert_rows_equal(compute_influence(links_df, 0.2), join_based_scores)
    laws.check_influence(follows, join_based_scores, 0.2)


def test_recommendations_use_numeric_ids(spark, written):
    recommendations_df = recommend(
        make_memberships(spark, {"u": "ab", "v": "abc", "w": "abc"}), k=1, min_items=2
    )
    assert_rows_equal(recommendations_df, [("u", 1, "c", 0.5)])
    assert (
        count_string_cells([table for table in written if "sampled" not in table.types])
        == 6
    )


def test_interest_propagation_uses_numeric_ids(spark, written):
    labeled_df = make_df(
        spark, [("a", "art"), ("f", "food")], "id string, label string"
    )
    targets_df = make_df(spark, "bexz", "id string")
    visits = make_memberships(spark, {"f": "1", "x": "1"})
    predictions_df = predict_labels(
        labeled_df, targets_df, make_graph(spark, BARBELL), visits
    )
    assert_rows_equal(
        predictions_df, [("b", "art"), ("e", "food"), ("x", "food"), ("z", "art")]
    )
    assert not count_string_cells(
        [table for table in written if "belief" in table.types], but="label"
    )


def test_consensus_round_writes_one_row_per_vertex(spark, written):
    edges = [*combinations("abcd", 2), ("x", "y")]
    agreement_df = compute_edge_agreement(make_graph(spark, edges), runs=20)
    assert_rows_equal(agreement_df, [(a, b, float(a != "x")) for a, b in edges])
    assert sum(table.rows > len(edges) for table in written) == 1


def test_biconnected_components_use_numeric_ids(spark, written):
    tree = BlockCutTree(make_graph(spark, BARBELL))
    assert count_string_cells(written) == 2 * len(BARBELL) + 6
    assert_rows_equal(tree.report(), brute.biconnected_components(BARBELL))
    assert_rows_equal(tree.edges.select("a", "b"), BARBELL)


def test_bridge_detection_uses_numeric_ids(spark, written):
    assert_rows_equal(bridges(make_graph(spark, BARBELL)), [("c", "d", 3, 3)])
    assert count_string_cells(written) == 2 * len(BARBELL) + 6


def test_join_based_bfs_uses_numeric_ids(spark, written):
    with overridden(spark, {TASK_EDGES: 6}):
        distances_df = compute_landmark_distances(
            make_graph(spark, BARBELL), landmarks=2
        )
    adj = brute.adjacency(BARBELL)
    assert_rows_equal(
        distances_df,
        [
            (root, *entry)
            for root in "cd"
            for entry in brute.distances(adj, root).items()
        ],
    )
    assert not count_string_cells([table for table in written if "root" in table.types])


def test_threshold_graphs_share_one_id_mapping(spark, written):
    items_by_user = dict.fromkeys("abc", "12345") | dict.fromkeys("xyz", "67890")
    stability_df = compute_threshold_stability(
        make_memberships(spark, items_by_user), 2, 5
    )
    assert_rows_equal(
        stability_df, [(threshold, 6, 1.0, 1.0) for threshold in (3, 4, 5)]
    )
    assert (
        count_string_cells([table for table in written if "sampled" not in table.types])
        == 2 * 6 + 6
    )


def test_louvain_uses_numeric_ids(spark, written):
    assert_rows_equal(
        louvain_communities(make_graph(spark, BARBELL)), zip("abcdef", "aaaddd")
    )
    assert count_string_cells(written) == 2 * len(BARBELL) + 3 * 6


@pytest.mark.parametrize(("twins", "is_set_aside"), [(5, False), (12, True)])
def test_identical_users_are_handled_separately_only_in_large_groups(
    spark, written, twins, is_set_aside
):
    user_ids = [f"u{n:02}" for n in range(twins)]
    with overridden(spark, {POPULAR_ITEM_ROWS: 3}):
        nearest_df = find_nearest_users(
            make_memberships(spark, dict.fromkeys(user_ids, "abc")), threshold=3, k=1
        )
    assert_rows_equal(
        nearest_df,
        [(user_id, 1, user_ids[user_id == user_ids[0]], 3) for user_id in user_ids],
    )
    assert any(list(table.types) == ["user_id"] for table in written) == is_set_aside


def test_taste_model_does_not_materialize_per_pair_responsibilities(spark, written):
    rng = random.Random(5)
    visits = [
        (user, user % 2 * 9 + rng.randrange(12)) for user in range(30) for _ in range(7)
    ]
    visits += [(30, item) for item in range(21)] * 2
    visits_df = make_df(spark, visits, "user_id bigint, business_id bigint")
    with overridden(spark, {TASK_EDGES: 400, HOT_KEY_ROWS: 40}):
        model = TasteModel(Memberships.from_table(visits_df), tastes=3, iterations=2)
    assert sum(table.rows for table in written if "t0" in table.types) == 31 + 21

    users, items, hashes = np.array(
        collect_rows(visits_df.distinct().selectExpr("*", "xxhash64(business_id)"))
    ).T
    responsibilities = np.eye(3)[[hashes[users == user].min() % 3 for user in users]]
    for _ in range(3):
        by_user = np.eye(31)[users].T @ responsibilities + USER_SMOOTHING
        by_item = np.eye(21)[items].T @ responsibilities + ITEM_SMOOTHING
        weights = (
            (by_user[users] - responsibilities)
            * (by_item[items] - responsibilities)
            / by_item.sum(axis=0)
        )
        responsibilities = np.float32(weights / weights.sum(axis=1, keepdims=True))
    mixtures, item_probs = (
        [row for _, row in sorted(collect_rows(df))]
        for df in (model.users, model.items)
    )
    np.testing.assert_allclose(
        mixtures, by_user / by_user.sum(axis=1, keepdims=True), rtol=1e-6
    )
    np.testing.assert_allclose(item_probs, by_item / by_item.sum(axis=0), rtol=1e-6)


def make_index_entries(spark, visits: list[tuple[str, str, int]]):
    rows = [
        (user, item, datetime(2024, 1, day, tzinfo=UTC)) for user, item, day in visits
    ]
    return make_df(spark, rows, "user_id string, item_id string, since timestamp")


def test_inverted_index_batch_is_materialized_once(spark, tmp_path, written):
    visits = [(user, item, 1) for user in "uvwxyz" for item in "abcd"]
    batch_df = make_index_entries(
        spark, visits + [(user, item, 2) for user, item, _ in visits]
    )
    entries, _ = OverlapIndex(spark, str(tmp_path), threshold=3).add(
        batch_df, version=0
    )
    copies = [
        table for table in written if {"user_id", "item_id"} <= table.types.keys()
    ]
    assert sum(table.rows for table in copies) == len(visits)
    assert_rows_equal(entries.rows, collect_rows(make_index_entries(spark, visits)))


@pytest.mark.parametrize("hot_rows", [2, 100])
def test_formation_times_do_not_write_string_ids_per_member(spark, written, hot_rows):
    visits = [
        (user, item, 3 * n + k + 1)
        for n, user in enumerate("xyz")
        for k, item in enumerate("abc")
    ]
    groups = make_df(
        spark, [([*"xyz"], [*"ab"])], "members array<string>, items array<string>"
    )
    with overridden(spark, {HOT_KEY_ROWS: hot_rows}):
        [row] = collect_rows(
            with_formation_times(
                groups, Memberships(make_index_entries(spark, visits)), min_users=2
            )
        )
    assert [timestamp.astimezone(UTC).day for timestamp in row[3:]] == [5, 8]
    assert not count_string_cells(
        [table for table in written if "since" in table.types]
    )


def test_similar_pair_stream_writes_string_ids_once(spark, tmp_path, written):
    event_time = datetime(2024, 1, 1, tzinfo=UTC)
    job = SimilarPairStream(spark, str(tmp_path), threshold=3)
    visits = [(0, user, item, None, event_time) for user in "xyz" for item in "abcd"]
    job.apply(make_df(spark, visits, SCHEMAS["visits"]), 0)
    assert_rows_equal(
        job.table.read(), [(*pair, 4, event_time) for pair in combinations("xyz", 2)]
    )
    copies = [
        t
        for t in written
        if t.types.get("user_id") == t.types.get("item_id") == "string"
    ]
    assert sum(table.rows for table in copies) == len(visits)


def test_rewiring_avoids_per_sweep_writes_and_is_independent_of_task_size(
    spark, written
):
    edges = random.Random(7).sample(list(combinations(range(70), 2)), 600)
    graph = Graph(make_df(spark, edges, "a bigint, b bigint"))
    with overridden(spark, {TASK_EDGES: 600}):
        rows = collect_rows(rewire_graph(graph, trials=2, sweeps=2))
    assert sum(table.rows for table in written) == len(edges)
    assert_rows_equal(rewire_graph(graph, trials=2, sweeps=2), rows)
    assert len(set(rows)) == 1_200 and all(a < b for _, a, b in rows)
    assert len({row[1:] for row in rows} - set(edges)) > 300
    degrees = Counter(
        (trial, vertex) for trial in (1, 2) for edge in edges for vertex in edge
    )
    assert (
        Counter((trial, vertex) for trial, *edge in rows for vertex in edge) == degrees
    )


def test_long_walk_is_not_rewritten_per_pointer_doubling_round(spark, written):
    order = random.Random(9).sample(range(2_000), 2_000)
    with overridden(spark, {TASK_EDGES: 500}):
        ends_df = find_walk_ends(
            make_df(spark, pairwise([*order, None]), "arc bigint, next bigint")
        )
    assert_rows_equal(
        ends_df, [(arc, order[-1], 1_999 - n) for n, arc in enumerate(order)]
    )
    assert sum(table.rows for table in written) < 4 * len(order)


def test_label_update_materializes_affected_arcs_once(spark, tmp_path, written):
    store = LabelStore(spark, str(tmp_path))
    store.update(
        make_df(
            spark,
            [(*edge, True) for edge in BARBELL],
            "a string, b string, linked boolean",
        )
    )
    assert sum(
        table.rows for table in written if "neighbour" in table.types
    ) == 2 * len(BARBELL)
    assert_rows_equal(
        store.read().drop("size"), brute.propagate_labels(BARBELL).items()
    )


def test_join_based_bfs_shares_rows_across_roots(spark, written):
    edges = random_edges(2, [70], 0.12)
    graph = make_graph(spark, edges)
    adj = brute.adjacency(edges)
    levels_df = search_by_joins(graph)(graph.vertices).levels()
    assert_rows_equal(
        levels_df,
        [
            (root, *entry)
            for root in adj
            for entry in brute.distances(adj, root).items()
        ],
    )
    assert sum(table.rows for table in written) < len(adj) ** 2 / 2


def test_large_batch_of_friend_changes_is_not_broadcast(spark, tmp_path, monkeypatch):
    def capture_plan(df, path):
        if "known" in df.columns:
            raise InterruptedError(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df, path)

    pairs_df = spark.range(4_000).selectExpr(
        "id AS change_id", "md5(string(id)) src", "sha1(string(id)) dst"
    )
    job = UnfriendingStream(spark, str(tmp_path))
    original_write = scratch._write
    original_threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    job.start(Graph.from_links(pairs_df))
    monkeypatch.setattr(scratch, "_write", capture_plan)
    with pytest.raises(InterruptedError, match="Join") as exc_info:
        job.apply(pairs_df.selectExpr("*", "'remove' AS op"), 0)
    assert "BroadcastExchange" not in str(exc_info.value)
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == original_threshold


def test_lockstep_groups_do_not_materialize_user_item_pairs(spark, written):
    visits = [(user, item) for user in "xyz" for item in "abc"] + parse_edges(
        "xa xd xd xd wa wa wb"
    )
    memberships = Memberships.from_table(
        make_df(spark, visits, "user_id string, business_id string")
    )
    assert_rows_equal(
        find_lockstep_groups(memberships, min_users=3, min_items=3),
        [([*"xyz"], [*"abc"])],
    )
    assert not [
        table for table in written if list(table.types) == ["user_id", "item_id"]
    ]
