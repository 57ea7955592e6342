"""Test that the ML analyses outperform simple baselines on held-out data without data leakage."""

import math
import random
import zlib
from collections import Counter
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from coterie.learning.links import get_candidate_pairs, predict_links
from coterie.learning.mixtures import TasteModel
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.plans import learning
from coterie.plans.inputs import (
    HISTORY_END_DATE,
    load_friend_links,
    is_linked_before,
    load_visit_memberships,
)
from coterie.plans.inputs_sql import (
    FRIEND_GRAPH,
    VISIT_GRAPH,
    link_graph_sql,
    similarity_graph_sql,
)
from tests import brute
from tests.support import (
    assert_rows_equal,
    query_edges,
    make_graph,
    parse_edges,
    collect_rows,
)

NEW_YEAR = "epoch(DATE '2024-01-01')"


def is_held_out(user: str) -> bool:
    return zlib.crc32(user.encode()) % 5 == 0


def test_interest_prediction_beats_majority_class_baseline(
    spark, larger_tables, larger_sql
):
    profiles = dict(
        larger_sql.execute("SELECT user_id, interest FROM user_profiles").fetchall()
    )
    target_users = sorted(
        user
        for user, interest in profiles.items()
        if interest is None or is_held_out(user)
    )
    train_label_counts = Counter(
        profiles[user] for user in profiles.keys() - set(target_users)
    )
    rows = collect_rows(learning.interest_prediction(spark, larger_tables))
    assert sorted(user for user, _ in rows) == target_users
    assert {predicted for _, predicted in rows} <= train_label_counts.keys()
    eval_pairs = [
        (predicted, profiles[user])
        for user, predicted in rows
        if profiles[user] is not None
    ]
    baseline_accuracy = np.mean(
        [actual == train_label_counts.most_common(1)[0][0] for _, actual in eval_pairs]
    )
    assert (
        np.mean([predicted == actual for predicted, actual in eval_pairs])
        >= baseline_accuracy + 0.2
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, tables, tmp_path):
    profiles = pq.read_table(f"{tables}/user_profiles.parquet")
    rows = profiles.to_pylist()
    relabelled_rows = [
        row | {"interest": "leak"} if is_held_out(row["user_id"]) else row
        for row in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_rows, profiles.schema),
        tmp_path / "user_profiles.parquet",
    )
    for name in ("visits", "user_links"):
        pq.write_table(
            pq.read_table(f"{tables}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    original_df, relabelled_df = (
        learning.interest_prediction(spark, tables_dir)
        for tables_dir in (tables, str(tmp_path))
    )
    assert_rows_equal(relabelled_df, collect_rows(original_df))


def test_link_prediction_beats_common_neighbours_baseline(
    spark, larger_tables, larger_sql
):
    train_edges = query_edges(
        larger_sql,
        link_graph_sql(
            f"relationship = 'friend' AND coalesce(epoch(linked_at) < {NEW_YEAR}, true)"
        ),
    )
    adjacency = brute.adjacency(train_edges)
    all_edges = set(query_edges(larger_sql, FRIEND_GRAPH))
    common_neighbour_counts = Counter(
        pair
        for neighbours in adjacency.values()
        for pair in combinations(sorted(neighbours), 2)
    )
    rows = collect_rows(learning.link_prediction(spark, larger_tables))
    assert_rows_equal(
        [row[:3] for row in rows],
        [
            (a, b, n)
            for (a, b), n in common_neighbour_counts.items()
            if b not in adjacency[a]
        ],
    )
    assert all(0 <= row[3] <= 1 for row in rows)
    positives, negatives = (
        [row for row in rows if (row[:2] in all_edges) == label]
        for label in (True, False)
    )
    baseline_auc, model_auc = (
        brute.area_under_curve([r[n] for r in positives], [r[n] for r in negatives])
        for n in (2, 3)
    )
    assert model_auc >= baseline_auc + 0.03


def test_link_prediction_fits_model_on_small_graph(spark, tables):
    train_graph = Graph.from_links(
        load_friend_links(spark, tables).filter(is_linked_before(HISTORY_END_DATE))
    )
    rows = collect_rows(
        learning.link_prediction(spark, tables).join(
            get_candidate_pairs(train_graph), ["a", "b", "common"]
        )
    )
    design_matrix = np.array([[1, *row[4]] for row in rows])
    log_odds = [math.log(r[3] / (1 - r[3])) for r in rows]
    assert len(set(log_odds)) > 10
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0] == pytest.approx(
        log_odds
    )
    assert_rows_equal(
        predict_links(make_graph(spark, parse_edges("ab bc"))).drop("score"),
        [("a", "c", 1)],
    )


def test_recommendations_beat_popularity_baseline(spark, larger_tables, larger_sql):
    train_pairs, test_pairs = (
        set(
            larger_sql.execute(
                f"WITH {similarity_graph_sql(subquery)} FROM pairs"
            ).fetchall()
        )
        for subquery in (
            f"(FROM visits WHERE epoch(logged_at) {operator} {NEW_YEAR})"
            for operator in ("<", ">=")
        )
    )
    active_user_items = {
        user: items
        for user, items in brute.item_sets(train_pairs).items()
        if len(items) >= 7
    }
    item_popularity = Counter(item for _, item in train_pairs)
    ranked_items = sorted(
        item_popularity, key=lambda item: (-item_popularity[item], item)
    )
    baseline_pairs = {
        (u, i)
        for u in active_user_items
        for i in islice((i for i in ranked_items if i not in active_user_items[u]), 10)
    }

    rows = sorted(collect_rows(learning.business_recommender(spark, larger_tables)))
    assert [row[:2] for row in rows] == [
        (user, rank) for user in sorted(active_user_items) for rank in range(1, 11)
    ]
    assert all(
        row[3] >= next_row[3]
        for row, next_row in zip(rows, rows[1:])
        if row[0] == next_row[0]
    )
    recommendations = {(user, item) for user, _, item, _ in rows}
    assert (
        len(recommendations) == len(rows)
        and not recommendations & train_pairs
        and all(item in item_popularity for _, item in recommendations)
    )
    assert len(recommendations & test_pairs) >= 1.5 * len(baseline_pairs & test_pairs)


def test_embedding_similarity_separates_edges_from_non_edges(
    spark, larger_tables, larger_sql
):
    edges = query_edges(larger_sql, FRIEND_GRAPH)
    adjacency = brute.adjacency(edges)
    component_ids = brute.components(edges)
    vectors = {
        vertex: np.array(v)
        for vertex, v in collect_rows(learning.user_embeddings(spark, larger_tables))
    }
    assert vectors.keys() == adjacency.keys()
    assert all(
        len(vector) == 16 and math.isclose(vector @ vector, 1)
        for vector in vectors.values()
    )
    rng = random.Random(0)
    vertices = sorted(adjacency)
    non_edges = [
        (a, b)
        for a, b in (rng.sample(vertices, 2) for _ in range(50_000))
        if b not in adjacency[a]
    ]
    for negative_pairs in (
        non_edges,
        [(a, b) for a, b in non_edges if component_ids[a] == component_ids[b]],
    ):
        positive_scores, negative_scores = (
            [vectors[a] @ vectors[b] for a, b in pairs]
            for pairs in (edges, negative_pairs)
        )
        assert brute.area_under_curve(positive_scores, negative_scores) >= 0.95


def test_every_visitor_has_valid_taste_mixture(spark, tables, sql):
    rows = collect_rows(learning.taste_mixtures(spark, tables))
    visitors = sql.execute(f"WITH {VISIT_GRAPH} SELECT user_id FROM sizes").fetchall()
    assert_rows_equal([row[:1] for row in rows], visitors)
    for _, dominant_taste, weight, mixture in rows:
        assert sum(mixture) == pytest.approx(1) and min(mixture) > 0
        assert mixture[dominant_taste] == weight == max(mixture)


def test_taste_model_beats_popularity_baseline_on_held_out_perplexity(
    spark, larger_tables
):
    pairs_df = load_visit_memberships(spark, larger_tables).pairs
    is_test_pair = pmod(F.hash("user_id", "item_id"), lit(10)) == 0
    train_memberships = Memberships(pairs_df.filter(~is_test_pair))

    def compute_perplexity(model: TasteModel) -> float:
        probability_expr = "aggregate(zip_with(mixture, chances, (x, y) -> x * y), 0D, (x, y) -> x + y)"
        test_df = (
            pairs_df.filter(is_test_pair)
            .join(model.users, "user_id")
            .join(model.items, "item_id")
        )
        return test_df.selectExpr(f"exp(-avg(ln({probability_expr})))").first()[0]

    assert compute_perplexity(
        TasteModel(train_memberships, 16, 8)
    ) < 0.7 * compute_perplexity(TasteModel(train_memberships, 1, 0))
