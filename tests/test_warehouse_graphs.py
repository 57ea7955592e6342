"""Check expected metrics for graphs built from warehouse tables instead of visits."""

import pytest
from pyspark.sql.functions import expr

from coterie.operators.divisive import DivisiveSearch
from coterie.operators.memberships import Memberships
from coterie.operators.similarity import build_similarity_graph
from coterie.plans.divisive import copurchase_partition
from coterie.sources.tables import read_table
from tests.support import collect_rows


def purchases(spark, folder):
    orders_df, items_df = (
        read_table(spark, folder, name) for name in ("orders", "lineitem")
    )
    return orders_df.join(items_df, expr("o_orderkey = l_orderkey")).selectExpr(
        "string(o_custkey)", "l_partkey"
    )


def event_keys(spark, folder):
    events_df = spark.read.schema("user_id bigint, props string").parquet(
        f"{folder}/events.parquet"
    )
    return events_df.selectExpr("string(user_id)", "get_json_object(props, '$.k')")


@pytest.mark.parametrize(
    (
        "relation",
        "threshold",
        "vertices_edges_states",
        "total_betweenness",
        "best_state_communities_q",
    ),
    [
        (purchases, 7, (233, 188, 40), 18127.0, (11, 57, 0.45164)),
        (purchases, 6, (625, 879, 571), 432907.40619, (284, 109, 0.290217)),
        (event_keys, 34, (79, 174, 120), 3345.908333, (36, 32, 0.259752)),
    ],
)
def test_divisive_search(
    spark,
    data_root,
    relation,
    threshold,
    vertices_edges_states,
    total_betweenness,
    best_state_communities_q,
):
    pairs_df = relation(spark, str(data_root / "sf0.01")).toDF("who", "what")
    search = DivisiveSearch(
        build_similarity_graph(
            Memberships.from_table(pairs_df, "who", "what"), threshold
        )
    )
    sweep = sorted(collect_rows(search.sweep().drop("edges")))
    assert (
        search.components.vertex_count,
        search.graph.edge_count,
        len(sweep),
    ) == vertices_edges_states
    assert sum(score for _, _, score in collect_rows(search.scores)) == pytest.approx(
        total_betweenness, abs=1e-5
    )
    assert max(sweep, key=lambda state: state[2]) == pytest.approx(
        best_state_communities_q, abs=1e-6
    )
