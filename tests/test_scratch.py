"""Test that intermediate results are written to shared scratch storage so they survive task or executor loss."""

from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col

from coterie.operators.bridges import bridges
from coterie.operators.divisive import DivisiveSearch
from coterie.operators.graph import Graph
from coterie.operators.louvain import louvain_communities
from coterie.operators.recomputed import recomputed_schedule
from coterie.scratch import (
    IterationScratch,
    discard,
    run_in_scratch_scope,
    materialize,
    materialize_with_stats,
    new_scratch_path,
    scratch_scope,
    shuffle_cleanup,
)
from coterie.settings import PIECE_WORK
from coterie.sources.paths import locate
from tests import brute
from tests.support import (
    assert_rows_equal,
    make_df,
    make_graph,
    parse_edges,
    overridden,
    random_edges,
    count_scratch_tables,
)

pytestmark = pytest.mark.alone


def fake_cluster_session(settings: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_uses_cluster_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "table").startswith("hdfs:///shared/coterie-")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "table")


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_path = new_scratch_path(spark, "table")
        spark.range(3).write.parquet(inner_path)
    fs, path = locate(spark, inner_path)
    assert not fs.exists(path)
    assert outer_df.count() == 3


def test_only_materialized_tables_can_be_discarded(spark, tmp_path):
    df = materialize(spark.range(3))
    fs, part_file = locate(spark, df.inputFiles()[0])
    discard(df)
    assert not fs.exists(part_file)
    spark.range(3).write.parquet(str(tmp_path / "own"))
    with pytest.raises(KeyError):
        discard(spark.read.parquet(str(tmp_path / "own")))


def test_materialize_with_stats_returns_rows_and_aggregates(spark):
    df, stats = materialize_with_stats(spark.range(3, 5), total="sum(id)")
    assert stats == {"count": 2, "total": 7}
    assert_rows_equal(df, [(3,), (4,)])


def test_ml_model_is_serializable_after_divisive_search(spark):
    assert_rows_equal(
        DivisiveSearch(make_graph(spark, parse_edges("ab"))).scores, [("a", "b", 0.5)]
    )
    train_df = spark.range(8).selectExpr(
        "int(id > 3) AS label", "array(id) AS features"
    )
    train_df = train_df.withColumn("features", array_to_vector(col("features")))
    predictions_df = LogisticRegression(maxIter=3).fit(train_df).transform(train_df)
    assert predictions_df.filter("prediction = label").count() == 8


def test_iterations_with_nested_scopes_retain_only_final_table(spark):
    with scratch_scope(spark):
        iteration_scratch, df = IterationScratch(spark), spark.range(1)
        for _ in range(3):
            with iteration_scratch.next():
                df = run_in_scratch_scope(
                    spark, lambda: materialize(df).selectExpr("id + 1 AS id")
                )
        assert count_scratch_tables(spark) == 1
        assert_rows_equal(df, [(3,)])


def test_shuffle_cleanup_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with shuffle_cleanup(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("loop", [bridges, recomputed_schedule, louvain_communities])
def test_scratch_table_count_does_not_grow_with_iterations(spark, loop):
    def count_remaining_tables(num_vertices: int) -> int:
        with scratch_scope(spark):
            loop(make_graph(spark, pairwise(map(str, range(num_vertices)))))
            return count_scratch_tables(spark)

    with overridden(spark, {PIECE_WORK: 20}), ThreadPoolExecutor() as pool:
        short_run_count, long_run_count = pool.map(count_remaining_tables, [6, 24])
    assert short_run_count == long_run_count


def test_task_retries_do_not_double_count_and_no_rdds_stay_persisted(spark):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost on purpose")

    edges = random_edges(10, [12], 0.3)
    edges_df = make_df(spark, edges, "a string, b string")
    search = DivisiveSearch(
        Graph(edges_df.mapInArrow(fail_at_end_of_first_attempt, edges_df.schema))
    )
    assert search.graph.edge_count == len(edges)
    assert_rows_equal(search.sweep(), brute.DivisiveReference(edges).sweep)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()
