"""Helpers for building small inputs and comparing results."""

import math
import random
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import combinations
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.scratch import new_scratch_path, scratch_scope
from coterie.settings import HOT_KEY_ROWS, POPULAR_ITEM_ROWS, TASK_EDGES

# Under the tight limits, tiny graphs count as oversized and their keys as hot.
LIMIT_PROFILES = {
    "default limits": {},
    "tight limits": {TASK_EDGES: 12, HOT_KEY_ROWS: 4, POPULAR_ITEM_ROWS: 3},
}


def make_df(spark, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from ``rows`` via Arrow, so reading it needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, r)) for r in rows], arrow_schema
        )
    )


def make_graph(spark, edges: Iterable[tuple[str, str]]) -> Graph:
    return Graph.from_links(make_df(spark, edges, "src string, dst string"))


def make_memberships(spark, items_by_user: dict[str, str]) -> Memberships:
    """Build memberships from a mapping of each user to a string of single-character item IDs."""
    pairs = [(user, item) for user, items in items_by_user.items() for item in items]
    return Memberships(make_df(spark, pairs, "user_id string, item_id string"))


def parse_edges(text: str) -> list[tuple[str, str]]:
    """Parse an edge list written as ``"ab bc"``."""
    return [(pair[0], pair[1]) for pair in text.split()]


def random_edges(
    seed: int, sizes: Iterable[int], density: float
) -> list[tuple[str, str]]:
    """Generate the edges of disjoint random graphs of the given ``sizes``, with interleaved vertex IDs."""
    rng = random.Random(seed)
    edges = []
    for size in sizes:
        vertex_ids = sorted(f"{rng.getrandbits(40):x}" for _ in range(size))
        edges += [
            pair for pair in combinations(vertex_ids, 2) if rng.random() < density
        ]
    return edges


def query_edges(connection, graph_sql: str) -> list[tuple[str, str]]:
    return connection.execute(f"WITH {graph_sql} SELECT a, b FROM edges").fetchall()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


_run_cache: dict[tuple[Callable, str], Future] = {}


def run_analyses_concurrently(
    spark, analyses: Iterable[Callable], data_dir: str
) -> Callable[[Callable], pa.Table]:
    """Run analyses concurrently, since small ones leave most cores idle, and return a result lookup function.

    Results are cached, so each analysis runs once per data directory across all tests.
    """

    def run_analysis(analysis: Callable) -> pa.Table:
        with scratch_scope(spark):
            return analysis(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        for analysis in analyses:
            if (analysis, data_dir) not in _run_cache:
                _run_cache[analysis, data_dir] = pool.submit(run_analysis, analysis)
    return lambda analysis: _run_cache[analysis, data_dir].result()


def count_scratch_tables(spark) -> int:
    """Count the tables in the innermost scratch scope."""
    scratch_dir = Path(urlparse(new_scratch_path(spark, "unused")).path).parent
    return len(list(scratch_dir.rglob("table-*")))


def spy_on_results(name: str, *targets, patch: Callable = setattr) -> list:
    """Patch the function or method ``name`` on each target and return a list that records its return values."""
    results = []

    def record_result(original: Callable, *args, **kwargs):
        results.append(result := original(*args, **kwargs))
        return result

    for target in targets:
        patch(target, name, partial(record_result, getattr(target, name)))
    return results


def count_scanned_rows(scans: list) -> int:
    """Count the rows in the distinct input files of the ``scans``."""
    files = {file for scan in scans for file in scan.inputFiles()}
    return sum(
        pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
    )


def selected_param_values(request, param_name: str) -> list:
    """Return a parameter's values across the tests selected to run in the requesting module."""
    tests = [item for item in request.session.items if item.module is request.module]
    param_sets = [test.callspec.params for test in tests if hasattr(test, "callspec")]
    return [params[param_name] for params in param_sets if param_name in params]


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a small tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        normalized = [
            tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
            for row in rows
        ]
        return sorted(
            normalized,
            key=lambda row: repr([v for v in row if not isinstance(v, float)]),
        )

    def values_equal(x, y) -> bool:
        if isinstance(x, float) and isinstance(y, float):
            return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
        return x == y

    actual_rows = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = sort_rows(expected)
    for row, other in zip(actual_rows, expected_rows):
        assert len(row) == len(other) and all(
            map(values_equal, row, other)
        ), f"{row} instead of {other}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def read_report_lines(report_dir: Path) -> list[str]:
    """Read the lines of a text report in part-file order."""
    assert (report_dir / "_SUCCESS").exists()
    return "".join(
        part.read_text("utf-8") for part in sorted(report_dir.glob("part-*"))
    ).split("\n")[:-1]


@contextmanager
def overridden(spark, settings: dict):
    """Temporarily override limits or Spark settings, restoring them on exit."""
    overrides = {getattr(name, "key", name): value for name, value in settings.items()}
    previous = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Prevent AQE from coalescing a small shuffle into a single partition.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
