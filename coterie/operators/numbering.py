"""Integer encoding of ids, for jobs that shuffle the same ids many times.

Integers are much smaller than string ids, and Spark can aggregate them without sorting. They are assigned
from 1 in id order, so comparisons and tie-breaking give the same results as on the original ids.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from coterie.operators.graph import Graph
from coterie.operators.ordering import with_row_number
from coterie.operators.skew import hot_keys, salted_join


def remap_columns(
    df: DataFrame, mapping: DataFrame, columns: Sequence[str], at_most: int | None
) -> DataFrame:
    """Replace the values in ``columns`` using ``mapping``, a lookup table of (old, new) values.

    ``at_most`` is a known upper bound on the rows per value. Without a low bound, ``df`` is first scanned
    for hot keys, so it should be materialized.
    """
    result = df
    for column in columns:
        result = salted_join(
            result,
            mapping.toDF(column, "_word"),
            [column],
            hot_keys(df, [column], at_most),
        )
        result = result.drop(column).withColumnRenamed("_word", column)
    return result.select(*df.columns)


def build_surrogate_key_fn(ids: DataFrame) -> Callable[[Column], Column]:
    """Return a function that maps each value in the single-column ``ids`` to a compact, unique surrogate key.

    The keys are hashes, so they need no join but are neither order-preserving nor reversible. If any
    two ids have a hash collision, the identity function is returned instead.
    """
    collisions = (
        ids.toDF("id").distinct().groupBy(xxhash64("id")).count().filter("count > 1")
    )
    return (
        (lambda column: xxhash64(column))
        if collisions.isEmpty()
        else (lambda column: column)
    )


class IdMapping:
    """An integer encoding of ``ids``, a single column of distinct, non-null values. ``table`` holds ``(id, number)``."""

    def __init__(self, ids: DataFrame):
        self.table = with_row_number(ids.toDF("id"), ["id"], "number")

    @cached_property
    def count(self) -> int:
        """The number of ids, which is also the largest encoded value."""
        return self.table.count()

    def numbered(
        self, df: DataFrame, *columns: str, at_most: int | None = None
    ) -> DataFrame:
        """Encode the ids in ``columns`` as integers; see :func:`remap_columns`."""
        return remap_columns(df, self.table, columns, at_most)

    def named(
        self, df: DataFrame, *columns: str, at_most: int | None = None
    ) -> DataFrame:
        """Decode the integers in ``columns`` to the original ids; see :func:`remap_columns`."""
        return remap_columns(df, self.table.select("number", "id"), columns, at_most)


def encode_graph(graph: Graph, ids: IdMapping | None = None) -> tuple[Graph, IdMapping]:
    """Return the integer-encoded graph and its mapping, which is built from the vertices if ``ids`` is omitted."""
    ids = ids or IdMapping(graph.vertices)
    extra_columns = [name for name in graph.edges.columns if name not in ("a", "b")]
    edges = graph.with_ends(ids.table.toDF("id", "_number"))
    return (
        Graph(edges.selectExpr("_number_a AS a", "_number_b AS b", *extra_columns)),
        ids,
    )
