"""Column expressions for opaque ids, which compare exactly and sort by code point (Spark's binary order)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, least, struct


def is_non_empty(col_name: str) -> Column:
    """Check that a string column is neither null nor empty. The result is never null."""
    return expr(f"`{col_name}` IS NOT NULL AND `{col_name}` <> ''")


def canonical_edge_columns(src_col: str, dst_col: str) -> list[Column]:
    """Return the endpoints of an undirected edge as columns ``a`` and ``b``, with the smaller id first."""
    return [least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")]


def scoped_id(scope_col: str, id_col: str) -> Column:
    """Wrap ``id_col`` in a ``(scope, id)`` struct so that independent graphs can be processed together."""
    return struct(col(scope_col).alias("scope"), col(id_col).alias("id")).alias(id_col)


def uniform(id_col: str, seed: int) -> Column:
    """Hash the id and seed to a uniform value in [0, 1) that is deterministic across task retries."""
    return expr(f"shiftrightunsigned(xxhash64({id_col}, {seed}), 11) / {2**53}D")
