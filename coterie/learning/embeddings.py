"""Low-dimensional vertex embeddings that keep neighbours close, computed by smoothing a random projection.

Repeated neighbour averaging is subspace iteration: it retains the graph's low-frequency
eigenvectors, which reflect its community structure (Chen et al., 2019).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from coterie.functions.ids import uniform
from coterie.operators.graph import Graph
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize


def embed_vertices(graph: Graph, dimensions: int, iterations: int = 3) -> DataFrame:
    """Return ``(id, embedding)`` with unit-length vectors, whose dot product is their cosine similarity."""
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    l2_norm = expr(f"sqrt({' + '.join(f'{col} * {col}' for col in dim_cols)})")

    def normalise(vectors: DataFrame) -> DataFrame:
        scaled_cols = [f"{col} / length AS {col}" for col in dim_cols]
        return vectors.withColumn("length", l2_norm).selectExpr("id", *scaled_cols)

    random_cols = [
        (uniform("id", seed) - 0.5).alias(col) for seed, col in enumerate(dim_cols)
    ]
    vectors = normalise(graph.vertices.select("id", *random_cols))
    for _ in range(iterations):
        vectors = materialize(vectors)
        vectors = normalise(
            sum_by_key(
                [vectors, graph.messages(vectors).select("id", *dim_cols)], ["id"]
            )
        )
    return vectors.select("id", array(*dim_cols).alias("embedding"))
