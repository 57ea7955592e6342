"""Link prediction for users with common neighbours (based on Liben-Nowell and Kleinberg, 2007)."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from coterie.functions.ids import uniform
from coterie.operators.graph import Graph
from coterie.operators.skew import tiled_self_join
from coterie.scratch import materialize, materialize_with_stats

# Fraction of edges held out of the graph to serve as positive training labels.
HOLDOUT_FRACTION = 0.2

_FEATURES_SQL = (
    "array(ln(common), allocation, jaccard, ln(low_degree), ln(high_degree))"
)


def get_candidate_pairs(graph: Graph) -> DataFrame:
    """Return ``(a, b, common, features)`` for non-adjacent vertex pairs with a common neighbour."""
    arcs = materialize(
        graph.with_ends(graph.degrees).selectExpr(
            "stack(2, a, degree_a, b, degree_b, b, degree_b, a, degree_a) AS (via, spokes, id, degree)"
        )
    )
    wedges = tiled_self_join(arcs, "via", "id", "spokes").filter("x.id < y.id")
    pairs = wedges.groupBy(col("x.id").alias("a"), col("y.id").alias("b")).agg(
        count("*").alias("common"),
        expr("sum(1 / x.spokes) AS allocation"),
        expr("max(least(x.degree, y.degree)) AS low_degree"),
        expr("max(greatest(x.degree, y.degree)) AS high_degree"),
    )
    pairs = pairs.join(graph.edges, ["a", "b"], "left_anti")
    pairs = pairs.withColumn(
        "jaccard", expr("common / (low_degree + high_degree - common)")
    )
    return pairs.selectExpr("a", "b", "common", f"{_FEATURES_SQL} AS features")


def predict_links(graph: Graph) -> DataFrame:
    """Return ``(a, b, common, score)`` for each candidate pair, using logistic regression fitted on the graph.

    If the training set is empty or has only one class, every pair is scored with the smoothed positive rate.
    """
    is_holdout = uniform("a, b", 0) < HOLDOUT_FRACTION
    positives = graph.edges.filter(is_holdout).selectExpr("a", "b", "1D AS label")
    examples = get_candidate_pairs(Graph(graph.edges.filter(~is_holdout))).join(
        positives, ["a", "b"], "left"
    )
    examples, stats = materialize_with_stats(
        examples.select("features", "label").fillna(0.0), links="count_if(label = 1)"
    )

    candidates = get_candidate_pairs(graph)
    if stats["links"] in (0, stats["count"]):
        positive_rate = (stats["links"] + 1) / (stats["count"] + 2)
        return candidates.select("a", "b", "common", lit(positive_rate).alias("score"))
    training_data = examples.withColumn("features", array_to_vector(col("features")))
    model = LogisticRegression(regParam=0.01, maxIter=20, tol=1e-4).fit(training_data)
    terms = [
        f"{float(weight)}D * features[{n}]"
        for n, weight in enumerate(model.coefficients)
    ]
    logit = " + ".join([f"{model.intercept}D", *terms])
    return candidates.selectExpr(
        "a", "b", "common", f"1 / (1 + exp(-({logit}))) AS score"
    )
