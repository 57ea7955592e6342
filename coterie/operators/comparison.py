"""Compare two clusterings of the same users, and track communities over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, struct

from coterie.operators.partition import Partition
from coterie.operators.skew import with_group_size
from coterie.operators.tallies import sum_by_key
from coterie.scratch import materialize


def compute_agreement_metrics(
    df: DataFrame, predicted: str, reference: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row ``(users, found_groups, given_groups, purity, nmi, ari)`` comparing two label columns.

    ``nmi`` is the mutual information divided by the mean of the two entropies; ``ari`` is the adjusted
    Rand index (Hubert and Arabie, 1985). A metric is null if its denominator is 0. If ``by`` is given,
    the result has one row per group.
    """
    contingency = materialize(
        df.groupBy(*by, predicted, reference).agg(count("*").alias("n"))
    )

    def aggregate_groups(
        groups: DataFrame, prefix: str, *extra_exprs: str
    ) -> DataFrame:
        return groups.groupBy(*by).agg(
            expr(f"count(*) AS {prefix}_groups"),
            expr(f"sum(double(n) * (n - 1) / 2) AS {prefix}_pairs"),
            expr(
                f"IF(count(*) > 1, ln(sum(n)) - sum(n * ln(n)) / sum(n), 0) AS {prefix}_entropy"
            ),
            *map(expr, extra_exprs),
        )

    predicted_counts = contingency.groupBy(*by, predicted).agg(
        F.sum("n").alias("n"), F.max("n").alias("most")
    )
    reference_counts = contingency.groupBy(*by, reference).agg(F.sum("n").alias("n"))
    aggregates = [
        aggregate_groups(contingency, "joint", "sum(n) AS users"),
        aggregate_groups(predicted_counts, "found", "sum(most) AS pure"),
        aggregate_groups(reference_counts, "given"),
    ]
    stats = sum_by_key(aggregates, by).withColumn(
        "pairs", expr("double(users) * (users - 1) / 2")
    )
    return stats.selectExpr(
        *by,
        "users",
        "found_groups",
        "given_groups",
        "try_divide(pure, users) AS purity",
        """try_divide(2 * greatest(found_entropy + given_entropy - joint_entropy, 0),
                      found_entropy + given_entropy) AS nmi""",
        """try_divide(2 * (pairs * joint_pairs - found_pairs * given_pairs),
                      found_pairs * (pairs - given_pairs) + given_pairs * (pairs - found_pairs)) AS ari""",
    )


def compare_partitions(first: Partition, second: Partition) -> DataFrame:
    """Compare two partitions of the same graph, returning one row per vertex.

    ``first`` and ``second`` are the vertex's labels, with community sizes ``first_size`` and ``second_size``.
    ``together`` counts the vertices in both of its communities, including itself, and ``differs``
    indicates whether the two communities have different members. The graph-level metrics ``first_q``
    and ``second_q`` (standard modularity), ``nmi`` and ``ari`` are repeated on every row.
    """
    assignments = [
        partition.join_communities(partition.labels, partition.sizes).selectExpr(
            "id", f"label AS {name}", f"size AS {name}_size"
        )
        for name, partition in (("first", first), ("second", second))
    ]
    joined = (
        assignments[0]
        .join(assignments[1], "id")
        .withColumn("cell", struct("first", "second"))
    )
    joined = materialize(with_group_size(joined, "cell", "together").drop("cell"))
    metrics = (
        compute_agreement_metrics(joined, "first", "second")
        .select("nmi", "ari")
        .first()
        .asDict()
    )
    for name, partition in (("first_q", first), ("second_q", second)):
        (metrics[name],) = partition.modularity().select("standard_q").first() or (
            None,
        )
    return joined.select(
        "*",
        expr("together < greatest(first_size, second_size) AS differs"),
        *[
            lit(metrics[n]).cast("double").alias(n)
            for n in ("first_q", "second_q", "nmi", "ari")
        ],
    )


def match_predecessors(labels: DataFrame) -> DataFrame:
    """Return ``(period, label, size, predecessor, carried, newcomers)`` from ``(period, id, label)`` rows.

    The predecessor is the previous period's community with the largest member overlap; ties go to the
    smallest label. Newcomers are members that had no label in the previous period.
    """
    labels = materialize(labels)
    previous_labels = labels.selectExpr("period + 1 AS period", "id", "label AS origin")
    transitions = (
        labels.join(previous_labels, ["period", "id"], "left")
        .groupBy("period", "label", "origin")
        .count()
    )
    communities = transitions.groupBy("period", "label").agg(
        F.sum("count").alias("size"),
        expr("min(IF(origin IS NULL, NULL, struct(-count AS lead, origin))) AS main"),
        expr("sum(IF(origin IS NULL, count, 0)) AS newcomers"),
    )
    return communities.selectExpr(
        "period",
        "label",
        "size",
        "main.origin AS predecessor",
        "coalesce(-main.lead, 0) AS carried",
        "newcomers",
    )
