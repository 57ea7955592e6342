"""Running counts maintained in Spark's state store and upserted into keyed tables.

Each job keeps its checkpoint and its table under one ``path``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trunc
from pyspark.sql.streaming import DataStreamWriter

from coterie.functions.times import utc_date, visit_time
from coterie.operators.graph import filter_valid_links
from coterie.operators.memberships import filter_valid_rows
from coterie.operators.skew import salted_join
from coterie.sources.exports import parse_valid_pairs
from coterie.streaming.sink import create_state_table, upsert_writer


class MembershipStream:
    """Maintains ``(user_id, business_id, line_count, first_file)`` as export lines arrive."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = (
            "user_id string, business_id string, line_count bigint, first_file string"
        )
        self.table = create_state_table(
            spark, f"{path}/pairs", schema, ["user_id", "business_id"]
        )

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``(file_name, line)`` rows."""
        pairs = parse_valid_pairs(lines).groupBy("user_id", "business_id")
        counts = pairs.agg(
            count("*").alias("line_count"), F.min("file_name").alias("first_file")
        )
        return upsert_writer(counts, self.path, self.table)


class DegreeStream:
    """Maintains ``(id, degree, mutual)`` from links that may be duplicated or reversed."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        schema = "id string, degree bigint, mutual bigint"
        self.table = create_state_table(spark, f"{path}/degrees", schema, ["id"])

    def writer(self, links: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of ``(src, dst)`` rows."""
        # Keep one small state row per (id, other, fact) to avoid one huge entry for a high-degree vertex.
        link_facts = filter_valid_links(links).selectExpr(
            """stack(4, src, dst, 'linked', dst, src, 'linked', src, dst, 'out', dst, src, 'in')
               AS (id, other, fact)"""
        )
        counts = (
            link_facts.distinct()
            .groupBy("id")
            .agg(
                expr("count_if(fact = 'linked') AS degree"),
                expr(
                    "count_if(fact <> 'linked') - count_if(fact = 'linked') AS mutual"
                ),
            )
        )
        return upsert_writer(counts, self.path, self.table)


class ActivityStream:
    """Maintains distinct visit, user and business counts per known community and UTC month.

    ``heavy_users`` lists the skewed users whose visits need salting, taken from the historical
    ``Memberships.frequent``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        labels: DataFrame,
        heavy_users: DataFrame | None = None,
    ):
        self.path = path
        self.labels = labels
        self.heavy_users = heavy_users
        schema = "label string, month_start date, visit_count bigint, active_users bigint, businesses bigint"
        self.table = create_state_table(
            spark, f"{path}/activity", schema, ["label", "month_start"]
        )

    def writer(self, visits: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of visits. Users without a row in ``labels`` are ignored."""
        labels = self.labels.toDF("user_id", "label")
        labelled_visits = salted_join(
            filter_valid_rows(visits), labels, ["user_id"], self.heavy_users
        )
        exploded_ids = labelled_visits.select(
            "label",
            trunc(utc_date(visit_time()), "month").alias("month_start"),
            expr(
                "posexplode(array(string(visit_id), user_id, business_id)) AS (kind, value)"
            ),
        )
        counts = (
            exploded_ids.distinct()
            .groupBy("label", "month_start")
            .agg(
                expr("count_if(kind = 0) AS visit_count"),
                expr("count_if(kind = 1) AS active_users"),
                expr("count_if(kind = 2) AS businesses"),
            )
        )
        return upsert_writer(counts, self.path, self.table)
