"""Predictions, recommendations and embeddings learned from links and visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from coterie.learning.embeddings import embed_vertices
from coterie.learning.interests import predict_labels
from coterie.learning.links import predict_links
from coterie.learning.mixtures import TasteModel
from coterie.learning.recommender import recommend
from coterie.operators.graph import Graph
from coterie.operators.memberships import Memberships
from coterie.plans.inputs import (
    HISTORY_END_DATE,
    THRESHOLD,
    load_friend_graph,
    load_friend_links,
    load_link_graph,
    is_linked_before,
    is_logged_before,
    load_visit_memberships,
)
from coterie.sources.tables import read_table

# Hold out one in five profiles from training so prediction accuracy can be measured on them.
IS_HELD_OUT = "crc32(user_id) % 5 = 0"


def interest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely interest for each unlabelled or held-out user."""
    profiles = read_table(spark, data_dir, "user_profiles")
    needs_prediction = expr(f"interest IS NULL OR {IS_HELD_OUT}")
    predictions = predict_labels(
        known=profiles.filter(~needs_prediction).selectExpr(
            "user_id AS id", "interest AS label"
        ),
        wanted=profiles.filter(needs_prediction).selectExpr("user_id AS id"),
        graph=load_link_graph(spark, data_dir),
        memberships=load_visit_memberships(spark, data_dir),
    )
    return predictions.withColumnRenamed("id", "user_id")


def link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict how likely users with mutual friends as of ``HISTORY_END_DATE`` are to become friends."""
    historical_links = load_friend_links(spark, data_dir).filter(
        is_linked_before(HISTORY_END_DATE)
    )
    return predict_links(Graph.from_links(historical_links))


def business_recommender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new businesses per active user, training on visits before ``HISTORY_END_DATE``."""
    historical_visits = read_table(spark, data_dir, "visits").filter(
        is_logged_before(HISTORY_END_DATE)
    )
    recommendations = recommend(
        Memberships.from_table(historical_visits), k=10, min_items=THRESHOLD
    )
    return recommendations.withColumnRenamed("item_id", "business_id")


def user_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each user as a 16-dimensional unit vector so that friends have similar embeddings."""
    return embed_vertices(load_friend_graph(spark, data_dir), dimensions=16)


def taste_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's mixture of 16 latent tastes, with the dominant taste's zero-based index and weight."""
    model = TasteModel(load_visit_memberships(spark, data_dir), tastes=16, iterations=8)
    return model.users.selectExpr(
        "user_id",
        "int(array_position(mixture, array_max(mixture)) - 1) AS main_taste",
        "array_max(mixture) AS main_weight",
        "mixture",
    )
