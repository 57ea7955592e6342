"""Schemas and reader for the input tables, each stored as a Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "visit_lines": "file_name string, line_no bigint, line string",
    "visits": (
        "visit_id bigint, user_id string, business_id string,"
        " visited_at timestamp, logged_at timestamp"
    ),
    "visit_changes": (
        "change_id bigint, visit_id bigint, op string,"
        " user_id string, business_id string, visited_at timestamp"
    ),
    "user_links": "src string, dst string, relationship string, linked_at timestamp",
    "friend_changes": "change_id bigint, op string, src string, dst string",
    "user_profiles": "user_id string, home_town string, club string, interest string",
    "businesses": "business_id string, business_name string, town string, categories array<string>",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, inferring the schema if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
