"""Read, restore and parse CSV exports of ``user_id,business_id`` lines.

Fields are positional and split on every comma. Quotes, spaces, ``#`` and backslashes are literal
characters, so the files are read as text instead of with a quote-aware CSV parser. Headers are
optional and may appear anywhere in a file.
"""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, concat, expr, when
from pyspark.sql.streaming import DataStreamReader

# The first field of a header line.
HEADER_FIELD = "user_id"

MALFORMED_KINDS = ("one_field", "empty_id")

_BYTE_ORDER_MARK = "\ufeff"


def read_exports(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, line)`` rows from a CSV file, directory or glob."""
    return _load_lines_with_file_name(spark.read, path)


def stream_exports(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``(file_name, line)`` rows from CSV files as they arrive in ``input_dir``."""
    return _load_lines_with_file_name(spark.readStream, input_dir)


def _load_lines_with_file_name(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    raw_lines = reader.text(path)
    if "file_name" not in raw_lines.columns:
        # File names are percent-encoded but plus signs are literal, so escape them before decoding.
        file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
        return raw_lines.selectExpr(f"{file_name_expr} AS file_name", "value AS line")
    # Restored exports are partitioned by file_name. Set the schema so 007 is not inferred as a number.
    return (
        reader.schema("value string, file_name string")
        .text(path)
        .selectExpr("file_name", "value AS line")
    )


def restore_exports(lines: DataFrame, path: str) -> None:
    """Write archived ``(file_name, line)`` rows as text, partitioned by ``file_name``."""
    # A byte order mark at the start of a file is stripped on read, so prepend a blank line to preserve it.
    prefix = when(col("line").startswith(_BYTE_ORDER_MARK), "\n").otherwise("")
    lines.select("file_name", concat(prefix, "line")).write.partitionBy(
        "file_name"
    ).text(path)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line`` and add ``user_id``, ``business_id``, ``has_extra_fields`` and ``kind`` columns.

    ``kind`` is the first match among blank, header, one_field, empty_id and pair.
    """
    parsed_lines = lines.selectExpr(
        "*", "substring_index(line, ',', 1) AS user_id"
    ).selectExpr(
        "*",
        "IF(line = user_id, NULL, substring_index(substring_index(line, ',', 2), ',', -1)) AS business_id",
        "line <> substring_index(line, ',', 2) AS has_extra_fields",
    )
    kind = expr(f"""CASE WHEN line = '' THEN 'blank'
                 WHEN user_id = '{HEADER_FIELD}' THEN 'header'
                 WHEN business_id IS NULL THEN 'one_field'
                 WHEN user_id = '' OR business_id = '' THEN 'empty_id'
                 ELSE 'pair' END""")
    return parsed_lines.withColumn("kind", kind)


def parse_valid_pairs(lines: DataFrame) -> DataFrame:
    """Return valid lines with their parsed ``user_id`` and ``business_id``, keeping duplicates."""
    return (
        classify_lines(lines).filter("kind = 'pair'").drop("kind", "has_extra_fields")
    )
