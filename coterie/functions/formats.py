"""Line formats for the text reports. Ids are quoted but never escaped."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, format_string, regexp_replace, when

COMMUNITY_LINE_FORMAT = "'%s'"
MEMBER_SEPARATOR = "', '"
BETWEENNESS_LINE_FORMAT = "('%s', '%s'), %s"

# Spark formats doubles at or above this value in scientific notation.
_SCIENTIFIC_NOTATION_THRESHOLD = 1e7


def format_community_line(members_col: str) -> Column:
    """Format a sorted array of members as ``'a', 'b', 'c'``."""
    return format_string(
        COMMUNITY_LINE_FORMAT, array_join(members_col, MEMBER_SEPARATOR)
    )


def format_betweenness_line(a_col: str, b_col: str, score_col: str) -> Column:
    """Format an edge and its score as ``('a', 'b'), 0.5``."""
    return format_string(
        BETWEENNESS_LINE_FORMAT, a_col, b_col, format_plain_decimal(col(score_col))
    )


def format_plain_decimal(score: Column) -> Column:
    """Format a score at full precision without scientific notation. The score must be at least 0.001."""
    decimal_str = score.cast("decimal(38,10)").cast("string")
    trimmed = regexp_replace(decimal_str, r"(\.\d+?)0*$", "$1")
    return when(score < _SCIENTIFIC_NOTATION_THRESHOLD, score.cast("string")).otherwise(
        trimmed
    )
