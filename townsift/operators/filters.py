"""Row filters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import strip_text

# User-agent strings are rejected if they are shorter than this or identify a mobile device.
MIN_LINE_LENGTH = 60
MOBILE_KEYWORDS = ("mobile", "android", "iphone", "ipad")


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Empty strings are kept."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def exclude_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Drop rows where ``column`` exactly matches one of ``values``. As with SQL's NOT IN, nulls are also dropped."""
    return df.where(~F.col(column).isin(*values))


def is_valid_line(
    line: Column,
    min_length: int = MIN_LINE_LENGTH,
    blocklist: Sequence[str] = MOBILE_KEYWORDS,
) -> Column:
    """Check that a stripped line is long enough, is not a comment and has no blocklisted keyword (case-insensitive)."""
    is_valid = (F.length(line) >= max(min_length, 1)) & ~line.startswith("#")
    for keyword in blocklist:
        is_valid &= ~F.lower(line).contains(keyword.lower())
    return is_valid


def filter_lines(
    df: DataFrame,
    column: str,
    min_length: int = MIN_LINE_LENGTH,
    blocklist: Sequence[str] = MOBILE_KEYWORDS,
) -> DataFrame:
    """Strip each line and keep the valid ones."""
    stripped = df.withColumn(column, strip_text(F.col(column)))
    return stripped.where(is_valid_line(F.col(column), min_length, blocklist))
