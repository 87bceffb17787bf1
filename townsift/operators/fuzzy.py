"""Fuzzy name matching by edit distance, using an equi-join with no false negatives.

If a name is split into k + 1 segments, k edits leave at least one segment intact and near its original position.
Joining on those segments leaves few candidate pairs to verify (Li, Deng, Wang and Feng, "Pass-Join", 2011).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.operators.skew import salted_join


def match_nearest_names(
    df: DataFrame, text_col: str, names: DataFrame, name_col: str, max_distance: int
) -> DataFrame:
    """Return the distinct rows with a match within ``max_distance``, adding the nearest name and its ``distance``.

    An edit inserts, deletes or replaces one code point. Ties go to the lexicographically greatest name.
    ``df`` is read twice, so it should be a plain scan or a materialized result.
    """
    text = F.col(text_col)
    name = F.col(name_col)
    num_segments = max_distance + 1
    index_keys = [
        _piece(name, F.length(name), segment_index, num_segments)
        for segment_index in range(num_segments)
    ]
    # The shift of the first intact segment is bounded by the number of edits before and after it.
    probe_keys = [
        _piece(text, F.length(text) - length_diff, segment_index, num_segments, shift)
        for length_diff in range(-max_distance, max_distance + 1)
        for segment_index in range(num_segments)
        for shift in range(-segment_index, segment_index + 1)
        if abs(length_diff - shift) <= max_distance - segment_index
    ]
    index = (
        names.select(name)
        .distinct()
        .withColumn("_piece", F.explode(F.array(*index_keys)))
    )
    candidates = salted_join(
        df.withColumn("_piece", F.explode(F.array(*probe_keys))), index, "_piece"
    )
    matches = candidates.withColumn(
        "distance", F.levenshtein(text, name, max_distance)
    ).where(F.col("distance") >= 0)
    return matches.groupBy(*df.columns).agg(
        F.max(F.struct(-F.col("distance"), name))[name_col].alias(name_col),
        F.min("distance").alias("distance"),
    )


def _piece(
    text: Column,
    name_length: Column,
    segment_index: int,
    num_segments: int,
    shift: int = 0,
) -> Column:
    """Build the join key for a segment of ``text``, with boundaries based on ``name_length`` and offset by ``shift``."""
    start, end = (
        F.floor(name_length * boundary / num_segments).cast("int")
        for boundary in (segment_index, segment_index + 1)
    )
    return F.xxhash64(
        name_length,
        F.lit(segment_index),
        F.substring(text, start + shift + 1, end - start),
    )
