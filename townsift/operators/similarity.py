"""Find pairs of sets with high Jaccard similarity.

MinHash LSH generates candidate pairs, which are then scored exactly. Sets are never collected into
arrays, and identical sets are deduplicated before comparison. Frequent members can hash unrelated sets
to the same bucket, so oversized buckets use prefix filtering on their sets' rarest members instead of
all-pairs comparison, with no loss of recall.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.operators.ordering import BlockedSequences, remaining_row_count
from townsift.operators.skew import fan_out_join, salted_join
from townsift.sources.scratch import materialize

# These LSH parameters give 99.7% recall at similarity 0.7, and higher recall above it.
BANDS = 32
HASHES_PER_BAND = 5
CROWDED_ABOVE = 100


def find_similar_sets(
    df: DataFrame,
    set_col: str,
    member_col: str,
    threshold: float = 0.7,
    min_size: int = 5,
    num_bands: int = BANDS,
) -> DataFrame:
    """Return ``(a, b, similarity)`` for similar sets with at least ``min_size`` members, where ``a < b``.

    The similarity is the exact Jaccard index and is at least ``threshold``. Pairs near the
    threshold have a small false negative rate; increase ``num_bands`` for lower thresholds.
    """
    members = materialize(
        df.select(
            F.col(set_col).alias("set"), F.col(member_col).alias("member")
        ).distinct()
    )
    canonical_mapping = _with_canonical_sets(members, min_size)
    canonical_sets = canonical_mapping.where(F.col("set") == F.col("original")).select(
        "set", "size"
    )
    members = materialize(salted_join(members, canonical_sets, "set"))

    similar_pairs = _compute_jaccard(
        generate_candidate_pairs(members, threshold, num_bands), members
    ).where(F.col("similarity") >= threshold)
    duplicated_sets = (
        canonical_mapping.where(F.col("set") != F.col("original"))
        .select("original")
        .distinct()
    )
    identical_pairs = duplicated_sets.select(
        F.col("original").alias("a"),
        F.col("original").alias("b"),
        F.lit(1.0).alias("similarity"),
    )
    return _expand_duplicate_sets(
        similar_pairs.unionByName(identical_pairs), canonical_mapping
    )


def generate_candidate_pairs(
    members: DataFrame, threshold: float, num_bands: int = BANDS
) -> DataFrame:
    """Generate candidate pairs from distinct rows of ``set``, ``member`` and the set's ``size``."""
    buckets = materialize(_minhash_band_buckets(members, num_bands))
    oversized_buckets = (
        buckets.groupBy("bucket")
        .count()
        .where(F.col("count") > CROWDED_ABOVE)
        .select("bucket")
    )
    if not oversized_buckets.isEmpty():
        sets_to_rebucket = (
            salted_join(buckets, oversized_buckets, "bucket", "left_semi")
            .select("set")
            .distinct()
        )
        prefix_buckets = _prefix_filter_buckets(
            salted_join(members, sets_to_rebucket, "set", "left_semi"), threshold
        )
        buckets = materialize(
            salted_join(buckets, oversized_buckets, "bucket", "left_anti").unionByName(
                prefix_buckets
            )
        )

    join_sides = (
        buckets.withColumnsRenamed({"set": side, "size": f"size_{side}"})
        for side in "ab"
    )
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    return (
        fan_out_join(*join_sides, "bucket")
        .where((F.col("a") < F.col("b")) & size_filter)
        .drop("bucket")
        .distinct()
    )


def _with_canonical_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size`` and canonical ID (``original``), the smallest ID among identical sets."""
    fingerprint = F.struct(
        F.count("*").alias("size"),
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")).alias(seed) for seed in "xy"),
    )
    sets = materialize(
        members.groupBy("set")
        .agg(fingerprint.alias("content"))
        .where(F.col("content.size") >= min_size)
    )
    canonical_sets = sets.groupBy("content").agg(F.min("set").alias("original"))
    return materialize(
        salted_join(sets, canonical_sets, "content").select(
            "set", "original", "content.size"
        )
    )


def _minhash_band_buckets(members: DataFrame, num_bands: int) -> DataFrame:
    banded_df = members.withColumn("member", F.xxhash64("member")).withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
    )
    minhashes = (
        F.min(F.xxhash64("band", F.lit(seed), "member"))
        for seed in range(HASHES_PER_BAND)
    )
    return (
        banded_df.groupBy("set", "size", "band")
        .agg(F.xxhash64(*minhashes).alias("bucket"))
        .drop("band")
    )


def _prefix_filter_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Sort each set's members by ascending frequency and emit one bucket per member in its prefix.

    If the first shared member falls after the prefix, too few members remain to reach the threshold.
    """
    members = materialize(members)
    counted_df = salted_join(members, members.groupBy("member").count(), "member")
    sorted_members = BlockedSequences.sort(
        counted_df, "set", ["count", "member"]
    ).with_measures(left=remaining_row_count())
    prefix_members = sorted_members.rows.where(
        F.col("left") / F.col("size") >= threshold
    )
    return prefix_members.select("set", "size", F.xxhash64("member").alias("bucket"))


def _compute_jaccard(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair.

    A set can have many members and appear in many pairs, so both sides of that join are salted.
    """
    members_a = fan_out_join(
        members.select(F.col("set").alias("a"), "member"), materialize(pairs), "a"
    )
    shared_members = members_a.join(
        members.select(F.col("set").alias("b"), "member"), ["b", "member"], "left_semi"
    )
    intersection_sizes = shared_members.groupBy("a", "b", "size_a", "size_b").count()
    union_size = F.col("size_a") + F.col("size_b") - F.col("count")
    return intersection_sizes.select(
        "a", "b", (F.col("count") / union_size).alias("similarity")
    )


def _expand_duplicate_sets(pairs: DataFrame, canonical_mapping: DataFrame) -> DataFrame:
    """Expand pairs of canonical sets into the final pairs of all the sets they represent."""
    left = canonical_mapping.select(
        F.col("original").alias("a"), F.col("set").alias("copy_a")
    )
    right = canonical_mapping.select(
        F.col("original").alias("b"), F.col("set").alias("copy_b")
    )
    expanded_pairs = fan_out_join(
        materialize(salted_join(left, pairs, "a")), right, "b"
    )
    return expanded_pairs.where(
        (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    ).select(
        F.least("copy_a", "copy_b").alias("a"),
        F.greatest("copy_a", "copy_b").alias("b"),
        "similarity",
    )
