"""Prefilter a large table by the keys of a smaller one before shuffling, aggregating or parsing it."""

from collections.abc import Sequence
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

MAX_BROADCAST_KEYS = 250_000
MAX_FILTER_BYTES = 128 * 1024**2

_MAX_LISTED_KEYS = 100
_MAX_KEY_LENGTH = 200
_WORDS_PER_BLOCK, _KEYS_PER_BLOCK = 8, 32


def narrowed(table: DataFrame, wanted: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return a superset of the ``table`` rows whose key is in ``wanted``, without shuffling ``table``.

    Up to ``MAX_BROADCAST_KEYS`` distinct keys are broadcast as hashes. Larger key sets use a Bloom filter capped at
    ``MAX_FILTER_BYTES``, with a false positive rate of 0.1% up to 67 million keys and higher beyond that, so
    callers must still apply an exact join. A predicate on the first key column lets Parquet scans skip row groups.
    Key matching is null-safe.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wanted = wanted.select(
        *(F.col(key).cast(table.schema[key].dataType) for key in keys)
    )
    leading_key = F.col(keys[0])
    key_hash = F.xxhash64(*keys)
    supports_pushdown = isinstance(
        table.schema[keys[0]].dataType, IntegralType | StringType
    )
    pushdown_value = (
        F.when(F.length(leading_key) <= _MAX_KEY_LENGTH, leading_key)
        if supports_pushdown
        else F.lit(None).cast("int")
    )
    hashed_keys = wanted.select(
        key_hash.alias("_hash"), pushdown_value.alias("value")
    ).distinct()
    collected_keys = hashed_keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if collected_keys.num_rows > MAX_BROADCAST_KEYS:
        key_count, non_null_count, min_value, max_value = hashed_keys.agg(
            F.count("*"), F.count("value"), F.min("value"), F.max("value")
        ).first()
        pruned_df = (
            table.where(leading_key.between(min_value, max_value))
            if non_null_count == key_count
            else table
        )
        return _apply_bloom_filter(pruned_df, key_hash, hashed_keys, key_count)
    values = pc.unique(collected_keys["value"])
    if not values.null_count and len(values) <= _MAX_LISTED_KEYS:
        table = table.where(leading_key.isin(values.to_pylist()))
    elif not values.null_count:
        table = table.where(
            leading_key.between(pc.min(values).as_py(), pc.max(values).as_py())
        )
    hashes = F.broadcast(
        table.sparkSession.createDataFrame(collected_keys.select(["_hash"]))
    )
    return table.join(hashes, key_hash == F.col("_hash"), "left_semi")


def _apply_bloom_filter(
    table: DataFrame, key_hash: Column, hashed_keys: DataFrame, key_count: int
) -> DataFrame:
    """Filter ``table`` with a blocked Bloom filter (Putze, Sanders and Singler, 2007).

    Each key sets one bit in every word of a single block, so the filter can be probed with a hash join.
    """
    num_blocks = min(
        ceil(key_count / _KEYS_PER_BLOCK), MAX_FILTER_BYTES // (8 * _WORDS_PER_BLOCK)
    )
    word_cols = [f"_word_{index}" for index in range(_WORDS_PER_BLOCK)]

    def get_block_id(hash_value: Column) -> Column:
        return F.pmod(F.xxhash64(hash_value), F.lit(num_blocks))

    def get_bit_masks(hash_value: Column) -> list[Column]:
        bit_positions = (
            F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
            for index in range(_WORDS_PER_BLOCK)
        )
        return [
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ]

    words = (
        F.bit_or(mask).alias(name)
        for name, mask in zip(word_cols, get_bit_masks(F.col("_hash")))
    )
    bloom_filter = hashed_keys.groupBy(
        get_block_id(F.col("_hash")).alias("_bloom_block")
    ).agg(*words)
    bit_checks = [
        F.col(name).bitwiseAND(mask) != 0
        for name, mask in zip(word_cols, get_bit_masks(key_hash))
    ]
    return table.join(
        F.broadcast(bloom_filter),
        [get_block_id(key_hash) == F.col("_bloom_block"), *bit_checks],
        "left_semi",
    )
