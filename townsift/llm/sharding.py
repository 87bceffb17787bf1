"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the child's path,
with its weight as the rate, and the lowest score is selected (Weil et al., 2006). Scores are independent of
siblings, so rows only move into a subtree that gained weight or out of one that lost weight.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.rows import unnest_rows
from townsift.operators.ordering import with_row_number


@dataclass(frozen=True)
class Shard:
    """A leaf of the shard tree. Its expected fraction of keys equals its fraction of the total weight."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    If ``num_shards`` fills every region, adding a shard creates a new region and rows only move to that shard.
    Otherwise, rows only move into or within the last region.
    """
    shards_per_region = shards_per_rack * racks_per_region
    return [
        Shard(n, f"region-{n // shards_per_region}", f"rack-{n // shards_per_rack}")
        for n in range(num_shards)
    ]


def get_shard_id(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a key's shard number, which depends only on its string value and the tree. Null is a valid key."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError(
            "shards need distinct numbers and weights that are not negative"
        )
    if not any(shard.weight for shard in tree):
        raise ValueError("some shard must have a weight")

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["path"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("wait"),
            child["path"].alias("path"),
        )

    path = F.lit("")
    for depth in range(3):
        path = F.array_min(
            F.transform(_build_children_map(tree, depth)[path], score_child)
        )["path"]
    return F.substring_index(path, "/", -1).cast("int")


def _build_children_map(tree: Sequence[Shard], depth: int) -> Column:
    """Build a constant map from the path of each node at ``depth`` to its children's paths and weights."""
    weights = defaultdict(Counter)
    for shard in tree:
        path_parts = (shard.region, shard.rack, str(shard.number))
        weights["/".join(path_parts[:depth])][
            "/".join(path_parts[: depth + 1])
        ] += shard.weight
    children = {
        parent: [
            {"path": path, "weight": weight}
            for path, weight in child_weights.items()
            if weight
        ]
        for parent, child_weights in weights.items()
    }
    return F.from_json(
        F.lit(json.dumps(children)),
        "map<string, array<struct<path: string, weight: double>>>",
    )


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based row number within the shard, ordered by key.

    Rows with the same key, including null, get the same shard and consecutive slots, ordered by row hash.
    The text is not otherwise used, so it may be null, empty or very long. Empty input gives an empty
    result, and output columns overwrite input columns with the same names. Slots are numbered in range-sorted
    blocks, so no shard or hot key is bottlenecked on a single task.
    """
    nested_df = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.spark_partition_id().alias("origin"),
    )
    sort_columns = ["shard", "key", F.xxhash64(F.col("row").cast("string")), "origin"]
    numbered_df = with_row_number(
        nested_df.withColumn("shard", get_shard_id(F.col("key"), tree)), sort_columns
    )
    shard_offsets_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    slot = F.col("position") - F.col("first")
    return unnest_rows(
        numbered_df.join(shard_offsets_df, "shard"), shard=F.col("shard"), slot=slot
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` to a new directory as Parquet, partitioned by shard."""
    assign_shards(df, tree, key).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
