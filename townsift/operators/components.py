"""Connected components of nodes linked by shared values, over paths of any length.

The input is a table of (node, link) memberships, so a value shared by a million nodes takes a million
rows and is never expanded into pairs. The graph is reduced by randomised contraction (Bögeholz, Brand and
Todor, "In-database connected component analysis", 2020), which takes a logarithmic number of iterations.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.operators.skew import salted_join
from townsift.sources.scratch import materialize

# At or below this many memberships, finishing in a single task is faster than further distributed iterations.
LOCAL_FINISH_THRESHOLD = 100_000


def connected_groups(
    df: DataFrame,
    node: str,
    link: str,
    finish_below: int = LOCAL_FINISH_THRESHOLD,
    **least: Column,
) -> DataFrame:
    """Return one row per distinct ``node``, with ``group_id`` (its component's minimum node) and ``group_size``.

    Nodes are connected if they share a non-null ``link`` value.
    Each keyword in ``least`` adds a column with the minimum of that expression over all rows of the component.
    """
    min_aggregates = [F.min(name).alias(name) for name in least]
    projected = df.select(
        F.col(node).alias("node"),
        F.col(link).alias("link"),
        *(c.alias(n) for n, c in least.items()),
    )
    memberships = materialize(
        _aggregate_by_keys(projected, ["node", "link"], min_aggregates)
    )
    labels = label_connected_components(
        memberships.where(F.col("link").isNotNull()).select("node", "link"),
        finish_below,
    )
    nodes = materialize(
        _aggregate_by_keys(memberships, ["node"], min_aggregates).join(
            labels, "node", "left"
        )
    )
    connected_nodes = nodes.where(F.col("to").isNotNull())
    isolated_nodes = nodes.where(F.col("to").isNull()).withColumns(
        {"group_id": F.col("node"), "group_size": F.lit(1)}
    )
    components = connected_nodes.groupBy("to").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        *min_aggregates,
    )
    grouped = salted_join(
        connected_nodes.select("node", "to"), components, "to"
    ).unionByName(isolated_nodes)
    return grouped.select(F.col("node").alias(node), "group_id", "group_size", *least)


def _aggregate_by_keys(
    df: DataFrame, keys: list[str], aggregates: list[Column]
) -> DataFrame:
    return (
        df.groupBy(*keys).agg(*aggregates)
        if aggregates
        else df.select(*keys).distinct()
    )


def label_connected_components(
    memberships: DataFrame, finish_below: int = LOCAL_FINISH_THRESHOLD
) -> DataFrame:
    """Map each ``node`` that shares a link ``to`` its component's representative. The input should be materialized."""
    contractions = []
    for seed in count():
        rank = F.struct(F.xxhash64("node", F.lit(seed)), "node")
        representatives = memberships.groupBy("link").agg(
            F.min(rank).alias("leader"), F.count("*").alias("size")
        )
        shared_links = materialize(
            salted_join(
                memberships,
                representatives.where(F.col("size") > 1).drop("size"),
                "link",
            )
        )
        if shared_links.count() <= finish_below:
            break
        node_mapping = materialize(
            shared_links.groupBy("node").agg(F.min("leader")["node"].alias("to"))
        )
        remapped = salted_join(shared_links.drop("leader"), node_mapping, "node")
        memberships = materialize(
            remapped.select(F.col("to").alias("node"), "link").distinct()
        )
        contractions.append(node_mapping)

    labels = _finish(shared_links.select("node", "link"))
    for node_mapping in reversed(contractions):
        propagated = salted_join(node_mapping, labels.toDF("to", "final"), "to", "left")
        labels = materialize(
            propagated.select("node", F.coalesce("final", "to").alias("to"))
        )
    return labels


def _finish(memberships: DataFrame) -> DataFrame:
    """Label the remaining graph with union-find in a single task. The caller must check that it is small enough."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent = {}
        first_node_by_link = {}
        node_type = None

        def find_root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for batch in batches:
            node_type = batch["node"].type
            for node, link in zip(batch["node"].to_pylist(), batch["link"].to_pylist()):
                parent[find_root(node)] = find_root(
                    first_node_by_link.setdefault(link, node)
                )
        if nodes := list(parent):
            yield pa.record_batch(
                [
                    pa.array(nodes, node_type),
                    pa.array(map(find_root, nodes), node_type),
                ],
                ["node", "to"],
            )

    schema = memberships.select("node", F.col("node").alias("to")).schema
    return memberships.coalesce(1).mapInArrow(label_partition, schema)
