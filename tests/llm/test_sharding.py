"""Test key distribution, rebalancing and slot assignment in hierarchical hash sharding."""

from collections import Counter
from dataclasses import replace
from math import log
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
)
from tests.support import assert_rows
from townsift.llm.queries import document_shards
from townsift.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    get_shard_id,
    write_shards,
)

NUM_KEYS = 32_000


def moves(spark, old_tree, new_tree) -> Counter:
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(
            get_shard_id(F.col("id"), old_tree), get_shard_id(F.col("id"), new_tree)
        )
        .count()
    )
    return Counter({(old, new): count for old, new, count in counts_df.collect()})


def assert_contiguous_slots(rows):
    sizes = Counter(row["shard"] for row in rows)
    slots = sorted((row["shard"], row["slot"]) for row in rows)
    assert slots == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def reference_shard(key, shards, depth=1):
    """Return the shard ID for a key using weighted rendezvous hashing at each tree level."""
    children = {}
    for shard in shards:
        children.setdefault(
            "/".join([shard.region, shard.rack, str(shard.number)][:depth]), []
        ).append(shard)
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)

    def compute_score(path):
        uniform = ((xxhash.xxh64_intdigest(path.encode(), seed) >> 11) + 1) / 2**53
        return -log(uniform) / sum(shard.weight for shard in children[path])

    subtree = children[min(children, key=compute_score)]
    return subtree[0].number if depth == 3 else reference_shard(key, subtree, depth + 1)


def test_shards_and_slots_match_reference(spark, as_if_large):
    tree = [
        replace(shard, weight=0.5 + shard.number % 3)
        for shard in build_uniform_tree(21, 3, 3)
    ]
    keys = [None, *range(-50, 2_000)]
    shard_sizes = Counter()
    expected = []
    for key in keys:
        shard = reference_shard(key, tree)
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = assign_shards(
        create_corpus_df(spark, [(key, "") for key in keys]), tree
    )
    assert_rows(sharded_df.select("doc_id", "shard", "slot"), expected)


def test_adding_shard_in_new_region_moves_only_its_share_of_keys(spark):
    moved = {
        pair: count
        for pair, count in moves(
            spark, build_uniform_tree(16), build_uniform_tree(17)
        ).items()
        if pair[0] != pair[1]
    }
    assert set(moved) == {(old, 16) for old in range(16)}
    assert sum(moved.values()) == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_shard_sizes_follow_weights_and_keys_move_only_to_upweighted_subtree(spark):
    reweighted_tree = [
        replace(shard, weight=5) if shard.number == 9 else shard
        for shard in build_uniform_tree(16)
    ]
    shard_sizes = Counter()
    for (old, new), count in moves(
        spark, build_uniform_tree(16), [*reweighted_tree, Shard(99, "idle", "idle", 0)]
    ).items():
        shard_sizes[new] += count
        for subtree_size in (8, 4, 1):
            if old // subtree_size != new // subtree_size:
                assert new // subtree_size == 9 // subtree_size
                break
    assert dict(shard_sizes) == pytest.approx(
        {shard.number: NUM_KEYS * shard.weight / 20 for shard in reweighted_tree},
        rel=0.1,
    )


def test_slots_are_contiguous_with_edge_case_rows_and_hot_key(
    spark, as_if_large, tmp_path
):
    rows = [
        *make_edge_case_rows(),
        *((n, "text") for n in range(200)),
        *[(7, "again")] * 100,
    ]
    write_shards(
        create_corpus_df(spark, rows).withColumn("Shard", F.lit("old")),
        build_uniform_tree(5),
        f"{tmp_path}/shards",
    )
    written = check_and_drop_extra_columns(spark.read.parquet(f"{tmp_path}/shards"))
    assert_rows(written.select(["doc_id", "text"]), rows)
    assert_contiguous_slots(written.to_pylist())
    assert len({(row["doc_id"], row["shard"]) for row in written.to_pylist()}) == len(
        dict(rows)
    )


def test_handles_empty_input_and_rejects_invalid_trees(spark):
    assert_rows(assign_shards(create_corpus_df(spark, []), build_uniform_tree(3)), [])
    for tree in ([], build_uniform_tree(2) * 2, [Shard(0, "a", "b", -1)]):
        with pytest.raises(ValueError):
            get_shard_id(F.lit(1), tree)


def test_query_reports_sizes_checksums_and_shards_after_scale_out(spark, data_root):
    actual = document_shards(spark, str(data_root / "sf0.01")).toArrow()
    docs = pq.read_table(data_root / "sf0.01" / "documents.parquet").to_pylist()
    contents = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in docs]
    assert_rows(
        actual.select(["doc_id", "size", "text_crc32"]),
        [(n, len(c) + 1, crc32(c)) for n, c in contents],
    )
    assert_contiguous_slots(actual.to_pylist())
    assert set(actual["shard"].to_pylist()) == set(range(16))
    for column, num_shards in (("shard", 16), ("grown_shard", 17)):
        assert actual[column].to_pylist() == [
            reference_shard(key, build_uniform_tree(num_shards))
            for key in actual["doc_id"].to_pylist()
        ]
    assert all(row["grown_shard"] in (row["shard"], 16) for row in actual.to_pylist())
