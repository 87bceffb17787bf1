"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

Each distinct text is indexed under every coordinate-value pair of its signature. Similar texts collide in at
least ``matches`` of these posting lists, so they still share one when each skips its ``matches - 1`` longest.
Only that prefix is merged, and the skipped lists are only checked for the resulting candidates (Sarawagi
and Kirpal, 2004). Collisions are counted on stored signatures, and full shingle sets are fetched only for texts
that have enough collisions with another text.

Posting lists are never expanded into pairs. Members are first compared only with their list's leader, which
connects a cluster of any size in linear time. Lists that still span several groups are then searched in tiles of
bounded size, and each tile emits only which of its groups should be merged.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from townsift.llm.minhash import MinHashConfig, Tile, parities
from townsift.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    MISSING_ID,
    compute_arrow_column,
    document_key,
    nest_rows,
    pieces,
    stored,
    unnest_rows,
)
from townsift.llm.words import sizes_to_offsets
from townsift.operators.components import label_connected_components
from townsift.operators.narrowing import narrowed
from townsift.operators.skew import salted_join, repartition_for_fan_out
from townsift.sources.scratch import scratch_scope

TILE_SHINGLES = 250_000

_MEMBERS_PER_STAR = 32
_POSTINGS_PER_CHUNK = 32
_TYPICAL_SHINGLES = 1_000
# Downstream cost of a posting list member and of a text's shingle sets, relative to an ordinary row.
_MEMBER_COST, _SET_COST = 200, 1_000
_TILE_KEY_COLUMNS = ["unit", "probe_block", "block"]


def with_duplicate_groups(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's minimum id) and ``kept`` (the row has that id).

    Texts that are null or have no words match nothing. Rows with a null id are included and sort last;
    a group of only such rows has a null ``component_id``. Duplicate rows get the same result, and empty
    input gives empty output. A very long text is loaded in full by a single task. Output columns overwrite
    existing columns of the same name.
    """
    joined = salted_join(
        nest_rows(docs, _content_hash()),
        _find_duplicate_groups(docs, config, tile_shingles),
        "content",
        deal_by=DOCUMENT_KEY_COLUMNS,
    )
    min_id = F.when(F.col("n_shingles") > 0, F.col("first.id")).otherwise(F.col("id"))
    return unnest_rows(
        joined,
        n_shingles=F.col("n_shingles"),
        component_id=F.nullif(min_id, F.lit(MISSING_ID)),
        kept=min_id == F.col("id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep exactly one row per :func:`with_duplicate_groups` group, even if ids are duplicated or null."""
    groups = _find_duplicate_groups(docs, config, tile_shingles).where(
        F.col("n_shingles") > 0
    )
    canonical_keys = (
        groups.select("first.*").distinct().withColumn("is_first", F.lit(True))
    )
    is_blank = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return unnest_rows(
        nest_rows(docs)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(canonical_keys, DOCUMENT_KEY_COLUMNS, "left")
        .where(F.col("is_first") | is_blank)
    )


def _content_hash() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("content")


def _find_duplicate_groups(
    docs: DataFrame, config: MinHashConfig, tile_shingles: int
) -> DataFrame:
    """Return each distinct ``content`` hash with its ``n_shingles`` and the key of its group's ``first`` document."""
    with scratch_scope(keep_last=True):
        nodes = stored(_deduplicate_texts(docs, config))
        with scratch_scope(keep_last=True):
            postings = stored(
                _with_leaders(stored(_build_prefix_postings(nodes, config)))
            )
            labels = _label_components(
                postings,
                stored(_build_shingle_sets(docs, nodes, postings, config)),
                config,
                tile_shingles,
            )
            labelled = stored(nodes.drop("signature").join(labels, "node", "left"))
        group_stats = (
            labelled.where(F.col("to").isNotNull())
            .groupBy("to")
            .agg(F.min("first").alias("least"), _row_count())
        )
        canonical_key = F.coalesce("least", "first").alias("first")
        labelled = labelled.withColumn("to", F.coalesce("to", "node"))
        return stored(
            _join_totals(labelled, group_stats, "to", "left").select(
                "content", "n_shingles", canonical_key
            )
        )


def _row_count() -> Column:
    return F.count("*").alias("count")


def _join_totals(
    df: DataFrame, totals: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join rows to per-key aggregates, using the aggregates' ``count`` column to choose which keys to salt."""
    totals = stored(totals)
    return salted_join(
        df, totals, on, how, deal_by=["node"], counts=totals, row_cost=_MEMBER_COST
    )


def _label_components(
    postings: DataFrame,
    shingle_sets: DataFrame,
    config: MinHashConfig,
    tile_shingles: int,
) -> DataFrame:
    """Label each linked ``node`` with a representative node of its connected component, in column ``to``."""
    leader_links = _find_group_links(_build_star_units(postings), shingle_sets, config)
    labels = stored(label_connected_components(leader_links))
    unresolved = _find_unresolved_members(
        postings, labels, shingle_sets, config, tile_shingles
    )
    extra_links = _find_group_links(
        _assign_work_units(unresolved, tile_shingles), shingle_sets, config
    )
    return (
        labels
        if extra_links.isEmpty()
        else label_connected_components(leader_links.unionByName(extra_links))
    )


def _deduplicate_texts(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id, its signature and the key of its ``first`` document."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        offsets = np.arange(len(shingle_sets) + 1) * config.coordinates
        signatures = pa.ListArray.from_arrays(
            offsets, config.signatures(shingle_sets).ravel()
        )
        return pa.StructArray.from_arrays(
            [pa.array(map(len, shingle_sets)), signatures], ["n_shingles", "signature"]
        )

    sketches = compute_arrow_column(
        compute_sketches, "n_shingles bigint, signature array<bigint>", "text"
    )
    sketched = docs.select(
        F.struct(*document_key()).alias("key"),
        _content_hash(),
        sketches.alias("sketch"),
    )
    distinct_texts = sketched.groupBy("content").agg(
        F.min("key").alias("first"), F.any_value("sketch").alias("sketch")
    )
    return distinct_texts.select(
        F.monotonically_increasing_id().alias("node"), "content", "first", "sketch.*"
    )


def _build_prefix_postings(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each node's postings and total ``collisions``, omitting singleton lists and the node's longest lists."""
    values = nodes.where(F.col("n_shingles") > 0).select(
        "node", F.posexplode("signature").alias("coordinate", "value")
    )
    postings = values.select("node", F.xxhash64("coordinate", "value").alias("list"))
    list_sizes = stored(postings.groupBy("list").count().where(F.col("count") > 1))
    node_window = Window.partitionBy("node").orderBy(F.desc("count"), "list")
    ranked = salted_join(postings, list_sizes, "list", counts=list_sizes).withColumns(
        {
            "place": F.row_number().over(node_window),
            "collisions": F.sum("count").over(
                node_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
        }
    )
    return ranked.where(F.col("place") >= config.matches).select(
        "list", "node", "collisions"
    )


def _with_leaders(prefix: DataFrame) -> DataFrame:
    """Add each list's ``leader``: the member with the most collisions, so a cluster's lists mostly share one."""
    leaders = prefix.groupBy("list").agg(
        F.max(F.struct("collisions", "node"))["node"].alias("leader"), _row_count()
    )
    joined = _join_totals(prefix.drop("collisions"), leaders.where("count > 1"), "list")
    return joined.withColumnRenamed("count", "length")


def _build_shingle_sets(
    docs: DataFrame, nodes: DataFrame, postings: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compute ``shingles`` and ``parities`` for nodes with postings. Only their texts are shuffled, and only once."""

    def compute_features(texts: pa.Array) -> pa.Array:
        shingle_sets = config.shingle_sets(texts)
        shingles = pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, shingle_sets))),
            np.concatenate(shingle_sets).view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [shingles, pa.array(map(parities, shingle_sets))], ["shingles", "parities"]
        )

    # Two bytes per value are enough for counting, since a spurious collision can only increase a count.
    signature = F.transform(
        "signature", lambda value: (value % 2**15).cast("short")
    ).alias("signature")
    candidates = nodes.join(postings.select("node").distinct(), "node")
    candidates = stored(candidates.select("node", "first.*", "n_shingles", signature))
    texts = (
        narrowed(docs.select(*document_key(), "text"), candidates, DOCUMENT_KEY_COLUMNS)
        .dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(candidates, DOCUMENT_KEY_COLUMNS)
    )
    texts = texts.withColumn(
        "own",
        compute_arrow_column(
            compute_features, "shingles array<bigint>, parities binary", "text"
        ),
    )
    return texts.select("node", "n_shingles", "signature", "own.*")


def _build_star_units(postings: DataFrame) -> DataFrame:
    """Combine each leader's posting lists into one work ``unit``, with the leader as the only ``probe``."""
    members = stored(postings.select(F.col("leader").alias("unit"), "node").distinct())
    role_cols = {"group": F.col("node"), "probe": F.col("node") == F.col("unit")}
    block_cols = {
        "blocks": F.ceil(F.col("count") / _MEMBERS_PER_STAR),
        "probe_blocks": F.lit(1).cast("long"),
    }
    return _join_totals(members, members.groupBy("unit").count(), "unit").withColumns(
        role_cols | block_cols
    )


def _find_unresolved_members(
    postings: DataFrame,
    labels: DataFrame,
    shingle_sets: DataFrame,
    config: MinHashConfig,
    tile_shingles: int,
) -> DataFrame:
    """Find posting list members that may still link to another ``group``. Each such pair includes a ``probe``.

    Leaders have already been compared with all their members. Every remaining pair has a member outside the list's
    largest group, and a member with a ``distance`` of at most 0.5. The smaller of these two sets is used as probes.
    """
    non_leaders = postings.where(F.col("node") != F.col("leader")).where("length > 2")
    distance = F.col("distance")
    in_large_list = (F.max("length") * _TYPICAL_SHINGLES > tile_shingles).alias(
        "crowded"
    )
    nodes = (
        non_leaders.groupBy("node")
        .agg(in_large_list)
        .join(shingle_sets.select("node", "n_shingles"), "node")
    )
    nodes = stored(
        nodes.join(labels, "node", "left").withColumn("group", F.coalesce("to", "node"))
    )
    # In a tile's inverted index, one coordinate uses about as much memory as five shingles.
    memory_cost = (F.col("n_shingles") + 5 * config.coordinates).alias("load")
    node_stats = _with_distances(nodes, shingle_sets, config).select(
        "node", "group", memory_cost, distance
    )
    enriched = stored(non_leaders.join(node_stats, "node"))

    near_count = F.count_if(distance <= 0.5).alias("near")
    group_stats = enriched.groupBy("list", "group").agg(
        F.count("*").alias("n"), near_count, F.min(distance).alias("least")
    )
    list_stats = group_stats.groupBy("list").agg(
        F.max(F.struct("n", "group"))["group"].alias("largest"),
        (F.sum("n") - F.max("n")).alias("strays"),
        F.sum("near").alias("near"),
        F.min("least").alias("least"),
        F.sum("n").alias("count"),
    )
    members = _join_totals(
        enriched, list_stats.where("strays > 0 AND near > 0"), "list"
    )
    is_probe = F.when(
        F.col("strays") <= F.col("near"), F.col("group") != F.col("largest")
    ).otherwise(distance <= 0.5)
    return members.where(distance + F.col("least") <= 1).withColumn("probe", is_probe)


def _with_distances(
    nodes: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Add a ``distance``, capped at 2. Nodes in different groups cannot link if their distances sum to more than 1.

    Let u be the ratio of a text's group-exclusive shingles to its other shingles. Texts in different groups have a
    similarity of at most 1 / (1 + u + u'). This bound prunes pages that share only a template. Within a chunk,
    a shingle that occurs in several groups or in many texts is emitted as a single row and treated as shared.

    Only ``crowded`` nodes are measured. Other nodes may share any of their shingles, so they get a distance of -1.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in pieces(batch["shingles"], TILE_SHINGLES)
        ):
            row_idx, shingles = (
                pc.list_parent_indices(chunk["shingles"]).to_numpy(),
                chunk["shingles"].flatten(),
            )
            node_ids, group_ids = (
                chunk[name].to_numpy()[row_idx] for name in ("node", "group")
            )
            first_idx = pc.index_in(shingles, shingles).to_numpy()
            is_shared = (
                np.bincount(first_idx, group_ids != group_ids[first_idx]) > 0
            ) | (np.bincount(first_idx) > _POSTINGS_PER_CHUNK)
            output = pa.record_batch(
                {
                    "shingle": shingles,
                    "node": node_ids,
                    "group": group_ids,
                    "shared": is_shared[first_idx],
                }
            )
            yield output.filter(
                ~is_shared[first_idx] | (first_idx == np.arange(len(first_idx)))
            )

    measured_nodes = nodes.where("crowded").select("node", "group")
    node_shingles = narrowed(
        shingle_sets.select("node", "shingles"), measured_nodes, "node"
    ).join(measured_nodes, "node")
    node_shingles = node_shingles.mapInArrow(
        explode_shingles, "shingle bigint, node bigint, group bigint, shared boolean"
    )
    shingle_window = Window.partitionBy("shingle")
    is_exclusive = (
        F.min("group").over(shingle_window) == F.max("group").over(shingle_window)
    ) & ~F.max("shared").over(shingle_window)
    counts = (
        node_shingles.withColumn("exclusive", is_exclusive)
        .groupBy("node")
        .agg(F.count_if("exclusive").alias("exclusive"))
    )
    n_exclusive = F.coalesce("exclusive", F.lit(0))
    threshold = config.similarity * (1 - 1e-9)
    distance = F.try_divide(
        n_exclusive * threshold, (F.col("n_shingles") - n_exclusive) * (1 - threshold)
    )
    distance = F.when(F.col("crowded"), F.least(distance, F.lit(2.0))).otherwise(-1.0)
    return nodes.join(counts, "node", "left").withColumn("distance", distance)


def _assign_work_units(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Assign one work ``unit`` per posting list, or one per leader if that needs fewer comparisons."""
    unit_options = (
        F.struct(F.col(name).alias("unit"), F.lit(name == "leader").alias("merged"))
        for name in ("list", "leader")
    )
    unit_keys = ["leader", "unit", "merged"]
    memory_cost = F.col("load")
    members = members.select("*", F.inline(F.array(*unit_options))).groupBy(
        *unit_keys, "node", "group", "load", "distance"
    )
    members = stored(members.agg(F.max("probe").alias("probe")))
    units = members.groupBy(*unit_keys).agg(
        (F.count_if("probe") * (F.count("*") - 1)).alias("cost"),
        F.ceil(F.sum(memory_cost) / tile_shingles).alias("blocks"),
        F.ceil(F.sum(F.when(F.col("probe"), memory_cost)) / tile_shingles).alias(
            "probe_blocks"
        ),
        F.min(F.when(F.col("probe"), F.col("distance"))).alias("least"),
        _row_count(),
    )
    # The number of lists per leader is bounded by the prefix length, so these window partitions are small.
    saving = F.sum(
        F.when(F.col("merged"), -F.col("cost")).otherwise(F.col("cost"))
    ).over(Window.partitionBy("leader"))
    selected_units = units.withColumn("saving", saving).where(
        "cost > 0 AND merged = (saving >= 0)"
    )
    return _join_totals(members, selected_units, unit_keys).where(
        "probe OR distance + least <= 1"
    )


def _find_group_links(
    members: DataFrame, shingle_sets: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Compare each probe block of a unit with each of its member blocks. Groups to merge get the same ``link``.

    Tiles are searched using signatures. Shingles are then joined only to clusters of candidate pairs, once each.
    """

    def make_tile_key(probe_block: Column, block: Column) -> Column:
        return F.struct(probe_block.alias("probe_block"), block.alias("block"))

    def join_and_group(df: DataFrame, features: DataFrame, *keys: str) -> GroupedData:
        return repartition_for_fan_out(
            salted_join(df, features, "node", deal_by=keys, row_cost=_SET_COST), *keys
        ).groupBy(*keys)

    probe_block_id, member_block_id = (
        F.pmod(F.xxhash64("node"), count_col)
        for count_col in ("probe_blocks", "blocks")
    )
    member_tiles = F.transform(
        F.sequence(F.lit(0), F.col("probe_blocks") - 1),
        lambda block_id: make_tile_key(block_id, member_block_id),
    )
    other_blocks = F.array_remove(
        F.sequence(F.lit(0), F.col("blocks") - 1), member_block_id
    )
    probe_tiles = F.when(
        F.col("probe"),
        F.transform(
            other_blocks, lambda block_id: make_tile_key(probe_block_id, block_id)
        ),
    ).otherwise(F.array())
    role_cols = {
        "asking": F.col("probe") & (probe_block_id == F.col("probe_block")),
        "offered": member_block_id == F.col("block"),
    }
    tiles = members.select(
        "*", F.inline(F.concat(member_tiles, probe_tiles))
    ).withColumns(role_cols)
    tiles = join_and_group(
        stored(tiles.select(*_TILE_KEY_COLUMNS, "node", "group", "probe", *role_cols)),
        shingle_sets.drop("shingles"),
        *_TILE_KEY_COLUMNS,
    )
    candidates = tiles.applyInArrow(
        lambda table: Tile(table, config).clusters(),
        "unit bigint, node bigint, group bigint",
    )
    candidates = stored(candidates.distinct()).withColumns(
        dict.fromkeys(["probe", *role_cols], F.lit(True))
    )
    clusters = join_and_group(
        candidates, narrowed(shingle_sets, candidates, "node"), "unit"
    )
    return stored(
        clusters.applyInArrow(
            lambda table: Tile(table, config).links(), "node bigint, link string"
        )
    )
