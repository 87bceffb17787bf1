"""Exact top-k inner product search over a vector-approximation file (VA-file).

Each component is quantized to a cell index. The cell borders give a lower and an upper bound on each
score. Exact vectors are then fetched in descending order of upper bound, until no remaining
candidate can reach the k-th result (Weber, Schek and Blott, 1998).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from townsift.llm.rows import compute_arrow_column, cogroup_tiles, stored
from townsift.llm.words import sizes_to_offsets, concat_ranges
from townsift.operators.narrowing import narrowed
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope

BLOCK_COMPONENTS = 2**17
TILE_COMPONENTS = 2**22
TILE_QUERIES = 1024

_BLOCK_VECTORS, _QUERIES_AT_ONCE = 2048, 256
# Bounds are widened by this fraction of the largest possible score, which covers any rounding error.
_ROUNDING_TOLERANCE = 1e-10
# Vectors fetched per query in each pass, as a multiple of k. The last pass fetches all unresolved candidates.
_READS_PER_PASS = (1, 4, 16, None)
_LEAST, _GREATEST = -(2**63), 2**63 - 1
_PAIR_KEYS = ["query", "address"]


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-null and all of its components are finite."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


@dataclass(frozen=True)
class ApproximationFile:
    """An index of three tables that can be saved and reused across searches. Equal vectors share an ``address``."""

    cells: DataFrame
    vectors: DataFrame
    ids: DataFrame


def build_approximation_file(vectors: DataFrame, bits: int = 6) -> ApproximationFile:
    """Index ``(vec_id, embedding)`` rows in blocks of similar-length vectors to limit padding.

    Each block quantizes every dimension into ``2 ** bits`` cells. Split points lie halfway between those of
    equal-frequency bins, whose outer cells are too wide, and equal-width bins, which are sensitive to outliers.
    Rows with a null id or an invalid vector are dropped, as are extra columns. Duplicate rows are kept.
    """
    if not 1 <= bits <= 8:
        raise ValueError("bits must be from 1 to 8")
    content_hash = F.struct(
        F.xxhash64("embedding").alias("low"),
        F.xxhash64(F.lit(1), "embedding").alias("high"),
    )
    hashed = _filter_valid_vectors(vectors).withColumn("content", content_hash)
    min_id = F.min("vec_id").alias("first")
    embedding = F.any_value("embedding").alias("embedding")
    distinct = hashed.groupBy("content").agg(
        min_id, embedding, F.count("*").alias("count")
    )
    distinct = stored(distinct.withColumn("address", F.monotonically_increasing_id()))
    ids = hashed.groupBy("content", "vec_id").agg(F.count("*").alias("copies"))
    ids = salted_join(
        ids, distinct.select("content", "address"), "content", counts=distinct
    ).drop("content")

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block
            for batch in batches
            for block in _batch_by_length(batch, _BLOCK_VECTORS)
        ):
            borders, cells = _quantize(_to_matrix(block["embedding"]), bits)
            id_columns = {
                name: [block[name].to_numpy()] for name in ("address", "first")
            }
            yield pa.record_batch(
                id_columns
                | {"borders": [borders.tobytes()], "cells": [cells.tobytes()]}
            )

    schema = "address array<bigint>, first array<bigint>, borders binary, cells binary"
    cells = distinct.select("address", "first", "embedding").mapInArrow(
        quantize_batches, schema
    )
    return ApproximationFile(
        stored(cells), distinct.select("address", "embedding"), stored(ids)
    )


def search_top_k(
    file: ApproximationFile,
    queries: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_queries: int = TILE_QUERIES,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query as ``(query_id, rank, vec_id, score)``.

    Ties are broken by ascending id. If both inputs are integral, scores are exact integers clamped to the int64
    range. Shorter vectors are treated as zero-padded. Queries with a null id or an invalid vector are dropped,
    and the rest are deduplicated. The result is empty if either input is empty.

    Each task computes score bounds for about ``tile_queries`` queries over a stripe of about ``tile_components``
    cells. These tasks never receive exact vectors, which are fetched later for the unresolved pairs only.
    """
    if k < 1:
        raise ValueError("k must be positive")
    score_type = (
        "bigint" if _is_integral(file.vectors) and _is_integral(queries) else "double"
    )

    def scan_tile(query_table: pa.Table, blocks: pa.Table) -> pa.Table:
        candidates = [
            _compute_candidate_bounds(chunk, blocks, k, skip_own_id, score_type)
            for chunk in _batch_by_length(query_table, _QUERIES_AT_ONCE)
        ]
        return pa.Table.from_batches(
            [batch for batches in candidates for batch in batches],
            _bounds_schema(score_type),
        )

    with scratch_scope(keep_last=True):
        queries = stored(
            _filter_valid_vectors(queries)
            .distinct()
            .withColumn("query", F.monotonically_increasing_id())
        )
        num_components = (
            file.cells.agg(F.sum(F.length("cells") + F.size("address"))).first()[0] or 1
        )
        num_groups = max(1, ceil(queries.count() / tile_queries))
        num_stripes = ceil(num_components / tile_components)
        schema = f"query bigint, address bigint, first bigint, counts boolean, lower {score_type}, upper {score_type}"
        tiles = cogroup_tiles(
            queries, num_groups, ["query"], file.cells, num_stripes, ["address"]
        )
        pairs = stored(tiles.applyInArrow(scan_tile, schema))
        for fetch_factor in _READS_PER_PASS:
            pairs = stored(_prune_candidates(pairs, k))
            unresolved = pairs.where(F.col("lower") < F.col("upper"))
            if unresolved.isEmpty():
                break
            to_fetch = (
                unresolved
                if fetch_factor is None
                else _top_n_per_query(unresolved, "upper", "first", fetch_factor * k)
            )
            scores = stored(
                _exact_scores(
                    stored(to_fetch.select(*_PAIR_KEYS)),
                    file.vectors,
                    queries,
                    score_type,
                )
            )
            refined_bounds = {
                name: F.coalesce("score", name) for name in ("lower", "upper")
            }
            pairs = (
                pairs.join(scores, _PAIR_KEYS, "left")
                .withColumns(refined_bounds)
                .drop("score")
            )
        return stored(_rank_results(pairs, file.ids, queries, k, skip_own_id))


def _top_n_per_query(df: DataFrame, score: str, id_col: str, n: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc(score), id_col)
    )
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _prune_candidates(pairs: DataFrame, k: int) -> DataFrame:
    """Drop pairs whose upper bound ranks below the query's k-th best lower bound."""

    def sort_key(bound_col: str) -> Column:
        return F.struct(
            F.col(bound_col).alias("score"), F.bitwise_not("first").alias("earlier")
        )

    thresholds = _top_n_per_query(pairs.where("counts"), "lower", "first", k).where(
        F.col("rank") == k
    )
    joined = salted_join(
        pairs,
        thresholds.select("query", sort_key("lower").alias("bar")),
        "query",
        "left",
    )
    return joined.where(
        F.col("bar").isNull() | (sort_key("upper") >= F.col("bar"))
    ).drop("bar")


def _exact_scores(
    pairs: DataFrame, vectors: DataFrame, queries: DataFrame, number: str
) -> DataFrame:
    candidates = salted_join(pairs, narrowed(vectors, pairs, "address"), "address")
    query_vectors = queries.select("query", F.col("embedding").alias("asked"))
    joined = salted_join(
        candidates,
        query_vectors,
        "query",
        deal_by=_PAIR_KEYS,
        counts=pairs.groupBy("query").count(),
    )
    return joined.select(
        *_PAIR_KEYS,
        compute_arrow_column(_inner_products, number, "embedding", "asked").alias(
            "score"
        ),
    )


def _rank_results(
    pairs: DataFrame, ids: DataFrame, queries: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Resolve addresses to ids and rank the hits. Only the first k + 1 ids of a duplicated vector can qualify."""
    id_rank = F.row_number().over(Window.partitionBy("address").orderBy("vec_id"))
    ids = (
        narrowed(ids, pairs, "address")
        .withColumn("place", id_rank)
        .where(F.col("place") <= k + 1)
    )
    repeated_ids = F.array_repeat("vec_id", F.least("copies", F.lit(k)).cast("int"))
    ids = ids.select("address", F.explode(repeated_ids).alias("id"))
    hits = salted_join(pairs, ids, "address").join(
        queries.select("query", "vec_id"), "query"
    )
    top_k = _top_n_per_query(
        hits.where(F.col("id") != F.col("vec_id")) if skip_own_id else hits,
        "lower",
        "id",
        k,
    )
    return top_k.select("vec_id", "rank", "id", "lower").toDF(
        "query_id", "rank", "vec_id", "score"
    )


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast(
        "array<bigint>" if _is_integral(vectors) else "array<double>"
    )
    df = vectors.select(F.col("vec_id").cast("bigint"), embedding)
    return df.where(F.col("vec_id").isNotNull() & is_valid_vector(F.col("embedding")))


def _batch_by_length(
    rows: pa.Table | pa.RecordBatch, max_rows: int
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield size-limited batches in which vector lengths differ by less than a factor of two."""
    bit_lengths = np.frexp(pc.list_value_length(rows["embedding"]).to_numpy())[1]
    for bit_length in np.unique(bit_lengths).tolist():
        bucket, batch_size = rows.filter(bit_lengths == bit_length), min(
            max_rows, max(1, 2 * BLOCK_COMPONENTS >> bit_length)
        )
        yield from (
            bucket[start : start + batch_size]
            for start in range(0, bucket.num_rows, batch_size)
        )


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(1, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _quantize(matrix: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the min and max of each cell in each dimension, and the cell index of each component."""
    num_cells = min(2**bits, len(matrix))
    num_dims = matrix.shape[1]
    halves = np.sort(matrix, axis=0) / 2
    splits = (
        halves[np.arange(1, num_cells) * len(matrix) // num_cells]
        + np.linspace(halves[0], halves[-1], num_cells + 1)[1:-1]
    )
    cells = sum((matrix >= split for split in splits), np.zeros(matrix.shape, np.uint8))
    borders = np.zeros((2, num_cells, num_dims))
    borders[:, cells, np.arange(num_dims)] = matrix
    for border, reducer in zip(borders, (np.minimum, np.maximum)):
        reducer.at(border, (cells, np.arange(num_dims)), matrix)
    return _round_outwards(borders), cells


def _round_outwards(borders: np.ndarray) -> np.ndarray:
    """Downcast cell borders to float32, rounding outwards so that they still enclose all of their values."""
    directions = np.array([-np.inf, np.inf], np.float32)[:, None, None]
    with np.errstate(over="ignore"):
        downcast = borders.astype(np.float32)
        return np.where(
            downcast == borders, downcast, np.nextafter(downcast, directions)
        )


def _bounds_schema(number: str) -> pa.Schema:
    bound_type = pa.int64() if number == "bigint" else pa.float64()
    key_fields = dict.fromkeys([*_PAIR_KEYS, "first"], pa.int64())
    return pa.schema(
        key_fields | {"counts": pa.bool_(), "lower": bound_type, "upper": bound_type}
    )


def _compute_candidate_bounds(
    query_table: pa.Table, blocks: pa.Table, k: int, skip_own_id: bool, number: str
) -> Iterator[pa.RecordBatch]:
    """Yield score bounds for pairs not pruned within this stripe. Only pairs flagged ``counts`` can prune others."""
    queries = _to_matrix(query_table["embedding"])
    query_ids = query_table["vec_id"].to_numpy()
    top_k_lower = np.full((len(queries), k), -np.inf)
    candidates = []
    for block in blocks.to_batches(1):
        addresses, min_ids = (
            block[name].flatten().to_numpy() for name in ("address", "first")
        )
        cells = np.frombuffer(block["cells"][0].as_py(), np.uint8).reshape(
            len(min_ids), -1
        )
        borders = (
            np.frombuffer(block["borders"][0].as_py(), np.float32)
            .astype(float)
            .reshape(2, -1, cells.shape[1])
        )
        lower, upper = _compute_score_bounds(queries, borders, cells)
        if number == "bigint":
            lower, upper = np.ceil(lower).clip(_LEAST, _GREATEST), np.floor(upper).clip(
                _LEAST, _GREATEST
            )
        can_prune = (min_ids != query_ids[:, None]) | (not skip_own_id)
        top_k_lower = np.partition(
            np.hstack([top_k_lower, np.where(can_prune, lower, -np.inf)]), -k
        )[:, -k:]
        rows, columns = np.nonzero(
            (upper >= top_k_lower[:, :1])
            & ~_find_redundant_ties(lower, upper, min_ids, can_prune, top_k_lower)
        )
        pairs = (
            addresses[columns],
            min_ids[columns],
            *(matrix[rows, columns] for matrix in (can_prune, lower, upper)),
        )
        candidates.append((rows, *pairs))
    for rows, *metadata, lower, upper in candidates:
        bounds = [
            _to_int64_bounds(bound) if number == "bigint" else bound
            for bound in (lower, upper)
        ]
        pairs = pa.record_batch(
            [query_table["query"].to_numpy()[rows], *metadata, *bounds],
            _bounds_schema(number),
        )
        yield pairs.filter(upper >= top_k_lower[rows, 0])


def _find_redundant_ties(
    lower: np.ndarray,
    upper: np.ndarray,
    min_ids: np.ndarray,
    counts: np.ndarray,
    top_k_lower: np.ndarray,
) -> np.ndarray:
    """Flag pairs tied at the k-th best lower bound with at least k smaller ids. All-zero queries produce many."""
    order = np.argsort(min_ids)
    tied = (counts & (lower == upper) & (lower == top_k_lower[:, :1]))[:, order]
    return (
        (tied & (tied.cumsum(axis=1) > top_k_lower.shape[1]))[:, np.argsort(order)]
        if tied.any()
        else tied
    )


def _compute_score_bounds(
    queries: np.ndarray, borders: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the inner product of each query with each quantized vector."""
    num_dims = min(queries.shape[1], cells.shape[1])
    half_low, half_high = borders[:, cells[:, :num_dims], np.arange(num_dims)] / 2
    with np.errstate(over="ignore", invalid="ignore"):
        estimate = queries[:, :num_dims] @ (half_high + half_low).T
        margin = (
            np.abs(queries[:, :num_dims])
            @ (
                half_high
                - half_low
                + _ROUNDING_TOLERANCE * (np.abs(half_high) + np.abs(half_low))
            ).T
        )
        non_finite = ~np.isfinite(estimate + margin)
    estimate[non_finite], margin[non_finite] = 0, np.inf
    return estimate - margin, estimate + margin


def _to_int64_bounds(bounds: np.ndarray) -> np.ndarray:
    at_limit = bounds >= float(_GREATEST)
    return np.where(at_limit, _GREATEST, np.where(at_limit, 0, bounds).astype(np.int64))


def _inner_products(left: pa.Array, right: pa.Array) -> pa.Array:
    """Compute row-wise inner products, using Python integers where int64 could overflow. NaN becomes -inf."""
    lengths = [pc.list_value_length(side).to_numpy() for side in (left, right)]
    min_lengths = np.minimum(*lengths)
    offsets = sizes_to_offsets(min_lengths)
    positions = (
        concat_ranges(sizes_to_offsets(sizes)[:-1], min_lengths) for sizes in lengths
    )
    left_values, right_values = (
        side.flatten().to_numpy()[indices]
        for side, indices in zip((left, right), positions)
    )

    def sum_by_row(values: np.ndarray) -> np.ndarray:
        return np.where(
            min_lengths > 0, np.add.reduceat(np.append(values, 0), offsets[:-1]), 0
        )

    with np.errstate(over="ignore", invalid="ignore"):
        scores = sum_by_row(left_values * right_values)
    if scores.dtype.kind == "f":
        return pa.array(np.fmax(scores, -np.inf))
    for row in np.flatnonzero(
        sum_by_row(np.abs(left_values.astype(float) * right_values)) > 2.0**62
    ):
        exact_score = sum(
            map(
                mul,
                *(
                    side[offsets[row] : offsets[row + 1]].tolist()
                    for side in (left_values, right_values)
                ),
            )
        )
        scores[row] = min(max(exact_score, _LEAST), _GREATEST)
    return pa.array(scores)
