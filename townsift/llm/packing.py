"""Pack documents into few training sequences using three-dimensional best-fit decreasing bin packing.

A piece of n tokens uses n of a sequence's tokens, one document slot and n squared of its attention budget.
In order of decreasing length, each piece is assigned to the sequence it fits most tightly under all three limits
(Panigrahy et al., 2011). Pieces of equal length are interchangeable, so packing is planned on the length
histogram (Krell et al., 2021). The result is equivalent to a single pass over the whole corpus,
although each task sees only its own partition.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsift.llm.encoders import Encoder
from townsift.llm.rows import compute_arrow_column, shared, stored, unnest_rows
from townsift.llm.words import sizes_to_offsets, concat_ranges
from townsift.sources.tables import create_local_table

_ID_BYTES = 4


@dataclass(frozen=True)
class BestFitConfig:
    """Per-sequence limits, and the ``rule`` for choosing among the sequences with capacity for a piece.

    ``attention`` limits the sum of squared lengths. An omitted limit imposes no constraint. Capacity is normalised
    by the limits. The ``norm`` rule minimises the weighted norm of the capacity left after placement, and ``dot``
    the weighted dot product of the available capacity and the piece's demand. Ties go to the earlier sequence.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def __post_init__(self):
        if (
            self.rule not in ("norm", "dot")
            or self.limits.min() < 1
            or min(self.weights) < 0
        ):
            raise ValueError(f"not a usable way to pack: {self}")

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention capacity of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        return np.array(
            [
                self.tokens,
                documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    def slack(self, capacities: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a piece against each remaining capacity. A lower score means a tighter fit."""
        terms = (capacities - demand) / self.limits, (
            capacities - demand if self.rule == "norm" else demand
        ) / self.limits
        return (terms[0] * terms[1] * self.weights).sum(axis=-1)


class PlacementRun(NamedTuple):
    """A range of equal-length pieces assigned to consecutive sequences, ``each`` per sequence from ``offset``."""

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    each: int
    offset: int


def tokenize_and_split(
    docs: DataFrame, encoder: Encoder, end_id: int, max_tokens: int = 2048
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split only documents longer than ``max_tokens``.

    The output schema is ``(doc_id, piece, start, length, token_ids)``, with token ids as little-endian 32-bit
    integers. Every piece of a document except the first has ``max_tokens`` tokens. A null or empty text yields only
    ``end_id``, and a very long text is loaded in full by a single task. Null ids and duplicate rows are kept,
    and other columns are dropped.
    """
    broadcast_encoder = shared(docs.sparkSession, encoder)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        encoded = broadcast_encoder.value.encode(texts)
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        sizes = np.diff(offsets) + 1
        n_pieces = -(-sizes // max_tokens)
        piece_ends = np.repeat(
            sizes_to_offsets(sizes)[1:], n_pieces
        ) + max_tokens * concat_ranges(1 - n_pieces, n_pieces)
        buffers = [
            None,
            pa.py_buffer(np.append(0, piece_ends) * _ID_BYTES),
            pa.py_buffer(ids.astype("<u4")),
        ]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_ends), buffers
        ).cast(pa.binary())
        return pa.ListArray.from_arrays(sizes_to_offsets(n_pieces), pieces)

    df = docs.select(
        "doc_id",
        compute_arrow_column(encode_and_split, "array<binary>", "text").alias("parts"),
    )
    first_length, length = (
        (F.length(ids) / _ID_BYTES).cast("long")
        for ids in (F.get("parts", 0), "token_ids")
    )
    df = df.select("doc_id", first_length.alias("head"), "parts")
    df = df.select("doc_id", "head", F.posexplode("parts").alias("piece", "token_ids"))
    start = F.greatest(
        F.col("head") + (F.col("piece").cast("long") - 1) * max_tokens, F.lit(0)
    )
    return df.select(
        "doc_id", "piece", start.alias("start"), length.alias("length"), "token_ids"
    )


def pack_pieces(
    pieces: DataFrame, config: BestFitConfig = BestFitConfig()
) -> DataFrame:
    """Pack rows by ``length``, adding a ``sequence_id`` and the ``offset`` within it, both contiguous from 0.

    Output columns overwrite existing columns of the same name, and other columns are preserved. Duplicate rows are
    placed independently, and empty input gives empty output. A length that is null or does not fit an empty sequence
    raises an error. Only one count per length is collected, and the broadcast plan does not grow with the row count.
    """
    spark = pieces.sparkSession
    length = F.col("length")
    row_id = F.monotonically_increasing_id().alias("number")
    df = stored(
        pieces.select(
            F.struct("*").alias("row"), length.cast("long").alias("length"), row_id
        )
    )
    length_counts = dict(
        df.groupBy(F.when(length.between(1, config.tokens), length).otherwise(0))
        .count()
        .collect()
    )
    runs = create_local_table(
        spark,
        plan_packing(length_counts, config),
        ", ".join(f"{name} bigint" for name in PlacementRun._fields),
    )

    rank = F.col("rank")
    placements = _rank_within_length(df, length_counts).join(
        F.broadcast(runs), "length"
    )
    return unnest_rows(
        placements.where((rank >= F.col("first_rank")) & (rank < F.col("end_rank"))),
        sequence_id=F.col("first_sequence") + F.expr("(rank - first_rank) div each"),
        offset=F.col("offset") + (rank - F.col("first_rank")) % F.col("each") * length,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``doc_ids``, ``lengths`` and ``token_ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    boundary_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", *boundary_cols, token_ids.alias("token_ids"))
    )


def plan_packing(
    length_counts: Mapping[int, int], config: BestFitConfig
) -> Iterator[PlacementRun]:
    """Yield placements for a histogram of piece lengths, treating adjacent, identically filled sequences as a group.

    After a sequence receives a piece, the next piece of that length fits it even more tightly, so it is filled greedily.
    """
    # One row per group of open sequences: first sequence id, sequence count, and remaining capacity per sequence.
    groups = np.empty((0, 5), np.int64)
    n_sequences = 0
    for length, count in sorted(length_counts.items(), reverse=True):
        demand = np.array([length, 1, length**2])
        if length < 1 or (demand > config.limits).any():
            raise ValueError(f"a piece has no length or exceeds the limits of {config}")
        feasible = np.flatnonzero((groups[:, 2:] >= demand).all(axis=1))
        best_fit_order = iter(
            feasible[
                np.lexsort(
                    (groups[feasible, 0], config.slack(groups[feasible, 2:], demand))
                )
            ]
        )
        n_placed, new_groups = 0, []
        while n_placed < count:
            group_idx = next(best_fit_order, None)
            first_id, group_size, *capacity = (
                (n_sequences, count, *config.limits.tolist())
                if group_idx is None
                else groups[group_idx].tolist()
            )
            per_sequence = int((capacity // demand).min())
            run_size = min(count - n_placed, group_size * per_sequence)
            yield PlacementRun(
                length,
                n_placed,
                n_placed + run_size,
                first_id,
                per_sequence,
                config.tokens - capacity[0],
            )
            (n_full, remainder), n_used = divmod(run_size, per_sequence), -(
                -run_size // per_sequence
            )
            new_groups += [
                (first_id, n_full, *(capacity - per_sequence * demand)),
                (first_id + n_full, n_used - n_full, *(capacity - remainder * demand)),
            ]
            if group_idx is None:
                n_sequences += n_used
            else:
                groups[group_idx, :2] += (n_used, -n_used)
            n_placed += run_size
        groups = np.vstack([groups, *new_groups])
        groups = groups[groups[:, 1:].all(axis=1)]


def _rank_within_length(df: DataFrame, length_counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among the n rows of each length, salting so window partitions hold about sqrt(n)."""
    salt_counts = ((length, isqrt(count)) for length, count in length_counts.items())
    salt_lookup = F.broadcast(
        create_local_table(df.sparkSession, salt_counts, "length bigint, groups bigint")
    )
    salted = df.join(salt_lookup, "length").withColumn(
        "group", F.pmod(F.xxhash64("number"), "groups")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    group_offsets = (
        salted.groupBy("length", "group")
        .count()
        .select("length", "group", preceding_count.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("number")
    )
    ranked = salted.withColumn("place", local_rank).join(
        group_offsets, ["length", "group"]
    )
    return ranked.withColumn("rank", F.col("before") + F.col("place") - 1)
