"""Test sequence packing against a naive best-fit reference and the tokenizers library."""

import random
from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_text,
)
from tests.llm.test_bpe import reference_token_ids
from tests.support import assert_rows, largest_partition_share
from townsift.llm.packing import (
    BestFitConfig,
    pack_pieces,
    plan_packing,
    assemble_sequences,
    tokenize_and_split,
)
from townsift.llm.queries import load_byte_bpe, read_corpus_table, packed_pieces

PACKING_CONFIGS = [
    BestFitConfig(64),
    BestFitConfig(64, documents=4, attention=2048, weights=(1, 1, 1)),
    BestFitConfig(64, documents=8, attention=2048, weights=(1, 2, 4), rule="dot"),
]


def reference_packing(lengths, config):
    """Return the piece lengths in each sequence using brute-force best-fit decreasing."""
    sequences, limits = [], config.limits.tolist()
    for length in sorted(lengths, reverse=True):
        demand, candidates = (length, 1, length**2), []
        for sequence_id, sequence in enumerate(sequences):
            loads = (
                sum(sequence) + length,
                len(sequence) + 1,
                sum(n**2 for n in sequence) + length**2,
            )
            remaining = [limit - load for limit, load in zip(limits, loads)]
            if min(remaining) >= 0:
                terms = zip(
                    config.weights,
                    remaining,
                    remaining if config.rule == "norm" else demand,
                    limits,
                )
                candidates.append(
                    (
                        sum(weight * a * b / limit**2 for weight, a, b, limit in terms),
                        sequence_id,
                    )
                )
        (
            sequences[min(candidates)[1]].append(length)
            if candidates
            else sequences.append([length])
        )
    return sequences


def get_sequence_lengths(rows):
    """Return the piece lengths in each sequence, checking that sequences and offsets are contiguous."""
    lengths_by_sequence = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sum(lengths_by_sequence[row["sequence_id"]])
        lengths_by_sequence[row["sequence_id"]].append(row["length"])
    return [
        lengths_by_sequence[sequence_id]
        for sequence_id in range(len(lengths_by_sequence))
    ]


def reference_token_pieces(doc_id, text, max_tokens):
    token_ids = np.array([*reference_token_ids(text), 0], "<u4")
    for piece_index, end in enumerate(
        range((len(token_ids) - 1) % max_tokens + 1, len(token_ids) + 1, max_tokens)
    ):
        start = max(end - max_tokens, 0)
        yield doc_id, piece_index, start, end - start, token_ids[start:end].tobytes()


@pytest.mark.parametrize("fit", PACKING_CONFIGS)
@pytest.mark.parametrize("seed", range(10))
def test_histogram_plan_matches_reference_packing(fit, seed):
    rng = random.Random(seed)
    lengths = [
        min(45, 1 + int(rng.expovariate(1 / (3 + 3 * seed)))) for _ in range(300)
    ]
    rows = [
        {
            "length": run.length,
            "sequence_id": run.first_sequence + sequence_index,
            "offset": run.offset + slot * run.length,
        }
        for run in plan_packing(Counter(lengths), fit)
        for sequence_index, slot in (
            divmod(rank, run.each) for rank in range(run.end_rank - run.first_rank)
        )
    ]
    assert get_sequence_lengths(rows) == reference_packing(lengths, fit)


@pytest.mark.parametrize("fit", PACKING_CONFIGS[:2])
def test_skewed_lengths_are_spread_across_partitions_and_match_reference(
    spark, as_if_large, fit
):
    rows = [*((1 + n % 45, "x") for n in range(300)), *[(17, "x")] * 300]
    pieces_df = create_corpus_df(spark, rows).withColumnsRenamed(
        {"doc_id": "length", "text": "offset"}
    )
    packed_df = pack_pieces(pieces_df, fit)
    assert get_sequence_lengths(
        check_and_drop_extra_columns(packed_df).to_pylist()
    ) == reference_packing([length for length, _ in rows], fit)
    assert largest_partition_share(packed_df.where("offset >= 0")) < 0.3


def test_plan_size_is_bounded_for_large_corpus():
    runs = list(
        plan_packing(
            {length: 10**12 // length for length in range(1, 2049)}, BestFitConfig()
        )
    )
    assert len(runs) < 10_000


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        *make_edge_case_rows(),
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
        *((n, generate_text(n, n)) for n in range(40)),
    ]
    expected = [piece for row in rows for piece in reference_token_pieces(*row, 64)]
    packed_df = pack_pieces(
        tokenize_and_split(
            create_corpus_df(spark, rows), load_byte_bpe(), end_id=0, max_tokens=64
        ),
        BestFitConfig(64),
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    unpacked = Counter(
        (doc_id, bytes(row.token_ids[4 * (end - length) : 4 * end]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            row.doc_ids, row.lengths, accumulate(row.lengths)
        )
    )
    assert unpacked == Counter((piece[0], piece[-1]) for piece in expected)


@pytest.mark.parametrize("length", [None, 0, 46, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="limits"):
        pack_pieces(
            create_corpus_df(spark, [(length, "x")]).withColumnRenamed(
                "doc_id", "length"
            ),
            PACKING_CONFIGS[1],
        )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        assemble_sequences(
            pack_pieces(
                tokenize_and_split(
                    create_corpus_df(spark, []), load_byte_bpe(), end_id=0
                )
            )
        ),
        [],
    )


def test_query_matches_reference_tokens_and_packs_near_optimally(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    actual = packed_pieces(spark, data_dir).toArrow()
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    expected = [
        (*piece[:-1], crc32(piece[-1]))
        for doc in docs
        for piece in reference_token_pieces(doc.doc_id, doc.text, 2048)
    ]
    assert_rows(actual.drop_columns(["sequence_id", "offset"]), expected)
    token_counts = list(map(sum, get_sequence_lengths(actual.to_pylist())))
    assert max(token_counts) <= 2048 and len(token_counts) <= 1.005 * ceil(
        sum(token_counts) / 2048
    )
