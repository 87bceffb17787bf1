"""Test top-k vector search against a brute-force reference."""

from itertools import zip_longest

import numpy as np
import pytest

from tests.llm.corpus import assert_query_matches_sql
from tests.support import assert_rows, measured
from townsift.llm import vector_search
from townsift.llm.vector_search import build_approximation_file, search_top_k
from townsift.sources.tables import create_local_table


def create_vectors_df(spark, rows, element_type="bigint"):
    schema = f"vec_id bigint, embedding array<{element_type}>, score string"
    return create_local_table(spark, [(*row, "extra") for row in rows], schema)


def reference_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.mark.parametrize("bits", [1, 6])
def test_handles_ties_duplicates_and_mixed_dimensions_across_tiles(
    spark, as_if_large, bits
):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 4, (300, 6)).tolist()))
    rows += [(n, [2, 2, 2, 0, 0, 1]) for n in range(300, 450)] + [
        (450, []),
        (460, [5] * 9),
        (470, [0] * 6),
        rows[7],
    ]
    queries = [row for row in rows if row[0] % 10 == 0]
    invalid_rows = [(500, None), (510, [1, None]), (None, [9] * 6)]
    index = build_approximation_file(
        create_vectors_df(spark, rows + invalid_rows).repartition(5), bits
    )
    result_df = search_top_k(
        index,
        create_vectors_df(spark, queries * 2 + invalid_rows),
        7,
        tile_queries=20,
        tile_components=1_000,
    )
    assert_rows(result_df, reference_top_k(rows, queries, 7))


def test_skips_non_finite_vectors_and_handles_fewer_than_k_rows(spark):
    rows = [
        (1, [0.5, -1.5]),
        (2, [2.0, 0.25]),
        (3, [float("nan"), 1.0]),
        (4, [1.0, float("-inf")]),
    ]
    vectors_df = create_vectors_df(spark, rows, "double")
    expected = [(1, 1, 1, 2.5), (1, 2, 2, 0.625), (2, 1, 2, 4.0625), (2, 2, 1, 0.625)]
    assert_rows(
        search_top_k(
            build_approximation_file(vectors_df), vectors_df, 5, skip_own_id=False
        ),
        expected,
    )


def test_empty_index_or_query_set_returns_no_rows(spark):
    empty_df = create_vectors_df(spark, [])
    single_row_df = create_vectors_df(spark, [(1, [1])])
    assert_rows(search_top_k(build_approximation_file(empty_df), single_row_df, 3), [])
    assert_rows(search_top_k(build_approximation_file(single_row_df), empty_df, 3), [])


def test_bounds_prune_most_exact_reads_and_pruned_vectors_are_not_shuffled(
    spark, as_if_large, monkeypatch
):
    rows = list(
        enumerate(
            np.random.default_rng(2).integers(-(10**8), 10**8, (20_000, 32)).tolist()
        )
    )
    index = build_approximation_file(create_vectors_df(spark, rows))
    original_exact_scores = vector_search._exact_scores
    pair_counts = []

    def spy_exact_scores(pairs, *args):
        pair_counts.append(pairs.count())
        return original_exact_scores(pairs, *args)

    monkeypatch.setattr(vector_search, "_exact_scores", spy_exact_scores)
    with measured(spark) as metrics:
        assert_rows(
            search_top_k(index, create_vectors_df(spark, rows[:1]), 10),
            reference_top_k(rows, rows[:1], 10),
        )
    assert (
        pair_counts[0] == 10
        and sum(pair_counts) <= 80
        and metrics["bytes"] < 2 * 32 * len(rows)
    )


def test_long_vector_does_not_pad_other_vectors(spark):
    rows = [*((n, [n % 7, -n]) for n in range(2_000)), (2_000, [1] * 200_000)]
    index = build_approximation_file(create_vectors_df(spark, rows))
    queries = rows[::100]
    assert index.cells.toArrow().nbytes < 20 * 200_000
    expected = reference_top_k(
        [(vec_id, vector[:2]) for vec_id, vector in rows],
        [(vec_id, vector[:2]) for vec_id, vector in queries],
        3,
    )
    assert_rows(search_top_k(index, create_vectors_df(spark, queries), 3), expected)


def test_large_integer_scores_are_exact_and_saturate_on_int64_overflow(spark):
    rows = [
        (1, [2**62, 2**62, 1]),
        (2, [2**62, -(2**62), 5]),
        (3, [4, 0, 0]),
        (4, [9, 0, 0]),
        (5, [-4, 0, 0]),
    ]
    rows += [(6, [1, 0, 0]), (7, [1, 0, 1])]
    result_df = search_top_k(
        build_approximation_file(create_vectors_df(spark, rows)),
        create_vectors_df(spark, rows[:1]),
        6,
    )
    expected_hits = [
        (3, 2**63 - 1),
        (4, 2**63 - 1),
        (7, 2**62 + 1),
        (6, 2**62),
        (2, 5),
        (5, -(2**63)),
    ]
    assert_rows(
        result_df, [(1, rank, *hit) for rank, hit in enumerate(expected_hits, 1)]
    )


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.1", "nearest_vectors")
