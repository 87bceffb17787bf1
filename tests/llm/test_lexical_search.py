"""Test BM25 rankings against a brute-force reference that scores every item-document pair."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_query_matches_sql,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows
from townsift.llm.dual_tree import TopKSearch, SparseRows, Tree
from townsift.llm.lexical_search import search_top_k_documents
from townsift.llm.words import sizes_to_offsets


def count_terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_top_k(rows, items, k):
    docs = [(doc_id, count_terms(text)) for doc_id, text in rows if count_terms(text)]
    doc_freqs = Counter(term for _, terms in docs for term in terms)
    total_terms = sum(terms.total() for _, terms in docs)

    def score(query_terms, terms):
        length_norm = 25 + 75 * terms.total() * len(docs) // total_terms
        idf = {
            term: floor(1000 * log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            for term in query_terms & terms
        }
        return sum(
            query_terms[t]
            * w
            * (10**9 * terms[t] // (1000 * terms[t] + 8 * length_norm))
            for t, w in idf.items()
        )

    for item_id, query_terms in (
        (item_id, count_terms(text)) for item_id, text in set(items)
    ):
        top_k = sorted(
            (-score(query_terms, terms), doc_id is None, doc_id or 0, doc_id)
            for doc_id, terms in docs
        )[:k]
        yield from (
            (item_id, rank, hit[-1], -hit[0])
            for rank, hit in enumerate(top_k, 1)
            if hit[0]
        )


def create_items_df(spark, rows):
    return create_corpus_df(spark, rows).withColumnRenamed("doc_id", "item_id")


def to_sparse_rows(matrix):
    return SparseRows(
        sizes_to_offsets(np.count_nonzero(matrix, axis=1)),
        matrix.nonzero()[1],
        matrix[matrix > 0],
    )


def generate_topic_vectors(rng, count):
    """Generate sparse vectors, each with its nonzero values confined to one of four column ranges."""
    values = rng.integers(1, 4, (count, 200)) * (
        rng.random((count, 200)) < 1 / (1 + np.arange(200) % 50)
    )
    return values * (np.arange(200) // 50 == rng.integers(4, size=(count, 1)))


@pytest.mark.parametrize(
    "tiles", [{}, {"tile_item_bytes": 20_000, "tile_postings": 1_000}]
)
def test_handles_edge_cases_ties_and_duplicates_across_batches(
    spark, as_if_large, tiles
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n % 50)) for n in range(200)),
        *((n, "Ba-KE_mi É") for n in range(300, 400)),
    ]
    rows += [(None, "ba ke mi É"), (401, "!?"), (402, "é 中文")]
    items = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(25)),
        (30, "É"),
        (31, "mi MI mi ke"),
        (32, "unheard"),
    ]
    result_df = search_top_k_documents(
        create_corpus_df(spark, rows).repartition(17),
        create_items_df(spark, items),
        k=4,
        **tiles,
    )
    assert_rows(result_df, reference_bm25_top_k(rows, items, 4))


def test_term_present_in_all_documents_scores_zero(spark):
    rows = [(n, "same" if n else "same rare") for n in range(600)]
    items = [(1, "same"), (2, "same rare")]
    result_df = search_top_k_documents(
        create_corpus_df(spark, rows), create_items_df(spark, items)
    )
    assert_rows(result_df, reference_bm25_top_k(rows, items, 10))
    assert_rows(result_df.select("item_id", "doc_id"), [(2, 0)])


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])]
)
def test_empty_corpus_or_items_returns_no_results(spark, rows, items):
    assert_rows(
        search_top_k_documents(
            create_corpus_df(spark, rows), create_items_df(spark, items)
        ),
        [],
    )


def test_tree_nodes_store_elementwise_max_of_leaves():
    matrix = generate_topic_vectors(np.random.default_rng(0), 100)
    tree = Tree(to_sparse_rows(matrix), 200, 3)
    for height, level in enumerate(tree.levels):
        expected = to_sparse_rows(
            np.maximum.reduceat(matrix[tree.order], np.arange(0, 100, 3**height))
        )
        assert all(map(np.array_equal, vars(level).values(), vars(expected).values()))


def test_pruning_skips_most_pairs_and_returns_exact_top_k():
    rng = np.random.default_rng(1)
    items = generate_topic_vectors(rng, 150)
    documents = generate_topic_vectors(rng, 20_000)
    search = TopKSearch(to_sparse_rows(items), 200, 3, np.ones(150, np.int64))
    for ids in np.split(rng.permutation(20_000), 2):
        search.add(to_sparse_rows(documents[ids]), ids)
    scores = items @ documents.T
    top_k = np.argsort(-scores, kind="stable")[:, :3]
    assert set(zip(*search.hits())) == {
        (item, doc, scores[item, doc]) for item in range(150) for doc in top_k[item]
    }
    assert search.scored < 0.25 * scores.size


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.01", "ranked_documents")
