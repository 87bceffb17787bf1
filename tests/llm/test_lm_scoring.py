"""Test cross-entropy scoring against pure-Python reference n-gram models."""

from collections import Counter, defaultdict
from math import log2
from statistics import mean
from zlib import crc32

import numpy as np
import pytest

from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_text
from tests.llm.test_bpe import reference_token_ids
from tests.support import assert_rows
from townsift.llm.lm_scoring import DISCOUNT, FOLDS, compute_cross_entropy_difference
from townsift.llm.queries import (
    load_byte_bpe,
    read_corpus_table,
    quality_loss_differences,
)


def get_fold(text):
    return crc32((text or "").encode()) % FOLDS


def reference_scores(rows, target_texts, order):
    vocab = {
        token
        for token, count in Counter(
            t for text in target_texts for t in reference_token_ids(text)
        ).items()
        if count >= 2
    }

    def get_ngrams(text):
        symbols = ["beginning"] * (order - 1) + [
            token if token in vocab else "unknown"
            for token in reference_token_ids(text)
        ]
        return list(zip(*(symbols[shift:] for shift in range(order))))

    def build_loss_fn(texts, held_out_fold):
        counts_by_context = defaultdict(Counter)
        for ngram in (
            ngram
            for text in texts
            if get_fold(text) != held_out_fold
            for ngram in get_ngrams(text)
        ):
            for start in range(order):
                counts_by_context[ngram[start:-1]][ngram[-1]] += 1

        def get_probability(ngram):
            if not ngram:
                return 1 / (len(vocab) + 1)
            counts = counts_by_context[ngram[:-1]]
            lower_order_prob = get_probability(ngram[1:])
            smoothed_count = (
                max(counts[ngram[-1]] - DISCOUNT, 0)
                + DISCOUNT * len(counts) * lower_order_prob
            )
            return smoothed_count / counts.total() if counts else lower_order_prob

        return lambda text: (
            mean(-log2(get_probability(ngram)) for ngram in get_ngrams(text))
            if text
            else None
        )

    loss_fns = [
        [
            build_loss_fn(texts, fold)
            for texts in (target_texts, [text for _, text in rows])
        ]
        for fold in range(FOLDS)
    ]
    for doc_id, text in rows:
        target_loss, corpus_loss = (
            loss_fn(text) for loss_fn in loss_fns[get_fold(text)]
        )
        yield doc_id, len(reference_token_ids(text)), target_loss, corpus_loss, (
            target_loss - corpus_loss if text else None
        )


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: (str(row[0]), row[1], row[2] or 0))


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_on_edge_case_rows_across_blocks(
    spark, as_if_large, order
):
    target_texts = [*(generate_text(f"target {n}", 50) for n in range(20)), None, ""]
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(30)),
        *[(40, "$$$ buy now !!!")] * 15,
    ]
    result_df = compute_cross_entropy_difference(
        create_corpus_df(spark, rows),
        create_corpus_df(spark, enumerate(target_texts)),
        load_byte_bpe(),
        order,
        2,
        500,
    )
    for actual, expected in zip(
        sort_rows(result_df.collect()),
        sort_rows(reference_scores(rows, target_texts, order)),
        strict=True,
    ):
        assert actual == pytest.approx(expected)


def test_accepts_target_specified_by_doc_ids(spark):
    rows = [(n, generate_text(n, 30)) for n in range(12)] + [(None, "no id")]
    target_ids_df = create_corpus_df(
        spark, [*rows[:4], *rows[:2], (None, ""), (99, "")]
    ).select("doc_id")
    actual = compute_cross_entropy_difference(
        create_corpus_df(spark, rows), target_ids_df, load_byte_bpe()
    ).collect()
    expected = reference_scores(rows, [text for _, text in rows[:4]], 2)
    assert sort_rows(actual) == list(map(pytest.approx, sort_rows(expected)))


def test_handles_empty_tables(spark):
    docs = create_corpus_df(spark, [(1, "a b c"), (2, None)])
    empty_df = create_corpus_df(spark, [])
    assert_rows(compute_cross_entropy_difference(empty_df, docs, load_byte_bpe()), [])
    assert_rows(
        compute_cross_entropy_difference(docs, empty_df, load_byte_bpe()).select(
            "doc_id", "score"
        ),
        [(1, 0.0), (2, None)],
    )


def test_query_ranks_high_quality_documents_first(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    rows = (
        quality_loss_differences(spark, sf_dir)
        .join(read_corpus_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    high_quality_scores, low_quality_scores = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert mean(a < b for a in high_quality_scores for b in low_quality_scores) > 0.9


def test_high_quality_documents_rank_first_regardless_of_target_membership(
    spark, data_root
):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    target_ids_df = labels.where("quality = 1 and doc_id % 2 = 0").select("doc_id")
    scored = (
        compute_cross_entropy_difference(docs, target_ids_df, load_byte_bpe())
        .join(labels, "doc_id")
        .where("n_tokens > 0")
        .toPandas()
    )
    high_quality, low_quality = (scored[scored.quality == label] for label in (1, 0))
    target_scores, held_out_scores = (
        high_quality.score[high_quality.doc_id % 2 == parity].to_numpy()
        for parity in (0, 1)
    )
    assert np.less.outer(held_out_scores, low_quality.score.to_numpy()).mean() > 0.8
    assert 0.45 <= np.less.outer(target_scores, held_out_scores).mean() <= 0.55
