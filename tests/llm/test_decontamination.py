"""Test the correctness and recall of benchmark leak detection against a brute-force edit distance reference."""

import random
import re
from collections import defaultdict
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_words,
    generate_text,
)
from tests.support import assert_rows, measured
from townsift.llm.decontamination import find_best_match, with_leaks
from townsift.llm.queries import benchmark_leaks, read_corpus_table
from townsift.sources.tables import create_local_table


def reference_best_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_word != word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def reference_leaks(texts, items):
    """Yield ``(text_idx, item_idx, edits)`` for each leak, using the edit distance matrix of every item-text pair."""
    vocab = defaultdict(lambda: len(vocab))
    lengths = [len(text) + 1 for text in texts]
    word_ids = np.array([vocab[word] for text in texts for word in (None, *text)])
    offsets = np.cumsum([0, *lengths[:-1]])
    # Make crossing a text boundary cost more than any match, so that alignments cannot span texts.
    positions = np.arange(len(word_ids)) + 10**6 * np.repeat(
        np.arange(len(texts)), lengths
    )
    for item_idx, item in enumerate(items):
        row = np.zeros(len(word_ids), int)
        for prefix_length, word in enumerate(item, 1):
            row[1:] = np.minimum(row[1:] + 1, row[:-1] + (word_ids[1:] != vocab[word]))
            row[offsets] = prefix_length
            row = np.minimum.accumulate(row - positions) + positions
        edits = np.minimum.reduceat(row, offsets)
        yield from (
            (text_idx, item_idx, edits[text_idx])
            for text_idx in np.flatnonzero(edits <= len(item) // 5)
        )


def collect_leaks(df):
    return {
        (row.doc_id, leak.item_id, leak.edits)
        for row in df.collect()
        for leak in row.leaks
    }


def detect_leaks(spark, texts, items):
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    return collect_leaks(
        with_leaks(create_corpus_df(spark, docs), create_benchmark_df(spark, benchmark))
    )


def apply_random_edits(words, num_edits, rng):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + 1] = rng.choice(
            [[], ["other"], ["other", words[position]]]
        )
    return words


def create_benchmark_df(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string")


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=70), st.text("abc", max_size=90))
def test_bit_parallel_alignment_matches_reference(pattern, text):
    assert find_best_match(list(pattern), list(text)) == reference_best_match(
        pattern, text
    )


def test_meets_target_recall_at_edit_limit_without_false_positives(spark):
    rng = random.Random(4)
    items = [generate_words(f"item {n}", 5 + n) for n in range(60)]
    injected = [
        (n, apply_random_edits(items[n], len(items[n]) // 5 + extra, rng))
        for n in range(60)
        for extra in [0] * 10 + [4]
    ]
    texts = [
        generate_words(rng.random(), n % 9)
        + words
        + generate_words(rng.random(), n % 4)
        for n, words in injected
    ]
    actual = detect_leaks(spark, texts, items)
    expected = set(reference_leaks(texts, items))
    assert all(
        reference_best_match(items[item_id], texts[doc_id])[0] == edits
        for doc_id, item_id, edits in actual
    )
    assert (
        actual <= expected
        and 600 <= len(expected) < len(injected)
        and len(actual) >= 0.99 * len(expected)
    )


def test_detects_leaks_with_contiguous_edits_at_any_position(spark):
    items, texts, cases = (
        [generate_words(f"item {n}", 10 + 2 * n) for n in range(60)],
        [],
        [],
    )
    for case in product(
        [0, 0.2, 0.5, 1], ["dropped", "replaced", "added"], [(0, 20), (20, 0), (0, 0)]
    ):
        relative_position, edit_type, (prefix_length, suffix_length) = case
        for item in items:
            num_edits, seed = len(item) // 5, len(texts)
            start = int(relative_position * (len(item) - num_edits))
            new_words = [
                f"x{seed}y{n}" for n in range(num_edits * (edit_type != "dropped"))
            ]
            edited_item = (
                item[:start]
                + new_words
                + item[start + num_edits * (edit_type != "added") :]
            )
            texts.append(
                generate_words(seed, prefix_length)
                + edited_item
                + generate_words(-seed - 1, suffix_length)
            )
        cases.append(case)
    texts += [item[len(item) // 10 : -(len(item) // 10)] for item in items]
    detected_cases = [
        doc_id // 60
        for doc_id, item_id, _ in detect_leaks(spark, texts, items)
        if doc_id % 60 == item_id
    ]
    recalls = {
        case: detected_cases.count(case_idx) / 60
        for case_idx, case in enumerate([*cases, "both ends dropped"])
    }
    assert not {case: recall for case, recall in recalls.items() if recall < 0.95}


def test_edit_limit_is_consistent_across_item_lengths(spark):
    items = [
        [f"w{length}x{n}" for n in range(length)]
        for length in (63, 64, 65, 128, 129, 1_000)
    ]
    min_match_lengths = [len(item) - len(item) // 5 for item in items]
    texts = [
        fragment
        for item, n in zip(items, min_match_lengths)
        for fragment in (item[:n], item[-n:], item[: n - 1], item[-n // 2 :])
    ]
    expected = {
        (4 * n + end, n, len(item) // 5)
        for n, item in enumerate(items)
        for end in (0, 1)
    }
    assert detect_leaks(spark, texts, items) == expected


def test_large_benchmark_does_not_add_corpus_scans(spark, as_if_large, tmp_path):
    docs = spark.range(500_000).selectExpr(
        "id AS doc_id", "if(id = 7, 'an item 42', '') AS text"
    )
    docs.write.parquet(f"{tmp_path}/docs")
    records_read = []
    for num_items in (100, 20_000):
        benchmark = create_benchmark_df(
            spark, [(n, f"an item {n}".ljust(500)) for n in range(num_items)]
        )
        with measured(spark) as metrics:
            result_df = with_leaks(spark.read.parquet(f"{tmp_path}/docs"), benchmark)
        assert collect_leaks(result_df.where("size(leaks) > 0")) == {(7, 42, 0)}
        records_read.append(metrics["read"])
    assert records_read[1] - records_read[0] < 500_000


def test_handles_edge_case_inputs_and_existing_leaks_column(spark, as_if_large):
    item = generate_text("item", 20)
    long_item = generate_words("long item", 150)
    items = [
        (1, item),
        (1, item),
        (2, " ".join(long_item)),
        (None, "天地玄黄宇宙洪荒"),
        (3, None),
        (4, ""),
        (5, "?!"),
    ]
    expected_leaks = {
        (1, f"{generate_text(1, 25_000)} {item}"): [(1, 20, 0, 25_020)],
        (2, item.upper().replace(" ", "!!\n")): [(1, 20, 0, 20)],
        (None, " ".join(long_item[:70] + long_item[72:])): [(2, 150, 2, 148)],
        (3, "曰:天地玄黄,宇宙洪荒。"): [(None, 8, 0, 9)],
    }
    split_item_rows = [
        (4, " ".join(item.split()[:10])),
        (5, " ".join(item.split()[10:])),
    ]
    rows = [*expected_leaks, *expected_leaks, *split_item_rows, *make_edge_case_rows()]
    result_df = with_leaks(
        create_corpus_df(spark, rows).selectExpr("*", "1 AS leaks"),
        create_benchmark_df(spark, items),
    )
    assert_rows(
        check_and_drop_extra_columns(result_df),
        [(*row, expected_leaks.get(row, [])) for row in rows],
    )


def test_handles_empty_tables_and_null_text(spark):
    assert_rows(
        with_leaks(
            create_corpus_df(spark, []), create_benchmark_df(spark, [(1, "a b")])
        ),
        [],
    )
    assert_rows(
        with_leaks(
            create_corpus_df(spark, [(1, "a b")]), create_benchmark_df(spark, [])
        ).select("leaks"),
        [([],)],
    )
    assert_rows(
        with_leaks(
            create_corpus_df(spark, [(1, None)]), create_benchmark_df(spark, [(1, "a")])
        ).select("leaks"),
        [([],)],
    )


def test_query_matches_brute_force_reference(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    docs, items = (
        read_corpus_table(spark, sf_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    word_lists = (
        [re.findall(r"[^\W_]+", row.text.casefold()) for row in rows]
        for rows in (docs, items)
    )
    expected = {
        (docs[doc_idx].doc_id, items[item_idx].item_id, edits)
        for doc_idx, item_idx, edits in reference_leaks(*word_lists)
    }
    assert (
        collect_leaks(benchmark_leaks(spark, sf_dir)) == expected and len(expected) > 10
    )
