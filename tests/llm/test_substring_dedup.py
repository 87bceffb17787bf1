"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tests.llm.corpus import (
    assert_query_matches_sql,
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_words,
    split_words,
)
from tests.support import assert_rows
from townsift.llm.substring_dedup import DifferenceCover, remove_duplicate_substrings


def reference_substring_dedup(rows, window):
    seen, retained_words = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_positions.update(
                range(start, start + window) if ngram in seen else ()
            )
            seen.add(ngram)
        retained_words[doc_id, text] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return [
        (
            row[0],
            len(split_words(row[1])),
            len(split_words(row[1])) - len(retained_words[row]),
            retained_words[row],
        )
        for row in rows
    ]


@pytest.mark.parametrize(
    ("window", "cover"), [(20, DifferenceCover()), (7, DifferenceCover(7, (0, 1, 3)))]
)
def test_removes_duplicates_at_every_alignment_unless_shorter_than_window(
    spark, as_if_large, window, cover
):
    rng, texts = random.Random(3), []
    for first_offset in range(cover.period):
        for second_offset in range(cover.period):
            passage = generate_words(
                f"{first_offset} {second_offset}",
                window - ((first_offset + second_offset) % 5 == 0),
            )
            for offset in (first_offset, second_offset):
                texts.append(
                    generate_words(rng.random(), offset)
                    + passage
                    + generate_words(rng.random(), offset % 2)
                )
    shared_words = generate_words("common", 60)
    texts += [
        shared_words[rng.randrange(30) : rng.randrange(30, 61)] + generate_words(n, 3)
        for n in range(60)
    ]
    texts += [rng.choices("ab", weights=[9, 1], k=80) for _ in range(10)] + [
        ["same"] * 100,
        shared_words * 3,
    ]
    texts += [generate_words("copied", 50), generate_words("short", window - 1)] * 40
    rows = [
        (n, rng.choice([" ", "\n", " \t"]).join(words)) for n, words in enumerate(texts)
    ]
    rows += [*make_edge_case_rows(), (None, " ".join(shared_words))]

    actual = check_and_drop_extra_columns(
        remove_duplicate_substrings(create_corpus_df(spark, rows), window, cover)
    ).to_pylist()
    actual = [
        (row["doc_id"], row["n_words"], row["n_removed"], split_words(row["text"]))
        for row in actual
    ]
    assert sorted(actual, key=str) == sorted(
        reference_substring_dedup(rows, window), key=str
    )


def test_preserves_whitespace_and_reports_removed_spans(spark):
    passage = " ".join(generate_words("passage", 20))
    rows = [(1, passage), (2, f" é\n\n{passage}  z\t{passage}"), (3, None)]
    expected = [
        (1, passage, 20, 0, []),
        (2, " é\n\nz\t", 42, 40, [(1, 21), (22, 42)]),
        (3, None, 0, 0, []),
    ]
    assert_rows(
        check_and_drop_extra_columns(
            remove_duplicate_substrings(
                create_corpus_df(spark, rows).selectExpr("*", "-1 AS n_words")
            )
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_duplicate_substrings(create_corpus_df(spark, [])), [])


def test_rejects_invalid_difference_cover():
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(13, (0, 1, 2, 3))


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.01", "repeated_passages")
