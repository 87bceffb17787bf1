"""Test near-duplicate grouping against a brute-force pairwise Jaccard comparison of shingle sets."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_query_matches_sql,
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
    generate_words,
    generate_text,
)
from tests.support import assert_rows, measured
from townsift.llm import near_dedup
from townsift.llm.minhash import MinHashConfig
from townsift.llm.near_dedup import drop_near_duplicates, with_duplicate_groups


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{idx} for idx in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if (
            overlap
            and 4 * overlap
            >= 3 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
            and groups[a] is not groups[b]
        ):
            merged = groups[a] | groups[b]
            for idx in merged:
                groups[idx] = merged
    for (doc_id, text), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min({rows[idx][0] for idx in group} - {None}, default=None)
        yield doc_id, text, len(shingles), min_doc_id, doc_id == min_doc_id


def family(seed, count, num_words=70, edit_limit=4):
    rng = random.Random(seed)
    base_words = generate_words(seed, num_words)
    for _ in range(count):
        variant = base_words[: num_words - rng.randrange(4)]
        for _ in range(rng.randrange(edit_limit)):
            variant[rng.randrange(0, len(variant), 9)] = rng.choice(["x", "y"])
        yield " ".join(variant)


@pytest.mark.parametrize("tile_shingles", [1_500, 250_000])
def test_groups_match_reference_for_clusters_chains_and_threshold_pairs(
    spark, as_if_large, tile_shingles
):
    chain_words = generate_words("chain", 400)
    unique_words = [f"w{n}" for n in range(45)]
    texts = [
        *family("large", 90),
        *family("small", 6),
        *(" ".join(chain_words[n : n + 70]) for n in range(0, 330, 8)),
    ]
    texts += [
        " ".join(unique_words[:44]),
        " ".join(unique_words[:34]),
        "-".join(unique_words),
        " ".join(unique_words[12:]),
    ]
    texts += [
        generate_text("template", 64)
        + "".join(f" {n % 20}.{k}" for k in range(3 + n // 3))
        for n in range(60)
    ]
    texts += [
        "Two Words",
        "two\nWORDS ",
        "two words more",
        "É",
        "é",
        "",
        "",
        *["copy " * 9] * 40,
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, "TWO words")]
    result_df = with_duplicate_groups(
        create_corpus_df(spark, rows), tile_shingles=tile_shingles
    )
    assert_rows(
        check_and_drop_extra_columns(result_df), reference_duplicate_groups(rows)
    )


def test_keeps_exactly_one_row_per_group(spark):
    text = generate_text("text", 100)
    expected = [(1, text), (None, "no id"), (5, None), (6, None), (7, "")]
    rows = [*expected, (1, text), (2, text + " more"), (None, text), (None, "no id")]
    assert_rows(
        check_and_drop_extra_columns(
            drop_near_duplicates(create_corpus_df(spark, rows))
        ),
        expected,
    )


def test_large_clusters_and_shared_templates_avoid_quadratic_shuffle(spark):
    near_duplicates = [
        (n, f"{generate_text('page', 60)} number {n}") for n in range(1_500)
    ]
    template_pages = [
        (n, generate_text("template", 104) + "".join(f" {n}.{k}" for k in range(22)))
        for n in range(1_500, 3_000)
    ]
    with measured(spark) as metrics:
        result_df = with_duplicate_groups(
            create_corpus_df(spark, near_duplicates + template_pages),
            tile_shingles=2_000,
        )
        assert_rows(
            result_df.select("doc_id", "component_id"),
            [(n, n * (n >= 1_500)) for n in range(3_000)],
        )
    assert metrics["shuffled"] < 300 * 3_000


def generate_boilerplate_pages(num_pages, template_words):
    rng = random.Random(num_pages)
    for doc_id in range(num_pages):
        paragraphs = (generate_text(f"stock {n}", 30) for n in rng.sample(range(60), 4))
        yield doc_id, " ".join([generate_text("template", template_words), *paragraphs])


@pytest.mark.parametrize("template_words", [60, 200])
def test_boilerplate_pages_fetch_few_shingle_sets(spark, monkeypatch, template_words):
    original_narrowed = near_dedup.narrowed
    fetch_counts = []
    shuffle_bytes = []

    def track_fetches(df, keys_df, join_key):
        if "parities" in df.columns:
            fetch_counts.append(keys_df.count())
        return original_narrowed(df, keys_df, join_key)

    monkeypatch.setattr(near_dedup, "narrowed", track_fetches)
    for num_pages in (300, 600):
        rows = list(generate_boilerplate_pages(num_pages, template_words))
        with measured(spark) as metrics:
            assert_rows(
                check_and_drop_extra_columns(
                    with_duplicate_groups(create_corpus_df(spark, rows))
                ),
                reference_duplicate_groups(rows),
            )
        shuffle_bytes.append(metrics["bytes"])
    assert shuffle_bytes[1] <= 2.5 * shuffle_bytes[0] and sum(fetch_counts) < 900


def test_groups_duplicates_not_connected_through_a_leader(spark, monkeypatch):
    original_with_leaders = near_dedup._with_leaders
    unrelated_leader_cols = {
        "leader": F.lit(-1).cast("long"),
        "length": F.col("length") + 1,
    }
    monkeypatch.setattr(
        near_dedup,
        "_with_leaders",
        lambda prefix_df: original_with_leaders(prefix_df).withColumns(
            unrelated_leader_cols
        ),
    )
    base_words = generate_words("base", 100)
    rows = list(
        enumerate(
            " ".join(base_words + [f"{n // 8}.{k}" for k in range(14)] + [str(n)])
            for n in range(24)
        )
    )
    assert_rows(
        check_and_drop_extra_columns(
            with_duplicate_groups(create_corpus_df(spark, rows))
        ),
        reference_duplicate_groups(rows),
    )


def test_minhash_collisions_are_binomial_and_exceed_match_threshold():
    config = MinHashConfig()
    texts = [
        " ".join(f"{n}.{word}" for word in range(length))
        for n in range(400)
        for length in (34, 44)
    ]
    signatures = config.signatures(config.shingle_sets(pa.array(texts)))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(
        96, abs=1
    ) and collisions.var() == pytest.approx(24, rel=0.25)
    assert 64 < config.matches < collisions.min()


def test_handles_empty_input(spark):
    assert_rows(with_duplicate_groups(create_corpus_df(spark, [])), [])


def test_query_matches_reference_sql(spark, data_root):
    assert_query_matches_sql(spark, data_root / "sf0.01", "near_duplicate_groups")
