"""Compare the operators for large and skewed data with naive reference implementations."""

import random
from collections import Counter
from decimal import Decimal
from itertools import combinations, groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_rows,
    at,
    largest_partition_share,
    to_row_multiset,
    settings,
)
from townsift.operators import ordering
from townsift.operators.components import connected_groups
from townsift.operators.cover import greedy_cover
from townsift.operators.filters import exclude_values, filter_lines
from townsift.operators.fuzzy import match_nearest_names
from townsift.operators.history import build_version_history
from townsift.operators.similarity import generate_candidate_pairs, find_similar_sets
from townsift.operators.skew import ROWS_PER_SALT_SETTING, salted_join
from townsift.operators.summaries import decimal_quantiles, profile_text_columns
from townsift.sources.tables import create_local_table


@pytest.fixture
def chance():
    return random.Random(11)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, chance, how):
    keys = [None, None, 1, 1, 1, 1, 2, 2, *range(30)]
    left = create_local_table(
        spark,
        [(chance.choice(keys), chance.randrange(4)) for _ in range(200)],
        "key bigint, a int",
    )
    right = create_local_table(
        spark,
        [(1, "x"), (1, "y"), (None, "n"), (5, "z"), (99, "w")],
        "key int, b string",
    )
    assert_rows(salted_join(left, right, "key", how), left.join(right, "key", how))


@pytest.mark.parametrize("hot_key", [0, None])
def test_salted_join_distributes_hot_key_across_partitions(spark, as_if_large, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id"))
    left = spark.range(0, 40_000, numPartitions=8).withColumn("key", key)
    right = spark.range(40_000).select(F.col("id").alias("key"), F.lit("x").alias("b"))
    with settings(spark, {ROWS_PER_SALT_SETTING: "200"}):
        assert largest_partition_share(left.join(right, "key", "left")) > 0.5
        assert largest_partition_share(salted_join(left, right, "key", "left")) < 0.2


def test_row_numbers_are_consecutive_across_blocks(spark, as_if_large, chance):
    rows = [
        (chance.choice([None, 5, 5, 5, chance.randrange(99)]), i) for i in range(500)
    ]
    df = create_local_table(spark, rows, "value int, tie int")
    numbered_df = ordering.with_row_number(df, [F.desc_nulls_first("value"), "tie"])
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, -(row[0] or 0), row[1])
    )
    assert_rows(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_blocked_measures_match_native_window_functions(spark, as_if_large, chance):
    keys = ["hot"] * 9 + ["a", "b", "z"]
    rows = [
        (chance.choice(keys), time, chance.choice([None] * 60 + [1, 2]))
        for time in range(600)
    ]
    df = create_local_table(spark, rows, "key string, time int, value int")
    time, value = F.col("time"), F.col("value")
    sequences = ordering.BlockedSequences.sort(df, "key", [F.desc("time")])
    result = sequences.with_measures(
        total=ordering.running_sum(value),
        before=ordering.lag_value(time),
        after=ordering.lead_value(time),
        known=ordering.last_non_null(value),
        left=ordering.remaining_row_count(),
    )
    window = Window.partitionBy("key").orderBy(F.desc("time"))
    native_exprs = [
        F.sum(value),
        F.lag(time),
        F.lead(time),
        F.last(value, ignorenulls=True),
    ]
    remaining_count = F.row_number().over(Window.partitionBy("key").orderBy(time))
    assert (
        sequences.blocked.where("key = 'hot'")
        .select(ordering.BLOCK_COL)
        .distinct()
        .count()
        > 4
    )
    assert_rows(
        result.rows,
        df.select("*", *(expr.over(window) for expr in native_exprs), remaining_count),
    )


def test_version_history_collapses_consecutive_equal_states(spark, as_if_large, chance):
    states = ["a"] * 12 + ["b", None]
    rows = [
        (
            chance.choice("hhhhhxy"),
            at(hours=chance.randrange(5)),
            i,
            chance.choice(states),
        )
        for i in range(400)
    ]
    expected = []
    for key, key_rows in groupby(sorted(rows), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[3])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        expected += [
            (key, n, run[0][3], run[0][1], end, len(run))
            for n, (run, end) in enumerate(zip(runs, ends), 1)
        ]
    df = create_local_table(
        spark, rows, "key string, time timestamp, tie int, state string"
    )
    assert_rows(build_version_history(df, "key", ["state"], "time", ["tie"]), expected)


@pytest.mark.parametrize("finish_below", [0, 60, 10_000])
def test_connected_components_handle_long_chains_and_large_star_graphs(
    spark, chance, finish_below
):
    nodes = [f"{number:03d}" for number in chance.sample(range(1000), 400)]
    rows = [(nodes[n + step], f"chain {n}") for n in range(100) for step in (0, 1)]
    rows += [(node, "agent") for node in nodes[150:300]] * 2
    rows += [
        (
            chance.choice(nodes[295:]),
            chance.choice([None, f"link {chance.randrange(60)}"]),
        )
        for _ in range(200)
    ]
    components = {node: frozenset([node]) for node, _ in rows}
    for link in {link for _, link in rows} - {None}:
        merged = frozenset().union(
            *(components[node] for node, node_link in rows if node_link == link)
        )
        components.update(dict.fromkeys(merged, merged))
    df = create_local_table(spark, rows, "id string, address string")
    with settings(spark, {ROWS_PER_SALT_SETTING: "20"}):
        actual = connected_groups(
            df, "id", "address", finish_below, lowest=-F.col("id").cast("int")
        )
    assert_rows(
        actual,
        [
            (node, min(members), len(members), -int(max(members)))
            for node, members in components.items()
        ],
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize("reach", [1, 2])
def test_fuzzy_matching_agrees_with_brute_force_edit_distance(spark, chance, reach):
    def generate_words(count):
        return {
            "".join(chance.choices("abé😀", k=chance.randrange(11)))
            for _ in range(count)
        }

    texts = generate_words(500)
    names = generate_words(60)
    nearest = {
        text: max(names, key=lambda name: (-edit_distance(text, name), name))
        for text in texts
    }
    expected = [
        (text, name, edit_distance(text, name)) for text, name in nearest.items()
    ]
    lookup_df = create_local_table(spark, zip(names), "name string")
    actual = match_nearest_names(
        create_local_table(spark, zip(texts), "text string"),
        "text",
        lookup_df,
        "name",
        reach,
    )
    assert_rows(actual, [row for row in expected if row[2] <= reach])


def create_memberships_df(spark, sets):
    rows = [
        (set_id, str(member)) for set_id, members in sets.items() for member in members
    ]
    return create_local_table(spark, rows + rows[:50], "search bigint, job string")


@pytest.mark.parametrize(("shortlist", "steps"), [(2, 7), (18, 100)])
def test_greedy_set_cover_matches_sequential_reference(spark, chance, shortlist, steps):
    sets = {
        set_id: {0, *chance.sample(range(90), chance.randrange(9))}
        for set_id in range(50)
    }
    sets |= {50 + set_id: sets[set_id] for set_id in range(10)}
    universe, covered, expected = set().union(*sets.values()), set(), []
    while covered != universe and len(expected) < steps:
        best_id = min(sets, key=lambda set_id: (-len(sets[set_id] - covered), set_id))
        gain, covered = len(sets[best_id] - covered), covered | sets[best_id]
        expected.append(
            (
                len(expected) + 1,
                best_id,
                gain,
                len(covered),
                len(covered) / len(universe),
            )
        )
    assert_rows(
        greedy_cover(
            create_memberships_df(spark, sets), "search", "job", steps, shortlist
        ),
        expected,
    )


@pytest.mark.parametrize("crowded_above", [2, 100])
def test_similar_sets_have_high_recall_and_exact_jaccard_scores(
    spark, as_if_large, chance, monkeypatch, crowded_above
):
    monkeypatch.setattr("townsift.operators.similarity.CROWDED_ABOVE", crowded_above)
    pools = [
        range(start, start + chance.choice([5, 6, 9, 40]))
        for start in range(100, 4000, 100)
    ]
    sets = {
        set_id: {
            "promoted",
            *(job for job in chance.choice(pools) if chance.random() < 0.85),
        }
        for set_id in range(300)
    }
    eligible = {set_id: jobs for set_id, jobs in sets.items() if len(jobs) >= 5}
    jaccard = {
        (a, b): len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b])
        for a, b in combinations(eligible, 2)
    }
    expected_pairs = {pair for pair, similarity in jaccard.items() if similarity >= 0.7}
    actual = find_similar_sets(
        create_memberships_df(spark, sets), "search", "job"
    ).collect()
    pair_counts = Counter((a, b) for a, b, _ in actual)
    assert set(pair_counts.values()) == {1} and set(pair_counts) <= expected_pairs
    assert len(pair_counts) >= 0.98 * len(expected_pairs) > 300
    assert all(similarity == jaccard[a, b] for a, b, similarity in actual)


def test_members_shared_by_all_sets_do_not_cause_quadratic_candidate_pairs(spark):
    sets = {
        set_id: ["one", "two", "three", f"a{set_id // 2}", f"b{set_id // 2}"]
        for set_id in range(4_000)
    }
    members = (
        create_memberships_df(spark, sets)
        .distinct()
        .toDF("set", "member")
        .withColumn("size", F.lit(5))
    )
    pairs = {(row.a, row.b) for row in generate_candidate_pairs(members, 0.7).collect()}
    assert pairs >= {(set_id, set_id + 1) for set_id in range(0, 4_000, 2)}
    assert len(pairs) < 10 * len(sets)


def test_decimal_quantiles_return_input_values_beyond_double_precision(spark, chance):
    values_by_key = {
        "plain": [
            Decimal(chance.randrange(-(10**14), 10**14)).scaleb(-6)
            for _ in range(20_000)
        ],
        "huge": [
            10**21 + Decimal(chance.randrange(1000)).scaleb(-6) for _ in range(500)
        ],
        "single": [Decimal("9999999999999999999999.999999")],
    }
    rows = [
        (key, value) for key, values in values_by_key.items() for value in values
    ] + [("nothing", None), ("plain", None)]
    probabilities = {"p50": 0.5, "p99": 0.99}
    df = create_local_table(spark, rows, "key string, value decimal(28,6)")
    actual = decimal_quantiles(df, "key", "value", probabilities).collect()
    assert {row.key: row["count"] for row in actual} == {
        key: len(values) for key, values in values_by_key.items()
    }
    for row in actual:
        for name, probability in probabilities.items():
            values = values_by_key[row.key]
            assert row[name] in values
            assert sum(value < row[name] for value in values) <= (
                probability + 0.005
            ) * len(values)
            assert sum(value <= row[name] for value in values) >= (
                probability - 0.005
            ) * len(values)


def test_profile_distinguishes_nulls_from_empty_strings(spark):
    df = create_local_table(
        spark,
        [("", None), ("", None), ("😀😀", None), (None, None)],
        "a string, b string",
    )
    assert_rows(
        profile_text_columns(df), [("a", 4, 1, 2, 2, 2), ("b", 4, 4, 0, None, 0)]
    )


def test_exclude_values_is_case_sensitive_and_drops_nulls(spark):
    df = create_local_table(
        spark, zip(["Wales", "wales", "Wales*", "", None]), "city string"
    )
    assert_rows(exclude_values(df, "city", ["Wales"]), zip(["wales", "Wales*", ""]))


def test_filter_lines_checks_length_after_stripping_whitespace(spark):
    valid_line = "😀" * 60
    lines = [
        f"\xa0{valid_line}\x1c",
        " " + "x" * 59,
        "",
        "  #" + "x" * 70,
        "iPhone" + "x" * 70,
        "automobile" + "x" * 70,
    ]
    assert to_row_multiset(
        filter_lines(create_local_table(spark, zip(lines), "value string"), "value")
    ) == Counter([(valid_line,)])
