"""Test each dictionary lookup strategy against a brute-force comparison of every text with every term."""

import random
import re
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    largest_partition_share,
    measured,
    settings,
    table,
)
from tests.test_functions import AMOUNTS, MALFORMED, TOO_LARGE
from townsift.operators import lookup
from townsift.operators.lookup import Dictionary, tag_by_dictionary
from townsift.operators.skew import ROWS_PER_SALT_SETTING
from townsift.plans.project import (
    ADDRESSES_VIEW,
    RAW_ADDRESSES,
    RAW_CITIES,
    SpendProject,
)
from townsift.queries import all_queries
from townsift.sources.tables import create_local_table

LOOKUP_STRATEGIES = {
    "all compiled": {"MAX_COMPILED_PATTERNS": 1_000},
    "patterns joined": {"MAX_COMPILED_PATTERNS": 2},
    "plain terms joined": {"MAX_COMPILED_TERMS": 2, "MAX_COMPILED_PATTERNS": 1_000},
    "all joined": {"MAX_COMPILED_LENGTH": 2},
}


def matches(text, term):
    wildcards = {"%": ".*", "_": "."}
    parts = (
        wildcards.get(part) or re.escape(part[-1])
        for part in re.findall(r"(?s)\\.|.", f"\n{term},")
    )
    return text is not None and re.search("".join(parts), text, re.DOTALL) is not None


@pytest.fixture(params=LOOKUP_STRATEGIES)
def any_way(request, monkeypatch):
    for limit, value in LOOKUP_STRATEGIES[request.param].items():
        monkeypatch.setattr(lookup, limit, value)


@pytest.fixture(scope="module")
def terms_and_texts():
    rng = random.Random(5)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randrange(max_length + 1)))

    terms = [random_string("AB. (😀", 3) for _ in range(50)] + [
        random_string("AAB%_\\,\n", 4) for _ in range(50)
    ]
    terms += [
        "A LONG NAME WITH_ONE GAP IN ITS MIDDLE",
        "%ENDS WITH THESE WORDS",
        r"\\Q%\\E$1",
        None,
    ]
    texts = [random_string("AAB. (😀%_\\,,\n\n", 14) for _ in range(300)]
    texts += [
        "x\nA LONG NAME WITH\nONE GAP IN ITS MIDDLE,",
        "x" * 9_000 + "\nIT ENDS WITH THESE WORDS,",
        None,
    ]
    texts += ["\n\\Q and \\E$1,", "\nQ and E$1,"]
    return terms, texts + texts[:20]


def test_line_matches_agree_with_brute_force(spark, any_way, terms_and_texts):
    terms, texts = terms_and_texts
    dictionary = Dictionary(
        create_local_table(spark, zip(terms), "term string"), "term"
    )
    matches_df = dictionary.with_line_matches(
        create_local_table(spark, zip(texts), "text string"), F.col("text"), "found"
    )
    distinct_terms = sorted(set(terms) - {None})
    expected = [
        (text, [term for term in distinct_terms if matches(text, term)])
        for text in texts
    ]
    assert_rows(matches_df.select("text", F.sort_array("found")), expected)


def test_many_wildcards_do_not_cause_catastrophic_backtracking(spark):
    lines = "\nA," * 3_000
    df = create_local_table(
        spark, [(1, lines), (2, lines + "Z,")], "id int, text string"
    )
    tagged_df = tag_by_dictionary(
        df, "text", table(spark, RAW_CITIES, [("A%" * 8 + "Z",)]), "city"
    )
    assert_rows(tagged_df.drop("text"), [(1, "OTHER"), (2, "A%" * 8 + "Z")])


def test_with_members_treats_wildcards_as_literals(spark, any_way):
    dictionary = Dictionary(
        create_local_table(spark, zip(["A_B", "AB", "A.", "", "C\n"]), "term string"),
        "term",
    )
    df = create_local_table(
        spark,
        [(["AXB", "A_B", "A_B", "AX", "C"],), (["", "AB", None],), ([],)],
        "pieces array<string>",
    )
    matches_df = dictionary.with_members(df, F.col("pieces"), "found")
    assert_rows(
        matches_df.select(F.sort_array("found")), [(["A_B"],), (["", "AB"],), ([],)]
    )


@pytest.mark.parametrize(
    "name", ["tag_by_locality", "lenient_spend_by_city", "stream_spend_by_city"]
)
def test_queries_match_reference_sql_when_dictionary_exceeds_compile_limit(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(lookup, "MAX_COMPILED_LENGTH", 2)
    assert_matches_sql(all_queries()[name](spark, str(odd_dir)), odd_dir, name)


def test_empty_dictionary_tags_all_rows_with_default(spark):
    df = create_local_table(spark, zip(["a\n,", None]), "text string")
    tagged_df = tag_by_dictionary(
        df, "text", create_local_table(spark, [], "place string"), "place", "NONE"
    )
    assert_rows(tagged_df, [("a\n,", "NONE"), (None, "NONE")])


def test_staging_view_matches_build_for_edge_case_names_and_amounts(
    spark, namespace, terms_and_texts
):
    terms, texts = terms_and_texts
    selective_terms = [
        term
        for term in terms
        if term and sum(matches(text, term) for text in texts) < 20
    ]
    texts = texts + [f"\n{term}," for term in selective_terms]
    project = SpendProject(spark, namespace)
    project.load_rows(RAW_CITIES, table(spark, RAW_CITIES, zip(selective_terms)))
    spend_values = cycle([*AMOUNTS, *TOO_LARGE, *MALFORMED, None])
    project.load_rows(
        RAW_ADDRESSES, table(spark, RAW_ADDRESSES, zip(texts, texts, spend_values))
    )
    assert project.stage().select("city").distinct().count() > 20
    assert_rows(project.table(ADDRESSES_VIEW), project.stage())


@pytest.fixture
def one_agent(spark):
    row_id = F.col("id").cast("string")
    address = F.format_string(
        "\n%s,\nYORK,", F.when(F.col("id") % 3 > 0, "AGENT").otherwise(row_id)
    )
    df = spark.range(0, 30_000, numPartitions=8).select(F.md5(row_id), address, row_id)
    return df.toDF("company_id", "address", "total_spend")


def publish_address_view(addresses_df, namespace):
    project = SpendProject(addresses_df.sparkSession, namespace)
    project.load_rows(
        RAW_CITIES, table(addresses_df.sparkSession, RAW_CITIES, [("YORK",)])
    )
    project.load_rows(RAW_ADDRESSES, addresses_df)
    return project.publish_addresses()


def test_salted_join_distributes_skewed_text_across_partitions(
    spark, as_if_large, monkeypatch, one_agent
):
    monkeypatch.setattr(lookup, "MAX_COMPILED_TERMS", 0)
    with settings(spark, {ROWS_PER_SALT_SETTING: "200"}):
        tagged_df = tag_by_dictionary(
            one_agent, "address", table(spark, RAW_CITIES, [("YORK",)]), "city"
        )
        assert largest_partition_share(tagged_df.where("city = 'YORK'")) < 0.2


@pytest.mark.parametrize("company_id", [None, "1"])
def test_view_scans_addresses_once_without_shuffling_them(
    spark, as_if_large, namespace, one_agent, company_id
):
    view_df = publish_address_view(
        one_agent.withColumn("company_id", F.lit(company_id).cast("string")), namespace
    )
    with settings(spark, {"spark.sql.files.minPartitionNum": "8"}), measured(
        spark
    ) as metrics:
        assert largest_partition_share(view_df.where("city = 'YORK'")) < 0.2
    assert 30_000 <= metrics["read"] < 30_100 and metrics["shuffled"] < 100
    assert "Join" not in get_executed_plan(view_df)


def test_large_dictionary_with_many_patterns_needs_two_scans_and_one_shuffle(
    spark, as_if_large, tmp_path
):
    names = [*(f"TOWN {n}" for n in range(1_100)), *(f"PORT_{n}" for n in range(40))]
    address = F.format_string(
        "x\n%s %d,",
        F.when(F.col("id") % 3 > 0, "PORT").otherwise("TOWN"),
        F.col("id") % 5,
    )
    spark.range(0, 200_000, numPartitions=4).withColumn(
        "address", address
    ).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    with settings(spark, {ROWS_PER_SALT_SETTING: "5000"}), measured(spark) as metrics:
        tagged_df = tag_by_dictionary(
            df, "address", table(spark, RAW_CITIES, zip(names)), "city"
        )
        assert_rows(
            tagged_df.select("city").distinct(), zip([*names[:5], *names[1_100:1_105]])
        )
    assert metrics["read"] < 2.1 * 200_000 and metrics["shuffled"] < 1.1 * 200_000
