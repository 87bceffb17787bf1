"""Test both staging view strategies against brute-force matching, and check how they scale with the city list."""

import random
from time import perf_counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, get_executed_plan, measured, table
from tests.test_lookup import matches
from townsift.plans import views
from townsift.plans.project import (
    ADDRESSES_VIEW,
    RAW_ADDRESSES,
    RAW_CITIES,
    SpendProject,
)
from townsift.sources import warehouse

NUM_ADDRESSES = 200_000
NAME_TEMPLATES = ["TOWN {}", "PORT_{} BAY", "%BY {} HILL", "{} FELL%", "%X{}Z%"]


@pytest.fixture(params=["hashed", "joined"])
def either_form(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(views, "MAX_LIST_BYTES", -1)
    return request.param


def load(project, city_names=(), texts=()):
    project.load_rows(RAW_CITIES, table(project.spark, RAW_CITIES, zip(city_names)))
    project.load_rows(
        RAW_ADDRESSES,
        table(project.spark, RAW_ADDRESSES, ((text, text, "1") for text in texts)),
    )
    return project


def insert_cities(project, city_names):
    """Append cities directly to the raw table, bypassing the project to simulate an external writer."""
    cities_df = (
        project.table(RAW_CITIES)
        .limit(0)
        .unionByName(table(project.spark, RAW_CITIES, zip(city_names)), True)
    )
    warehouse.append_raw(cities_df, project.namespace, RAW_CITIES)


def cities(project):
    return project.table(ADDRESSES_VIEW).select("company_id", "city")


def test_view_returns_greatest_match_for_all_anchor_types(
    spark, namespace, either_form
):
    rng = random.Random(3)

    def generate_literal():
        return "".join(
            rng.choices("ABCDEFGH😀(", k=rng.choice([0, 1, 2, 4, 5, 11, 13]))
        )

    separators = ["%", "_", "", ",", "\n", "\\%"]
    names = [
        rng.choice(separators).join(generate_literal() for _ in range(1 + i % 3))
        for i in range(200)
    ]
    names = [name for name in names if name.strip("%")] + [
        "%" + "J" * width + "%" for width in (1, 2, 5, 12)
    ]
    expanded_names = [
        name.replace("\\%", "\0")
        .replace("%", "x\ny")
        .replace("_", "z")
        .replace("\0", "%")
        for name in names
    ]
    texts = [
        template.format(line)
        for line in expanded_names
        for template in ("1 ST,\n{},\nX1", "{},", "\n{}", "\n.{},")
    ]
    project = load(SpendProject(spark, namespace), names * 2, texts)
    assert ("Join" in get_executed_plan(project.publish_addresses())) == (
        either_form == "joined"
    )
    matches_by_name = {
        name: {text for text in texts if matches(text, name)} for name in names
    }
    expected = [
        (
            text,
            max(
                (name for name in names if text in matches_by_name[name]),
                default="OTHER",
            ),
        )
        for text in texts
    ]
    assert_rows(cities(project), expected)


def test_view_published_with_empty_city_list_reflects_appends_to_both_tables(
    spark, namespace, either_form
):
    project = load(SpendProject(spark, namespace), texts=["\nELY,", None])
    project.publish_addresses()
    assert_rows(cities(project), [("\nELY,", "OTHER")])
    load(project, ["Ely"], ["\nBATH,"])
    insert_cities(project, ["B%h"])
    assert_rows(cities(project), [("\nELY,", "ELY"), ("\nBATH,", "B%H")])


def test_load_exceeding_hash_table_limit_switches_view_strategy(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(views, "MAX_LIST_BYTES", 100)
    load(SpendProject(spark, namespace), ["Ely"], ["\nTOWN 7,"]).publish_addresses()
    project = load(SpendProject(spark, namespace), [f"Town {i}" for i in range(10)])
    assert_rows(cities(project), [("\nTOWN 7,", "TOWN 7")])


def test_external_append_exceeding_size_limit_requires_republishing_view(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(views, "MAX_LIST_BYTES", 100)
    project = load(SpendProject(spark, namespace), ["Ely"], ["\nTOWN 7,"])
    project.publish_addresses()
    insert_cities(project, [f"Town {i}" for i in range(10)])
    with pytest.raises(Exception, match="publish it again"):
        cities(project).collect()
    project.publish_addresses()
    assert_rows(cities(project), [("\nTOWN 7,", "TOWN 7")])


@pytest.mark.parametrize("copies", [False, True], ids=["one address", "one row"])
def test_joined_view_avoids_partition_skew_on_hot_key(
    spark, as_if_large, namespace, monkeypatch, copies
):
    monkeypatch.setattr(views, "MAX_LIST_BYTES", -1)
    project = load(SpendProject(spark, namespace), ["Ely"])
    house_number = F.when(F.col("id") % 3 > 0, F.col("id"))
    addresses_df = spark.range(0, 30_000, 1, 16).select(
        (house_number if copies else F.col("id")).cast("string").alias("company_id"),
        F.format_string("%s HIGH ST,\nELY,", house_number).alias("address"),
        F.lit("1").alias("total_spend"),
    )
    project.load_rows(RAW_ADDRESSES, addresses_df)
    counts_df = (
        project.publish_addresses()
        .groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col("city") == "ELY"))
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 6_000


def test_joined_view_does_not_shuffle_address_copies_for_unmatched_probes(
    spark, as_if_large, namespace, monkeypatch
):
    monkeypatch.setattr(views, "MAX_LIST_BYTES", -1)
    project = load(
        SpendProject(spark, namespace),
        [template.format(10_000) for template in NAME_TEMPLATES],
    )
    address = F.format_string(
        "UNIT %d,\nHIGH ST,\nTOWN %d,\nAB1 2CD", "id", 10_000 + F.col("id") % 50 * 1_001
    )
    addresses_df = (
        spark.range(5_000)
        .select(F.lit("1"), address, F.lit("2"))
        .toDF("company_id", "address", "total_spend")
    )
    project.load_rows(RAW_ADDRESSES, addresses_df)
    staged_df = project.publish_addresses()
    with measured(spark) as metrics:
        assert_rows(
            staged_df.groupBy("city").count(), [("TOWN 10000", 100), ("OTHER", 4_900)]
        )
    assert metrics["shuffled"] < 7_500


def test_saturated_filter_does_not_change_joined_view_results(
    spark, namespace, monkeypatch
):
    monkeypatch.setattr(views, "MAX_LIST_BYTES", -1)
    monkeypatch.setattr(views, "MAX_FILTER_WORDS", 1)
    city_by_address = {f"\nTOWN {i},": f"TOWN {i}" for i in range(0, 400, 2)}
    city_by_address |= {f"\nTOWN 3{digit}9,": "TOWN 3_9" for digit in range(10)}
    texts = [f"\nTOWN {i}," for i in range(400)] * 2
    project = load(SpendProject(spark, namespace), city_by_address.values(), texts)
    project.publish_addresses()
    assert_rows(
        cities(project), [(text, city_by_address.get(text, "OTHER")) for text in texts]
    )


@pytest.mark.parametrize(
    "forms", [NAME_TEMPLATES[:1], NAME_TEMPLATES], ids=["plain", "wildcards"]
)
def test_runtime_less_than_doubles_with_50x_city_names(
    spark, as_if_large, namespace, forms
):
    project = SpendProject(spark, namespace)
    address = F.format_string(
        "%d HIGH ST,\nTOWN %d,\nAB1 2CD", "id", 10_000 + F.col("id") % 20 * 5
    )
    addresses_df = (
        spark.range(NUM_ADDRESSES)
        .select(F.lit("1"), address, F.lit("2"))
        .toDF("company_id", "address", "total_spend")
    )
    project.load_rows(RAW_ADDRESSES, addresses_df)
    load(project).publish_addresses()

    def time_query():
        with measured(spark) as metrics:
            start = perf_counter()
            assert (
                project.table(ADDRESSES_VIEW)
                .agg(F.count_if(F.col("city") != "OTHER"))
                .first()[0]
                == NUM_ADDRESSES
            )
            elapsed = perf_counter() - start
        assert metrics["shuffled"] < 5_100
        return elapsed

    timings = []
    for city_numbers in (range(10_000, 10_100), range(10_100, 15_000)):
        load(project, [forms[i % len(forms)].format(i) for i in city_numbers])
        timings.append(min(time_query() for _ in range(3)))
    assert timings[1] < 2 * timings[0]
