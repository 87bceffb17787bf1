"""Test that per-batch shuffle volume does not grow with the amount of previously stored data."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, card, measured, page, settings, table
from tests.test_streaming import StreamingJobHarness
from townsift.operators import narrowing
from townsift.operators.narrowing import narrowed
from townsift.plans import catalog
from townsift.plans.incremental_mart import IncrementalMart
from townsift.plans.spend import build_city_dictionary
from townsift.queries import all_queries, inputs
from townsift.sources.stored import KeyedTable, StoredTable
from townsift.sources.tables import create_local_table
from townsift.streaming import addresses, pages


def result_pages(ids):
    return [
        (
            n,
            1,
            n,
            None,
            at(minutes=n),
            at(),
            page(card(n), card("promoted"), offers=n % 2),
        )
        for n in ids
    ]


def make_address_files(ids):
    return [
        (f"{n}.csv", "addresses", at(), f"id,address,spend\n{n},x,{n}\n") for n in ids
    ]


def posting_catalog(spark, folder, history):
    job = catalog.PostingCatalog(spark, str(folder))
    return lambda ids: job.merge(table(spark, "search_pages", result_pages(ids)))


def spend_mart(spark, folder, history):
    job = IncrementalMart(
        spark, str(folder), build_city_dictionary(table(spark, "raw_cities", []))
    )
    return lambda ids: job.add_files(
        table(spark, "landed_files", make_address_files(ids))
    )


def empty_search_alerts(spark, folder, history):
    harness = StreamingJobHarness(
        spark, folder, pages.empty_search_alerts, ["search_pages"]
    )
    return lambda ids: harness.deliver("search_pages", result_pages(ids)).run()


def duplicate_ids(spark, folder, history):
    raw_df = table(spark, "raw_addresses", [(str(n), "x", "1") for n in history])
    harness = StreamingJobHarness(
        spark, folder, addresses.duplicate_company_ids, ["landed_files"], raw_df
    )
    return lambda ids: harness.deliver("landed_files", make_address_files(ids)).run()


@pytest.mark.parametrize(
    "most_keys", [narrowing.MAX_BROADCAST_KEYS, 0], ids=["few keys", "too many keys"]
)
@pytest.mark.parametrize(
    "job", [posting_catalog, spend_mart, empty_search_alerts, duplicate_ids]
)
def test_batch_shuffle_volume_does_not_grow_with_history(
    spark, tmp_path, monkeypatch, job, most_keys
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", most_keys)
    shuffle_counts = []
    for history_size in (10, 1_000):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            process_batch = job(
                spark, tmp_path / str(history_size), range(history_size)
            )
            process_batch(range(history_size))
            with measured(spark) as metrics:
                process_batch([history_size])
        shuffle_counts.append(metrics["shuffled"])
    assert 0 < shuffle_counts[1] <= shuffle_counts[0] + 10 < 100


def test_merge_does_not_reparse_processed_pages(spark, tmp_path, monkeypatch):
    job = catalog.PostingCatalog(spark, str(tmp_path))
    original_parse = catalog.sightings
    parsed_page_ids = []
    stored_pages = [*result_pages([1]), (2, 1, 1, None, at(), at(), "no cards")]
    job.merge(table(spark, "search_pages", stored_pages))

    def parse_spy(pages_df, *fields):
        parsed_page_ids.extend(row.page_id for row in pages_df.collect())
        return original_parse(pages_df, *fields)

    monkeypatch.setattr(catalog, "sightings", parse_spy)
    job.merge(table(spark, "search_pages", [*stored_pages, *result_pages([3])]))
    assert parsed_page_ids == [3]
    assert_rows(
        job.read().select("job_id", "sightings"), [("1", 1), ("3", 1), ("promoted", 2)]
    )


@pytest.mark.parametrize(
    "wanted", [[], ["7"], ["7", None], ["x" * 300], [str(n) for n in range(0, 400, 2)]]
)
def test_key_prefilter_retains_requested_keys(spark, monkeypatch, wanted):
    keys = [*map(str, range(400)), None, "x" * 300]
    df, requested_keys_df = (
        create_local_table(spark, zip(values), "key string")
        for values in (keys, wanted * 2)
    )
    assert_rows(narrowed(df, requested_keys_df, "key"), zip(wanted))
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", 1)
    assert_rows(narrowed(df, requested_keys_df, "key"), zip(wanted))


def test_key_prefilter_avoids_full_table_shuffle_above_broadcast_limit(
    spark, as_if_large
):
    num_keys = narrowing.MAX_BROADCAST_KEYS + 50_000
    with measured(spark) as metrics:
        filtered_df = narrowed(
            spark.range(20 * num_keys), spark.range(0, 20 * num_keys, 20), "id"
        )
        num_matches, num_rows = (
            filtered_df.distinct()
            .agg(F.count_if(F.col("id") % 20 == 0), F.count("*"))
            .first()
        )
    assert (
        num_matches == num_keys
        and num_rows - num_matches < 0.002 * 19 * num_keys
        and metrics["shuffled"] < 6 * num_keys
    )


@pytest.mark.parametrize(
    ("name", "jobs"),
    [("fetch_urls", 6), ("probe_searches", 12), ("collect_all_page_cards", 23)],
)
def test_initial_fetch_from_small_log_stays_within_spark_job_limit(
    spark, data_root, name, jobs
):
    with measured(spark) as metrics:
        all_queries()[name](spark, str(data_root / "sf0.01")).write.format("noop").mode(
            "append"
        ).save()
    assert metrics["jobs"] <= jobs


def test_small_fetch_from_large_log_shuffles_only_requested_responses(
    spark, as_if_large, data_root
):
    site = inputs.load_recorded_site(spark, str(data_root / "sf0.01"))
    urls_df = create_local_table(
        spark, site.responses.select("url").distinct().take(3), "url string"
    )
    with measured(spark) as metrics:
        assert len(site.fetch(urls_df).collect()) == 3
    assert metrics["shuffled"] < 20


def test_small_upserts_do_not_trigger_compaction_of_large_table(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_size in (50_000, 1, 1, 1, 1):
        keyed_table.upsert(
            spark.range(batch_size).withColumn(
                "value", F.xxhash64("id", F.lit(batch_size))
            )
        )
    assert [commit.mode for commit in StoredTable(spark, str(tmp_path)).commits()] == [
        "replace"
    ] + ["append"] * 4


def test_replaced_commits_expire_on_next_compaction_and_upserts_stay_idempotent(
    spark, tmp_path
):
    def upsert(keyed_table, batch_id):
        keyed_table.upsert(
            spark.range(1).withColumn("value", F.lit(batch_id)), f"batch{batch_id}"
        )

    upsert(KeyedTable(spark, str(tmp_path), ["id"]), 0)
    keyed_table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=1)
    for batch_id in (1, 2, 1):
        upsert(keyed_table, batch_id)
    assert_rows(keyed_table.read(), [(0, 2)])
    replaced_commits = StoredTable(spark, str(tmp_path)).replaced_commits()
    # The first commit's files are retained because a different KeyedTable instance wrote them.
    assert [any(Path(commit.path).glob("part-*")) for commit in replaced_commits] == [
        True,
        False,
        True,
        True,
    ]
