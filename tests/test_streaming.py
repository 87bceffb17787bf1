"""Streaming results match batch results regardless of arrival order, batching, duplicates and failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.odd_tables import write_rows
from tests.support import assert_matches_sql, assert_rows, at, card, page
from townsift.plans.catalog import PostingCatalog
from townsift.queries import inputs
from townsift.sources.stored import KeyedTable, StoredTable
from townsift.sources.tables import create_local_table, read_table, stream_table
from townsift.streaming import addresses, fetcher, pages
from townsift.streaming.runner import EventHistory

# Query name -> (job, streaming source tables, optional factory for the static input).
JOBS = {
    "stream_spend_by_city": (addresses.spend_by_city, ["landed_files"], inputs.cities),
    "stream_duplicate_company_ids": (
        addresses.duplicate_company_ids,
        ["landed_files"],
        lambda spark, data_dir: read_table(spark, data_dir, "raw_addresses"),
    ),
    "stream_new_postings": (pages.new_postings, ["search_pages"], None),
    "stream_daily_search_activity": (
        pages.daily_search_activity,
        ["search_pages"],
        None,
    ),
    "stream_empty_search_alerts": (pages.empty_search_alerts, ["search_pages"], None),
    "stream_card_detail_matches": (
        pages.card_detail_matches,
        ["search_pages", "detail_pages"],
        None,
    ),
    "stream_fetch_health": (fetcher.fetch_health, ["responses"], None),
    "stream_throttle_bursts": (fetcher.throttle_bursts, ["responses"], None),
}


class StreamingJobHarness:
    """Writes rows to a job's input directories and restarts the job for each run."""

    def __init__(self, spark, base_dir, job, table_names, *static_inputs):
        self.output = str(base_dir / "output")
        self._input = base_dir / "input"
        streams = [
            stream_table(spark, str(self._input), name, files_per_batch=1)
            for name in table_names
        ]
        self.start = partial(job, *streams, *static_inputs, self.output)
        self._files = 0

    def deliver(self, table_name, rows):
        self._files += 1
        temp_path = self._input / f"{table_name}.parquet" / ".arriving"
        write_rows(temp_path, table_name, rows)
        temp_path.rename(temp_path.with_name(f"part-{self._files}.parquet"))
        return self

    def run(self):
        return self.start().result()


def crash_once(monkeypatch, harness, after_the_write):
    original_upsert = KeyedTable.upsert

    def failing_upsert(*args, **kwargs):
        if after_the_write:
            original_upsert(*args, **kwargs)
        raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        harness.run()


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_despite_late_rows_duplicates_and_failures(
    spark, odd_tables, odd_dir, tmp_path, monkeypatch, name
):
    job, tables, load_static = JOBS[name]
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        job,
        tables,
        *([load_static(spark, str(odd_dir))] if load_static else []),
    )
    for part in range(4):
        for table in tables:
            harness.deliver(table, odd_tables[table][part::4])
        if part < 2:
            crash_once(monkeypatch, harness, after_the_write=part == 0)
    assert_matches_sql(harness.run(), odd_dir, name)


def test_long_running_job_is_correct_after_compaction(
    spark, odd_tables, odd_dir, tmp_path
):
    harness = StreamingJobHarness(spark, tmp_path, pages.new_postings, ["search_pages"])
    num_batches = 19
    job = harness.start(every="10 milliseconds")
    try:
        for part in range(num_batches):
            harness.deliver(
                "search_pages", odd_tables["search_pages"][part::num_batches]
            )
        job.query.processAllAvailable()
    finally:
        job.query.stop()
    assert len(job.table.labels()) == num_batches + 1
    assert_matches_sql(job.table.read(), odd_dir, "stream_new_postings")


def make_stored_page(page_id, hour, html):
    return page_id, 1, 1, None, at(hours=hour), at(), html


def test_late_page_retracts_alert_and_emits_new_one(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, pages.empty_search_alerts, ["search_pages"]
    )
    harness.deliver(
        "search_pages",
        [
            make_stored_page(1, 1, page(offers=5)),
            make_stored_page(3, 3, page(offers=0)),
        ],
    )
    assert_rows(harness.run().select("page_id", "alert"), [(3, "emptied")])
    harness.deliver(
        "search_pages",
        [
            make_stored_page(2, 2, page(offers=0)),
            make_stored_page(0, 1.5, page(offers="many")),
        ],
    )
    assert_rows(harness.run(), [(2, 1, at(hours=2), "emptied", 5, 0)])


def test_late_request_merges_two_bursts(spark, tmp_path):
    def make_throttled_response(path, attempt, second):
        return f"https://host/{path}", attempt, at(seconds=second), 429, 1, None

    harness = StreamingJobHarness(
        spark, tmp_path, fetcher.throttle_bursts, ["responses"]
    )
    assert (
        harness.deliver(
            "responses",
            [make_throttled_response("a", 1, 0), make_throttled_response("b", 1, 120)],
        )
        .run()
        .count()
        == 2
    )
    assert_rows(
        harness.deliver("responses", [make_throttled_response("a", 2, 60)]).run(),
        [("host", at(), at(seconds=120), 3, 2)],
    )


def test_late_detail_page_replaces_unmatched_row(spark, tmp_path):
    harness = StreamingJobHarness(
        spark, tmp_path, pages.card_detail_matches, ["search_pages", "detail_pages"]
    )
    harness.deliver("search_pages", [make_stored_page(1, 5, page(card(7), card(7)))])
    out_of_window_rows = [
        ("7", at(hours=5, microseconds=-1), "x"),
        ("7", at(hours=29, microseconds=1), "x"),
    ]
    assert_rows(
        harness.deliver("detail_pages", out_of_window_rows).run(),
        [(1, "7", None, at(hours=5))],
    )
    harness.deliver("detail_pages", [("7", at(hours=29), "x")])
    assert_rows(harness.run(), [(1, "7", at(hours=29), at(hours=5))])


def test_rejected_file_is_recorded_and_stream_continues(spark, odd_dir, tmp_path):
    harness = StreamingJobHarness(
        spark,
        tmp_path,
        addresses.spend_by_city,
        ["landed_files"],
        inputs.cities(spark, str(odd_dir)),
    )
    harness.deliver("landed_files", [("cut.csv", "addresses", at(), 'h\n1,"a')])
    harness.deliver("landed_files", [("good.csv", "addresses", at(), "h\n1,a,5")])
    assert_rows(harness.run(), [("OTHER", 1, 5, 1)])
    assert_rows(
        StoredTable(spark, f"{harness.output}/rejected_files").read(),
        [("cut.csv", "unclosed_quote")],
    )


def test_event_history_preserves_rows_across_compaction_and_replays(spark, tmp_path):
    history = EventHistory(spark, str(tmp_path), "time", compact_after=2)
    for hour in (0, 1, 2, 1, 3):
        batch_df = history.add(
            create_local_table(spark, [(at(hours=hour),)], "time timestamp"),
            f"hour{hour}",
        )
        assert_rows(batch_df, [(at(hours=hour),)])
    assert history.read().count() == 4
    assert_rows(
        history.during(batch_df, "time", "time", margin=3600),
        [(at(hours=2),), (at(hours=3),)],
    )
    assert history.during(batch_df.limit(0), "time", "time").isEmpty()


def test_catalog_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    pages_df = read_table(spark, str(odd_dir), "search_pages")
    for since in (at(days=7), at(days=1), at(days=-1), at(days=-1)):
        catalog = PostingCatalog(spark, str(tmp_path))
        catalog.merge(pages_df.where(F.col("fetched_at") >= since))
    assert_matches_sql(catalog.read(), odd_dir, "posting_catalog")
