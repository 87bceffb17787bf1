"""Test the daily posting refresh over several days, including crash recovery."""

import pytest

from tests.scripted_site import ScriptedTransport
from tests.support import assert_rows, at, card, page, table
from townsift.functions.urls import PAGING_PARAMETERS
from townsift.plans.catalog import PostingCatalog
from townsift.plans.refresh import PostingRefresh
from townsift.queries.inputs import JOB_SITE
from townsift.sources.sites import RecordedSite
from townsift.sources.stored import KeyedTable

QUERIES = {"cook": "", "nurse": "", "fresh": "&f_TPR=r86400"}
SEARCHES = [
    (1, "cook", None),
    (2, "nurse", "ALL"),
    (3, "fresh", "DAY"),
    (4, "cook", "ALL"),
    (5, "", None),
]
KNOWN_JOBS = {1: ["stays", "moves", "goes"], 2: ["hidden"], 3: ["aged"]}
CHANGED_CARDS = card("moves", location="Ely") + card("moves", "Chef", location="Bath")
MONDAY_PAGES = {
    "cook": page(card("stays"), CHANGED_CARDS, card("comes"), offers=3),
    "nurse": page(card("comes", "Nurse"), card("comes"), offers=2),
    "fresh": page(card("comes", "Other", "Acme"), offers=1),
}
EXPECTED_AFTER_MONDAY = [
    ("comes", "Nurse", "Acme", None, "new"),
    ("moves", "Chef", "Acme", "Ely", "changed"),
    ("goes", "Cook", "Acme", None, "closed"),
    ("stays", "Cook", "Acme", None, "open"),
    ("hidden", "Cook", "Acme", None, "unconfirmed"),
    ("aged", "Cook", "Acme", None, "unconfirmed"),
]


def responses(pages):
    for title, html in pages.items():
        query = f"keywords={title}&location=York&distance=10{QUERIES[title]}"
        for url in (
            f"{JOB_SITE.search}?{query}",
            f"{JOB_SITE.paged}?{query}{PAGING_PARAMETERS}0",
        ):
            yield url, 1, at(), 200, 1, html


@pytest.fixture
def searches(spark):
    return table(
        spark,
        "searches",
        [
            (n, title, "York", None, recency, None, None)
            for n, title, recency in SEARCHES
        ],
    )


@pytest.fixture
def catalog(spark, tmp_path):
    pages = {
        search_id: page(*(card(job, "Cook", "Acme") for job in jobs))
        for search_id, jobs in KNOWN_JOBS.items()
    }
    catalog = PostingCatalog(spark, f"{tmp_path}/catalog")
    catalog.merge(
        table(
            spark,
            "search_pages",
            [(n, n, 1, None, at(), at(), html) for n, html in pages.items()],
        )
    )
    return catalog


def test_daily_refresh_tracks_changes_incrementally(spark, searches, catalog, tmp_path):
    job = PostingRefresh(spark, catalog, f"{tmp_path}/out")

    def run_refresh(day, pages):
        return job.run(
            day,
            searches,
            RecordedSite(table(spark, "responses", responses(pages))),
            JOB_SITE,
        )

    assert_rows(run_refresh("monday", MONDAY_PAGES), EXPECTED_AFTER_MONDAY)
    assert_rows(job.incomplete_searches("monday").drop("url"), [(2, 2, 1)])
    run_refresh("tuesday", {"cook": page(card("moves"), card("goes"), offers=2)})
    statuses = dict(run_refresh("wednesday", {}).select("job_id", "status").collect())
    assert statuses == dict.fromkeys(statuses, "unconfirmed") | {
        "comes": "closed",
        "stays": "closed",
    }
    changes = [(row[0], row[-1], "monday") for row in EXPECTED_AFTER_MONDAY[:3]]
    changes += [
        ("goes", "changed", "tuesday"),
        ("comes", "closed", "tuesday"),
        ("stays", "closed", "tuesday"),
    ]
    assert_rows(job.changes().select("job_id", "status", "run_id"), changes)
    assert (
        len(statuses) == len(EXPECTED_AFTER_MONDAY)
        and job.incomplete_searches("wednesday").count() == 4
    )


def test_restart_does_not_refetch_pages_or_duplicate_changes(
    spark, searches, catalog, tmp_path, monkeypatch
):
    transport = ScriptedTransport(list(responses(MONDAY_PAGES)), tmp_path)
    original_upsert = KeyedTable.upsert

    def run_refresh():
        job = PostingRefresh(spark, catalog, f"{tmp_path}/out")
        return job.run("monday", searches, transport.site(), JOB_SITE), job.changes()

    def failing_upsert(self, *args):
        if self.path.endswith("postings"):
            raise RuntimeError("stopped on purpose")
        original_upsert(self, *args)

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="on purpose"
    ):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        run_refresh()
    for _ in range(2):
        postings, changes = run_refresh()
        assert_rows(postings, EXPECTED_AFTER_MONDAY)
        assert_rows(changes.drop("run_id"), EXPECTED_AFTER_MONDAY[:3])
    assert set(transport.requested().values()) == {1}


def test_large_stored_and_fetched_pages_are_parsed_in_small_batches(
    spark, searches, tmp_path, small_parser
):
    padding = " " * 2_500_000
    pages = {
        search_id: padding + page(*(card(job, "Cook", "Acme") for job in jobs))
        for search_id, jobs in KNOWN_JOBS.items()
    }
    stored_pages_df = table(
        spark,
        "search_pages",
        [(n, n, 1, None, at(), at(), html) for n, html in pages.items()],
    )
    catalog = PostingCatalog(spark, f"{tmp_path}/catalog")
    catalog.merge(stored_pages_df.coalesce(1))
    responses_df = table(
        spark,
        "responses",
        responses({title: padding + html for title, html in MONDAY_PAGES.items()}),
    )
    refresh = PostingRefresh(spark, catalog, f"{tmp_path}/refresh")
    assert_rows(
        refresh.run("monday", searches, RecordedSite(responses_df), JOB_SITE),
        EXPECTED_AFTER_MONDAY,
    )
