"""Tests for retries, rate limiting, crash recovery and downloads. No test opens a network connection."""

from collections import Counter
from io import BytesIO

import pytest

from tests.scripted_site import ScriptedTransport
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    run_reference_sql,
    card,
    page,
    table,
)
from townsift.operators.fetching import fetch_urls, open_response_store
from townsift.operators.searches import EmptySearchError
from townsift.plans.catalog import search_jobs
from townsift.plans.crawl import Crawl
from townsift.plans.details import backfill_details, fetch_details
from townsift.plans.source_files import (
    read_user_agent_lists,
    download_files,
    refresh_files,
)
from townsift.queries.inputs import JOB_SITE, create_recorded_crawl
from townsift.sources.landing import LandingFolder
from townsift.sources.sites import RecordedSite, RetryPolicy, http_transport
from townsift.sources.tables import create_local_table, read_table

# Maps a URL's sequence of HTTP statuses (None is a timeout) to the expected (attempts, status, error).
OUTCOMES = {
    (200, 500): (1, 200, None),
    (204,): (1, 204, None),
    (999,): (1, 999, None),
    (429, 503, 200): (3, 200, None),
    (404, 200): (2, 200, None),
    (404, 404, 404, 200): (3, 404, "http_error"),
    (500, 502, 504): (3, 504, "retries_exhausted"),
    (None, 429, 429): (3, 429, "transport_error"),
    (None, 501, 429): (3, 429, "http_error"),
    (403,): (3, None, "transport_error"),
}


def make_responses(*status_sequences):
    return [
        (str(statuses), attempt, at(), status, 1, f"body {attempt}")
        for statuses in status_sequences
        for attempt, status in enumerate(statuses, 1)
    ]


def create_urls_df(spark, *url_keys):
    return create_local_table(spark, zip(map(str, url_keys)), "url string")


@pytest.mark.parametrize("live", [False, True])
def test_live_and_recorded_sites_follow_the_same_retry_rules(spark, tmp_path, live):
    responses = make_responses(*OUTCOMES)
    site = (
        ScriptedTransport(responses, tmp_path).site()
        if live
        else RecordedSite(table(spark, "responses", responses * 2))
    )
    expected = [
        (str(statuses), attempts, status, error, None if error else f"body {attempts}")
        for statuses, (attempts, status, error) in OUTCOMES.items()
    ]
    assert_rows(site.fetch(create_urls_df(spark, *OUTCOMES)), expected)


def test_single_attempt_policy_does_not_retry(spark):
    site = RecordedSite(
        table(spark, "responses", make_responses((429, 200))), RetryPolicy(attempts=1)
    )
    assert_rows(
        site.fetch(create_urls_df(spark, (429, 200))).drop("url"),
        [(1, 429, "retries_exhausted", None)],
    )
    assert_rows(
        site.later().fetch(create_urls_df(spark, (429, 200))).drop("url"),
        [(1, 200, None, "body 2")],
    )


def test_fetch_uses_exponential_backoff_and_rate_limiting_on_one_connection(
    spark, tmp_path
):
    transport = ScriptedTransport([], tmp_path)
    policy = RetryPolicy(attempts=4, timeout=2.0, backoff=0.5)
    site = transport.site(
        headers={"From": "team"}, policy=policy, connections=1, pause=7
    )
    site.fetch(create_urls_df(spark, "a", "b")).collect()
    assert transport.noted("sleep") == [0.5, 1.0, 2.0, 7, 0.5, 1.0, 2.0]
    assert len(transport.noted("connect")) == 1
    assert [request[1:] for request in transport.noted("request")] == [
        [{"From": "team"}, 2.0]
    ] * 8


def test_http_transport_forwards_headers_and_timeout_and_decodes_utf8():
    requests = pytest.importorskip("requests")
    calls = []

    class StubAdapter(requests.adapters.BaseAdapter):
        def send(self, request, timeout=None, **_options):
            calls.append((request.headers["From"], timeout))
            if request.url.endswith("slow"):
                raise requests.Timeout()
            response = requests.Response()
            response.status_code, response.raw, response.encoding = (
                200,
                BytesIO("Café".encode()),
                "ISO-8859-1",
            )
            return response

        def close(self):
            calls.append("closed")

    with http_transport({"https://": StubAdapter()}) as request:
        assert request("https://jobs.example.com/a", {"From": "team"}, 15.0) == (
            200,
            "Café",
        )
        with pytest.raises(OSError):
            request("https://jobs.example.com/slow", {"From": "team"}, 15.0)
        with pytest.raises(OSError):
            request("https://[no host/", {"From": "team"}, 15.0)
    assert calls == [("team", 15.0), ("team", 15.0), "closed"]


@pytest.mark.parametrize("slices", [1, 3])
def test_stored_responses_are_not_refetched(spark, tmp_path, slices):
    transport = ScriptedTransport(make_responses(*OUTCOMES), tmp_path)
    store = open_response_store(spark, f"{tmp_path}/answers")
    for _ in range(2):
        responses_df = fetch_urls(
            create_urls_df(spark, *OUTCOMES, *OUTCOMES),
            transport.site(),
            store,
            slices=slices,
        )
        assert responses_df.count() == len(responses_df.collect()) == len(OUTCOMES)
    assert transport.requested() == {
        str(url): attempts for url, (attempts, _, _) in OUTCOMES.items()
    }

    retry_transport = ScriptedTransport([], tmp_path)
    fetch_urls(
        create_urls_df(spark, *OUTCOMES),
        retry_transport.site(),
        store,
        retry_failed=True,
        slices=slices,
    )
    assert set(retry_transport.requested()) == {
        str(url) for url, (_, _, error) in OUTCOMES.items() if error
    }


def create_crawl(spark, data_dir, transport, output_dir):
    return Crawl(
        read_table(spark, str(data_dir), "searches"),
        transport.site(),
        JOB_SITE,
        str(output_dir / "crawl"),
    )


def test_restarted_live_crawl_resumes_without_refetching(
    spark, odd_tables, odd_dir, tmp_path
):
    details_df = read_table(spark, str(odd_dir), "detail_pages")
    crash_transport = ScriptedTransport(
        odd_tables["responses"], tmp_path, crash_at=JOB_SITE.detail
    )
    with pytest.raises(Exception, match="on purpose"):
        create_crawl(spark, odd_dir, crash_transport, tmp_path).postings(details_df)

    restart_transport = ScriptedTransport(odd_tables["responses"], tmp_path)
    crawl = create_crawl(spark, odd_dir, restart_transport, tmp_path)
    assert_matches_sql(
        crawl.postings(details_df), odd_dir, "crawl_searches_to_postings"
    )
    assert restart_transport.requested() and all(
        url.startswith(JOB_SITE.detail) for url in restart_transport.requested()
    )
    assert max(crash_transport.requested().values()) == 3

    outcome_counts = Counter(
        run_reference_sql(odd_dir, "probe_searches")["outcome"].to_pylist()
    )
    assert crawl.table("invalid_searches").read().count() == outcome_counts["invalid"]
    assert (
        crawl.table("valid_searches").read().count()
        == outcome_counts.total() - outcome_counts["invalid"]
    )
    assert crawl.table("empty_searches").read().count() == outcome_counts["empty"]
    successful_urls = {
        row["url"]
        for row in run_reference_sql(odd_dir, "fetch_urls").to_pylist()
        if row["error"] is None
    }
    failed_urls = (
        set(crash_transport.requested() + restart_transport.requested())
        - successful_urls
    )
    assert any(url.startswith(JOB_SITE.paged) for url in failed_urls)
    assert_rows(crawl.table("failed_urls").read().select("url"), zip(failed_urls))
    with pytest.raises(EmptySearchError, match="URL: https://jobs.example.com/search"):
        crawl.empty_searches(strict=True)


def crash_and_restart(job, responses, tmp_path, *crash_points):
    """Crash the job after two URLs matching each crash point in turn, then run it to completion.

    Assert that no URL is requested in more than one run.
    """
    runs_per_url = Counter()
    for crash_at in crash_points:
        transport = ScriptedTransport(responses, tmp_path, crash_at, crash_after=2)
        with pytest.raises(Exception, match="on purpose"):
            job(transport.site(connections=1))
        assert sum(crash_at in url for url in transport.requested()) == 2
        runs_per_url.update(set(transport.requested()))
    transport = ScriptedTransport(responses, tmp_path)
    result = job(transport.site())
    runs_per_url.update(set(transport.requested()))
    assert transport.requested() and max(runs_per_url.values()) == 1
    return result


@pytest.mark.parametrize("name", ["crawl_searches_to_postings", "crawl_until_empty"])
def test_crawl_resumes_after_mid_stage_crashes_without_refetching(
    spark, odd_tables, odd_dir, tmp_path, name
):
    searches_df, details_df = (
        read_table(spark, str(odd_dir), table_name)
        for table_name in ("searches", "detail_pages")
    )

    def run_crawl(site):
        crawl = Crawl(searches_df, site, JOB_SITE, f"{tmp_path}/crawl")
        return (
            crawl.until_empty()
            if name == "crawl_until_empty"
            else crawl.postings(details_df)
        )

    stages = (
        [JOB_SITE.paged]
        if name == "crawl_until_empty"
        else [JOB_SITE.search, JOB_SITE.paged, JOB_SITE.detail]
    )
    assert_matches_sql(
        crash_and_restart(run_crawl, odd_tables["responses"], tmp_path, *stages),
        odd_dir,
        name,
    )


def test_detail_fetches_and_downloads_resume_after_crash_without_refetching(
    spark, tmp_path
):
    urls = {str(job_id): f"{JOB_SITE.detail}/{job_id}" for job_id in range(6)}
    responses = [(url, 1, at(), 200, 1, f"page {name}") for name, url in urls.items()]
    manifest_df = table(spark, "file_manifest", urls.items())
    output_dir = f"{tmp_path}/out"
    cards_df = manifest_df.toDF("job_id", "link")
    empty_pages_df = table(spark, "detail_pages", [])
    landing = LandingFolder(spark, f"{tmp_path}/landing")
    for job in (
        lambda site: backfill_details(
            cards_df, empty_pages_df, JOB_SITE.detail, site, output_dir
        ),
        lambda site: fetch_details(
            cards_df,
            JOB_SITE.detail,
            site,
            open_response_store(spark, f"{tmp_path}/answers"),
        ),
        lambda site: download_files(manifest_df, landing, site),
        lambda site: refresh_files(manifest_df, landing, site),
    ):
        assert_rows(
            crash_and_restart(job, responses, tmp_path, JOB_SITE.detail).select(
                "error"
            ),
            [(None,)] * 6,
        )
    assert_rows(
        landing.files(manifest_df).select("file_name", "content"),
        [(name, f"page {name}") for name in urls],
    )


@pytest.mark.parametrize("live", [False, True])
def test_pagination_retry_resumes_from_failed_offset(spark, tmp_path, live):
    searches_df = table(
        spark, "searches", [(1, "cook", "York", None, None, None, None)]
    )
    prefix = f"{JOB_SITE.paged}?keywords=cook&location=York&distance=10&position=1&pageNum=0&start="
    bodies = {0: page(card(1)), 10: page(card(2), card(3)), 20: page()}
    responses = [
        (f"{prefix}{offset}", 1, at(), 200, 1, body) for offset, body in bodies.items()
    ]

    def run_crawl(site, **options):
        return Crawl(
            searches_df, site, JOB_SITE, f"{tmp_path}/crawl", **options
        ).until_empty()

    assert_rows(
        run_crawl(RecordedSite(table(spark, "responses", responses[:1]))),
        [(1, 10, "failed", 1, 1)],
    )
    retry_transport = ScriptedTransport(responses, tmp_path)
    site = (
        retry_transport.site()
        if live
        else RecordedSite(table(spark, "responses", responses))
    )
    assert_rows(
        run_crawl(site, retry_failed=True, slices=2), [(1, 20, "no_cards", 3, 3)]
    )
    assert not live or set(retry_transport.requested()) == {
        f"{prefix}10",
        f"{prefix}20",
    }


def test_unsafe_file_name_does_not_fail_other_downloads(spark, tmp_path):
    transport = ScriptedTransport(
        [(url, 1, at(), 200, 1, "x") for url in "abc"], tmp_path
    )
    manifest_df = table(
        spark,
        "file_manifest",
        [("good.csv", "a"), ("../bad.csv", "b"), ("é" * 128, "c")],
    )
    outcomes_df = download_files(
        manifest_df, LandingFolder(spark, f"{tmp_path}/landing"), transport.site()
    )
    rejected_rows = [
        (name, "failed", 0, "unsafe_file_name") for name in ("../bad.csv", "é" * 128)
    ]
    assert_rows(outcomes_df, [("good.csv", "downloaded", 1, None), *rejected_rows])
    assert (
        transport.requested() == {"a": 1}
        and (tmp_path / "landing" / "good.csv").read_text() == "x"
    )


def test_fetches_all_jobs_when_no_details_are_stored(spark, odd_dir):
    postings_df = create_recorded_crawl(spark, str(odd_dir)).postings()
    assert_rows(
        postings_df.select("job_id"),
        run_reference_sql(odd_dir, "crawl_searches_to_postings").select(["job_id"]),
    )
    assert postings_df.where("detail_source = 'stored'").isEmpty()


def test_live_pagination_ends_at_stop_offset_without_refetching(
    spark, odd_tables, odd_dir, tmp_path
):
    transport = ScriptedTransport(odd_tables["responses"], tmp_path)
    for _ in range(2):
        assert_matches_sql(
            create_crawl(spark, odd_dir, transport, tmp_path).until_empty(),
            odd_dir,
            "crawl_until_empty",
        )
    prefixes = {
        row["search_id"]: row["prefix"]
        for row in run_reference_sql(odd_dir, "search_queries").to_pylist()
    }
    crawls = run_reference_sql(odd_dir, "crawl_until_empty").to_pylist()
    expected_urls = {
        f"{prefixes[row['search_id']]}{offset}"
        for row in crawls
        for offset in range(0, row["stop_offset"] + 1, 10)
    }
    assert (
        set(transport.requested()) == expected_urls
        and max(transport.requested().values()) == 3
    )


def test_backfill_rerun_fetches_only_missing_detail_pages(
    spark, odd_tables, odd_dir, tmp_path
):
    cards_df = search_jobs(read_table(spark, str(odd_dir), "search_pages"))
    stored_pages_df = read_table(spark, str(odd_dir), "detail_pages")
    transport = ScriptedTransport(odd_tables["responses"], tmp_path)
    rerun_transport = ScriptedTransport([], tmp_path)
    responses_df = backfill_details(
        cards_df, stored_pages_df, JOB_SITE.detail, transport.site(), f"{tmp_path}/out"
    )
    assert_matches_sql(responses_df, odd_dir, "fetch_job_details")
    backfill_details(
        cards_df,
        stored_pages_df,
        JOB_SITE.detail,
        rerun_transport.site(),
        f"{tmp_path}/out",
    )
    missing_urls = {row.url for row in responses_df.collect() if row.html is None}
    assert set(rerun_transport.requested()) == missing_urls < set(transport.requested())


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (download_files, "download_source_files"),
        (refresh_files, "refresh_source_files"),
    ],
)
def test_landing_folder_contents_match_landing_table(
    spark, odd_tables, odd_dir, tmp_path, job, name
):
    folder = tmp_path / "not" / "there yet"
    landing = LandingFolder(spark, str(folder))
    manifest_df = read_table(spark, str(odd_dir), "file_manifest")
    landing.put(read_table(spark, str(odd_dir), "landed_files"))
    outcomes_df = job(
        manifest_df,
        landing,
        ScriptedTransport(odd_tables["responses"], tmp_path).site(),
    )
    expected = run_reference_sql(odd_dir, name)
    assert_rows(outcomes_df, expected.drop_columns(["content"]))

    contents = {
        file_name: content for file_name, _, _, content in odd_tables["landed_files"]
    }
    contents |= {
        row["file_name"]: row["content"]
        for row in expected.to_pylist()
        if row["content"] is not None
    }
    assert {
        path.name: path.read_bytes().decode() for path in folder.iterdir()
    } == contents

    restart_transport = ScriptedTransport([], tmp_path)
    download_files(manifest_df, landing, restart_transport.site())
    missing_urls = {
        url
        for file_name, url in odd_tables["file_manifest"]
        if file_name not in contents
    }
    assert set(restart_transport.requested()) == missing_urls


def test_landing_folder_rejects_path_traversal(spark, tmp_path):
    files_df = create_local_table(
        spark, [("../escaped.csv", "x")], "file_name string, content string"
    )
    with pytest.raises(Exception, match="not a plain file name"):
        LandingFolder(spark, str(tmp_path / "landing")).put(files_df)
    assert not (tmp_path / "escaped.csv").exists()


def test_missing_and_unusable_user_agent_lists_are_errors(spark):
    files = [
        ("good", "agents", at(), "\r" + "x" * 60),
        ("poor", "agents", at(), "# none"),
    ]
    landed_df = table(spark, "landed_files", files)
    expected_files_df = create_local_table(
        spark, zip(["gone", "good"]), "file_name string"
    )
    agent_lists = read_user_agent_lists(landed_df, expected_files_df)
    assert_rows(agent_lists.lines, [("good", 2, "x" * 60)])
    assert_rows(
        agent_lists.errors, [("gone", "missing_file"), ("poor", "no_usable_line")]
    )
    with pytest.raises(FileNotFoundError, match="gone"):
        read_user_agent_lists(landed_df, expected_files_df, strict=True)
    with pytest.raises(ValueError, match="poor"):
        read_user_agent_lists(landed_df, strict=True)
