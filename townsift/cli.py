"""The command line. A command ends with status 1 if it found something that needs attention."""

import argparse
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.functions.urls import Endpoints
from townsift.plans import source_files
from townsift.plans.catalog import PostingCatalog
from townsift.plans.crawl import Crawl
from townsift.plans.project import CheckResults, SpendProject
from townsift.plans.refresh import PostingRefresh
from townsift.plans.spend import build_city_dictionary
from townsift.queries import all_queries
from townsift.session import build_session
from townsift.sources.landing import LandingFolder, stream_files
from townsift.sources.sites import LiveSite, RecordedSite, RetryPolicy, Site
from townsift.sources.tables import (
    SCHEMAS,
    create_local_table,
    read_table,
    stream_table,
)
from townsift.streaming import addresses, fetcher, pages

CRAWL_STEPS = {
    "probe": Crawl.probe,
    "first-pages": Crawl.first_page_cards,
    "all-pages": Crawl.all_page_cards,
    "until-empty": Crawl.until_empty,
    "postings": Crawl.postings,
}

# Each streaming job with the inputs that it takes before its output location.
STREAMING_JOBS = {
    "spend-by-city": (addresses.spend_by_city, "landed_files", "cities"),
    "duplicate-ids": (addresses.duplicate_company_ids, "landed_files", "raw_addresses"),
    "new-postings": (pages.new_postings, "search_pages"),
    "search-activity": (pages.daily_search_activity, "search_pages"),
    "empty-searches": (pages.empty_search_alerts, "search_pages"),
    "detail-matches": (pages.card_detail_matches, "search_pages", "detail_pages"),
    "fetch-health": (fetcher.fetch_health, "responses"),
    "throttle-bursts": (fetcher.throttle_bursts, "responses"),
}


def download(spark: SparkSession, args: Namespace) -> bool:
    """Download a manifest's files into a landing folder."""
    job = source_files.refresh_files if args.refresh else source_files.download_files
    outcomes = job(
        spark.read.parquet(args.manifest),
        LandingFolder(spark, args.landing),
        _site(spark, args),
    )
    outcomes.groupBy("outcome").count().show()
    return _check_no_violations(
        outcomes.where(F.col("outcome") == "failed"), "Failed downloads"
    )


def load(spark: SparkSession, args: Namespace) -> bool:
    """Append a landing folder's address and city files to the raw tables."""
    files = source_files.scan_landing_folder(spark, args.landing)
    return _check_no_violations(
        _create_project(spark, args).load(*files, args.load_id), "Rejected files"
    )


def run(spark: SparkSession, args: Namespace) -> bool:
    """Stage the raw tables and replace the mart."""
    _create_project(spark, args).run(args.strict).orderBy("position").show()
    return True


def test(spark: SparkSession, args: Namespace) -> bool:
    """Run the data checks on the staged addresses and the mart."""
    return _report_check_results(_create_project(spark, args).test())


def build(spark: SparkSession, args: Namespace) -> bool:
    """Load, run and test."""
    return all([load(spark, args), run(spark, args), test(spark, args)])


def agents(spark: SparkSession, args: Namespace) -> bool:
    """Read the lists of client strings in a landing folder."""
    expected = create_local_table(
        spark, [(name,) for name in args.expect], "file_name string"
    )
    landing = LandingFolder(spark, args.landing)
    lists = source_files.read_user_agent_lists(
        landing.files(landing.names("agents*")), expected
    )
    _write_or_show(lists.lines, args.output)
    return _check_no_violations(lists.errors, "Unusable lists")


def crawl(spark: SparkSession, args: Namespace) -> bool:
    """Run a table of searches against a job site."""
    searches = spark.read.parquet(args.searches)
    site = _site(spark, args)
    endpoints = _endpoints(args)
    job = Crawl(
        searches,
        site,
        endpoints,
        args.output,
        retry_failed=args.retry_failed,
        slices=args.slices,
    )
    stored_details = (
        [spark.read.parquet(args.detail_pages)]
        if args.detail_pages and args.step == "postings"
        else []
    )
    CRAWL_STEPS[args.step](job, *stored_details).show()
    return True


def refresh(spark: SparkSession, args: Namespace) -> bool:
    """Crawl all searches again and record which jobs are new, changed or closed."""
    catalog = PostingCatalog(spark, args.catalog)
    catalog.merge(
        spark.read.parquet(args.pages)
        if args.pages
        else create_local_table(spark, [], SCHEMAS["search_pages"])
    )
    job = PostingRefresh(spark, catalog, args.output)
    postings = job.run(
        args.run_id,
        spark.read.parquet(args.searches),
        _site(spark, args),
        _endpoints(args),
    )
    postings.groupBy("status").count().show()
    return _check_no_violations(
        job.incomplete_searches(args.run_id), "Incomplete searches"
    )


def watch(spark: SparkSession, args: Namespace) -> bool:
    """Keep a stored table current while data arrives."""

    def source(name: str):
        if name == "cities":
            return build_city_dictionary(read_table(spark, args.data, "raw_cities"))
        if name == "raw_addresses":
            return read_table(spark, args.data, name)
        if name == "landed_files" and args.landing:
            return stream_files(spark, args.landing, args.files_per_batch)
        return stream_table(spark, args.data, name, args.files_per_batch)

    job, *sources = STREAMING_JOBS[args.job]
    job(*map(source, sources), args.output, args.every).result().show()
    return True


def query(spark: SparkSession, args: Namespace) -> bool:
    """Run a named query over a folder of input tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, function in all_queries().items():
            print(f"{name:30} {function.__doc__}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("townsift").setLevel(logging.INFO)
    return (
        0
        if args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
        else 1
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="townsift", description="Company spend by city and job listings, on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if not started through spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )

    def add(command, *option_groups) -> ArgumentParser:
        subparser = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    options = add(download, _site_options)
    options.add_argument(
        "--manifest", required=True, help="Parquet table of file_name and url"
    )
    options.add_argument("--landing", required=True, help="folder for the files")
    options.add_argument(
        "--refresh", action="store_true", help="also replace the files that are there"
    )

    add(load, _project_options, _load_options)
    add(run, _project_options, _run_options)
    add(test, _project_options)
    add(build, _project_options, _load_options, _run_options)

    options = add(agents, _result_options)
    options.add_argument("--landing", required=True, help="folder with agents*.txt")
    options.add_argument(
        "--expect",
        action="append",
        default=[],
        help="name of a list that must be there",
    )

    options = add(crawl, _search_options, _site_options)
    options.add_argument("step", choices=CRAWL_STEPS)
    options.add_argument(
        "--output", required=True, help="folder of the crawl; give it again to resume"
    )
    options.add_argument(
        "--detail-pages", help="Parquet table of detail pages that need no fetch"
    )
    options.add_argument(
        "--retry-failed",
        action="store_true",
        help="ask again for URLs that failed before",
    )
    options.add_argument(
        "--slices", type=int, default=1, help="store each fetch in this many parts"
    )

    options = add(refresh, _search_options, _site_options)
    options.add_argument(
        "--catalog", required=True, help="folder of the catalog of known jobs"
    )
    options.add_argument(
        "--pages",
        help="Parquet table of stored result pages to merge into the catalog first",
    )
    options.add_argument(
        "--output", required=True, help="folder of the postings and their changes"
    )
    options.add_argument(
        "--run-id", required=True, help="name of this run; give it again to resume"
    )

    options = add(watch)
    options.add_argument("job", choices=STREAMING_JOBS)
    options.add_argument("--data", required=True, help="folder of input tables")
    options.add_argument(
        "--landing",
        help="watch this folder of CSV files in place of the landed_files table",
    )
    options.add_argument(
        "--output",
        required=True,
        help="folder for the table and checkpoint; give it again to resume",
    )
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    options.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )

    options = add(query, _result_options)
    options.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see the list command"
    )
    options.add_argument("--data", required=True, help="folder of input tables")
    return parser


def _project_options(options: ArgumentParser) -> None:
    options.add_argument("--namespace", required=True, help="namespace of the tables")
    options.add_argument(
        "--location", help="folder of the namespace, if not Spark's warehouse folder"
    )


def _load_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--landing", required=True, help="folder with addresses*.csv and cities*.csv"
    )
    options.add_argument(
        "--load-id", help="name of this load; a load of the same name is not repeated"
    )


def _run_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--strict", action="store_true", help="fail on spend text that is not an amount"
    )


def _result_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--output",
        help="write the result as Parquet to this new folder, and do not show it",
    )


def _search_options(options: ArgumentParser) -> None:
    options.add_argument("--searches", required=True, help="Parquet table of searches")
    for endpoint in ("search", "paged", "detail"):
        options.add_argument(
            f"--{endpoint}-url", required=True, help=f"the site's {endpoint} endpoint"
        )


def _site_options(options: ArgumentParser) -> None:
    live, policy = LiveSite(), RetryPolicy()
    options.add_argument(
        "--recorded",
        help="answer from this Parquet table of responses, and send nothing",
    )
    options.add_argument(
        "--header",
        action="append",
        default=[],
        metavar="'NAME: VALUE'",
        help="request header",
    )
    options.add_argument(
        "--connections",
        type=int,
        default=live.connections,
        help="requests under way at once",
    )
    options.add_argument(
        "--pause",
        type=float,
        default=live.pause,
        help="seconds between fetches on a connection",
    )
    options.add_argument(
        "--attempts", type=int, default=policy.attempts, help="most requests per URL"
    )
    options.add_argument(
        "--timeout",
        type=float,
        default=policy.timeout,
        help="seconds to wait for an answer",
    )
    options.add_argument(
        "--backoff",
        type=float,
        default=policy.backoff,
        help="seconds before the first retry",
    )


def _site(spark: SparkSession, args: Namespace) -> Site:
    policy = RetryPolicy(args.attempts, args.timeout, args.backoff)
    if args.recorded:
        return RecordedSite(spark.read.parquet(args.recorded), policy)
    headers = {
        name.strip(): value.strip()
        for name, _, value in (header.partition(":") for header in args.header)
    }
    return LiveSite(headers, policy, args.connections, args.pause)


def _endpoints(args: Namespace) -> Endpoints:
    return Endpoints(args.search_url, args.paged_url, args.detail_url)


def _create_project(spark: SparkSession, args: Namespace) -> SpendProject:
    return SpendProject(spark, args.namespace, args.location)


def _report_check_results(results: CheckResults) -> bool:
    results.report.show(truncate=False)
    return results.passed


def _check_no_violations(problems: DataFrame, heading: str) -> bool:
    count = problems.count()
    if count:
        print(f"{heading}: {count}")
        problems.show(truncate=False)
    return count == 0


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show()
