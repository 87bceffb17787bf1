"""Download source files to the landing zone and parse each kind of file."""

from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.fetching import get_pending_urls
from townsift.operators.filters import filter_lines
from townsift.operators.skew import salted_join
from townsift.sources.csv_files import (
    CsvLoadResult,
    parse_csv_files,
    scan_csv,
    scan_csv_list,
)
from townsift.sources.landing import LandingZone, explode_lines, filter_by_kind
from townsift.sources.scratch import materialize
from townsift.sources.sites import Site

ADDRESS_COLUMNS = ("company_id", "address", "total_spend")
UNSAFE_FILE_NAME = "unsafe_file_name"


def download_files(manifest: DataFrame, landing: LandingZone, site: Site) -> DataFrame:
    """Download the manifest files missing from the landing zone. A restart skips completed fetches.

    Returns ``(file_name, outcome, attempts, error)`` for every file in the manifest, with outcome
    ``skipped``, ``downloaded`` or ``failed``. A failed download writes no file.
    """
    with site.resumable(manifest.sparkSession, landing.path) as resumable_site:
        fetched = _fetch_files(manifest, landing, resumable_site, refresh=False)
        fetched = fetched.withColumn(
            "outcome", F.when(F.col("error").isNull(), "downloaded").otherwise("failed")
        )
        landing.put(fetched.where(F.col("error").isNull()))
    skipped = (
        _get_requested_files(manifest)
        .join(fetched, "file_name", "left_anti")
        .select(
            "file_name", F.lit("skipped").alias("outcome"), F.lit(0).alias("attempts")
        )
    )
    return fetched.select("file_name", "outcome", "attempts", "error").unionByName(
        skipped, allowMissingColumns=True
    )


def refresh_files(manifest: DataFrame, landing: LandingZone, site: Site) -> DataFrame:
    """Re-download every file in the manifest. A failed download leaves the existing file unchanged.

    Returns ``(file_name, outcome, error)``, with outcome ``new``, ``unchanged``, ``replaced`` or ``failed``.
    """
    existing = landing.files(manifest).withColumnRenamed("content", "before")
    outcome = (
        F.when(F.col("error").isNotNull(), "failed")
        .when(F.col("before").isNull(), "new")
        .when(F.col("before") == F.col("content"), "unchanged")
        .otherwise("replaced")
    )
    with site.resumable(manifest.sparkSession, landing.path) as resumable_site:
        fetched = _fetch_files(manifest, landing, resumable_site, refresh=True)
        # Materialize before overwriting any file, or the comparison would read the new content on both sides.
        compared = materialize(
            fetched.join(existing, "file_name", "left")
            .withColumn("outcome", outcome)
            .drop("before")
        )
        landing.put(compared.where(F.col("outcome").isin("new", "replaced")))
    return compared.select("file_name", "outcome", "error")


def _get_requested_files(manifest: DataFrame) -> DataFrame:
    return manifest.select("file_name", "url").distinct()


def _fetch_files(
    manifest: DataFrame, landing: LandingZone, site: Site, refresh: bool
) -> DataFrame:
    """Fetch each pending file. Files whose names are unsafe for the landing zone fail without a request."""
    pending = get_pending_urls(
        _get_requested_files(manifest), landing.files(manifest), "file_name", refresh
    )
    is_safe_name = landing.can_hold(F.col("file_name"))
    files = pending.where(is_safe_name)
    min_url, max_url = manifest.agg(F.min("url"), F.max("url")).first()
    scoped_site = site.under(commonprefix([min_url or "", max_url or ""]))
    responses = materialize(scoped_site.fetch(files.select("url").distinct()))
    content = F.when(F.col("error").isNull(), F.coalesce("body", F.lit("")))
    fetched = salted_join(files, responses, "url").select(
        "file_name", "attempts", "error", content.alias("content")
    )
    return fetched.union(
        pending.where(~is_safe_name).select(
            "file_name", F.lit(0), F.lit(UNSAFE_FILE_NAME), F.lit(None)
        )
    )


def find_duplicate_files(landed_files: DataFrame) -> DataFrame:
    """Find duplicate files by content hash, each with the ``original`` file it would double-count."""
    content = F.col("content")
    digests = materialize(
        landed_files.where(content != "").withColumn("content", F.sha2(content, 256))
    )
    groups = digests.groupBy("kind", "content").agg(
        F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original"),
        F.count("*").alias("files"),
    )
    duplicates = salted_join(
        digests, groups.where(F.col("files") > 1), ["kind", "content"]
    )
    return duplicates.where(F.col("file_name") != F.col("original")).select(
        "file_name", "kind", "landed_at", "original"
    )


def parse_address_files(
    landed_files: DataFrame, *passthrough_columns: str
) -> CsvLoadResult:
    """Parse the landed address files, copying each file's ``passthrough_columns`` to its records."""
    files = filter_by_kind(landed_files, "addresses").select(
        "file_name", *passthrough_columns, "content"
    )
    return parse_csv_files(files, ADDRESS_COLUMNS, header=True)


def parse_city_files(landed_files: DataFrame) -> CsvLoadResult:
    """Parse the landed city lists, including headings and blank lines."""
    return parse_csv_files(
        filter_by_kind(landed_files, "cities").select("file_name", "content"),
        ["city"],
        header=False,
    )


def scan_landing_folder(
    spark: SparkSession, path: str
) -> tuple[CsvLoadResult, CsvLoadResult]:
    """Read the ``addresses*.csv`` and ``cities*.csv`` files in a folder. Supports files of any size."""
    return (
        scan_csv(spark, path, ADDRESS_COLUMNS, names="addresses*.csv"),
        scan_csv_list(spark, path, "city", names="cities*.csv"),
    )


@dataclass(frozen=True)
class LineListLoad:
    """The usable ``lines`` from a set of files, plus ``errors`` for files that are missing or have no usable lines."""

    lines: DataFrame
    errors: DataFrame


def read_user_agent_lists(
    landed_files: DataFrame,
    expected_files: DataFrame | None = None,
    strict: bool = False,
) -> LineListLoad:
    """Read the landed user agent lists. Lines are numbered from 1 before filtering.

    ``expected_files`` holds the ``file_name`` of each required list. If ``strict``, errors are raised
    rather than only reported.
    """
    files = filter_by_kind(landed_files, "agents")
    lines = filter_lines(explode_lines(files), "value")

    file_names = files.select("file_name")
    errors = file_names.join(
        lines.select("file_name").distinct(), "file_name", "left_anti"
    )
    errors = errors.withColumn("error", F.lit("no_usable_line"))
    if expected_files is not None:
        missing = (
            expected_files.select("file_name")
            .distinct()
            .join(file_names, "file_name", "left_anti")
        )
        errors = errors.unionByName(missing.withColumn("error", F.lit("missing_file")))
    if strict and (failure := errors.orderBy("file_name").first()):
        raise (FileNotFoundError if failure.error == "missing_file" else ValueError)(
            f"{failure.file_name}: {failure.error}"
        )
    return LineListLoad(lines, errors)
