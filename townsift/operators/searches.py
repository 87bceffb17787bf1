"""Validate job searches, plan pagination and report searches with no results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import strip_text
from townsift.functions.urls import (
    DEFAULT_DISTANCE,
    NO_FILTER,
    RECENCY_CODES,
    WORK_MODE_CODES,
    Endpoints,
    paged_url,
    recency_code,
    search_url,
    work_mode_code,
)
from townsift.operators.skew import salted_join, repartition_for_fan_out

FIELDS = ("title", "location", "distance", "time_posted", "remote_mode")
MAX_DISTANCE = 100
PAGE_SIZE = 10

_REQUIRED_FIELDS = ("title", "location")
_OPTIONAL_FIELD_TYPES = {
    "distance": "int",
    "time_posted": "string",
    "remote_mode": "string",
    "extra_fields": "array<string>",
}
_PAGES_PER_CHUNK = 10_000


class EmptySearchError(Exception):
    """Raised in strict mode when a search returns no offers."""


def validate_searches(
    searches: DataFrame, keys: tuple[str, ...] = ("search_id",)
) -> DataFrame:
    """Trim text fields, apply defaults, and add ``valid`` and ``errors`` columns.

    ``errors`` is a comma-separated list of invalid fields. Length is checked before trimming, so a
    whitespace-only title is valid. Missing optional columns are treated as unset. A column that is
    neither a known field nor one of ``keys`` raises ``ValueError``.
    """
    if unknown_cols := set(searches.columns) - {
        *keys,
        *_REQUIRED_FIELDS,
        *_OPTIONAL_FIELD_TYPES,
    }:
        raise ValueError(f"unknown search columns: {sorted(unknown_cols)}")
    if missing_cols := {*keys, *_REQUIRED_FIELDS} - set(searches.columns):
        raise ValueError(f"missing search columns: {sorted(missing_cols)}")
    missing_optional_cols = {
        name: F.lit(None).cast(data_type)
        for name, data_type in _OPTIONAL_FIELD_TYPES.items()
        if name not in searches.columns
    }

    error_conditions = {
        **{name: F.coalesce(name, F.lit("")) == "" for name in _REQUIRED_FIELDS},
        "distance": ~F.col("distance").between(0, MAX_DISTANCE),
        "time_posted": ~F.col("time_posted").isin(*RECENCY_CODES),
        "remote_mode": ~F.col("remote_mode").isin(*WORK_MODE_CODES),
        "extra_fields": F.size("extra_fields") > 0,
    }
    errors = F.concat_ws(
        ",",
        *(F.when(is_invalid, name) for name, is_invalid in error_conditions.items()),
    )
    return searches.withColumns(missing_optional_cols).select(
        *keys,
        *(strip_text(F.col(name)).alias(name) for name in _REQUIRED_FIELDS),
        F.coalesce("distance", F.lit(DEFAULT_DISTANCE)).alias("distance"),
        F.coalesce("time_posted", F.lit(NO_FILTER)).alias("time_posted"),
        F.coalesce("remote_mode", F.lit(NO_FILTER)).alias("remote_mode"),
        (errors == "").alias("valid"),
        errors.alias("errors"),
    )


def valid_searches(searches: DataFrame) -> DataFrame:
    """Return the ``search_id`` and cleaned fields of the searches that pass validation."""
    return validate_searches(searches).where("valid").drop("valid", "errors")


def build_override_urls(
    requests: DataFrame, searches: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Build each request's URL from its stored search, applying any field overrides and ``start_offset``.

    The URL is null if the search is missing or invalid.
    """
    overrides_df = requests.withColumnsRenamed({name: f"new_{name}" for name in FIELDS})
    overrides = {name: F.col(f"new_{name}") for name in FIELDS}
    offset = F.col("start_offset")
    url = F.when(offset.isNull(), search_url(endpoints.search, **overrides)).otherwise(
        paged_url(endpoints.paged, offset, **overrides)
    )
    joined_df = salted_join(
        overrides_df,
        valid_searches(searches).withColumn("found", F.lit(True)),
        "search_id",
        "left",
    )
    return joined_df.select(
        "request_id", "search_id", F.when(F.col("found"), url).alias("url")
    )


def page_count(offer_count: Column, page_size: int = PAGE_SIZE) -> Column:
    """Return the number of pages needed for ``offer_count`` offers, without overflow or precision loss."""
    return F.when(
        offer_count > 0, F.call_function("div", offer_count - 1, F.lit(page_size)) + 1
    ).when(offer_count <= 0, 0)


def explode_page_offsets(
    df: DataFrame, count_col: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Explode each row into pages with ``start_offset`` 0, ``page_size`` and so on, strictly below its count.

    Page ranges are chunked and repartitioned before being exploded, so a very large count
    does not create an oversized array or overload a single task.
    """
    num_pages = page_count(F.col(count_col), page_size)
    chunk_starts = F.sequence(F.lit(0), num_pages - 1, F.lit(_PAGES_PER_CHUNK))
    chunks_df = df.where(F.col(count_col) > 0).withColumn(
        "_first", F.explode(chunk_starts)
    )
    page_numbers = F.sequence(
        "_first", F.least(F.col("_first") + _PAGES_PER_CHUNK, num_pages) - 1
    )
    pages_df = repartition_for_fan_out(chunks_df, *chunks_df.columns).select(
        *df.columns, F.explode(page_numbers).alias("start_offset")
    )
    return pages_df.withColumn("start_offset", F.col("start_offset") * page_size)


def empty_searches(
    searches: DataFrame, count_col: str = "offers", strict: bool = False
) -> DataFrame:
    """Return the validated searches with a count of 0, with encoded filters and a ``description``.

    The description ends with the ``url``, if present. If ``strict`` is set, raise
    :class:`EmptySearchError` with the first empty search's description, in sort order.
    """
    url = F.col("url") if "url" in searches.columns else F.lit(None)
    description = F.concat_ws(
        ". URL: ",
        F.format_string(
            'title="%s", location="%s", distance=%s, time posted=%s, remote mode=%s',
            *FIELDS,
        ),
        url.cast("string"),
    )
    filter_codes = {
        "time_posted": recency_code(F.col("time_posted")),
        "remote_mode": work_mode_code(F.col("remote_mode")),
    }
    no_offers_df = (
        searches.where(F.col(count_col) == 0).drop(count_col).withColumns(filter_codes)
    )
    no_offers_df = no_offers_df.withColumn("description", description)
    if strict and (
        first_description := no_offers_df.agg(F.min("description")).first()[0]
    ):
        raise EmptySearchError(f"no offers for {first_description}")
    return no_offers_df
