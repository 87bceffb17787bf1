"""Column expressions that build job site URLs from a searches table and parse them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_DISTANCE = 10
NO_FILTER = "ALL"

# The site's codes for the recency and work-mode filters. Simple URLs use a different work-mode mapping.
RECENCY_CODES = {"ALL": "", "DAY": "r86400", "WEEK": "r604800", "MONTH": "r2592000"}
WORK_MODE_CODES = {"ALL": "", "ONSITE": "1", "HYBRID": "2", "REMOTE": "3"}
SIMPLE_WORK_MODE_CODES = {"ALL": "", "ON-SITE": "1", "REMOTE": "2", "HYBRID": "3"}

# Appended to the search parameters of a paged URL, directly before the offset value.
PAGING_PARAMETERS = "&position=1&pageNum=0&start="


@dataclass(frozen=True)
class Endpoints:
    """Base URLs for a site's first result page, paged results and detail pages."""

    search: str
    paged: str
    detail: str


def _lookup_code(name: Column, codes: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in codes.items() for part in pair)), name
    )


def recency_code(name: Column) -> Column:
    """Return the code for a recency option: empty for ALL, null for an unknown name."""
    return _lookup_code(name, RECENCY_CODES)


def work_mode_code(name: Column, codes: Mapping[str, str] = WORK_MODE_CODES) -> Column:
    """Return the code for a work mode: empty for ALL, null for an unknown name."""
    return _lookup_code(name, codes)


def form_encode(value: Column) -> Column:
    """Form-encode a value: keep letters, digits and ``_.-~``, encode spaces as ``+`` and the rest as ``%XX``."""
    encoded = F.url_encode(value.cast("string"))
    return F.replace(
        F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~")
    )


def build_query_string(pairs: Sequence[tuple[str, Column]]) -> Column:
    """Form-encode key-value pairs in the given order, omitting pairs with a null value."""
    return F.concat_ws(
        "&",
        *(
            F.concat(form_encode(F.lit(key)), F.lit("="), form_encode(value))
            for key, value in pairs
        ),
    )


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def _build_search_query(overrides: Mapping[str, Column]) -> Column:
    unknown_fields = set(overrides) - {
        "title",
        "location",
        "distance",
        "time_posted",
        "remote_mode",
    }
    if unknown_fields:
        raise ValueError(f"cannot override {sorted(unknown_fields)}")

    def get_override(field: str) -> Column:
        return overrides.get(field, F.lit(None)).cast("string")

    def resolve_value(field: str) -> Column:
        return F.coalesce(
            _null_if_empty(get_override(field)), F.col(field).cast("string")
        )

    def resolve_option(field: str, to_code) -> Column:
        return F.coalesce(
            _null_if_empty(to_code(get_override(field))),
            _null_if_empty(to_code(F.col(field))),
        )

    return build_query_string(
        [
            ("keywords", resolve_value("title")),
            ("location", resolve_value("location")),
            ("distance", resolve_value("distance")),
            ("f_TPR", resolve_option("time_posted", recency_code)),
            ("f_WT", resolve_option("remote_mode", work_mode_code)),
        ]
    )


def search_url(base_url: str, **overrides: Column) -> Column:
    """Build the first-page URL for a validated search, omitting filters set to ALL.

    Each override replaces the column of the same name and is not validated. If an override is null,
    empty, ALL or an unknown option, the original column value is used instead.
    """
    return F.concat(F.lit(f"{base_url}?"), _build_search_query(overrides))


def build_paging_prefix(paged_base: str, **overrides: Column) -> Column:
    """Build a paged search URL without the trailing offset."""
    return F.concat(search_url(paged_base, **overrides), F.lit(PAGING_PARAMETERS))


def paged_url(paged_base: str, offset: Column, **overrides: Column) -> Column:
    """Build the URL for the results starting at ``offset``. Overrides work as in :func:`search_url`."""
    return with_offset(build_paging_prefix(paged_base, **overrides), offset)


def with_offset(prefix: Column, offset: Column) -> Column:
    """Append an offset to a prefix from :func:`build_paging_prefix`."""
    return F.concat(prefix, offset.cast("string"))


def split_offset(url: Column) -> tuple[Column, Column]:
    """Split a URL into prefix and offset. The offset is null unless the URL ends in ``=`` and a plain number."""
    offset = F.regexp_extract(url, r"=(0|[1-9][0-9]*+)\z", 1).try_cast("bigint")
    return F.rtrim(url, F.lit("0123456789")), offset


def build_simple_search_url(base_url: str) -> Column:
    """Build a minimally escaped URL from the raw search fields.

    Only spaces are escaped, both filter keys are always included, and an unknown option produces an
    empty value. The result is null if the title or the location is null.
    """
    return F.concat(
        F.lit(f"{base_url}?keywords="),
        F.replace("title", F.lit(" "), F.lit("%20")),
        F.lit("&location="),
        F.replace("location", F.lit(" "), F.lit("%20")),
        F.lit("&distance="),
        F.coalesce("distance", F.lit(DEFAULT_DISTANCE)).cast("string"),
        F.lit("&f_TPR="),
        F.coalesce(recency_code(F.col("time_posted")), F.lit("")),
        F.lit("&f_WT="),
        F.coalesce(
            work_mode_code(F.col("remote_mode"), SIMPLE_WORK_MODE_CODES), F.lit("")
        ),
    )


def detail_url(detail_base: str, job_id: Column) -> Column:
    """Build the URL of a job's detail page. The id is not escaped."""
    return F.concat(F.lit(f"{detail_base}/"), job_id)


def url_host(url: Column) -> Column:
    """Extract the host between the second and third slash; empty if there is no second slash."""
    return F.regexp_extract(url, r"\A(?:[^/]*+/){2}([^/]*)", 1)


def url_endpoint(url: Column) -> Column:
    """Extract the first path segment; empty if there is no path."""
    return F.regexp_extract(url, r"\A(?:[^/]*+/){3}([^/?]*)", 1)
