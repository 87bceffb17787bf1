"""Fetch, backfill and parse job detail pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.functions.text import tokenize_words, strip_text
from townsift.functions.urls import detail_url
from townsift.operators.fetching import fetch_urls, get_pending_urls
from townsift.operators.filters import drop_nulls
from townsift.operators.ordering import top_per_group
from townsift.sources.markup import Field, Selection, select_markup
from townsift.sources.scratch import materialize
from townsift.sources.sites import Site
from townsift.sources.stored import KeyedTable, StoredTable

UNLABELLED = "unlabelled"

_TEXT_FIELDS = {"text": Field()}
PAGE_PARTS = {
    "title": Selection("h2", _TEXT_FIELDS, first=1),
    "employer": Selection("h4", _TEXT_FIELDS, first=1),
    "paragraphs": Selection("p", _TEXT_FIELDS),
    "requirements": Selection("li", _TEXT_FIELDS),
    "description": Selection("div.description", _TEXT_FIELDS, first=1),
    "statements": Selection("p|li", _TEXT_FIELDS, container="div.description"),
    "navigation": Selection("li", _TEXT_FIELDS, container="ul.nav"),
    "pay": Selection("span.pay", _TEXT_FIELDS, first=1),
    "skills": Selection("li", {"text": Field("b")}),
}

# Regexes for employment terms, matched against normalized, single-spaced text. Group 1 captures the value.
SENIORITY_PATTERN = "(trainee|junior|senior|lead|principal)"
TERM_PATTERNS = {
    "seniority": f"{SENIORITY_PATTERN} (?:role|level)",
    "contract_type": "(permanent|fixed term|temporary|freelance|internship)",
    "hours": "(full time|part time)",
    "min_years": "([0-9]{1,2})(?: (?:to )?[0-9]{1,2})? years? (?:experience|in|of)",
    "contract_months": "([0-9]{1,2}) month contract",
}
NEGATIONS = ("no", "not", "not a")
WITHDRAWAL_PATTERN = "(has been withdrawn|no longer available|no longer accepting)"


def fetch_details(
    cards: DataFrame, base_url: str, site: Site, store: KeyedTable
) -> DataFrame:
    """Return the detail page for each distinct ``job_id``, fetching only URLs missing from the response store."""
    jobs = _with_urls(cards, base_url)
    responses = fetch_urls(jobs, site.under(base_url), store).withColumnRenamed(
        "body", "html"
    )
    return jobs.join(responses, "url").select(
        "job_id", "url", "attempts", "status", "error", "html"
    )


def _with_urls(cards: DataFrame, base_url: str) -> DataFrame:
    jobs = drop_nulls(cards, "job_id").select("job_id").distinct()
    return materialize(jobs.withColumn("url", detail_url(base_url, F.col("job_id"))))


def backfill_details(
    cards: DataFrame, detail_pages: DataFrame, base_url: str, site: Site, output: str
) -> DataFrame:
    """Fetch missing detail pages and return this run's responses.

    New pages are appended to ``detail_pages`` under ``output``, and ``failed_details`` is overwritten
    with this run's failures. Later runs request only the pages that are still missing, and
    restarting after a crash does not repeat completed fetches.
    """
    page_store = StoredTable(cards.sparkSession, f"{output}/detail_pages")
    existing_pages = (
        detail_pages.unionByName(page_store.read())
        if page_store.exists()
        else detail_pages
    )
    jobs = drop_nulls(cards, "job_id").select("job_id").distinct()
    pending_jobs = _with_urls(
        get_pending_urls(jobs, drop_nulls(existing_pages, "html"), "job_id"), base_url
    )
    with site.under(base_url).resumable(cards.sparkSession, output) as resumable_site:
        responses = materialize(
            resumable_site.fetch(pending_jobs).withColumnRenamed("body", "html")
        )
        page_store.append(
            drop_nulls(responses, "html").select(
                "job_id", F.current_timestamp().alias("fetched_at"), "html"
            )
        )
    StoredTable(cards.sparkSession, f"{output}/failed_details").replace(
        drop_nulls(responses, "error").drop("html")
    )
    return responses


def get_latest_pages(detail_pages: DataFrame) -> DataFrame:
    """Return the latest page with non-null HTML for each job."""
    return _latest(drop_nulls(detail_pages, "html"))


def extract_latest_parts(detail_pages: DataFrame, *parts: str) -> DataFrame:
    """Extract the given :data:`PAGE_PARTS` from each job's latest page as arrays of trimmed, non-empty strings."""
    return _latest(_extract_parts(detail_pages, *parts))


def parse_detail_fields(job_pages: DataFrame, with_pay: bool = False) -> DataFrame:
    """Parse ``title``, ``description`` and the :data:`TERM_PATTERNS` fields from each job's latest non-empty page.

    Each term is the first match in the description's paragraphs and list items, skipping negated matches
    such as "no freelance offers". Seniority in the title takes precedence over the description. Navigation,
    teasers and scripts are ignored. ``with_pay`` adds the unparsed ``pay`` text.
    """
    scalar_fields = ["title", "description", *["pay"] * with_pay]
    selections = {name: PAGE_PARTS[name] for name in (*scalar_fields, "statements")}
    pages = select_markup(
        job_pages.where(F.col("html") != ""), "html", **selections
    ).withColumns(
        {name: strip_text(F.get(f"{name}.text", 0)) for name in scalar_fields}
        | {
            "statements": _normalize_texts(F.col("statements.text")),
            "heading": _normalize_texts(F.col("title.text")),
        }
    )
    terms = {
        name: _extract_non_negated_match(F.col("statements"), pattern)
        for name, pattern in TERM_PATTERNS.items()
    }
    terms["seniority"] = F.coalesce(
        _extract_non_negated_match(F.col("heading"), SENIORITY_PATTERN),
        terms["seniority"],
    )
    terms |= {
        name: terms[name].cast("int") for name in ("min_years", "contract_months")
    }
    latest = _latest(pages.withColumns(terms).drop("statements", "heading"))
    return latest.select(
        "job_id", "fetched_at", *scalar_fields[:2], *TERM_PATTERNS, *scalar_fields[2:]
    )


def posting_requirements(job_pages: DataFrame) -> DataFrame:
    """Extract each job's ``employer``, ``requirements``, ``skills`` and ``withdrawn`` flag.

    Values come from the latest posting or withdrawal notice. Empty and sign-in pages are used only if
    the job has no other page.
    """
    parts = _extract_parts(
        job_pages,
        "title",
        "employer",
        "paragraphs",
        "requirements",
        "navigation",
        "skills",
    )
    is_withdrawn = _extract_non_negated_match(
        _normalize_texts(F.col("paragraphs")), WITHDRAWAL_PATTERN
    ).isNotNull()
    fields = {
        "withdrawn": is_withdrawn,
        "employer": F.get("employer", 0),
        "requirements": F.array_except("requirements", "navigation"),
        "skills": F.array_distinct("skills"),
    }
    pages = parts.withColumns(
        fields | {"telling": is_withdrawn | (F.size(F.concat("title", "employer")) > 0)}
    )
    latest = _latest(pages.drop("title", "paragraphs", "navigation"), F.col("telling"))
    return latest.select("job_id", "fetched_at", *fields)


def requirements_by_category(
    detail_pages: DataFrame, labels: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top requirements (page list items) per category by job count, ignoring case."""
    jobs = (
        extract_latest_parts(detail_pages, "requirements")
        .join(labels, "job_id", "left")
        .fillna(UNLABELLED, "category")
    )
    requirement = F.explode(F.array_distinct(F.transform("requirements", F.lower)))
    counts = (
        jobs.select("category", requirement.alias("requirement"))
        .groupBy("category", "requirement")
        .count()
    )
    top_requirements = top_per_group(
        counts, "category", [F.desc("count"), "requirement"], top_n
    )
    return top_requirements.select(
        "category", "position", "requirement", F.col("count").alias("jobs")
    )


def _extract_parts(detail_pages: DataFrame, *parts: str) -> DataFrame:
    parsed = select_markup(
        drop_nulls(detail_pages, "html"),
        "html",
        **{name: PAGE_PARTS[name] for name in parts},
    )
    texts = {
        name: F.filter(F.transform(f"{name}.text", strip_text), lambda text: text != "")
        for name in parts
    }
    return parsed.withColumns(texts)


def _latest(pages: DataFrame, *priority_columns: Column) -> DataFrame:
    """Keep each job's max page by ``priority_columns``, then ``fetched_at``, then ``advert_id``, where present."""
    sort_key = F.struct(
        *priority_columns,
        *(name for name in ("fetched_at", "advert_id") if name in pages.columns),
    )
    return (
        pages.groupBy("job_id")
        .agg(F.max_by(F.struct("*"), sort_key).alias("page"))
        .select("page.*")
    )


def _normalize_texts(texts: Column) -> Column:
    """Tokenize texts into one space-padded string, separating them with a period so matches cannot span texts."""
    return F.format_string(
        " %s ",
        F.array_join(
            F.transform(texts, lambda t: F.array_join(tokenize_words(t), " ")), " . "
        ),
    )


def _extract_non_negated_match(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match not directly preceded by a negation, or null if there is none."""
    negation_pattern = "|".join(f" {negation}" for negation in NEGATIONS)
    return F.nullif(
        F.regexp_extract(text, f"(?<!{negation_pattern}) {pattern} ", 1), F.lit("")
    )
