"""Daily refresh: recrawl all searches and record which jobs are new, changed, still open or closed.

Processing is per distinct URL, so cards are not duplicated across searches that share a URL.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.functions.urls import Endpoints
from townsift.operators.filters import drop_nulls
from townsift.operators.skew import salted_join
from townsift.plans.catalog import DESCRIPTION_FIELDS, PostingCatalog
from townsift.plans.crawl import Crawl
from townsift.sources.scratch import materialize, scratch_scope
from townsift.sources.sites import Site
from townsift.sources.stored import KeyedTable, StoredTable

NEW = "new"
CHANGED = "changed"
OPEN = "open"
CLOSED = "closed"
UNCONFIRMED = "unconfirmed"


class PostingRefresh:
    """Maintains a table of all jobs and their ``status``, seeded from a catalog. Jobs are never deleted.

    A job found by a run is ``new``, ``open``, or ``changed`` if its title, company or location differs or it was
    previously closed. A missing job is ``closed`` once a search that used to return it is complete without it,
    and ``unconfirmed`` otherwise. A search is complete if its advertised count is positive and it returns at least
    that many distinct jobs. Searches with a recency filter never close jobs, since jobs also age out of them.
    """

    def __init__(self, spark: SparkSession, catalog: PostingCatalog, output: str):
        self._catalog, self._output = catalog, output
        self._postings = KeyedTable(spark, f"{output}/postings", ["job_id"])
        self._changes, self._incomplete, self._shown = (
            StoredTable(spark, f"{output}/{name}")
            for name in ("changes", "incomplete_searches", "shown")
        )

    def run(
        self, run_id: str, searches: DataFrame, site: Site, endpoints: Endpoints
    ) -> DataFrame:
        """Crawl, merge the results and return the refreshed table. Only new or modified rows are written.

        Reusing a ``run_id`` resumes that run without repeating completed fetches or duplicating change records.
        """
        if run_id not in self._postings.labels():
            with scratch_scope():
                self._merge(
                    run_id,
                    Crawl(searches, site, endpoints, f"{self._output}/crawls/{run_id}"),
                )
        return self.postings()

    def postings(self) -> DataFrame:
        """Return each job's ``title``, ``company``, ``location`` and ``status`` as of the last completed run."""
        return self._postings.read()

    def changes(self) -> DataFrame:
        """Return the change log of new, changed and newly closed jobs for each ``run_id``."""
        return self._changes.read(self._postings.labels())

    def incomplete_searches(self, run_id: str) -> DataFrame:
        """Return a run's valid but incomplete searches, with their advertised ``offers`` and the ``jobs`` found."""
        return self._incomplete.read([run_id])

    def _merge(self, run_id: str, crawl: Crawl) -> None:
        """Write all outputs under the run's commit label. The postings upsert goes last and commits the run."""
        searches = crawl.valid_searches()
        crawled = materialize(
            _get_first_known_values(drop_nulls(crawl.cards(), "id"), searches)
        )
        job_counts = crawled.groupBy("prefix").agg(F.count("*").alias("jobs"))
        url_counts = materialize(
            crawl.advertised().join(job_counts, "prefix", "left").fillna(0, "jobs")
        )
        search_counts = salted_join(searches, url_counts, "prefix")
        is_complete = F.col("offers").between(1, F.col("jobs")).eqNullSafe(True)
        self._incomplete.append(
            search_counts.where(~is_complete).select(
                "search_id", "url", "offers", "jobs"
            ),
            run_id,
        )

        exhaustive_searches = materialize(
            search_counts.where(is_complete & (F.col("time_posted") == "ALL")).select(
                "search_id", "prefix"
            )
        )
        incoming = crawled.groupBy("job_id").agg(
            _description_struct(lambda name: F.min(name)["value"]).alias("today")
        )
        jobs = (
            self._known()
            .join(incoming, "job_id", "full")
            .join(self._covered(exhaustive_searches), "job_id", "left")
        )
        merged = materialize(_with_status(jobs))
        status = F.col("status")
        changes = merged.where(
            status.isin(NEW, CHANGED) | (status == CLOSED) & F.col("differs")
        ).drop("differs")
        self._changes.append(changes.withColumn("run_id", F.lit(run_id)), run_id)
        url_jobs = crawled.select("prefix", "job_id")
        self._shown.append(
            url_jobs.subtract(self._shown.read()) if self._shown.exists() else url_jobs,
            run_id,
        )
        self._postings.upsert(merged.where("differs").drop("differs"), run_id)

    def _known(self) -> DataFrame:
        """Return each job's fields (``before``) and status (``was``) from the last run, falling back to the catalog."""
        baseline = self._catalog.read().select(
            "job_id", _description_struct().alias("before")
        )
        if not self._postings.exists():
            return baseline.withColumn("was", F.lit(None).cast("string"))
        stored = self.postings().select(
            "job_id",
            _description_struct().alias("stored"),
            F.col("status").alias("was"),
        )
        return (
            baseline.join(stored, "job_id", "full")
            .withColumn("before", F.coalesce("stored", "before"))
            .drop("stored")
        )

    def _covered(self, searches: DataFrame) -> DataFrame:
        """Return the jobs previously listed by any of these searches, in the catalog or in an earlier run."""
        jobs = salted_join(
            self._catalog.search_jobs(), searches, "search_id", "left_semi"
        ).select("job_id")
        if self._shown.exists():
            previous_jobs = salted_join(
                self._shown.read(),
                searches.select("prefix").distinct(),
                "prefix",
                "left_semi",
            )
            jobs = jobs.union(previous_jobs.select("job_id"))
        return jobs.distinct().withColumn("covered", F.lit(True))


def _description_struct(field_expr: Callable[[str], Column] = F.col) -> Column:
    return F.struct(*(field_expr(name).alias(name) for name in DESCRIPTION_FIELDS))


def _get_first_known_values(cards: DataFrame, searches: DataFrame) -> DataFrame:
    """Return each field's first non-null value per URL and job, prefixed by a sort key for ``min`` across URLs."""
    search_cards = salted_join(
        cards,
        searches.groupBy("prefix").agg(F.min("search_id").alias("search_id")),
        "prefix",
    )

    def first_non_null(name: str) -> Column:
        sortable_value = F.struct(
            "search_id", "start_offset", "pos", F.col(name).alias("value")
        )
        return F.min(F.when(F.col(name).isNotNull(), sortable_value)).alias(name)

    return search_cards.groupBy("prefix", F.col("id").alias("job_id")).agg(
        *map(first_non_null, DESCRIPTION_FIELDS)
    )


def _with_status(jobs: DataFrame) -> DataFrame:
    """Compute each job's updated fields and status, and flag whether it ``differs`` from the stored row."""
    incoming = F.col("today")
    previous = F.col("before")
    was_closed = F.col("was").eqNullSafe(CLOSED)
    merged = _description_struct(
        lambda name: F.coalesce(incoming[name], previous[name])
    )
    active_status = (
        F.when(previous.isNull(), NEW)
        .when(was_closed | (merged != previous), CHANGED)
        .otherwise(OPEN)
    )
    status = (
        F.when(incoming.isNotNull(), active_status)
        .when(was_closed | F.col("covered"), CLOSED)
        .otherwise(UNCONFIRMED)
    )
    needs_upsert = (status == CHANGED) | ~status.eqNullSafe(F.col("was"))
    updated = jobs.select(
        "job_id",
        merged.alias("now"),
        status.alias("status"),
        needs_upsert.alias("differs"),
    )
    return updated.select("job_id", "now.*", "status", "differs")
