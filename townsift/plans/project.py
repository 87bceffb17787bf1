"""The spend pipeline in a single namespace, exposed as three commands: load, run and test."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.lookup import Dictionary
from townsift.operators.quality import Check, all_passed, quality_report
from townsift.plans import spend, views
from townsift.plans.source_files import ADDRESS_COLUMNS
from townsift.sources import warehouse
from townsift.sources.csv_files import CsvLoadResult
from townsift.sources.stored import new_commit_label

RAW_ADDRESSES = "raw_addresses"
RAW_CITIES = "raw_cities"
CITIES_VIEW = "stg_cities"
ADDRESSES_VIEW = "stg_addresses"
REJECTED_FILES = "rejected_files"
MALFORMED_SPEND = "malformed_spend"
QUALITY_REPORT = "quality_report"


@dataclass(frozen=True)
class CheckResults:
    """The persisted data quality ``report`` and whether every check ``passed``."""

    report: DataFrame
    passed: bool


class SpendProject:
    """Manages the raw tables, staging views, mart and reports in one catalog namespace.

    Each command reads the persisted output of the previous one, so they can run in separate sessions.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | None = None
    ):
        warehouse.create_namespace(spark, namespace, location)
        self.spark = spark
        self.namespace = namespace

    def table(self, name: str) -> DataFrame:
        """Read a project table or view without its load ID column."""
        return warehouse.scan_table(self.spark, self.namespace, name).drop(
            warehouse.LOAD_ID
        )

    def load(
        self,
        addresses: CsvLoadResult | None = None,
        cities: CsvLoadResult | None = None,
        load_id: str | None = None,
    ) -> DataFrame:
        """Append parsed files to the raw tables and return the files rejected by this load.

        Reloading the same files duplicates their rows. Reusing a ``load_id`` resumes that load and
        performs only its unfinished writes.
        """
        load_id = load_id or new_commit_label()
        loads = {
            name: result
            for name, result in ((RAW_ADDRESSES, addresses), (RAW_CITIES, cities))
            if result
        }
        if not loads:
            raise ValueError("nothing to load")
        for name, result in loads.items():
            self._append(name, result.records, load_id)
        rejected = reduce(
            DataFrame.unionByName, (result.rejected for result in loads.values())
        )
        warehouse.append_raw(rejected, self.namespace, REJECTED_FILES, load_id)
        all_rejected = warehouse.scan_table(self.spark, self.namespace, REJECTED_FILES)
        return all_rejected.where(F.col(warehouse.LOAD_ID) == load_id).drop(
            warehouse.LOAD_ID
        )

    def load_rows(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows that have no source file, such as rows migrated from another system."""
        lineage = [
            F.lit(None).cast("string").alias("file_name"),
            F.lit(None).cast("bigint").alias("record_no"),
        ]
        self._append(name, df.select(*lineage, "*"), load_id)

    def publish_cities(self) -> DataFrame:
        """Publish the staged cities as a view."""
        return warehouse.publish_view(
            self.spark, views.STAGED_CITIES_SQL, self.namespace, CITIES_VIEW
        )

    def publish_addresses(self) -> DataFrame:
        """Publish both staging views for a city list of any size. They reflect later loads of both raw tables."""
        self._define_views()
        return self.table(ADDRESSES_VIEW)

    def stage(self, strict: bool = False) -> DataFrame:
        """Publish both staging views and return the staged addresses for a build.

        The result has the same rows as the view. A build does not need later updates to the city list,
        so the list is read only once.
        """
        cities = self._define_views()
        return spend.stage_addresses(
            self._raw_addresses(), Dictionary(cities, "city"), strict
        )

    def quarantine(self) -> DataFrame:
        """Persist and return the rows whose spend cannot be parsed as an amount."""
        malformed = spend.find_malformed_spend_rows(self._raw_addresses())
        return warehouse.publish_table(malformed, self.namespace, MALFORMED_SPEND)

    def run(self, strict: bool = False) -> DataFrame:
        """Stage cities and addresses, then replace the mart. A failed run leaves the old mart readable."""
        mart = spend.order_by_spend(spend.spend_by_city_amount(self.stage(strict)))
        return warehouse.publish_table(mart, self.namespace, spend.MART)

    def test(self, checks: Sequence[Check] = spend.CHECKS) -> CheckResults:
        """Run every check against the published models and persist the report."""
        models = {
            spend.STAGED_ADDRESSES: self.publish_addresses(),
            spend.MART: self.table(spend.MART),
        }
        report = warehouse.publish_table(
            quality_report(models, checks), self.namespace, QUALITY_REPORT
        )
        return CheckResults(report, all_passed(report))

    def build(
        self,
        addresses: CsvLoadResult,
        cities: CsvLoadResult,
        load_id: str | None = None,
        strict: bool = False,
    ) -> tuple[DataFrame, CheckResults]:
        """Load, run and test. Failed checks are reported but do not block publishing the mart."""
        self.load(addresses, cities, load_id)
        return self.run(strict), self.test()

    def _append(self, name: str, df: DataFrame, load_id: str | None) -> None:
        """Append to a raw table. City loads redefine an existing address view, whose SQL depends on the list size."""
        warehouse.append_raw(df, self.namespace, name, load_id)
        if name == RAW_CITIES and warehouse.table_exists(
            self.spark, self.namespace, ADDRESSES_VIEW
        ):
            self._define_views()

    def _define_views(self) -> DataFrame:
        """Create both staging views and return the city view. Reading the address view would re-analyse it."""
        cities = self.publish_cities()
        warehouse.create_view(
            self.spark,
            views.build_staged_addresses_sql(cities),
            self.namespace,
            ADDRESSES_VIEW,
        )
        return cities

    def _raw_addresses(self) -> DataFrame:
        return self.table(RAW_ADDRESSES).select(*ADDRESS_COLUMNS)
