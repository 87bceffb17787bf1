"""Update the spend mart incrementally from new files, without re-tagging previously loaded addresses."""

from pyspark.sql import DataFrame, SparkSession

from townsift.operators.incremental import (
    merge_idempotently,
    read_merged_rows,
    add_stored_totals,
)
from townsift.operators.lookup import Dictionary
from townsift.operators.narrowing import narrowed
from townsift.plans.source_files import parse_address_files
from townsift.plans.spend import spend_by_city_amount, stage_addresses
from townsift.sources.landing import filter_by_kind
from townsift.sources.stored import KeyedTable, StoredTable


class IncrementalMart:
    """Totals per city and spend value, with a journal of applied files."""

    def __init__(self, spark: SparkSession, output: str, cities: Dictionary):
        self._mart = KeyedTable(spark, f"{output}/mart", ["city", "total_spend"])
        self._journal = StoredTable(spark, f"{output}/applied_files")
        self._cities = cities

    def start(self, raw_addresses: DataFrame) -> None:
        """Load the initial totals from the raw table. Subsequent calls are no-ops."""
        if "start" not in self._mart.labels():
            self._mart.upsert(self._totals_with(raw_addresses), label="start")

    def add_files(self, landed_files: DataFrame) -> None:
        """Merge records from address files that have not been applied yet."""

        def compute_updates(
            new_files: DataFrame, _applied_files: DataFrame | None
        ) -> DataFrame:
            files = narrowed(landed_files, new_files, "file_name").join(
                new_files, "file_name", "left_semi"
            )
            return self._totals_with(parse_address_files(files).records)

        merge_idempotently(
            filter_by_kind(landed_files, "addresses").select("file_name"),
            "file_name",
            self._journal,
            self._mart,
            compute_updates,
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._mart.read()

    def applied_files(self) -> DataFrame | None:
        """Return the names of the files applied so far, or None before the first batch."""
        return read_merged_rows(self._journal, self._mart)

    def _totals_with(self, raw_addresses: DataFrame) -> DataFrame:
        return add_stored_totals(
            spend_by_city_amount(stage_addresses(raw_addresses, self._cities)),
            self._mart,
        )
