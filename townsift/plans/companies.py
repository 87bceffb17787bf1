"""Company record pipelines: latest record per company, address history, and groups of linked ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.functions.text import upper_text
from townsift.operators.components import connected_groups
from townsift.operators.filters import drop_nulls
from townsift.operators.history import build_version_history
from townsift.operators.lookup import Dictionary
from townsift.sources.scratch import materialize
from townsift.sources.stored import KeyedTable

# Deduplication keeps each company's highest-ranked record by these columns.
# Nulls sort lowest, so file records take precedence over raw rows.
_PRECEDENCE_COLUMNS = ("landed_at", "file_name", "record_no", "address", "total_spend")


class CompanyRegister:
    """A persisted table with one row per company, so reloading a file does not double-count spend.

    The record with the highest precedence is kept, making merges idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._companies = KeyedTable(spark, f"{output}/companies", ["company_id"])
        self._without_id = KeyedTable(
            spark, f"{output}/rows_without_id", _PRECEDENCE_COLUMNS
        )

    def merge_raw(self, raw_addresses: DataFrame) -> None:
        """Upsert rows from the raw table."""
        file_metadata_types = {
            "landed_at": "timestamp",
            "file_name": "string",
            "record_no": "bigint",
        }
        raw_df = raw_addresses.withColumns(
            {
                name: F.lit(None).cast(dtype)
                for name, dtype in file_metadata_types.items()
            }
        )
        self._merge(raw_df.withColumn("in_raw", F.lit(True)))

    def merge_files(self, records_df: DataFrame) -> None:
        """Upsert records from address files. Each record must include its file's ``landed_at``."""
        self._merge(materialize(records_df).withColumn("in_raw", F.lit(False)))

    def read(self) -> DataFrame:
        """Return the current row for each company.

        ``action`` is ``inserted`` (files only), ``updated`` (raw table and files) or ``kept`` (raw table only).
        """
        action = (
            F.when(F.col("file_name").isNull(), "kept")
            .when(F.col("in_raw"), "updated")
            .otherwise("inserted")
        )
        companies_df = self._companies.read().withColumn("action", action)
        return companies_df.select(
            "company_id", "address", "total_spend", "file_name", "action"
        )

    def rows_without_id(self) -> DataFrame:
        """Return rows quarantined for a null ``company_id``, with their occurrence counts in ``copies``."""
        return self._without_id.read()

    def _merge(self, df: DataFrame) -> None:
        null_id_df = (
            df.where(F.col("company_id").isNull())
            .groupBy(*_PRECEDENCE_COLUMNS)
            .agg(F.count("*").alias("copies"))
        )
        self._without_id.upsert(null_id_df)
        candidates_df = drop_nulls(df, "company_id").select(
            "company_id", *_PRECEDENCE_COLUMNS, "in_raw"
        )
        if self._companies.exists():
            candidates_df = candidates_df.unionByName(
                self._companies.rows_for(candidates_df.select("company_id").distinct())
            )
        latest_df = candidates_df.groupBy("company_id").agg(
            F.max(F.struct(*_PRECEDENCE_COLUMNS)).alias("winner"),
            F.bool_or("in_raw").alias("in_raw"),
        )
        self._companies.upsert(latest_df.select("company_id", "winner.*", "in_raw"))


def company_address_history(records_df: DataFrame, cities: Dictionary) -> DataFrame:
    """Build an SCD Type 2 history of each company's address across files, tagging each version with its city."""
    valid_df = drop_nulls(records_df, "company_id")
    history_df = build_version_history(
        valid_df, "company_id", ["address"], "landed_at", ["file_name", "record_no"]
    )
    tagged_df = cities.tag(history_df, F.col("address"), "city")
    city = F.when(F.col("address").isNotNull(), F.col("city")).alias("city")
    return tagged_df.select(
        "company_id", "version", "address", city, "valid_from", "valid_to"
    )


def linked_company_groups(raw: DataFrame) -> DataFrame:
    """Group company ids linked by shared addresses, directly or transitively.

    Addresses without a comma are treated as placeholders and do not create links.
    """
    address_key = F.when(F.col("address").contains(","), upper_text(F.col("address")))
    return connected_groups(
        drop_nulls(raw, "company_id").withColumn("address", address_key),
        "company_id",
        "address",
    )
