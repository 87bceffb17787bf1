"""Streaming aggregations and data quality checks for incoming address files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.operators.filters import drop_nulls
from townsift.operators.incremental import add_stored_totals
from townsift.operators.lookup import Dictionary
from townsift.operators.narrowing import narrowed
from townsift.plans.source_files import parse_address_files
from townsift.plans.spend import spend_totals, stage_addresses
from townsift.sources.scratch import materialize
from townsift.sources.stored import KeyedTable, StoredTable
from townsift.streaming.runner import StreamJob, start_upsert_stream

SPEND_TOTALS_SCHEMA = "city string, addresses bigint, sum decimal(38,6), files bigint"
DUPLICATE_IDS_SCHEMA = (
    "company_id string, stored_records bigint, file_records bigint, first_landed_at timestamp,"
    " last_landed_at timestamp"
)


def spend_by_city(
    landed: DataFrame, cities: Dictionary, output: str, every: str | None = None
) -> StreamJob:
    """Maintain address count, spend and file count per city in ``totals``, and log rejects to ``rejected_files``.

    Each file arrives complete and exactly once, so all three metrics are additive and need no streaming state.
    """
    totals = KeyedTable(
        landed.sparkSession, f"{output}/totals", ["city"], SPEND_TOTALS_SCHEMA
    )
    rejected = StoredTable(landed.sparkSession, f"{output}/rejected_files")

    def update_totals(files: DataFrame, label: str) -> None:
        parsed = parse_address_files(files)
        rejected.append(parsed.rejected, label)
        staged = stage_addresses(parsed.records, cities)
        batch_totals = staged.groupBy("city").agg(
            *spend_totals(), F.count_distinct("file_name").alias("files")
        )
        totals.upsert(add_stored_totals(batch_totals, totals), label)

    return start_upsert_stream(landed, totals, output, every, update_totals)


def duplicate_company_ids(
    landed: DataFrame, raw_addresses: DataFrame, output: str, every: str | None = None
) -> StreamJob:
    """Record company IDs in ``violations`` when they repeat in incoming files or already exist in the raw table.

    Raw table counts are computed once, when the job first starts.
    """
    spark = landed.sparkSession
    violations = KeyedTable(
        spark, f"{output}/violations", ["company_id"], DUPLICATE_IDS_SCHEMA
    )
    raw_counts = (
        drop_nulls(raw_addresses, "company_id", "address").groupBy("company_id").count()
    )
    stored_counts = StoredTable(spark, f"{output}/stored_ids").replace(
        raw_counts, label="start"
    )
    incoming_counts = (
        drop_nulls(
            parse_address_files(landed, "landed_at").records, "company_id", "address"
        )
        .groupBy("company_id")
        .agg(
            F.count("*").alias("file_records"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )

    def upsert_violations(updates: DataFrame, label: str) -> None:
        updates = materialize(updates)
        joined_counts = updates.join(
            narrowed(stored_counts, updates, "company_id"), "company_id", "left"
        ).select(
            "company_id",
            F.coalesce("count", F.lit(0)).alias("stored_records"),
            *updates.drop("company_id").columns,
        )
        violations.upsert(
            joined_counts.where(F.col("stored_records") + F.col("file_records") > 1),
            label,
        )

    return start_upsert_stream(
        incoming_counts, violations, output, every, upsert_violations
    )
