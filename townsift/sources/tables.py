"""Input table schemas, with batch and streaming readers for the data directory."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Keeps each micro-batch's key set small enough to prefilter the stored history by key.
BYTES_PER_BATCH = 16 * 1024**3

SCHEMAS = {
    "raw_addresses": "company_id string, address string, total_spend string",
    "raw_cities": "city string",
    "raw_localities": "locality string",
    "landed_files": "file_name string, kind string, landed_at timestamp, content string",
    "file_manifest": "file_name string, url string",
    "searches": (
        "search_id bigint, title string, location string, distance int, time_posted string,"
        " remote_mode string, extra_fields array<string>"
    ),
    "url_requests": (
        "request_id bigint, search_id bigint, title string, location string, distance int,"
        " start_offset bigint, time_posted string, remote_mode string"
    ),
    "responses": "url string, attempt int, requested_at timestamp, status int, elapsed_ms int, body string",
    "search_pages": (
        "page_id bigint, search_id bigint, run_id bigint, start_offset bigint, fetched_at timestamp,"
        " stored_at timestamp, html string"
    ),
    "detail_pages": "job_id string, fetched_at timestamp, html string",
    "advert_pages": "advert_id bigint, job_id string, fetched_at timestamp, html string",
    "feed_cards": "card_id bigint, company string, location string",
    "job_labels": "job_id string, category string",
    "pages": "page_id bigint, url string, html string",
}
_REQUIRED_SEARCH_COLUMNS = ("search_id", "title", "location")


def table_path(data_dir: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its fixed schema.

    The ``searches`` table keeps its source columns so that validation can reject unknown or missing
    ones. Only missing optional columns are added, as nulls.
    """
    if name != "searches":
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    raw_df = spark.read.parquet(table_path(data_dir, name), mergeSchema=True)
    typed_columns = {
        field.name: (
            F.col(field.name) if field.name in raw_df.columns else F.lit(None)
        ).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.name in raw_df.columns or field.name not in _REQUIRED_SEARCH_COLUMNS
    }
    return raw_df.withColumns(typed_columns)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        **batch_limit_options(files_per_batch)
    )
    # A literal path must be a folder, whereas a glob can match a folder or a single file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def batch_limit_options(files_per_batch: int | None) -> dict[str, int]:
    """Return file source options that cap micro-batch size, so a large backlog is committed incrementally."""
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": BYTES_PER_BATCH}
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
