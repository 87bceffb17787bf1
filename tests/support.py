"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.operators.skew import ROWS_PER_SALT_SETTING
from townsift.queries.statements import build_statement
from townsift.sources.tables import SCHEMAS, create_local_table

START = datetime(2025, 3, 3, tzinfo=UTC)

# Exercise large-data code paths on small inputs: no broadcast joins, no partition coalescing, low salting threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    ROWS_PER_SALT_SETTING: "3",
}


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START`` (midnight UTC on a Monday)."""
    return START + timedelta(**offset)


def table(spark: SparkSession, table_name: str, rows) -> DataFrame:
    """Create a DataFrame from rows using the named input table's schema."""
    return create_local_table(spark, rows, SCHEMAS[table_name])


def to_row_multiset(result: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with UTC timestamps and doubles rounded to 12 significant digits."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(
        zip(
            *(
                map(_normalize_value, column.to_pylist())
                for column in arrow_table.columns
            )
        )
    )


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows(result: DataFrame | pa.Table, expected) -> None:
    """Assert that the result contains exactly the expected rows, ignoring order."""
    actual_rows = to_row_multiset(result)
    expected_rows = (
        to_row_multiset(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else Counter(map(_normalize_value, expected))
    )
    unexpected = list((actual_rows - expected_rows).items())
    missing = list((expected_rows - actual_rows).items())
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:5]!r}\nmissing {missing[:5]!r}"


def connect_duckdb(data_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(name)
    return connection


def run_reference_sql(data_dir: Path, query_name: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB and return the result."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(build_statement(query_name)).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: Path, query_name: str) -> None:
    """Assert that the result has the same columns and rows as the reference SQL output."""
    expected = run_reference_sql(data_dir, query_name)
    assert result.columns == expected.column_names
    assert_rows(result, expected)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def measured(spark: SparkSession) -> Iterator[Counter]:
    """Yield Spark metrics, populated on exit: ``jobs`` run, rows ``read`` and ``shuffled``, and shuffle ``bytes``."""
    sc, jvm = spark.sparkContext._jsc.sc(), spark._jvm

    def iter_stages():
        sc.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages_newest_first = (
            sc.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages_newest_first.hasNext():
            yield stages_newest_first.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages()), -1)
    metrics = Counter()
    initial_job_count = sc.dagScheduler().numTotalJobs()
    yield metrics
    for stage in takewhile(
        lambda stage: stage.stageId() > last_stage_id, iter_stages()
    ):
        metrics.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            bytes=stage.shuffleWriteBytes(),
        )
    metrics["jobs"] = sc.dagScheduler().numTotalJobs() - initial_job_count


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        size
        for (size,) in df.groupBy(F.spark_partition_id())
        .count()
        .select("count")
        .collect()
    ]
    return max(sizes) / sum(sizes)


def card(job_id=None, title=None, company=None, location=None, url=None) -> str:
    """Build the HTML for a job card with the given fields."""
    fields = (
        (url, '<a class="base-card__full-link" href="{}"></a>'),
        (title, '<h3 class="base-search-card__title"> {} </h3>'),
        (company, '<h4 class="base-search-card__subtitle"><a>{}</a></h4>'),
        (location, '<span class="job-search-card__location">{}</span>'),
    )
    urn = "" if job_id is None else f' data-entity-urn="urn:x:job:{job_id}"'
    inner_html = "".join(
        template.format(value) for value, template in fields if value is not None
    )
    return f'<li><div class="base-card"{urn}>{inner_html}</div></li>'


def page(*cards: str, offers=None) -> str:
    """Build the HTML for a search results page."""
    count_html = (
        ""
        if offers is None
        else f'<span class="results-context-header__job-count">{offers}</span>'
    )
    return f'{count_html}<ul class="jobs-search__results-list">{"".join(cards)}</ul>'


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Return a version of ``df`` that raises an error when any row is evaluated."""
    return df.repartition(1).where(
        F.assert_true(F.spark_partition_id() < 0, "failed on purpose").isNull()
    )
