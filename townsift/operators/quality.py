"""Declarative data quality checks: find failing rows and report results."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"


@dataclass(frozen=True)
class Check:
    """A not-null or uniqueness constraint on one column of a named model."""

    model: str
    column: str
    kind: str

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE):
            raise ValueError(f"unknown kind of check: {self.kind!r}")


def find_null_violations(df: DataFrame, *columns: str) -> DataFrame:
    """Return each row once per null value in ``columns``, with the failing column in ``column_name``."""
    null_columns = F.array(
        *(F.when(F.col(column).isNull(), column) for column in columns)
    )
    invalid_df = df.where(
        reduce(Column.__or__, (F.col(column).isNull() for column in columns))
    )
    return invalid_df.withColumn("column_name", F.explode(null_columns)).where(
        F.col("column_name").isNotNull()
    )


def find_unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null value with its row count in ``n_records``."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("n_records"))
    )
    return counts.where(F.col("n_records") > 1)


def find_null_check_failures(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return the rows that fail not-null checks, with their ``model`` name and original columns."""
    violation_dfs = (
        find_null_violations(
            models[model], *(check.column for check in model_checks)
        ).withColumn("model", F.lit(model))
        for model, model_checks in _group_null_checks_by_model(checks).items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        violation_dfs,
    )


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with a ``failures`` count and a ``passed`` flag.

    Not-null checks count rows; uniqueness checks count duplicated values. A model's not-null checks
    and its first uniqueness check share a single scan.
    """
    result_dfs = []
    null_checks = _group_null_checks_by_model(checks)
    for check in checks:
        if check.kind == UNIQUE:
            result_dfs.append(
                _run_unique_and_null_checks(
                    models[check.model], check, null_checks.pop(check.model, [])
                )
            )
    for model, model_checks in null_checks.items():
        result_dfs.append(
            _aggregate_check_results(
                models[model], {check: _count_nulls(check) for check in model_checks}
            )
        )
    return reduce(DataFrame.unionByName, result_dfs).withColumn(
        "passed", F.col("failures") == 0
    )


def all_passed(report: DataFrame) -> bool:
    """Return whether every check in the report passed."""
    return report.where(~F.col("passed")).isEmpty()


def _group_null_checks_by_model(checks: Sequence[Check]) -> dict[str, list[Check]]:
    checks_by_model = {}
    for check in checks:
        if check.kind == NOT_NULL:
            checks_by_model.setdefault(check.model, []).append(check)
    return checks_by_model


def _count_nulls(check: Check) -> Column:
    return F.count_if(F.col(check.column).isNull())


def _run_unique_and_null_checks(
    df: DataFrame, unique_check: Check, null_checks: Sequence[Check]
) -> DataFrame:
    null_count_cols = {
        check: f"nulls_{index}" for index, check in enumerate(null_checks)
    }
    value_counts = df.groupBy(F.col(unique_check.column).alias("value")).agg(
        F.count("*").alias("rows"),
        *(_count_nulls(check).alias(name) for check, name in null_count_cols.items()),
    )
    duplicate_count = F.count_if(F.col("value").isNotNull() & (F.col("rows") > 1))
    return _aggregate_check_results(
        value_counts,
        {unique_check: duplicate_count}
        | {
            check: F.nvl(F.sum(name), F.lit(0))
            for check, name in null_count_cols.items()
        },
    )


def _aggregate_check_results(
    df: DataFrame, failure_counts: Mapping[Check, Column]
) -> DataFrame:
    result_structs = (
        F.struct(
            F.lit(check.model).alias("model"),
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_name"),
            count.alias("failures"),
        )
        for check, count in failure_counts.items()
    )
    return df.agg(F.array(*result_structs).alias("rows")).select(F.inline("rows"))
