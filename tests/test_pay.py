"""Evaluate the pay model on held-out adverts. The adverts built in this module are synthetic."""

from math import log
from statistics import mean, median

import pytest

from tests.support import assert_rows, run_reference_sql
from tests.test_vacancies import create_adverts_df
from townsift.models.evaluation import load_model
from townsift.models.pay import ESTIMATE_COLUMNS, estimate_pay, with_feature_tokens
from townsift.plans.details import parse_detail_fields
from townsift.queries import inputs
from townsift.sources.stored import StoredTable


def make_advert(job_id, title, pay):
    return str(job_id), f'<h2>{title}</h2><span class="pay">{pay}</span>'


def test_pay_model_beats_median_baseline_and_meets_interval_coverage(
    spark, data_root, tmp_path
):
    rows = estimate_pay(
        inputs.load_job_pages(spark, str(data_root / "sf0.1")), str(tmp_path)
    ).collect()
    assert all(0 < row.low <= row.predicted <= row.high for row in rows)
    baseline = median(row.pay for row in rows if row.split == "train")
    test_rows = [row for row in rows if row.split == "test"]
    log_mae = mean(abs(log(row.predicted / row.pay)) for row in test_rows)
    coverage = mean(row.low <= row.pay <= row.high for row in test_rows)
    assert (
        log_mae <= 0.75 * mean(abs(log(baseline / row.pay)) for row in test_rows)
        and 0.7 <= coverage <= 0.9
    )
    assert StoredTable(spark, f"{tmp_path}/metrics").read().first() == pytest.approx(
        (len(test_rows), log_mae, coverage)
    )


def test_estimates_are_independent_of_partitioning_and_reproduced_by_saved_model(
    spark, data_root, tmp_path
):
    pages = inputs.load_job_pages(spark, str(data_root / "sf0.01"))
    result = estimate_pay(pages, f"{tmp_path}/one")
    advertised = run_reference_sql(data_root / "sf0.01", "advertised_pay").to_pylist()
    gbp_pay = [
        (row["job_id"], row["pay"])
        for row in advertised
        if row["currency"] == "£" and row["pay"] > 0
    ]
    assert_rows(result.where("split <> 'unlabelled'").select("job_id", "pay"), gbp_pay)
    assert_rows(
        estimate_pay(pages.union(pages).repartition(5), f"{tmp_path}/other"), result
    )
    scored_df = load_model(spark, f"{tmp_path}/one").transform(
        with_feature_tokens(parse_detail_fields(pages))
    )
    assert_rows(
        scored_df.select("job_id", *ESTIMATE_COLUMNS),
        result.select("job_id", *ESTIMATE_COLUMNS),
    )


def test_pay_model_fits_on_train_split_only_without_target_leakage(spark, tmp_path):
    pay_by_job = {
        1: "£100 a week",
        10: "£9 a year",
        2: "€70k a year",
        3: "£0 a day",
        4: "competitive",
    }
    result = estimate_pay(
        create_adverts_df(
            spark, *(make_advert(job, "Cook", pay) for job, pay in pay_by_job.items())
        ),
        str(tmp_path),
    )
    expected = [
        ("1", "train", 5_200),
        ("10", "test", 9),
        *((job, "unlabelled", None) for job in "234"),
    ]
    assert_rows(result.drop(*ESTIMATE_COLUMNS), expected)
    assert [row.predicted for row in result.collect()] == pytest.approx(
        [5_200] * 5, rel=0.001
    )


def test_estimates_are_null_without_training_rows(spark, tmp_path):
    result = estimate_pay(
        create_adverts_df(spark, make_advert(5, "Cook", "£9 a year")), str(tmp_path)
    )
    assert_rows(result, [("5", "test", 9, None, None, None)])
