"""Evaluate models on held-out data and test title clustering on hand-written examples."""

from datetime import date, timedelta
from math import log1p
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, at, run_reference_sql, table
from townsift.models import categories, empty_searches, missing_city
from townsift.models.evaluation import load_model
from townsift.models.forecast import forecast_offer_counts
from townsift.models.titles import cluster_titles
from townsift.plans.catalog import get_latest_postings
from townsift.plans.details import parse_detail_fields, posting_requirements
from townsift.queries import learning
from townsift.sources.stored import StoredTable
from townsift.sources.tables import create_local_table, read_table


def held_out(result):
    return result.where("split = 'test'").collect()


def test_city_model_meets_accuracy_threshold(spark, data_root):
    result = learning.predict_missing_city(spark, str(data_root / "sf0.01"))
    staged = run_reference_sql(data_root / "sf0.01", "stage_addresses")
    assert_rows(
        result.select("address", "city"),
        staged.group_by(["address", "city"]).aggregate([]),
    )
    # Some cities cannot be predicted because the postcode is wrong, missing or shared with another city.
    assert mean(row.city == row.predicted_city for row in held_out(result)) >= 0.8
    assert (
        result.where("predicted_city <> 'OTHER' AND confidence BETWEEN 0 AND 1").count()
        == result.count()
    )


def test_city_model_fits_on_train_split_only_and_scores_after_reload(spark, tmp_path):
    rows = [
        ("1,\nYORK,YO1", "YORK"),
        ("22,\nYORK,YO2", "YORK"),
        ("333,\nYORK,YO3", "YORK"),
    ]
    rows += [
        ("1,\nBATH,BA1", "BATH"),
        ("22,\nBATH,BA2", "BATH"),
        ("1,\nELY,BA9", "ELY"),
        ("", "OTHER"),
    ]
    result = missing_city.predict_missing_city(
        create_local_table(spark, rows, "address string, city string"), str(tmp_path)
    )
    unseen_df = result.predictions.where("split <> 'train'").select(
        "split", "predicted_city"
    )
    assert_rows(unseen_df, [("test", "BATH"), ("unlabelled", "YORK")])
    assert result.accuracy == 0

    model = StoredTable(spark, f"{tmp_path}/model").read()
    scoring_df = create_local_table(spark, [("BA7",)], "address string")
    assert_rows(
        missing_city.predict(scoring_df, F.col("address"), model),
        [("BA7", "BATH", 0.5)],
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_category_model_meets_accuracy_threshold(spark, data_root, scale, accuracy):
    result = learning.classify_postings(spark, str(data_root / scale))
    assert_rows(
        result.select("job_id"),
        run_reference_sql(data_root / scale, "posting_catalog").select(["job_id"]),
    )
    assert (
        mean(row.category == row.predicted_category for row in held_out(result))
        >= accuracy
    )
    assert result.where("predicted_category IS NULL").isEmpty()


def test_category_model_fits_on_train_split_only_and_scores_after_reload(
    spark, tmp_path
):
    jobs = [
        ("1", "Ward Nurse"),
        ("2", "Van Courier"),
        ("3", "Nurse"),
        ("10", "Courier"),
        ("7", None),
        ("8", None),
    ]
    postings = create_local_table(spark, jobs, "job_id string, title string")
    details = table(spark, "detail_pages", [("7", at(), "<p>Take the van</p>")])
    labels = table(
        spark,
        "job_labels",
        [("1", "care"), ("2", "transport"), ("3", "care"), ("10", "art"), ("9", "law")],
    )
    predictions = categories.classify_postings(
        postings, details, labels, str(tmp_path)
    ).predictions
    expected = {
        "1": "care",
        "2": "transport",
        "3": "care",
        "10": "transport",
        "7": "transport",
        "8": "care",
    }
    assert_rows(predictions.select("job_id", "predicted_category"), expected.items())

    scored_df = load_model(spark, str(tmp_path)).transform(
        categories.with_words(postings, details)
    )
    assert_rows(scored_df.select("job_id", "predicted_category"), expected.items())
    untrained = categories.classify_postings(
        postings, details, labels.where("job_id = '10'"), f"{tmp_path}/none"
    )
    assert_rows(
        untrained.predictions.select("predicted_category"), [(None,)] * len(jobs)
    )


def test_empty_search_model_meets_auc_threshold(spark, data_root):
    test_rows = held_out(
        learning.predict_empty_searches(spark, str(data_root / "sf0.1"))
    )
    pos_scores, neg_scores = (
        [row.probability for row in test_rows if row.is_empty == label]
        for label in (True, False)
    )
    assert (
        mean((pos > neg) + (pos == neg) / 2 for pos in pos_scores for neg in neg_scores)
        >= 0.65
    )


def test_single_class_searches_predict_base_rate_and_latest_model_is_loaded(
    spark, tmp_path
):
    schema = "url string, title string, location string, distance int, time_posted string, remote_mode string"
    searches = create_local_table(
        spark, [(url, "", "", 10, "ALL", "ALL") for url in ("a", "b", "test")], schema
    )
    for outcome in ("empty", "found"):
        result = empty_searches.predict_empty_searches(
            searches.withColumn("outcome", F.lit(outcome)), str(tmp_path)
        )
    assert_rows(
        result,
        [
            ("a", "train", False, 0.25),
            ("b", "train", False, 0.25),
            ("test", "test", False, 0.25),
        ],
    )
    scored_df = empty_searches.predict(
        empty_searches.with_feature_tokens(searches), load_model(spark, str(tmp_path))
    )
    assert_rows(scored_df.select("probability"), [(0.25,)] * 3)


def test_forecast_beats_median_baseline(spark, data_root):
    rows = learning.forecast_offer_counts(spark, str(data_root / "sf0.1")).collect()
    test_keys = {(row.search_id, row.day) for row in rows}
    trend = run_reference_sql(data_root / "sf0.1", "offer_count_trend").to_pylist()
    baseline = median(
        row["offers"]
        for row in trend
        if (row["search_id"], row["day"]) not in test_keys
    )
    log_mae = mean(abs(log1p(row.predicted) - log1p(row.offers)) for row in rows)
    assert len(rows) >= 100 and log_mae <= 0.75 * mean(
        abs(log1p(baseline) - log1p(row.offers)) for row in rows
    )


def test_held_out_count_does_not_leak_into_forecast(spark):
    def run_forecast(test_count):
        series = {
            1: [5, 5, 900, 5, test_count],
            2: [0, 0, test_count],
            3: [7, 9],
            4: [2**63 - 1, 2**63 - 1, test_count],
        }
        rows = [
            (key, date(2025, 3, 1) + timedelta(n), count)
            for key in series
            for n, count in enumerate(series[key])
        ]
        result = forecast_offer_counts(
            create_local_table(spark, rows, "search_id bigint, day date, offers bigint")
        )
        return {row.search_id: row.predicted for row in result.collect()}

    assert (
        run_forecast(0)
        == run_forecast(10_000)
        == {1: pytest.approx(5), 2: 0, 4: pytest.approx(2**63)}
    )


def assert_title_families(spark, families):
    titles = [title for members in families.values() for title in members]
    postings = create_local_table(
        spark,
        [*zip(titles, titles), ("1", None), ("2", "")] * 2,
        "job_id string, title string",
    )
    expected = [
        (title, 1, family, len(members), len(members))
        for family, members in families.items()
        for title in members
    ]
    assert_rows(cluster_titles(postings), expected)


def test_titles_are_clustered_by_role_suffix(spark):
    nurses = [
        "Ward Nurse",
        "SENIOR WARD NURSE, site B",
        "Acme Ward Nurse (part time)",
        "Night Ward Nurse II",
    ]
    families = {
        "ward nurse": nurses,
        "c++ developer": [
            "C++ Developer 🚀",
            "Lead Qt C++ Developer – part time",
            "Games C++ Developer / Site B",
        ],
        "nurse": ["School Nurse"],
        "cook": ["Cook [part time] | site B"],
        "lead": ["Lead"],
        "???": ["???"],
    }
    assert_title_families(spark, families)


def test_long_roles_and_rare_qualifiers_form_separate_clusters(spark):
    roles = [f"{client} and family social care worker" for client in ("child", "adult")]
    families = {role: [role, f"night {role}", f"agency {role}"] for role in roles}
    qualified_titles = {
        "civil": "Engineer, Civil",
        "software": "Senior Engineer, Software",
        "data": "Engineer (Data)",
    }
    assert_title_families(
        spark,
        families
        | {f"{field} engineer": [title] for field, title in qualified_titles.items()},
    )


def test_title_clusters_reduce_cardinality_with_little_loss_of_category_purity(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    postings = get_latest_postings(read_table(spark, data_dir, "search_pages"), "title")
    jobs = postings.join(read_table(spark, data_dir, "job_labels"), "job_id")
    jobs = jobs.join(learning.cluster_job_titles(spark, data_dir), "title").toPandas()

    def compute_purity(column):
        return jobs.value_counts([column, "category"]).groupby(
            column
        ).max().sum() / len(jobs)

    assert jobs["family"].nunique() < jobs["title"].nunique() / 5
    assert compute_purity("family") >= max(0.8, compute_purity("title") - 0.1)


def test_detail_pages_are_parsed_into_typed_rows(spark):
    posting_html = (
        "<h2>Senior R&amp;D Analyst (part time)</h2><h4> Acme </h4><p>A fixed-term post.</p><p>No leading.</p>"
        "<ul><li>3+ years in a similar post</li><li>Knows <b>SQL</b></li><li> </li></ul>"
    )
    pages = [
        ("1", at(), "<h2>Old</h2>"),
        ("1", at(days=1), posting_html),
        ("1", at(days=2), None),
        ("3", at(), None),
    ]
    pages += [("2", at(), "<p>This posting has been withdrawn.</p>")] * 2
    pages = table(spark, "detail_pages", pages)
    expected_fields = (
        "1",
        at(days=1),
        "Senior R&D Analyst (part time)",
        None,
        "senior",
        *[None] * 4,
    )
    assert_rows(parse_detail_fields(pages), [expected_fields, ("2", at(), *[None] * 7)])
    expected_requirements = (
        "1",
        at(days=1),
        False,
        "Acme",
        ["3+ years in a similar post", "Knows SQL"],
        ["SQL"],
    )
    assert_rows(
        posting_requirements(pages),
        [expected_requirements, ("2", at(), True, None, [], [])],
    )
