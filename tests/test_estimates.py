"""Test that approximate queries stay within their documented error bounds."""

from collections import Counter, defaultdict
from datetime import UTC, timedelta
from itertools import combinations
from math import ceil

import pyarrow.parquet as pq
import pytest

from tests.support import run_reference_sql
from townsift.queries import postings, spend


@pytest.fixture(params=["given", "odd"])
def data_dir(request, data_root, odd_dir):
    return data_root / "sf0.1" if request.param == "given" else odd_dir


def close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_spend_quantiles(spark, data_dir):
    amounts_by_city = defaultdict(list)
    for row in run_reference_sql(data_dir, "stage_addresses").to_pylist():
        if row["total_spend"] is not None:
            amounts_by_city[row["city"]].append(row["total_spend"])
    actual = spend.approx_spend_quantiles(spark, str(data_dir)).collect()
    assert sorted((row.city, row.amounts) for row in actual) == sorted(
        (city, len(amounts)) for city, amounts in amounts_by_city.items()
    )
    for row in actual:
        amounts = amounts_by_city[row.city]
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * len(amounts) + 1
            )
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.005) * len(amounts) - 1
            )


def test_raw_profile(spark, data_dir):
    columns = pq.read_table(data_dir / "raw_addresses.parquet").to_pydict()
    actual = spend.approx_raw_profile(spark, str(data_dir)).collect()
    assert [row.column_name for row in actual] == list(columns)
    for name, row_count, null_count, empty_count, max_length, distinct_count in actual:
        values = columns[name]
        distinct_values = set(columns[name]) - {None}
        assert (row_count, null_count, empty_count) == (
            len(values),
            values.count(None),
            values.count(""),
        )
        assert max_length == max(map(len, distinct_values)) and close(
            distinct_count, len(distinct_values)
        )


def test_active_postings(spark, data_dir):
    job_ids = defaultdict(list)
    for card in run_reference_sql(data_dir, "job_cards").to_pylist():
        if card["id"] is not None and card["location"] is not None:
            job_ids[card["location"], card["fetched_at"].astimezone(UTC).date()].append(
                card["id"]
            )
    actual = postings.approx_active_postings(spark, str(data_dir)).collect()
    assert sorted((row.location, row.day) for row in actual) == sorted(job_ids)
    for location, day, card_count, jobs_day, jobs_week in actual:
        week_job_ids = {
            job_id
            for lag in range(7)
            for job_id in job_ids.get((location, day - timedelta(lag)), ())
        }
        assert card_count == len(job_ids[location, day])
        assert close(jobs_day, len(set(job_ids[location, day]))) and close(
            jobs_week, len(week_job_ids)
        )


def test_frequent_employers(spark, data_dir):
    card_counts = Counter(
        filter(None, run_reference_sql(data_dir, "job_cards")["company"].to_pylist())
    )
    actual = dict(postings.approx_frequent_employers(spark, str(data_dir)).collect())
    assert actual == {
        company: count
        for company, count in card_counts.items()
        if count >= 0.0015 * card_counts.total()
    }


def test_similar_searches(spark, data_dir):
    job_ids = defaultdict(set)
    for card in run_reference_sql(data_dir, "job_cards").to_pylist():
        if card["id"] is not None:
            job_ids[card["search_id"]].add(card["id"])
    search_ids = sorted(
        search_id for search_id in job_ids if len(job_ids[search_id]) >= 5
    )
    exact_jaccard = {
        (a, b): len(job_ids[a] & job_ids[b]) / len(job_ids[a] | job_ids[b])
        for a, b in combinations(search_ids, 2)
    }
    expected_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.7
    }
    actual = postings.approx_similar_searches(spark, str(data_dir)).collect()
    assert all(similarity == exact_jaccard[a, b] >= 0.7 for a, b, similarity in actual)
    assert (
        len(set(actual))
        == len(actual)
        >= len(expected_pairs) - ceil(0.05 * len(expected_pairs))
    )
