"""Tests that approximate aggregates stay within their stated error bounds."""

import math
from pathlib import Path

import pytest

from forgelens.plans import estimates
from forgelens.sources.tables import stored_events
from forgelens.warehouse.summaries import store_daily_sketches
from tests.support import (
    generate_edge_case_events,
    to_multiset,
    connect_duckdb,
    event,
    create_df,
    write_parquet,
)


@pytest.fixture(scope="module", params=["large", "awkward", "empty"])
def folder(request, data_dir, tmp_path_factory):
    """Return a dataset directory. Only the large dataset puts the sketches in estimation mode."""
    if request.param == "large":
        return Path(data_dir).with_name("sf0.1")
    dataset_dir = tmp_path_factory.mktemp(request.param)
    events = generate_edge_case_events(seed=7) if request.param == "awkward" else []
    write_parquet(dataset_dir / "archive_events.parquet", events)
    return dataset_dir


def index_by_key(rows, key_length):
    by_key = {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_repo_audience_is_within_error_bound(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT repo_id, count(*), count(DISTINCT actor_id) FILTER (type = 'PushEvent'),
                  count(DISTINCT actor_id)
           FROM archive_events GROUP BY ALL"""
    )
    expected = index_by_key(exact.fetchall(), 1)
    actual = index_by_key(
        estimates.repo_audience(stored_events(spark, folder)).collect(), 1
    )
    assert actual.keys() == expected.keys()
    for repo, (event_count, *distinct_counts) in expected.items():
        assert actual[repo] == (
            event_count,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )


def test_active_developers_from_stored_sketches_are_within_error_bound(
    spark, warehouse, folder
):
    exact = connect_duckdb(folder).sql(
        """SELECT grain, if(grain = 'all', min(created_at), start)::DATE, count(*),
                  count(DISTINCT actor_id),
                  count(DISTINCT actor_id) FILTER (type = 'PushEvent' AND commit_amount > 0)
           FROM (SELECT *, date_trunc(replace(grain, 'all', 'century'), created_at) AS start
                 FROM archive_events, unnest(['day', 'week', 'month', 'all']) AS grains(grain))
           GROUP BY grain, start"""
    )
    expected = index_by_key(exact.fetchall(), 2)
    sketches_df = store_daily_sketches(warehouse, stored_events(spark, folder))
    actual = index_by_key(estimates.active_devs_by_period(sketches_df).collect(), 2)
    assert all(
        len(day.active) + len(day.committing) < 33_000 for day in sketches_df.collect()
    )
    assert actual.keys() == expected.keys()
    for period, (event_count, *distinct_counts) in expected.items():
        assert actual[period] == (
            event_count,
            *(pytest.approx(count, rel=0.05) for count in distinct_counts),
        )


def test_reprocessing_a_day_overwrites_its_sketch(spark, warehouse):
    store_daily_sketches(
        warehouse, create_df(spark, [event("2024-01-30 10:00"), event()])
    )
    sketches_df = store_daily_sketches(
        warehouse, create_df(spark, [event(), event(actor=2, commits=1)])
    )
    overall_df = estimates.active_devs_by_period(sketches_df).filter("grain = 'all'")
    assert to_multiset(overall_df.drop("grain", "period_start")) == to_multiset(
        [(3, 2, 1)]
    )


def test_daily_commit_quantiles_are_within_rank_error_bound(spark, folder):
    exact = connect_duckdb(folder).sql("""SELECT day, list(commits ORDER BY commits)
           FROM (SELECT created_at::DATE AS day, actor_id, sum(commit_amount) AS commits
                 FROM archive_events WHERE type = 'PushEvent' GROUP BY ALL)
           GROUP BY day""")
    expected = dict(exact.fetchall())
    rows = estimates.daily_commit_quantiles(stored_events(spark, folder)).collect()
    assert sorted(row.events_date for row in rows) == sorted(expected)
    for day, actor_count, max_commits, *quantiles in rows:
        commit_totals = expected[day]
        assert (actor_count, max_commits) == (len(commit_totals), commit_totals[-1])
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * actor_count), 1)
            assert (
                estimate
                in commit_totals[
                    min_rank - 1 : math.ceil((probability + 0.005) * actor_count)
                ]
            )


def test_heavy_hitters_are_detected_within_error_bound(spark, folder):
    exact = connect_duckdb(folder).sql(
        """SELECT month, kind, entity, sum(count(*)) OVER (PARTITION BY month, kind), count(*)
           FROM (SELECT strftime(created_at, '%Y%m')::INTEGER AS month,
                        unnest(['actor', 'repo']) AS kind, unnest([actor_id, repo_id]) AS entity
                 FROM archive_events)
           GROUP BY month, kind, entity"""
    )
    expected = index_by_key(exact.fetchall(), 3)
    actual = index_by_key(
        estimates.heavy_hitters(stored_events(spark, folder)).collect(), 3
    )
    assert {
        key for key, (total, count) in expected.items() if count >= total / 100
    } <= actual.keys()
    for key, (total, estimate) in actual.items():
        assert total == expected[key][0]
        assert expected[key][1] >= total / 200 >= abs(estimate - expected[key][1])
