"""Test that the models beat their baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelens.models import queries
from forgelens.models.anomalies import score_actor_days, unusual_actor_days
from forgelens.models.bots import dashboard_without_bots, score_bots
from forgelens.models.churn import predict_churn
from forgelens.models.fitting import area_under_roc
from forgelens.models.forecast import forecast_pushes
from forgelens.models.recommendations import recommend_repos
from forgelens.models.segments import developer_segments
from forgelens.schema import ACTOR_LABEL
from forgelens.sources.tables import actor_labels, stored_events
from tests.support import to_multiset, connect_duckdb, event, create_df, settings


@pytest.fixture(scope="module")
def events(spark, data_dir):
    return stored_events(spark, data_dir)


def get_cutoff_date(events, holdout_days):
    return events.agg(F.max("load_date")).first()[0] - timedelta(days=holdout_days)


def filter_to_cutoff(events, cutoff):
    return events.filter(F.col("created_at").cast("date") <= cutoff)


def compute_exact_auc(rows, score_col, label_col):
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] is label])
        for label in (True, False)
    )
    return (np.sign(positives[:, None] - negatives) + 1).mean() / 2


def index_column_by_id(rows, column):
    return {row[0]: row[column] for row in rows}


def test_bot_classifier_meets_auc_threshold_without_label_leakage(
    spark, events, data_dir
):
    labels_df = actor_labels(spark, data_dir)
    result = score_bots(events, labels_df)
    rows = result.rows.collect()
    auc = compute_exact_auc(
        [row for row in rows if row.split_name == "test"], "bot_score", "label"
    )
    assert auc >= 0.85
    assert result.quality["test_auc"] == pytest.approx(auc, abs=0.005)

    flipped_labels_df = labels_df.withColumn(
        "is_bot", F.col("is_bot") != (F.col("actor_id") % 5 == 0)
    )
    rescored_rows = score_bots(events, flipped_labels_df).rows.collect()
    assert index_column_by_id(rescored_rows, "bot_score") == pytest.approx(
        index_column_by_id(rows, "bot_score")
    )


def test_actors_are_labelled_only_when_non_null_labels_agree(spark):
    labels = [
        (1, True),
        (1, None),
        (2, True),
        (2, False),
        (3, None),
        (5, False),
        (99, True),
    ]
    events = create_df(spark, [event(actor=actor) for actor in range(6)])
    result = score_bots(events, create_df(spark, labels, ACTOR_LABEL))
    unlabelled = [(actor, None, "unlabelled", 0.5) for actor in (2, 3, 4)]
    assert to_multiset(result.rows) == to_multiset(
        [(1, True, "train", 0.5), (5, False, "test", 0.5), *unlabelled]
    )
    assert result.quality == {"test_auc": None}


def test_dashboard_prefers_label_over_bot_score(spark):
    events = create_df(
        spark, [event(actor=actor, commits=int(actor == 5)) for actor in range(6)]
    )
    scores_df = spark.createDataFrame(
        [
            (1, False, 0.9),
            (2, None, 0.9),
            (3, None, 0.1),
            (4, None, 0.2),
            (5, True, 0.9),
        ],
        "actor_id long, label boolean, bot_score double",
    )
    assert to_multiset(dashboard_without_bots(events, scores_df)) == to_multiset(
        [(date(2024, 1, 31), 5, 3, 1, 1)]
    )


def test_auc_is_exact_for_tiny_and_tied_scores(spark):
    scores_df = spark.range(600).selectExpr(
        "id % 97 * 1e-9 AS score", "id % 97 > id % 83 AS label"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        auc = area_under_roc(scores_df, F.col("score"), F.col("label"))
    assert auc == pytest.approx(
        compute_exact_auc(scores_df.collect(), "score", "label"), rel=1e-12
    )


def test_churn_model_beats_idle_days_baseline_without_leakage(events, data_dir):
    cutoff = get_cutoff_date(events, 28)
    rows = predict_churn(events).rows.collect()
    expected = connect_duckdb(data_dir).execute(
        """SELECT actor_id, min(age) FILTER (age >= 0) AS idle, NOT bool_or(age BETWEEN -28 AND -1)
           FROM (SELECT actor_id, ? - created_at::DATE AS age FROM archive_events)
           WHERE actor_id <> 0 GROUP BY actor_id HAVING idle < 28""",
        [cutoff],
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected.fetchall())
    baseline_auc = compute_exact_auc(rows, "idle_days", "churned")
    assert compute_exact_auc(rows, "churn_score", "churned") > baseline_auc + 0.03

    rows_without_holdout = predict_churn(
        filter_to_cutoff(events, cutoff), cutoff
    ).rows.collect()
    assert index_column_by_id(rows_without_holdout, "churn_score") == pytest.approx(
        index_column_by_id(rows, "churn_score")
    )


def test_forecast_beats_naive_baseline_without_leakage(events, data_dir):
    cutoff = get_cutoff_date(events, 14)
    forecast = forecast_pushes(events)
    rows = forecast.rows.collect()
    expected = connect_duckdb(data_dir).execute(
        """SELECT repo_id, count(*) FILTER (age BETWEEN 0 AND 13),
                  count(*) FILTER (age BETWEEN -14 AND -1)
           FROM (SELECT *, ? - created_at::DATE AS age FROM archive_events)
           WHERE repo_id <> 0 AND type = 'PushEvent'
           GROUP BY repo_id HAVING bool_or(age BETWEEN 0 AND 27)""",
        [cutoff],
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(expected.fetchall())
    recent, actual, predicted = np.log1p([row[1:] for row in rows]).T
    rmsle, baseline_rmsle = np.sqrt(
        ((np.stack([predicted, recent]) - actual) ** 2).mean(axis=1)
    )
    assert predicted.min() >= 0 and rmsle <= 0.8 * baseline_rmsle
    assert forecast.quality == pytest.approx(
        {"error": rmsle, "recent_pushes_error": baseline_rmsle}
    )

    rows_without_holdout = forecast_pushes(
        filter_to_cutoff(events, cutoff), cutoff
    ).rows.collect()
    assert index_column_by_id(rows_without_holdout, -1) == pytest.approx(
        index_column_by_id(rows, -1)
    )


def test_segment_clusters_are_compact_and_converged(events, data_dir):
    rows = developer_segments(events).collect()
    expected = connect_duckdb(data_dir).sql(
        """SELECT actor_id, count(*) FILTER (type = 'PushEvent') AS pushes,
                  count(*) FILTER (type = 'CreateEvent') AS creations,
                  count(*) FILTER (type IN ('WatchEvent', 'ForkEvent')) AS looks,
                  count(*) - pushes - creations - looks, count(DISTINCT created_at::DATE)
           FROM archive_events WHERE actor_id <> 0 GROUP BY actor_id"""
    )
    assert to_multiset(row[:-1] for row in rows) == to_multiset(expected.fetchall())
    features = np.log1p([row[1:-1] for row in rows])
    segments = np.array([row[-1] for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert ((features - centroids[segments]) ** 2).sum() <= 0.3 * (
        (features - features.mean(0)) ** 2
    ).sum()


def test_recommendations_beat_popularity_baseline_without_leakage(events):
    cutoff = get_cutoff_date(events, 28)
    seen_repos = defaultdict(set)
    holdout_repos = defaultdict(set)
    for row in events.filter("actor_id <> 0 AND repo_id <> 0").collect():
        (seen_repos if row.created_at.date() <= cutoff else holdout_repos)[
            row.actor_id
        ].add(row.repo_id)
    actor_counts = Counter(repo for repos in seen_repos.values() for repo in repos)
    popular_repos = sorted(actor_counts, key=lambda repo: (-actor_counts[repo], repo))

    result = recommend_repos(events)
    recommendations_by_actor = defaultdict(list)
    for row in result.rows.orderBy("place").collect():
        recommendations_by_actor[row.actor_id].append(row)
    assert recommendations_by_actor.keys() == seen_repos.keys()
    hits = baseline_hits = 0
    for actor, rows in recommendations_by_actor.items():
        _, ranks, repos, scores = zip(*rows)
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(
            scores, reverse=True
        )
        assert len(actor_counts.keys() & set(repos) - seen_repos[actor]) == 10
        hits += bool(holdout_repos[actor] & set(repos))
        unseen_repos = [
            repo
            for repo in popular_repos[: len(seen_repos[actor]) + 10]
            if repo not in seen_repos[actor]
        ]
        baseline_hits += bool(holdout_repos[actor] & set(unseen_repos[:10]))
    assert result.quality == {"hits": hits, "baseline_hits": baseline_hits}
    assert hits > 1.1 * baseline_hits
    assert to_multiset(
        recommend_repos(filter_to_cutoff(events, cutoff), cutoff=cutoff).rows
    ) == to_multiset(result.rows)


def test_recommends_all_unseen_repos_when_few_remain(spark):
    links = [(1, repo) for repo in range(1, 198)] + [
        (2, repo) for repo in range(190, 201)
    ]
    events = create_df(spark, [event(actor=actor, repo=repo) for actor, repo in links])
    recommendations_df = recommend_repos(events, cutoff=date(2024, 2, 1)).rows
    assert to_multiset(
        recommendations_df.filter("actor_id = 1").select("place", "repo_id")
    ) == to_multiset([(1, 198), (2, 199), (3, 200)])
    assert recommendations_df.filter("actor_id = 2").count() == 10


def test_top_anomalies_include_injected_spikes_but_not_routine_activity(spark, events):
    anomalies = {
        "repos_created": [event(kind="CreateEvent", ref="repository", actor=1)] * 60,
        "stars": [event(kind="WatchEvent", actor=2)] * 70,
        "pushed_commits": [event(actor=3, commits=65_535)] * 3,
    }
    start = datetime(2023, 11, 1)
    routine_events = [
        event(start + timedelta(days=day), "ForkEvent", 4) for day in range(100)
    ] * 90
    injected_events = [
        row for rows in anomalies.values() for row in rows
    ] + routine_events
    top_rows = (
        unusual_actor_days(events.unionByName(create_df(spark, injected_events)))
        .orderBy("place")
        .take(10)
    )
    assert [row.place for row in top_rows] == list(range(1, 11))
    assert {row.actor_id: row.reason for row in top_rows if row.actor_id < 5} == dict(
        enumerate(anomalies, start=1)
    )


@pytest.mark.parametrize("count", [0, 1])
def test_models_handle_empty_and_single_row_input(spark, count):
    events = create_df(spark, [event("2024-01-01 10:00", load="2024-01-30")] * count)
    assert score_bots(events, create_df(spark, [], ACTOR_LABEL)).rows.count() == count
    assert predict_churn(events).rows.dropna().count() == count
    assert forecast_pushes(events).rows.dropna().count() == count
    assert developer_segments(events).dropna().count() == count
    assert score_actor_days(events).dropna().count() == count
    assert recommend_repos(events).rows.isEmpty()
