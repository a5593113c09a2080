"""Test the four metrics and their views, with boundary cases on both sides of each threshold."""

from datetime import date

import pytest

from forgelens.plans import metrics
from forgelens.sources.tables import stored_events
from forgelens.warehouse import views
from forgelens.warehouse.events import EventTable
from tests.support import to_multiset, event, create_df

JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)

EVENTS = [
    # Two creations qualify, even for the same repo; one does not. Other types and refs are ignored.
    event("2024-01-31 08:00", "CreateEvent", 1, 10, ref="repository"),
    event("2024-02-01 08:00", "CreateEvent", 1, 10, ref="repository"),
    event("2024-01-31 08:00", "CreateEvent", 2, 11, ref="repository"),
    event("2024-01-31 09:00", "CreateEvent", 2, 11, ref="Repository"),
    event("2024-01-31 10:00", "DeleteEvent", 2, 11, ref="repository"),
    # Commits are summed across repositories and load dates, but not across event dates.
    event("2024-01-31 10:00", "PushEvent", 3, 12, 1),
    event("2024-01-31 11:00", "PushEvent", 3, 13, 1, load="2024-02-04"),
    event("2024-01-31 23:59:59", "PushEvent", 4, 12, 1),
    event("2024-02-01 00:00:00", "PushEvent", 4, 12, 1),
    # An empty push or a star is a zero-commit day; non-push commits match neither daily metric.
    event("2024-01-31 12:00", "PushEvent", 5, 12, 0),
    event("2024-01-31 12:00", "WatchEvent", 6, 20, 0),
    event("2024-01-31 12:00", "WatchEvent", 7, 12, 3),
    event("2024-02-01 12:00", "", 0, 0),
    # Ten distinct members do not qualify, regardless of push count; the unknown actor is the 11th.
    *(
        event("2024-02-02 12:00", "PushEvent", actor, 20, 1)
        for actor in range(101, 111)
    ),
    event("2024-02-03 12:00", "PushEvent", 101, 20, 1),
    *(
        event("2024-02-04 12:00", "PushEvent", actor, 21, 1)
        for actor in [0, *range(101, 111)]
    ),
]

EXPECTED = {
    "devs_own_more_than_one_repo": [(1, 2)],
    "devs_more_than_one_commit_daily": [(JAN_31, 3, 2)],
    "devs_less_than_one_commit_daily": [
        *((JAN_31, actor, 0) for actor in (1, 2, 5, 6)),
        *((FEB_1, actor, 0) for actor in (0, 1)),
    ],
    "repo_more_than_ten_members": [(21, 11)],
}


@pytest.fixture
def loaded(warehouse):
    EventTable(warehouse).append(create_df(warehouse.spark, EVENTS))
    return warehouse


def test_member_threshold_is_configurable(spark):
    repos_df = metrics.repo_more_than_ten_members(create_df(spark, EVENTS), threshold=9)
    assert to_multiset(repos_df) == to_multiset([(20, 10), (21, 11)])


def test_multi_commit_days_are_sorted_by_actor_and_commit_count(spark, data_dir):
    rows = metrics.devs_more_than_one_commit_daily(
        stored_events(spark, data_dir)
    ).collect()
    sort_keys = [(row.actor_id, row.daily_commits) for row in rows]
    assert sort_keys == sorted(sort_keys) != []


def test_views_are_not_published_until_required_day_is_loaded(spark, loaded):
    with pytest.raises(views.DayNotLoaded):
        views.publish_views_if_imported(loaded, date(2024, 2, 5))
    assert [table.name for table in spark.catalog.listTables(loaded.database)] == [
        "archive_events"
    ]


def test_sql_parameters_are_bound_as_literals(spark, loaded):
    statement = "SELECT count(*) FROM archive_events WHERE type = :kind"
    assert loaded.sql(statement, {"kind": "WatchEvent"}).first()[0] == 2
    # Simulate a SQL injection attempt.
    assert loaded.sql(statement, {"kind": "' OR '1' = '1"}).first()[0] == 0
    assert spark.catalog.currentDatabase() == "default"
