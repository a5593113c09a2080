"""Test that queries return the same results as their standalone SQL statements."""

from datetime import date

import pytest

from forgelens.cli import get_named_queries
from forgelens.schema import ARCHIVE_LINE, FETCHED_EVENT
from forgelens.statements import standalone_sql, statement_names
from tests.support import (
    to_json_line,
    assert_matches_sql,
    generate_edge_case_events,
    to_nested_event,
    write_parquet,
)

QUERIES = get_named_queries()
SQL_STATEMENT_PACKAGES = {
    name: f"forgelens.{package}"
    for package in ("plans", "quality", "warehouse", "ingest", "graph")
    for name in statement_names(f"forgelens.{package}")
}
READ_ONLY_STATEMENTS = [
    name
    for name, package in SQL_STATEMENT_PACKAGES.items()
    if package.endswith(("plans", "quality"))
]


def check(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, str(data_dir))
    assert_matches_sql(
        result_df,
        standalone_sql(SQL_STATEMENT_PACKAGES[query_name], query_name),
        data_dir,
    )


def write_tables(data_dir, events, archive_lines=(), refetched_lines=()):
    write_parquet(data_dir / "archive_events.parquet", events)
    write_parquet(data_dir / "archive_lines.parquet", archive_lines, ARCHIVE_LINE)
    write_parquet(data_dir / "refetched_lines.parquet", refetched_lines, ARCHIVE_LINE)
    fetched_events = [
        {**to_nested_event(event), "archive_date": event.load_date}
        for event in events[:50]
    ]
    write_parquet(data_dir / "fetched_events.parquet", fetched_events, FETCHED_EVENT)
    return data_dir


def to_archive_lines(events):
    return [
        (
            f"{event.load_date}-{(2, 9, 10)[line_no % 3]}.json.gz",
            line_no,
            to_json_line(event),
        )
        for line_no, event in enumerate(events)
    ]


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    events = generate_edge_case_events(seed=1)
    recent_events = [event for event in events if event.load_date >= date(2024, 3, 1)]
    updated_events = [
        event._replace(actor_id=3, commit_amount=1) for event in recent_events[::7]
    ]
    # Add a synthetic truncated line so that one refetched day contains a malformed record.
    refetched_lines = [
        *to_archive_lines(recent_events[20:] + updated_events),
        ("2024-03-09-23.json.gz", 1, '{"id": "1'),
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"),
        events,
        to_archive_lines(recent_events),
        refetched_lines,
    )


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("name", READ_ONLY_STATEMENTS)
def test_query_matches_sql_on_ties_duplicates_and_extreme_values(
    spark, awkward_dir, name
):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", READ_ONLY_STATEMENTS)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)
