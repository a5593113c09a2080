"""Tests for warehouse table layout, validation and crash recovery."""

import shutil
import time
from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forgelens.plans.metrics import actor_days
from forgelens.sources.files import Folder
from forgelens.sources.tables import stored_events
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.compaction import compact
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.journal import Journal, RecoveryPlan, TableBusy
from forgelens.warehouse.partitions import Partitions
from forgelens.warehouse.queries import publish_metric_views
from forgelens.warehouse.summaries import actor_day_summary, merge_loads, update_summary
from forgelens.warehouse.table import Table
from tests.support import (
    generate_edge_case_events,
    to_multiset,
    list_data_files,
    event,
    create_df,
    killed_at,
    simulate_restart,
    unreadable,
)

JAN_31 = date(2024, 1, 31)
FEB_1 = date(2024, 2, 1)
FEB_2 = date(2024, 2, 2)
ON_TIME_EVENT = event("2024-01-31 23:59:59", id="9")
LATE_EVENT = event("2024-01-31 00:00:00", id="10", load="2024-02-01")
FEBRUARY_EVENT = event("2024-02-01 00:00:00", id="11")
STORED_EVENTS = [ON_TIME_EVENT, LATE_EVENT, FEBRUARY_EVENT]


@pytest.fixture
def table(warehouse):
    event_table = EventTable(warehouse)
    event_table.append(create_df(warehouse.spark, STORED_EVENTS))
    return event_table


def test_files_are_partitioned_by_month_and_sorted_by_id(spark, warehouse):
    events = generate_edge_case_events(seed=2, count=400)
    EventTable(warehouse).append(create_df(spark, events).repartition(4))
    files = list_data_files(warehouse, "archive_events")
    assert len(files) == len(
        {(event.created_at.month, event.load_date) for event in events}
    )
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        assert columns["id"] == sorted(columns["id"])
        assert {
            f"event_month={timestamp:%Y%m}" for timestamp in columns["created_at"]
        } == {file.parts[-3]}


def test_existing_files_are_readable_from_new_catalog_and_by_path(
    spark, warehouse, table
):
    assert to_multiset(EventTable(simulate_restart(warehouse)).rows()) == to_multiset(
        STORED_EVENTS
    )
    assert to_multiset(stored_events(spark, warehouse.location)) == to_multiset(
        STORED_EVENTS
    )


def test_rejects_name_registered_at_another_location(warehouse, table, tmp_path):
    with pytest.raises(ValueError, match="exists, but at"):
        EventTable(replace(warehouse, location=str(tmp_path / "elsewhere")))


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="not a name"):
        Warehouse(spark, str(tmp_path), "a; b")


@pytest.mark.parametrize(
    "flaw", [{"type": None}, {"repo_id": -1}, {"commit_amount": 65_536}]
)
def test_rejects_entire_batch_with_one_invalid_row(spark, warehouse, table, flaw):
    batch_df = create_df(
        spark, [event("2024-02-02 10:00"), FEBRUARY_EVENT._replace(**flaw)]
    ).repartition(2)
    with pytest.raises(Exception, match="Not fit for the event table"):
        table.append(batch_df)
    assert to_multiset(EventTable(simulate_restart(warehouse)).rows()) == to_multiset(
        STORED_EVENTS
    )
    table.append(create_df(spark, [LATE_EVENT]))
    assert to_multiset(table.rows()) == to_multiset([*STORED_EVENTS, LATE_EVENT])


def test_columns_are_resolved_by_name_without_casting(spark, table):
    batch_df = create_df(spark, [event(actor=5, repo=6)])
    with pytest.raises(TypeError, match="push_id bigint"):
        table.append(batch_df.drop("push_id"))
    with pytest.raises(TypeError, match="actor_id bigint"):
        table.append(batch_df.withColumn("actor_id", F.lit(1.5)))
    table.append(batch_df.select(*reversed(batch_df.columns)))
    assert to_multiset(table.rows()) == to_multiset(
        [*STORED_EVENTS, event(actor=5, repo=6)]
    )


def test_scan_filters_by_event_time_and_prunes_month_partitions(warehouse, table):
    assert to_multiset(table.scan(FEB_1)) == to_multiset([FEBRUARY_EVENT[:-1]])
    assert table.scan().count() == len(STORED_EVENTS)
    for file in list_data_files(warehouse, "archive_events"):
        if "event_month=202402" in file.parts:
            file.write_bytes(b"damaged for the test, so that reading it would fail")
    assert to_multiset(table.scan(JAN_31, JAN_31)) == to_multiset(
        [ON_TIME_EVENT[:-1], LATE_EVENT[:-1]]
    )


def test_replace_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside the partitions"):
        table.replace_days(create_df(spark, [ON_TIME_EVENT._replace(id="12")]), [FEB_1])
    assert to_multiset(table.rows()) == to_multiset(STORED_EVENTS)


def test_interrupted_commit_of_new_day_is_rolled_back(spark, warehouse, table):
    with killed_at(Journal, "finish"):
        table.append_days(create_df(spark, [event("2024-02-02 10:00")]), [FEB_2])
    recovered_table = EventTable(simulate_restart(warehouse)).for_writing()
    assert to_multiset(recovered_table.rows()) == to_multiset(STORED_EVENTS)
    assert recovered_table.loaded_days() == {JAN_31, FEB_1}
    assert EventTable(simulate_restart(warehouse)).loaded_days() == {JAN_31, FEB_1}


def test_orphaned_task_output_from_killed_append_is_never_committed(
    spark, warehouse, table
):
    root = Path(warehouse.path_of("archive_events"))
    for attempt in (0, 1):
        orphaned_task_dir = (
            root / f"_temporary/{attempt}/task_202401010000_0001_m_000000"
        )
        shutil.copytree(
            root / "event_month=202401", orphaned_task_dir / "event_month=202301"
        )
    table.read().count()
    table.append(create_df(spark, [LATE_EVENT]))
    assert to_multiset(EventTable(simulate_restart(warehouse)).rows()) == to_multiset(
        [*STORED_EVENTS, LATE_EVENT]
    )


def test_compaction_only_rewrites_fragmented_partitions(spark, warehouse, table):
    for _ in range(2):
        table.append(create_df(spark, [LATE_EVENT]))
    assert compact(table).keys == {"202401/2024-02-01"}
    assert len(list_data_files(warehouse, "archive_events")) == len(STORED_EVENTS)
    assert to_multiset(table.rows()) == to_multiset(
        [*STORED_EVENTS, LATE_EVENT, LATE_EVENT]
    )


def test_large_partition_is_compacted_to_files_near_target_size(spark, warehouse):
    table = EventTable(warehouse)
    events = [event(id=str(i * 7_919 % 10_007)) for i in range(9_000)]
    for batch_index in range(9):
        table.append(create_df(spark, events[batch_index::9]))
    assert compact(table, target_bytes=20_000)
    files = list_data_files(warehouse, "archive_events")
    assert len(files) > 1 and all(
        10_000 < file.stat().st_size < 22_000 for file in files
    )
    ids_per_file = [pq.ParquetFile(file).read()["id"].to_pylist() for file in files]
    assert all(ids == sorted(ids) for ids in ids_per_file) and to_multiset(
        table.rows()
    ) == to_multiset(events)
    assert not compact(table, target_bytes=20_000)
    assert not list(
        Path(warehouse.path_of("archive_events")).glob("_control/staging/*")
    )


def test_rejects_concurrent_writer_while_heartbeat_renews_lease(
    spark, warehouse, table, monkeypatch
):
    new_event = event("2024-02-02 10:00")
    original_finish = Journal.finish

    def finish_after_concurrent_attempts(journal, entry_number):
        time.sleep(3)
        second_writer = EventTable(simulate_restart(warehouse))
        for attempt_write in (
            second_writer.for_writing,
            lambda: second_writer.replace_days(create_df(spark, []), [FEB_2]),
        ):
            with pytest.raises(TableBusy):
                attempt_write()
        original_finish(journal, entry_number)

    monkeypatch.setattr("forgelens.warehouse.journal.LEASE_SECONDS", 2)
    with mock.patch.object(Journal, "finish", finish_after_concurrent_attempts):
        table.append_days(create_df(spark, [new_event]), [FEB_2])
    EventTable(warehouse).for_writing().append(create_df(spark, [LATE_EVENT]))
    assert to_multiset(table.rows()) == to_multiset(
        [*STORED_EVENTS, new_event, LATE_EVENT]
    )
    assert not list(
        Path(warehouse.path_of("archive_events")).glob("_control/staging/*")
    )


def test_rejects_stale_writer_after_table_changes(spark, warehouse, table):
    stale_writer = EventTable(simulate_restart(warehouse)).for_writing()
    table.append(create_df(spark, [LATE_EVENT]))
    with pytest.raises(TableBusy):
        stale_writer.replace_days(create_df(spark, [FEBRUARY_EVENT]), [FEB_1])
    assert to_multiset(table.for_writing().rows()) == to_multiset(
        [*STORED_EVENTS, LATE_EVENT]
    )


def test_writes_are_visible_across_sessions(spark, warehouse, table):
    assert to_multiset(table.rows()) == to_multiset(STORED_EVENTS)
    new_events = [LATE_EVENT, event("2024-02-02 10:00")]
    EventTable(simulate_restart(warehouse)).append(create_df(spark, new_events))
    assert to_multiset(EventTable(warehouse).rows()) == to_multiset(
        [*STORED_EVENTS, *new_events]
    )


def test_writer_with_expired_lease_cannot_commit_after_recovery(
    warehouse, table, monkeypatch
):
    journal = Journal(
        Folder(warehouse.spark, table.control_path("journal")), "elsewhere"
    )
    entry_number = journal.begin(RecoveryPlan(Partitions.having("load_date", [FEB_2])))
    monkeypatch.setattr("forgelens.warehouse.journal.LEASE_SECONDS", 0)
    table.for_writing()
    with pytest.raises(TableBusy):
        journal.finish(entry_number)
    assert not table.unsettled() and to_multiset(
        table.for_writing().rows()
    ) == to_multiset(STORED_EVENTS)


def test_append_to_loaded_day_rewrites_no_files_and_can_be_rolled_back(
    spark, warehouse, table
):
    with unreadable(list_data_files(warehouse, "archive_events")):
        table.append_days(create_df(spark, [LATE_EVENT]), [FEB_1], {"step": 1})
    with killed_at(Journal, "finish"):
        table.append_days(
            create_df(spark, [LATE_EVENT, event("2024-02-02")]),
            [FEB_1, FEB_2],
            {"step": 2},
        )
    recovered_table = EventTable(simulate_restart(warehouse)).for_writing()
    assert to_multiset(recovered_table.rows()) == to_multiset(
        [*STORED_EVENTS, LATE_EVENT]
    ) and recovered_table.progress() == {"step": 1}


@pytest.mark.parametrize(
    "step", [(Table, "_overwrite"), (Table, "_clear"), (Journal, "finish")]
)
def test_interrupted_replace_is_rolled_forward(spark, warehouse, table, step):
    new_event = event("2024-02-01 10:00", id="12")
    with killed_at(*step):
        table.replace_days(create_df(spark, [new_event]), [FEB_1])
    assert to_multiset(
        EventTable(simulate_restart(warehouse)).for_writing().rows()
    ) == to_multiset([ON_TIME_EVENT, new_event])


def test_deduplication_keeps_greatest_row_from_earliest_load(spark, warehouse, table):
    retained_event = LATE_EVENT._replace(actor_id=2, commit_amount=0)
    duplicates = [
        LATE_EVENT,
        LATE_EVENT._replace(commit_amount=9),
        retained_event._replace(actor_id=3, load_date=FEB_2),
    ]
    table.append(create_df(spark, [retained_event, retained_event, *duplicates]))
    unaffected_files = {
        file
        for file in list_data_files(warehouse, "archive_events")
        if "01-31" in str(file)
    }
    rows_before = to_multiset(table.rows())

    with killed_at(Journal, "begin"):
        table.deduplicate()
    assert to_multiset(table.for_writing().rows()) == rows_before
    for _ in range(2):
        table.deduplicate()
        assert to_multiset(table.rows()) == to_multiset(
            [ON_TIME_EVENT, retained_event, FEBRUARY_EVENT]
        )
    assert unaffected_files < list_data_files(warehouse, "archive_events")


def test_summary_merge_is_idempotent_and_only_rewrites_affected_days(spark, warehouse):
    events_df = create_df(spark, [event("2024-01-30 10:00", commits=2), *STORED_EVENTS])
    assert merge_loads(warehouse, events_df, [date(2024, 1, 30), JAN_31, FEB_2]) == [
        date(2024, 1, 30),
        JAN_31,
    ]
    unaffected_files = {
        file
        for file in list_data_files(warehouse, "actor_days")
        if "01-30" in str(file)
    }
    with killed_at(Journal, "finish"):
        merge_loads(warehouse, events_df, [FEB_1])

    warehouse = simulate_restart(warehouse)
    events_df = events_df.unionByName(create_df(spark, [event("2024-02-02 10:00")]))
    assert merge_loads(warehouse, events_df, [JAN_31, FEB_1, FEB_2]) == [FEB_2]
    summary_df = actor_day_summary(warehouse)
    assert to_multiset(summary_df) == to_multiset(
        actor_days(events_df).select(*summary_df.columns)
    )
    assert unaffected_files < list_data_files(warehouse, "actor_days")


def test_summary_reflects_reload_upsert_and_deduplication(spark, warehouse, table):
    old_event = event("2023-12-01 10:00", id="0")
    table.append(create_df(spark, [old_event, ON_TIME_EVENT]))
    update_summary(warehouse, [old_event.load_date, JAN_31, FEB_1])
    changes = [
        lambda: table.replace_days(
            create_df(spark, [FEBRUARY_EVENT._replace(commit_amount=7)]), [FEB_1]
        ),
        table.deduplicate,
        lambda: table.replace_ids(
            create_df(spark, [FEBRUARY_EVENT._replace(id=ON_TIME_EVENT.id, actor_id=3)])
        ),
    ]
    for apply_change in changes:
        apply_change()
        files = list_data_files(warehouse, "archive_events") | list_data_files(
            warehouse, "actor_days"
        )
        with unreadable(file for file in files if "2023-12-01" in str(file)):
            assert update_summary(warehouse)
        summary_df = actor_day_summary(warehouse)
        assert to_multiset(summary_df) == to_multiset(
            actor_days(table.rows()).select(*summary_df.columns)
        )
    assert update_summary(warehouse) == []
