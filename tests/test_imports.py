"""Test the import jobs on hourly archives. All malformed lines and corrupt files are synthetic."""

import os
from datetime import date

import pytest

from forgelens.ingest.days import (
    DayRefused,
    DayReport,
    Status,
    append_batches,
    import_day,
    import_range,
    reload_days,
)
from forgelens.ingest.incremental import FileReport, import_new_files
from forgelens.ingest.merges import merge_new_events, upsert_events
from forgelens.ingest.quarantine import Quarantine, flatten_or_quarantine
from forgelens.ingest.runs import import_status, publish_after_import
from forgelens.schema import FETCHED_EVENT
from forgelens.scratch import Scratch
from forgelens.sources.archive import read_days
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.journal import Journal
from forgelens.warehouse.table import Table
from forgelens.warehouse.views import DayNotLoaded
from tests.support import (
    to_multiset,
    list_data_files,
    event,
    create_df,
    killed_at,
    to_nested_event,
    simulate_restart,
    unreadable,
    write_hourly_archive,
)

JAN_31 = date(2024, 1, 31)
FEB_1, FEB_2, FEB_3, FEB_4 = (date(2024, 2, day) for day in (1, 2, 3, 4))
MORNING_EVENT = event("2024-01-31 00:10", id="1", commits=2)
EVENING_EVENT = event("2024-01-31 23:10", id="2", actor=2)
LATE_EVENT = event("2024-01-31 23:59", id="3", actor=2, commits=1, load="2024-02-01")
FEBRUARY_EVENT = event("2024-02-01 00:20", id="4")
MISSING_ID_LINE = '{"created_at": "2024-02-01T02:00:00Z"}'


def read_stored_events(warehouse):
    return to_multiset(EventTable(simulate_restart(warehouse)).rows())


@pytest.fixture
def two_days(archive):
    write_hourly_archive(archive, "2024-01-31-0", MORNING_EVENT)
    write_hourly_archive(archive, "2024-01-31-23", EVENING_EVENT, EVENING_EVENT)
    write_hourly_archive(archive, "2024-02-01-0", LATE_EVENT, FEBRUARY_EVENT)
    (archive / "2024-02-01-1.json.gz.part").write_text("still downloading")
    return archive


def test_import_day_appends_all_hourly_files_on_every_run(warehouse, two_days):
    assert import_day(warehouse, two_days, JAN_31) == DayReport(
        JAN_31, Status.LOADED, events=3
    )
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT]
    )
    import_day(warehouse, two_days, JAN_31)
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT] * 2
    )


def test_rejected_day_writes_no_events_and_can_be_retried(warehouse, two_days):
    write_hourly_archive(two_days, "2024-02-01-2", MISSING_ID_LINE, "")
    with pytest.raises(DayRefused, match="1 malformed, 1 missing_field"):
        import_day(warehouse, two_days, FEB_1)
    with pytest.raises(DayRefused, match="no_files"):
        import_day(warehouse, two_days, FEB_2)
    assert read_stored_events(warehouse) == to_multiset([])

    write_hourly_archive(two_days, "2024-02-01-2")
    import_day(warehouse, two_days, FEB_1)
    assert read_stored_events(warehouse) == to_multiset([LATE_EVENT, FEBRUARY_EVENT])


def test_import_range_reports_every_day_and_backfills_missing_days(warehouse, two_days):
    write_hourly_archive(
        two_days, "2024-02-03-5", event("2024-02-03 05:00"), MISSING_ID_LINE
    )
    write_hourly_archive(
        two_days, "2024-02-04-5", *(event(id=str(i)) for i in range(500))
    )
    truncated_file = two_days / "2024-02-04-5.json.gz"
    truncated_file.write_bytes(truncated_file.read_bytes()[:-200])

    assert import_range(warehouse, two_days, JAN_31) == [
        DayReport(JAN_31, Status.LOADED, 3)
    ]
    assert import_range(warehouse, two_days, JAN_31, FEB_4) == [
        DayReport(JAN_31, Status.SKIPPED),
        DayReport(FEB_1, Status.LOADED, 2),
        DayReport(FEB_2, Status.NO_FILES),
        DayReport(FEB_3, Status.FAILED, problems={"missing_field": 1}),
        DayReport(
            FEB_4, Status.FAILED, problems={f"unreadable file {truncated_file.name}": 1}
        ),
    ]
    import_range(simulate_restart(warehouse), two_days, JAN_31, FEB_3)
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )


def test_import_range_does_not_treat_partially_written_day_as_loaded(
    warehouse, two_days
):
    with killed_at(Journal, "finish"):
        import_range(warehouse, two_days, JAN_31, FEB_1)
    max(list_data_files(warehouse, "archive_events")).write_bytes(
        b"as if its commit never finished"
    )
    import_range(simulate_restart(warehouse), two_days, JAN_31, FEB_1)
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )


def test_reload_overwrites_only_its_load_date_across_month_partitions(
    warehouse, two_days
):
    import_range(warehouse, two_days, JAN_31, FEB_1)
    other_day_files = {
        file
        for file in list_data_files(warehouse, "archive_events")
        if "01-31" in str(file)
    }
    write_hourly_archive(two_days, "2024-02-01-0", FEBRUARY_EVENT, FEBRUARY_EVENT)
    for _ in range(2):
        assert reload_days(warehouse, two_days, [FEB_1]) == [
            DayReport(FEB_1, Status.LOADED, 2)
        ]
        assert read_stored_events(warehouse) == to_multiset(
            [
                MORNING_EVENT,
                EVENING_EVENT,
                EVENING_EVENT,
                FEBRUARY_EVENT,
                FEBRUARY_EVENT,
            ]
        )
    assert other_day_files < list_data_files(warehouse, "archive_events")


def test_failed_reload_preserves_existing_rows(warehouse, two_days):
    import_day(warehouse, two_days, FEB_1)
    write_hourly_archive(two_days, "2024-02-01-2", MISSING_ID_LINE)
    reports = reload_days(warehouse, two_days, [FEB_1, JAN_31])
    assert [report.status for report in reports] == [Status.LOADED, Status.FAILED]
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )


def test_reload_fails_on_zero_byte_file(warehouse, two_days):
    import_day(warehouse, two_days, JAN_31)
    (two_days / "2024-01-31-23.json.gz").write_bytes(b"")
    (report,) = reload_days(warehouse, two_days, [JAN_31])
    assert report.problems == {"unreadable file 2024-01-31-23.json.gz": 1}
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT]
    )


def test_failed_import_blocks_publishing_despite_existing_rows(warehouse, two_days):
    import_day(warehouse, two_days, FEB_1)
    write_hourly_archive(two_days, "2024-02-01-2", MISSING_ID_LINE)
    reload_days(warehouse, two_days, [FEB_1])
    with pytest.raises(DayNotLoaded, match="failed"):
        publish_after_import(simulate_restart(warehouse), FEB_1)
    assert to_multiset(import_status(warehouse)) == to_multiset(
        [(FEB_1, 2, 1, "failed", 2, False)]
    )


def test_decoded_batches_are_appended_or_rejected_atomically(spark, warehouse):
    events = [
        MORNING_EVENT,
        MORNING_EVENT,
        FEBRUARY_EVENT,
        FEBRUARY_EVENT._replace(actor_id=-1),
    ]
    fetched_events = [
        {**to_nested_event(event), "archive_date": event.load_date} for event in events
    ]
    assert append_batches(
        warehouse, create_df(spark, fetched_events, FETCHED_EVENT)
    ) == [
        DayReport(JAN_31, Status.LOADED, 2),
        DayReport(FEB_1, Status.FAILED, problems={"out_of_range": 1}),
    ]
    assert read_stored_events(warehouse) == to_multiset([MORNING_EVENT, MORNING_EVENT])


def test_new_files_are_imported_once_or_rejected_individually(warehouse, two_days):
    assert len(import_new_files(warehouse, two_days, files_per_batch=2)) == 3
    new_event = event("2024-02-01 01:00", id="5")
    write_hourly_archive(two_days, "2024-02-01-1", new_event)
    os.utime(two_days / "2024-02-01-1.json.gz", (1e9, 1e9))
    write_hourly_archive(
        two_days, "2024-02-01-2", event("2024-02-01 02:00"), MISSING_ID_LINE
    )

    warehouse = simulate_restart(warehouse)
    assert import_new_files(warehouse, two_days) == [
        FileReport("2024-02-01-1.json.gz", lines=1, bad_lines=0),
        FileReport("2024-02-01-2.json.gz", lines=2, bad_lines=1),
    ]
    assert import_new_files(warehouse, two_days) == []
    assert read_stored_events(warehouse) == to_multiset(
        [
            MORNING_EVENT,
            EVENING_EVENT,
            EVENING_EVENT,
            LATE_EVENT,
            FEBRUARY_EVENT,
            new_event,
        ]
    )
    assert to_multiset(Quarantine(warehouse).rows()) == to_multiset(
        [("2024-02-01-2.json.gz", 2, MISSING_ID_LINE, "missing_field")]
    )


@pytest.mark.parametrize("kept_bytes", [0, -20])
def test_truncated_file_does_not_block_others_and_is_imported_when_complete(
    warehouse, two_days, kept_bytes
):
    file = two_days / "2024-01-31-0.json.gz"
    original_bytes = file.read_bytes()
    file.write_bytes(original_bytes[:kept_bytes])
    assert import_new_files(warehouse, two_days)[0] == FileReport(
        file.name, unreadable=True
    )
    assert read_stored_events(warehouse) == to_multiset(
        [EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )
    file.write_bytes(original_bytes)
    assert import_new_files(warehouse, two_days) == [FileReport(file.name, lines=1)]
    assert import_new_files(warehouse, two_days) == []
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )


def test_incremental_import_skips_reloaded_files_and_does_not_rewrite_data(
    warehouse, archive
):
    hourly_events = [event(f"2024-01-31 0{hour}:00", id=str(hour)) for hour in range(3)]
    write_hourly_archive(archive, "2024-01-31-0", hourly_events[0])
    import_new_files(warehouse, archive)
    write_hourly_archive(archive, "2024-01-31-1", hourly_events[1])
    reload_days(warehouse, archive, [JAN_31])
    write_hourly_archive(archive, "2024-01-31-2", hourly_events[2])
    with unreadable(list_data_files(warehouse, "archive_events")):
        assert import_new_files(warehouse, archive) == [
            FileReport("2024-01-31-2.json.gz", 1)
        ]
    assert read_stored_events(warehouse) == to_multiset(hourly_events)


@pytest.mark.parametrize(
    "step", [(Journal, "begin"), (Journal, "finish"), (Scratch, "__exit__")]
)
def test_replayed_file_batch_is_written_exactly_once(warehouse, two_days, step):
    with killed_at(*step):
        import_new_files(warehouse, two_days)
    import_new_files(simulate_restart(warehouse), two_days)
    assert read_stored_events(warehouse) == to_multiset(
        [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, LATE_EVENT, FEBRUARY_EVENT]
    )


@pytest.fixture
def corrections(warehouse, two_days):
    """Import January 31, then write files with several versions of an existing and a new event."""
    import_day(warehouse, two_days, JAN_31)
    versions = [
        event("2024-02-02 09:00", id=event_id, repo=repo)
        for repo in (7, 8, 9)
        for event_id in "26"
    ]
    write_hourly_archive(two_days, "2024-02-02-9", *versions[:4])
    write_hourly_archive(
        two_days, "2024-02-02-10", *versions[2:], MISSING_ID_LINE, MISSING_ID_LINE
    )
    return read_days(warehouse.spark, two_days, [FEB_2]), versions


def test_merge_inserts_first_record_per_new_id(warehouse, corrections):
    lines_df, versions = corrections
    for _ in range(2):
        merge_new_events(warehouse, lines_df)
        assert read_stored_events(warehouse) == to_multiset(
            [MORNING_EVENT, EVENING_EVENT, EVENING_EVENT, versions[1]]
        )
        assert to_multiset(
            Quarantine(warehouse).rows().select("line_no")
        ) == to_multiset([(5,), (6,)])


def test_upsert_keeps_last_record_per_id_across_partitions(warehouse, corrections):
    lines_df, versions = corrections
    with killed_at(Table, "_overwrite"):
        upsert_events(warehouse, lines_df)
    upsert_events(simulate_restart(warehouse), lines_df)
    assert read_stored_events(warehouse) == to_multiset([MORNING_EVENT, *versions[4:]])


def test_flatten_quarantines_invalid_events(spark, tmp_path, caplog):
    events = [MORNING_EVENT, FEBRUARY_EVENT._replace(actor_id=-1)]
    fetched_events = [
        {**to_nested_event(event), "archive_date": event.load_date} for event in events
    ]
    quarantine_dir = str(tmp_path / "rejected")
    assert to_multiset(
        flatten_or_quarantine(
            create_df(spark, fetched_events, FETCHED_EVENT), quarantine_dir
        )
    ) == to_multiset([MORNING_EVENT])
    (rejected_row,) = spark.read.parquet(quarantine_dir).collect()
    assert (rejected_row.event.actor.id, rejected_row.reason) == (-1, "out_of_range")
    assert "1 out_of_range" in caplog.text
