"""Tests for backfilling new event table columns. Edge-case and malformed lines are synthetic."""

import json
from datetime import date

import pytest

from forgelens.cli import main
from forgelens.ingest.backfill import Field, backfill_columns
from forgelens.ingest.days import import_day
from forgelens.schema import LONG, TEXT, build_schema
from forgelens.sources.archive import read_days
from forgelens.warehouse.compaction import compact
from forgelens.warehouse.events import EVENTS, EventTable
from forgelens.warehouse.table import Table
from forgelens.warehouse.views import read_published_metrics
from tests.support import (
    to_multiset,
    event,
    killed_at,
    to_nested_event,
    simulate_restart,
    unreadable,
    write_hourly_archive,
)

JAN_31 = date(2024, 1, 31)
FIELDS = [
    Field("action", "payload.action", "string"),
    Field("org_id", "org.id", "bigint"),
]


def make_json_line(id, action, org):
    raw_event = {"org": org, **to_nested_event(event(id=id, actor=99))}
    raw_event["payload"]["action"] = action
    return json.dumps(raw_event)


def read_backfilled_rows(warehouse):
    return to_multiset(
        EventTable(simulate_restart(warehouse)).rows().select("id", "action", "org_id")
    )


def test_backfill_recovers_from_crash_and_later_jobs_preserve_columns(
    spark, warehouse, archive
):
    write_hourly_archive(
        archive, "2024-01-31-0", make_json_line("1", "opened", {"id": 4})
    )
    import_day(warehouse, str(archive), JAN_31)
    with killed_at(Table, "_overwrite"):
        backfill_columns(
            simulate_restart(warehouse),
            read_days(spark, str(archive), [JAN_31]),
            FIELDS,
        )

    warehouse_args = ["-w", warehouse.location, "--database", warehouse.database]
    source_args = [str(archive), str(JAN_31)]
    assert (
        main(
            [
                *warehouse_args,
                "backfill",
                *source_args,
                "--field",
                "org_id:bigint=org.id",
            ],
            spark,
        )
        == 0
    )
    assert main([*warehouse_args, "inspect", "reconcile", *source_args], spark) == 0
    import_day(warehouse, str(archive), JAN_31)
    assert compact(Table(simulate_restart(warehouse), EVENTS).for_writing())
    assert read_backfilled_rows(warehouse) == to_multiset(
        [("1", "opened", 4), ("1", None, None)]
    )


def test_add_columns_rejects_type_changes_and_conflicting_or_invalid_names(warehouse):
    table = EventTable(warehouse).for_writing()
    table.add_columns(build_schema(action=TEXT))
    for columns in ({"action": LONG}, {"type": TEXT}, {"Type": TEXT}, {"a b": TEXT}):
        with pytest.raises(ValueError):
            table.add_columns(build_schema(**columns))
