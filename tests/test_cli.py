"""Tests for the CLI. Each command uses a fresh catalog database to mimic a run from the shell."""

import uuid
from datetime import date

import pytest

from forgelens.cli import main
from tests.support import event, write_hourly_archive


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*args):
        warehouse_args = [
            "--warehouse",
            tmp_path / "warehouse",
            "--database",
            f"test_{uuid.uuid4().hex}",
        ]
        return main(list(map(str, [*warehouse_args, *args])), spark)

    return run_command


@pytest.fixture
def result_of(spark, run, tmp_path):
    def run_and_read_output(*args):
        output_path = tmp_path / uuid.uuid4().hex
        assert run(*args, "--output", output_path) == 0
        return spark.read.parquet(str(output_path))

    return run_and_read_output


@pytest.fixture(autouse=True)
def files(archive):
    write_hourly_archive(
        archive,
        "2024-01-31-0",
        event(commits=2),
        event(kind="WatchEvent", actor=2, id="2"),
    )
    write_hourly_archive(
        archive, "2024-02-01-0", event("2024-02-01 00:00", id="3"), "a made-up bad line"
    )


def test_inspect_commands_check_archive_files(run, result_of, archive):
    assert run("merge", archive, "2024-02-02") == 1
    source_args = [archive, "2024-01-31", "2024-02-02"]
    gaps_df = result_of("inspect", "missing-hours", archive, "2024-01-30", "2024-02-02")
    assert [gap.hours_missing for gap in gaps_df.orderBy("first_hour").collect()] == [
        24,
        23,
        47,
    ]
    assert (
        result_of("inspect", "keys", *source_args)
        .filter("key_path = 'actor.id'")
        .count()
        == 2
    )
    assert result_of("inspect", "reload-preview", *source_args).count() == 2
    assert run("import-day", archive, "2024-01-31") == 0
    reconciled_df = result_of("inspect", "reconcile", *source_args).orderBy("load_date")
    assert [day.in_sync for day in reconciled_df.collect()] == [True, False]


def test_live_command_outputs_distinct_events(result_of, archive):
    assert result_of("live", "distinct-events", archive).count() == 3
