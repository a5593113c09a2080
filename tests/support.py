"""Helpers for building small synthetic test inputs and comparing results."""

import gzip
import json
import random
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import NamedTuple
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgelens.schema import STORED_EVENT
from forgelens.warehouse.catalog import Warehouse


class Event(NamedTuple):
    id: str
    created_at: datetime
    type: str
    actor_id: int
    repo_id: int
    ref_type: str
    push_id: int
    commit_amount: int
    load_date: date


def event(
    time: str | datetime = "2024-01-31 12:00",
    kind: str = "PushEvent",
    actor: int = 1,
    repo: int = 1,
    commits: int = 0,
    *,
    id: str = "1",
    ref: str = "",
    load: str | None = None,
) -> Event:
    """Build a stored event. The load date defaults to the event date."""
    time = datetime.fromisoformat(time) if isinstance(time, str) else time
    load_date = date.fromisoformat(load) if load else time.date()
    return Event(id, time, kind, actor, repo, ref, 0, commits, load_date)


def generate_edge_case_events(seed: int, count: int = 1_500) -> list[Event]:
    """Generate events with few distinct IDs and times to force ties, duplicates and edge cases.

    Timestamps cluster around New Year, a leap day, and New York's daylight saving time gap.
    """
    rng = random.Random(seed)
    start_times = [datetime(2023, 12, 28), datetime(2024, 2, 26), datetime(2024, 3, 8)]
    event_types = (
        ["PushEvent"] * 6 + ["WatchEvent"] * 4 + ["CreateEvent", "ForkEvent"] * 2
    )
    event_types += [
        "PullRequestEvent",
        "PullRequestEvent",
        "DeleteEvent",
        "",
        "pushevent",
        "PushEvent ",
    ]
    offsets = [0, 5_400, 7_200, 9_000, 9_001, 10_800, 86_399]
    max_long = 2**63 - 1
    events: list[Event] = []
    for _ in range(count):
        time = rng.choice(start_times) + timedelta(
            days=rng.randrange(6), seconds=rng.choice(offsets)
        )
        new_event = Event(
            id=rng.choice(["", "é", "\U0001f600", "\uffee", ""])
            + str(rng.randrange(count // 2)),
            created_at=time,
            type=rng.choice(event_types),
            actor_id=rng.choice(
                [7, rng.randrange(25), rng.randrange(25), max_long - rng.randrange(9)]
            ),
            repo_id=rng.choice(
                [7, rng.randrange(4), rng.randrange(30), 2**40 + rng.randrange(30)]
            ),
            ref_type=rng.choice(
                ["", "repository", "repository", "branch", "Repository"]
            ),
            push_id=rng.randrange(3),
            commit_amount=rng.choice([0] * 12 + [1] * 5 + [2, 2, 3, 65_535]),
            load_date=time.date() + timedelta(days=rng.choice([0] * 8 + [-1, 1, 2])),
        )
        events.append(
            rng.choice(events) if events and rng.random() < 0.1 else new_event
        )
    return events


def to_nested_event(flat_event: Event) -> dict:
    """Convert a flat event to the nested archive format."""
    return {
        "id": flat_event.id,
        "created_at": f"{flat_event.created_at.isoformat()}Z",
        "type": flat_event.type,
        "actor": {"id": flat_event.actor_id},
        "repo": {"id": flat_event.repo_id},
        "payload": {
            "ref_type": flat_event.ref_type,
            "push_id": flat_event.push_id,
            "commits": ["{}"] * flat_event.commit_amount,
        },
    }


def to_json_line(record: Event | str) -> str:
    return record if isinstance(record, str) else json.dumps(to_nested_event(record))


def write_hourly_archive(archive_dir: Path, hour: str, *records: Event | str) -> None:
    """Write ``<hour>.json.gz`` with one line per event or raw string."""
    text = "".join(f"{to_json_line(record)}\n" for record in records)
    (archive_dir / f"{hour}.json.gz").write_bytes(gzip.compress(text.encode()))


def create_arrow_table(records: Iterable, schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def write_parquet(
    path: Path, records: Iterable, schema: StructType = STORED_EVENT
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(records, schema), path)


def create_df(
    spark: SparkSession, records: Iterable, schema: StructType = STORED_EVENT
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(records, schema), schema)


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Return rows as a multiset of tuples, with floats rounded to 9 decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def assert_matches_sql(
    actual_df: DataFrame, statement: str, data_dir: str | Path
) -> None:
    """Assert that columns, types and rows match the DuckDB query result, ignoring row order."""
    expected = connect_duckdb(data_dir).sql(statement).to_arrow_table()
    columns = [(field.name, field.type) for field in to_arrow_schema(actual_df.schema)]
    assert columns == [(field.name, field.type) for field in expected.schema]
    assert to_multiset(actual_df) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


def simulate_restart(warehouse: Warehouse) -> Warehouse:
    """Return a warehouse with the same files but no tables registered in the catalog."""
    return replace(warehouse, database=f"test_{uuid.uuid4().hex}")


def list_data_files(warehouse: Warehouse, table_name: str) -> set[Path]:
    return set(Path(warehouse.path_of(table_name)).glob("*=*/**/*.parquet"))


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt files that the enclosed block must neither read nor replace."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)


class SimulatedCrash(Exception):
    """Raised to simulate an application crash at a chosen point."""


@contextmanager
def killed_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Replace the given call (1-based) of a method with a crash and expect the block to raise."""
    original_method, call_count = getattr(owner, method), 0

    def crash_on_nth_call(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count == call:
            raise SimulatedCrash("killed for the test")
        return original_method(*args, **kwargs)

    with mock.patch.object(owner, method, crash_on_nth_call):
        with pytest.raises(Exception, match="killed for the test"):
            yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
