"""Per-table write-ahead log for recovering from interrupted writes.

Spark commits a Parquet write one directory at a time, so a job killed mid-commit leaves only some
partitions updated. Before writing, a job logs what the partitions must contain if the write never
finishes. The next writer applies that recovery plan first.

The log entry also acts as a lease. An active write sends heartbeats, and no other write or recovery
starts until it ends or sends no heartbeat for ``LEASE_SECONDS``.
"""

import json
import threading
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from forgelens.sources.files import Folder
from forgelens.warehouse.partitions import Partitions

LEASE_SECONDS = 120

_BEGUN = ".begun"
_FINISHED = ".finished"
_STOPPED = ".stopped"
_HEARTBEAT = "alive"


class TableBusy(RuntimeError):
    """Another job is writing to the table, or has changed it since this one read it."""


@dataclass(frozen=True)
class RecoveryPlan:
    """How to recover the partitions in ``scope`` after an interrupted write.

    If ``staged`` is set, roll forward using the rows in that directory. Otherwise, roll back to
    the rows from ``earlier_writes``.
    """

    scope: Partitions
    staged: str | None = None
    earlier_writes: Sequence[str] = ()


class Journal:
    """A log of numbered JSON files. Only the latest is read; older ones are archived in ``past``."""

    def __init__(self, folder: Folder, writer: str):
        self._folder, self._writer = folder, writer
        self._last_seen: int | None = None

    def progress(self) -> dict[str, Any]:
        """Return the progress recorded by writers, excluding writes that will be rolled back."""
        return self._progress(self._newest())

    def written_elsewhere(self) -> bool:
        """Return whether the latest write was made by another writer."""
        latest_file = self._newest()
        return (
            bool(latest_file) and self._read(latest_file).get("writer") != self._writer
        )

    def unfinished(self) -> RecoveryPlan | None:
        """Return the recovery plan for an unfinished write, if any. The write may still be running."""
        return self._repair(self._newest())

    def take_over(self) -> RecoveryPlan | None:
        """Take over as the table's writer and return any pending recovery plan.

        The caller may keep writing until another writer modifies the table.
        """
        latest_file = self._newest()
        if latest_file and latest_file.endswith(_BEGUN):
            if self._fresh(f"{{{latest_file},{_HEARTBEAT}}}"):
                raise TableBusy(
                    f"Another write is running: {self._folder.path}/{latest_file}"
                )
            latest_file = self._mark(_parse_sequence_number(latest_file), _STOPPED)
        self._last_seen = _parse_sequence_number(latest_file)
        return self._repair(latest_file)

    @contextmanager
    def writing(
        self, recovery_plan: RecoveryPlan, progress: Mapping[str, Any] | None = None
    ) -> Iterator[int]:
        """Hold the table's lease while the block runs, yielding the write's sequence number."""
        sequence_number = self.begin(recovery_plan, progress)
        stop_event = threading.Event()
        threading.Thread(target=self._show_life, args=[stop_event], daemon=True).start()
        try:
            yield sequence_number
            self.finish(sequence_number)
        except BaseException:
            self._last_seen = None
            self._mark(sequence_number, _STOPPED)
            raise
        finally:
            stop_event.set()

    def begin(
        self, recovery_plan: RecoveryPlan, progress: Mapping[str, Any] | None = None
    ) -> int:
        """Log a pending write with its progress, and return its sequence number.

        Each writer creates a claim file before checking for competing claims, so if two writers
        race, at least one aborts.
        """
        latest_file = self._newest()
        if self._last_seen is None:
            can_write = not latest_file or latest_file.endswith(_FINISHED)
        else:
            can_write = _parse_sequence_number(latest_file) == self._last_seen
        entry = {
            "writer": self._writer,
            "columns": recovery_plan.scope.columns,
            "partitions": sorted(recovery_plan.scope.keys),
            "staged": recovery_plan.staged,
            "earlier_writes": recovery_plan.earlier_writes,
            "progress": self._progress(latest_file),
            "new_progress": progress or {},
        }
        claim_file = f"claim-{uuid.uuid4().hex}"
        self._folder.write_text(claim_file, json.dumps(entry))
        if (
            not can_write
            or self._fresh("claim-*") - {claim_file}
            or self._newest() != latest_file
        ):
            self._folder.remove_file(claim_file)
            raise TableBusy(
                f"Another job has begun a write meanwhile: see {self._folder.path}"
            )

        sequence_number = _parse_sequence_number(latest_file) + 1
        self._folder.rename(claim_file, f"{sequence_number:012d}{_BEGUN}")
        if self._last_seen is not None:
            self._last_seen = sequence_number
        if latest_file:
            self._folder.create("past")
            self._folder.rename(latest_file, f"past/{latest_file}")
        return sequence_number

    def finish(self, sequence_number: int) -> None:
        """Mark a write as finished. Fails if its lease expired and another writer took over."""
        self._mark(sequence_number, _FINISHED)

    def _mark(self, sequence_number: int, state: str) -> str:
        old_name = f"{sequence_number:012d}{_BEGUN}"
        new_name = f"{sequence_number:012d}{state}"
        if not self._folder.first_name(old_name):
            raise TableBusy(
                f"Another job has taken over write {sequence_number}: see {self._folder.path}"
            )
        self._folder.rename(old_name, new_name)
        return new_name

    def _show_life(self, stop_event: threading.Event) -> None:
        while not stop_event.wait(LEASE_SECONDS / 6):
            self._folder.touch(_HEARTBEAT)

    def _fresh(self, pattern: str) -> set[str]:
        mtimes = self._folder.modification_times(pattern)
        return {name for name in mtimes if time.time() - mtimes[name] < LEASE_SECONDS}

    def _progress(self, name: str | None) -> dict[str, Any]:
        if not name:
            return {}
        entry = self._read(name)
        is_durable = name.endswith(_FINISHED) or entry["staged"]
        return entry["progress"] | (entry.get("new_progress", {}) if is_durable else {})

    def _repair(self, name: str | None) -> RecoveryPlan | None:
        if not name or name.endswith(_FINISHED):
            return None
        entry = self._read(name)
        scope = Partitions(tuple(entry["columns"]), frozenset(entry["partitions"]))
        return RecoveryPlan(scope, entry["staged"], entry.get("earlier_writes", ()))

    def _newest(self) -> str | None:
        return self._folder.last_name("[0-9]*")

    def _read(self, name: str) -> dict[str, Any]:
        return json.loads(self._folder.read_text(name))


def _parse_sequence_number(name: str | None) -> int:
    return int(name.partition(".")[0]) if name else 0
