"""Track imported hourly files in the progress metadata recorded with each event table write.

The metadata holds one bitmask per archive day, with a bit set for each imported hour.
"""

from collections.abc import Iterable
from datetime import date
from typing import Any

from forgelens.sources.archive import HourlyFile
from forgelens.warehouse.events import EventTable

_IMPORTED_HOURS_KEY = "imported_hours"


def get_pending_files(
    table: EventTable, files: Iterable[HourlyFile]
) -> list[HourlyFile]:
    """Return the files that have not been imported yet."""
    hour_masks = table.progress().get(_IMPORTED_HOURS_KEY, {})
    return [
        file for file in files if not hour_masks.get(str(file.day), 0) >> file.hour & 1
    ]


def build_import_progress(
    table: EventTable, files: Iterable[HourlyFile], replaced_days: Iterable[date] = ()
) -> dict[str, Any]:
    """Build ``progress`` metadata that resets ``replaced_days`` and marks ``files`` as imported."""
    hour_masks = table.progress().get(_IMPORTED_HOURS_KEY, {}) | dict.fromkeys(
        map(str, replaced_days), 0
    )
    for file in files:
        hour_masks[str(file.day)] = hour_masks.get(str(file.day), 0) | 1 << file.hour
    return {_IMPORTED_HOURS_KEY: hour_masks}
