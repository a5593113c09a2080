"""Merge and upsert by event id, quarantining invalid lines instead of rejecting their day.

Both jobs accept the output of ``sources.archive.read_days``, or any DataFrame with ``file_name``,
``line_no`` and ``line`` columns. Both are idempotent, even after an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.ingest.quarantine import Quarantine
from forgelens.operators.normalize import valid_events
from forgelens.operators.ranking import first_per_group
from forgelens.schema import FLAT_COLUMNS
from forgelens.scratch import Scratch
from forgelens.sources.archive import archive_day, archive_hour
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable


def merge_new_events(warehouse: Warehouse, lines: DataFrame) -> None:
    """Insert the first valid line for each new id, leaving existing rows unchanged."""
    table = EventTable(warehouse).for_writing()
    with Scratch(warehouse.spark) as scratch:
        incoming_events = _deduplicate_events(
            warehouse, lines, scratch, last_wins=False
        )
        existing_ids = table.with_ids_of(incoming_events).select("id").distinct()
        table.append(incoming_events.join(existing_ids, "id", "left_anti"))


def upsert_events(warehouse: Warehouse, lines: DataFrame) -> None:
    """Upsert the last valid line for each id, replacing all rows with that id in any partition.

    Existing events whose ids are not in ``lines`` are unchanged.
    """
    table = EventTable(warehouse).for_writing()
    with Scratch(warehouse.spark) as scratch:
        table.replace_ids(
            _deduplicate_events(warehouse, lines, scratch, last_wins=True)
        )


def _deduplicate_events(
    warehouse: Warehouse, lines: DataFrame, scratch: Scratch, last_wins: bool
) -> DataFrame:
    events = valid_events(Quarantine(warehouse).for_writing().screen(lines, scratch))
    position_cols = [archive_day(), archive_hour(), F.col("line_no")]
    order_by = [col.desc() for col in position_cols] if last_wins else position_cols
    deduplicated = first_per_group(events, ["id"], order_by)
    return scratch.save(
        deduplicated.select(*FLAT_COLUMNS, archive_day().alias("load_date"))
    )
