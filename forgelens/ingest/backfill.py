"""Add fields that the import drops to the event table and backfill them from a fresh download.

Fields are often needed long after their days were loaded. Unlike a reload, a backfill leaves the
other columns unchanged and does not add or remove rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import getitem
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.functions.json_values import (
    get_parsed_object,
    json_type,
    parse_with_schema,
)
from forgelens.ingest.quarantine import Quarantine
from forgelens.operators.joins import salted_join
from forgelens.operators.normalize import bad_events, valid_events
from forgelens.operators.ranking import first_per_group
from forgelens.schema import BOOLEAN, JSON_VALUE, LONG, TEXT, build_schema
from forgelens.scratch import Scratch
from forgelens.sources.archive import archive_day, archive_hour
from forgelens.warehouse.catalog import Warehouse
from forgelens.warehouse.events import EventTable
from forgelens.warehouse.partitions import Partitions

FIELD_TYPES = {"string": TEXT, "bigint": LONG, "boolean": BOOLEAN}

_JOIN_KEYS = ["id", "load_date"]


@dataclass(frozen=True)
class Field:
    """A column to backfill, defined by its name, dot-separated JSON path and type.

    Only JSON values of that type are accepted, and a ``bigint`` must be between 0 and 2^63 - 1.
    Any other value becomes null and does not invalidate the line.
    """

    name: str
    path: str
    type: str

    def __post_init__(self) -> None:
        if self.type not in FIELD_TYPES or not all(self.path.split(".")):
            raise ValueError(
                f"{self.name} needs a path, and a type of {', '.join(FIELD_TYPES)}."
            )

    def value_in(self, event: Column) -> Column:
        """Extract this field from a parsed event whose leaves are JSON values."""
        value = reduce(getitem, self.path.split("."), event)
        if self.type != "bigint":
            return F.when(json_type(value) == self.type, value.try_cast(self.type))
        number = F.when(json_type(value) == "number", value)
        integer = F.when(F.schema_of_variant(number) == "BIGINT", number.try_cast(LONG))
        return F.when(integer >= 0, integer)


class BackfillResult(NamedTuple):
    """The rewritten partitions and the number of quarantined lines."""

    rewritten: Partitions
    bad_lines: int

    def __str__(self) -> str:
        return f"{len(self.rewritten)} partitions filled in, {self.bad_lines} bad lines quarantined"


def backfill_columns(
    warehouse: Warehouse, lines: DataFrame, fields: Sequence[Field]
) -> BackfillResult:
    """Add ``fields`` to the event table and backfill them for the archive days in ``lines``.

    Each stored row takes all its field values from the last valid line with the same id and archive
    day, or nulls if there is none. Only partitions with changed values are rewritten, so the job is
    idempotent, even after an interruption. Later imports leave the fields null.
    """
    lines = _extract_field_values(lines, fields)
    table = EventTable(warehouse).for_writing()
    table.add_columns(
        build_schema(**{field.name: FIELD_TYPES[field.type] for field in fields})
    )
    with Scratch(warehouse.spark) as scratch:
        checked = Quarantine(warehouse).for_writing().screen(lines, scratch)
        events = valid_events(checked).withColumn("load_date", archive_day())
        latest = first_per_group(
            events, _JOIN_KEYS, [archive_hour().desc(), F.desc("line_no")]
        )
        latest = scratch.save(latest.select(*_JOIN_KEYS, "fresh"))
        if partitions := Partitions.of(latest, ["load_date"]):
            changed = _join_backfill_values(
                table.read(partitions), latest, fields
            ).filter("changes")
            partitions = table.partitions_of(changed.select("row.*"))
        if partitions:
            table.replace(
                _join_backfill_values(table.read(partitions), latest, fields).select(
                    "row.*"
                ),
                partitions,
            )
        return BackfillResult(partitions, bad_events(checked).count())


def _extract_field_values(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Add a ``fresh`` struct column with all field values, parsing each line only once."""
    schema = _build_schema([field.path.split(".") for field in fields])
    parsed = lines.withColumn(
        "fresh", get_parsed_object(parse_with_schema(F.col("line"), schema))
    )
    values = [field.value_in(F.col("fresh")).alias(field.name) for field in fields]
    return parsed.withColumn("fresh", F.struct(*values))


def _build_schema(paths: list[list[str]]) -> StructType:
    schema = StructType()
    for key in dict.fromkeys(first for first, *_ in paths):
        child_paths = [rest for first, *rest in paths if first == key]
        if any(child_paths) and not all(child_paths):
            raise ValueError(f"{key} cannot be both a field and the parent of one.")
        schema.add(key, _build_schema(child_paths) if any(child_paths) else JSON_VALUE)
    return schema


def _join_backfill_values(
    stored: DataFrame, latest: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Return each stored ``row`` with backfill values applied and a ``changes`` flag."""
    field_names = [field.name for field in fields]
    rows = stored.select(
        *_JOIN_KEYS, F.struct("*").alias("row"), F.struct(*field_names).alias("old")
    )
    output_cols = [
        f"fresh.{name}" if name in field_names else f"row.{name}"
        for name in stored.columns
    ]
    new_values = F.struct(*(f"fresh.{name}" for name in field_names))
    return salted_join(rows, latest, _JOIN_KEYS, "left").select(
        F.struct(*output_cols).alias("row"),
        (~new_values.eqNullSafe(F.col("old"))).alias("changes"),
    )
