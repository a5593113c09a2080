"""Event schemas for each stage from the raw archive to the event table.

Timestamps are UTC and stored without a time zone (``TIMESTAMP_NTZ``), so results do not depend on
the system or session time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
INT = IntegerType()
JSON_VALUE = VariantType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

MAX_COMMITS = 65_535
UNKNOWN_ID = 0


def build_schema(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct of ``base_fields`` followed by the fields given as keyword arguments."""
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


def _nested_event_schema(text: DataType) -> StructType:
    """Build the read schema for a nested event. Commits are only counted, so they stay raw JSON."""
    return build_schema(
        id=text,
        created_at=text,
        type=text,
        actor=build_schema(id=LONG),
        repo=build_schema(id=LONG),
        payload=build_schema(ref_type=text, push_id=LONG, commits=ArrayType(TEXT)),
    )


# One line of an hourly archive file. `line_no` orders the lines of a file and may have gaps.
ARCHIVE_LINE = build_schema(file_name=TEXT, line_no=LONG, line=TEXT)

# The JSON object on an archive line. Spark silently coerces any value into a string field, so
# text fields are read as variants, whose type can still be validated.
ARCHIVED_EVENT = _nested_event_schema(text=JSON_VALUE)

# An event that has already been decoded by a fetcher.
FETCHED_EVENT = build_schema(*_nested_event_schema(text=TEXT), archive_date=DATE)

FLAT_EVENT = build_schema(
    id=TEXT,
    created_at=TIME,
    type=TEXT,
    actor_id=LONG,
    repo_id=LONG,
    ref_type=TEXT,
    push_id=LONG,
    commit_amount=INT,
)
FLAT_COLUMNS = tuple(FLAT_EVENT.names)

# `load_date` is the archive day the event was loaded from, which may differ from the event date.
STORED_EVENT = build_schema(*FLAT_EVENT, load_date=DATE)

ACTOR_LABEL = build_schema(actor_id=LONG, is_bot=BOOLEAN)
