"""Flatten nested events to the eight stored columns and flag invalid events.

A *checked* DataFrame has one row per input row, with the flat columns, ``reason``, and any
passthrough columns from the input. ``reason`` is null for valid events. For invalid events, the
flat column values are undefined.
"""

from collections.abc import Iterable
from enum import StrEnum
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.functions.times import parse_event_time
from forgelens.schema import ARCHIVED_EVENT, FLAT_COLUMNS, MAX_COMMITS, UNKNOWN_ID


class RejectReason(StrEnum):
    """Reasons an event fails validation. The first that applies is reported."""

    MALFORMED = "malformed"
    WRONG_TYPE = "wrong_type"
    MISSING_FIELD = "missing_field"
    BAD_TIME = "bad_time"
    OUT_OF_RANGE = "out_of_range"


def check_events(nested: DataFrame) -> DataFrame:
    """Flatten and validate nested, typed events, returning a checked DataFrame."""
    return evaluate_once(flatten(nested), [*FLAT_COLUMNS, "reason"])


def valid_events(checked: DataFrame) -> DataFrame:
    """Return the valid rows of a checked DataFrame."""
    return checked.filter(F.col("reason").isNull()).drop("reason")


def bad_events(checked: DataFrame) -> DataFrame:
    """Return the invalid rows of a checked DataFrame, with passthrough columns and ``reason``."""
    return checked.filter(F.col("reason").isNotNull()).drop(*FLAT_COLUMNS)


def rejected_events(nested: DataFrame) -> DataFrame:
    """Return invalid nested events, with the original record in ``event`` and its ``reason``."""
    return bad_events(check_events(nested.withColumn("event", F.struct("*"))))


def is_in_range() -> Column:
    """Check that a flat event's numeric values are within the event table's bounds."""
    min_id = F.least("actor_id", "repo_id", "push_id")
    return (min_id >= 0) & F.col("commit_amount").between(0, MAX_COMMITS)


def flatten(nested: DataFrame) -> DataFrame:
    """Replace nested fields with flat columns and add a reject ``reason`` based on their values.

    Missing numbers default to 0 and missing strings to ``''``, even if the parent struct is null.
    """
    passthrough_cols = [
        name for name in nested.columns if name not in ARCHIVED_EVENT.names
    ]
    flattened = nested.select(*_flat_columns(), *passthrough_cols).withColumn(
        "created_at", _utc_time()
    )
    return flattened.select(
        *FLAT_COLUMNS, *passthrough_cols, _value_reject_reason().alias("reason")
    )


def evaluate_once(df: DataFrame, expensive_cols: Iterable[str]) -> DataFrame:
    """Prevent downstream filters from recomputing expensive columns.

    Predicate pushdown copies projected expressions into the filter, which would parse each line
    many times. Spark cannot push a filter below the generator that produces its columns, so they
    are passed through a generator that yields exactly one row.
    """
    expensive_cols = list(expensive_cols)
    other_cols = [name for name in df.columns if name not in expensive_cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*expensive_cols)))).select(
        *df.columns
    )


@cache
def _flat_columns() -> tuple[Column, ...]:
    def cast_to_string(path: str) -> Column:
        return F.col(path).cast("string")

    return (
        cast_to_string("id").alias("id"),
        cast_to_string("created_at").alias("written_time"),
        F.coalesce(cast_to_string("type"), F.lit("")).alias("type"),
        F.coalesce("actor.id", F.lit(UNKNOWN_ID)).alias("actor_id"),
        F.coalesce("repo.id", F.lit(UNKNOWN_ID)).alias("repo_id"),
        F.coalesce(cast_to_string("payload.ref_type"), F.lit("")).alias("ref_type"),
        F.coalesce("payload.push_id", F.lit(UNKNOWN_ID)).alias("push_id"),
        F.coalesce(F.array_size("payload.commits"), F.lit(0)).alias("commit_amount"),
    )


@cache
def _utc_time() -> Column:
    return parse_event_time("written_time")


@cache
def _value_reject_reason() -> Column:
    return (
        F.when(F.isnull("id") | F.isnull("written_time"), RejectReason.MISSING_FIELD)
        .when(F.isnull("created_at"), RejectReason.BAD_TIME)
        .when(~is_in_range(), RejectReason.OUT_OF_RANGE)
    )
