"""Data quality checks that run on raw archive lines before ingestion."""

from collections.abc import Iterable
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgelens.functions.json_values import (
    get_parsed_object,
    is_single_object,
    json_type,
    parse_entries,
)
from forgelens.functions.times import HOUR_SECONDS, slot_start
from forgelens.operators.decode import check_lines
from forgelens.operators.normalize import bad_events, evaluate_once
from forgelens.sources.archive import HourlyFile, archive_day, archive_hour

_NESTED_OBJECTS = ("actor", "repo", "payload")


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that would fail an import, unchanged, with the first matching ``reason``."""
    return bad_events(check_lines(lines))


def batch_event_count(lines: DataFrame) -> DataFrame:
    """Dry-run the import: count files, lines and events, and flag loadable archive days."""
    return count_by_archive_day(check_lines(lines))


def count_by_archive_day(checked_lines: DataFrame) -> DataFrame:
    """Compute ``batch_event_count`` for lines that have already been through validation."""
    file_counts = checked_lines.groupBy("file_name").agg(
        F.count("*").alias("lines"), F.count("reason").alias("bad")
    )
    return file_counts.groupBy(archive_day().alias("archive_date")).agg(
        F.count("*").alias("file_count"),
        F.sum("lines").alias("line_count"),
        F.sum(F.col("lines") - F.col("bad")).alias("event_count"),
        F.sum("bad").alias("bad_count"),
        (F.sum("bad") == 0).alias("would_load"),
    )


def missing_archive_hours(lines: DataFrame) -> DataFrame:
    """Return the ranges of hours with no file, from the first archive day to the last.

    An incomplete day imports without error, so these gaps would otherwise go undetected.
    """
    hour = F.col("hour")
    present_hours = (
        lines.select("file_name")
        .distinct()
        .select(
            (F.unix_date(archive_day()).cast("long") * 24 + archive_hour()).alias(
                "hour"
            )
        )
    )
    # An unpartitioned window is safe here: one row per hourly file is under 9,000 rows a year.
    hour_window = Window.orderBy(hour)
    day_start = hour - F.pmod(hour, F.lit(24))
    adjacent_hours = present_hours.withColumns(
        {
            "is_first": F.isnull(F.lag(hour).over(hour_window)),
            "next_hour": F.coalesce(F.lead(hour).over(hour_window), day_start + 24),
        }
    )
    gap_before = F.when(
        F.col("is_first"), F.struct(day_start.alias("start"), hour.alias("end"))
    )
    gap_after = F.struct((hour + 1).alias("start"), F.col("next_hour").alias("end"))
    return _format_gaps(adjacent_hours.select(F.inline(F.array(gap_before, gap_after))))


def hours_without_files(
    spark: SparkSession, files: Iterable[HourlyFile], first_day: date, last_day: date
) -> DataFrame:
    """Find hourly gaps in a date range from a file listing. Zero-byte files count as missing."""

    def to_epoch_hour(day: date, hour: int) -> int:
        return (day - date(1970, 1, 1)).days * 24 + hour

    present_hours = sorted(
        to_epoch_hour(file.day, file.hour) for file in files if file.size
    )
    boundaries = [
        to_epoch_hour(first_day, -1),
        *present_hours,
        to_epoch_hour(last_day, 24),
    ]
    gaps = [(prev_hour + 1, next_hour) for prev_hour, next_hour in pairwise(boundaries)]
    return _format_gaps(spark.createDataFrame(gaps, "start long, end long"))


def raw_key_census(lines: DataFrame) -> DataFrame:
    """Profile keys by event type and JSON type, with line counts and first and last days seen.

    The archive has no schema, so this is how schema drift (added, removed or retyped keys) is
    detected. It covers top-level keys and those directly under ``actor``, ``repo`` and ``payload``,
    in every line that is a JSON object, whether or not it is a valid event. Spark limits a line's
    nesting depth and the reported length of a key; see ``functions.json_values``.
    """
    line = F.col("line")
    parsed = lines.withColumns(
        {"top": parse_entries(line), "inner": parse_entries(line, _NESTED_OBJECTS)}
    )
    objects = evaluate_once(parsed, ["top", "inner"]).filter(
        is_single_object(line, F.col("top"))
    )
    top_level = get_parsed_object(F.col("top"))
    nested = get_parsed_object(F.col("inner"))
    has_type = json_type(top_level["type"]) == "string"
    event_type = F.when(has_type, top_level["type"].cast("string")).otherwise("")
    entries_by_prefix = {
        "": top_level,
        **{f"{name}.": nested[name] for name in _NESTED_OBJECTS},
    }
    parents = [
        F.struct(F.lit(prefix).alias("prefix"), entries.alias("entries"))
        for prefix, entries in entries_by_prefix.items()
    ]
    keys = (
        objects.withColumns({"event_type": event_type, "parents": F.array(*parents)})
        .select("*", F.inline("parents"))
        .select("*", F.explode("entries"))
        .withColumn("key_path", F.concat("prefix", "key"))
        .withColumn("json_type", json_type(F.col("value")))
    )
    # A dotted top-level key can collide with a nested path; avoid counting the line twice.
    top_value = F.try_element_at(F.col("parents")[0]["entries"], "key_path")
    is_duplicate = (F.col("prefix") != "") & json_type(top_value).eqNullSafe(
        F.col("json_type")
    )
    return (
        keys.filter(~is_duplicate)
        .groupBy("event_type", "key_path", "json_type")
        .agg(
            F.count("*").alias("line_count"),
            F.min(archive_day()).alias("first_day"),
            F.max(archive_day()).alias("last_day"),
        )
    )


def _format_gaps(gaps: DataFrame) -> DataFrame:
    return gaps.filter(F.col("start") < F.col("end")).select(
        slot_start("start", HOUR_SECONDS).alias("first_hour"),
        slot_start(F.col("end") - 1, HOUR_SECONDS).alias("last_hour"),
        (F.col("end") - F.col("start")).alias("hours_missing"),
    )
