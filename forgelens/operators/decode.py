"""Decode archive lines against the declared event schema.

Valid lines are parsed once. Only lines that fail schema validation are reparsed to find the cause.
"""

from collections.abc import Iterator
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgelens.functions.json_values import (
    get_parsed_object,
    matches_schema,
    parse_with_schema,
    parse_shallow,
)
from forgelens.operators.normalize import RejectReason, evaluate_once, flatten
from forgelens.schema import ARCHIVED_EVENT, FLAT_COLUMNS, JSON_VALUE

# Matches integer field values of 19 or more digits, which may overflow 64 bits.
_LONG_INTEGER = r"(?<=:)\s*-?[1-9]\d{18,}(?=\s*[,}])"


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse the JSON in ``line`` into a checked DataFrame (see ``operators.normalize``)."""
    shallow_parse, final_parse = _parse_expressions()
    parsed = lines.withColumn("first_try", shallow_parse).withColumn(
        "parsed", final_parse
    )
    event = get_parsed_object(F.col("parsed"))
    nested = parsed.select(
        *(event[name].alias(name) for name in ARCHIVED_EVENT.names),
        *lines.columns,
        _raw_line_reject_reason().alias("text_reason"),
    )
    # Raw-line errors take precedence, except integer overflow, which has the lowest priority.
    priority_reason = F.nullif("text_reason", F.lit(RejectReason.OUT_OF_RANGE))
    checked = flatten(nested).withColumn(
        "reason", F.coalesce(priority_reason, "reason", "text_reason")
    )
    return evaluate_once(checked.drop("text_reason"), [*FLAT_COLUMNS, "reason"])


@cache
def _parse_expressions() -> tuple[Column, Column]:
    line = F.col("line")
    shallow_parse = F.col("first_try")
    return parse_shallow(line, ARCHIVED_EVENT), parse_with_schema(
        line, ARCHIVED_EVENT, shallow_parse
    )


@cache
def _raw_line_reject_reason() -> Column:
    """Return the reject reason for errors that cannot be detected after flattening."""
    line, parsed = F.col("line"), F.col("parsed")
    non_string_checks = [
        ~F.schema_of_variant(value).isin("STRING", "VOID")
        for value in _text_fields(get_parsed_object(parsed), ARCHIVED_EVENT)
    ]
    line_matches = matches_schema(line, parsed)
    # If the line matches the schema once long integers are replaced, overflow was the only error.
    sanitized = F.regexp_replace(line, _LONG_INTEGER, "1")
    sanitized_matches = matches_schema(
        sanitized, parse_with_schema(sanitized, ARCHIVED_EVENT)
    )
    is_object = matches_schema(line, parse_with_schema(line, StructType()))
    return (
        F.when(_short_circuit_unless(line_matches, ~is_object), RejectReason.MALFORMED)
        .when(
            reduce(or_, non_string_checks)
            | _short_circuit_unless(line_matches, ~sanitized_matches),
            RejectReason.WRONG_TYPE,
        )
        .when(~line_matches, RejectReason.OUT_OF_RANGE)
    )


def _short_circuit_unless(skip: Column, expensive_check: Column) -> Column:
    """Return False if ``skip`` is true, otherwise ``expensive_check``.

    Unlike ``~skip & expensive_check``, this stops Spark from eagerly evaluating any of the check.
    """
    return F.when(skip, F.lit(False)).otherwise(expensive_check)


def _text_fields(struct_col: Column, schema: StructType) -> Iterator[Column]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _text_fields(struct_col[field.name], field.dataType)
        elif field.dataType == JSON_VALUE:
            yield struct_col[field.name]
