"""Strict JSON parsing.

Spark's parsers stop after the first complete value and ignore trailing content, so two events
concatenated on one line would parse as one. To detect this, the text is wrapped in an array between
two sentinel objects that hold its checksum. The sentinels are parsed as the first and third elements
only if the text is exactly one value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from forgelens.schema import JSON_VALUE, TEXT, build_schema

_CHECKSUM_FIELD = "forgelens_seal"

# Spark skips fields outside the schema at any depth, but processes variants recursively. Well past
# these depths, building, copying or printing one overflows the stack and crashes the executor.
MAX_VALUE_DEPTH, _COPIED_DEPTH = 1_500, 500
_NO_LIMIT = 2**31 - 1

# Spark's defaults accept some invalid JSON and reject large values that are valid.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(_NO_LIMIT),
    "maxStringLen": str(_NO_LIMIT),
    "columnNameOfCorruptRecord": "misfit",
}

# The key length limit of 50,000 UTF-16 code units is not configurable, so longer keys are truncated
# before parsing. The pattern matches each string and captures all but a key's excess characters.
MAX_KEY_LENGTH = 25_000
_JSON_CHAR_PATTERN = r"""(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4})"""
_JSON_STRING_PATTERN = rf'("{_JSON_CHAR_PATTERN}{{0,{MAX_KEY_LENGTH}}}+)(?:{_JSON_CHAR_PATTERN}*+("\s*+:)|({_JSON_CHAR_PATTERN}*+"?))'


def parse_shallow(text: Column, schema: StructType) -> Column:
    """Run the first pass of ``parse_with_schema``, which marks deeply nested JSON as corrupt."""
    return _parse_json(text, _add_checksum_field(schema), _COPIED_DEPTH)


def parse_with_schema(
    text: Column, schema: StructType, shallow_result: Column | None = None
) -> Column:
    """Parse only the fields in ``schema``, for ``get_parsed_object`` and ``matches_schema``.

    Deeply nested JSON is reparsed without a depth limit if its variant fields, read as strings, are
    shallow. To evaluate the first pass only once, store ``parse_shallow`` in a column and pass it as
    ``shallow_result``.
    """
    full_result = _parse_json(text, _add_checksum_field(schema), _NO_LIMIT)
    if not (string_schema := _json_values_as_strings(schema)):
        return full_result
    shallow_result = (
        parse_shallow(text, schema) if shallow_result is None else shallow_result
    )
    # If parsing as strings also fails, the corrupt record column adds all the input's brackets.
    variant_text = _parse_json(
        text, _add_checksum_field(string_schema), _NO_LIMIT
    ).cast("string")
    are_shallow = F.regexp_count(variant_text, F.lit(r"[\[{]")) < _COPIED_DEPTH
    is_parsed = shallow_result["misfit"].isNull()
    return (
        F.when(is_parsed, shallow_result)
        .when(are_shallow, full_result)
        .otherwise(shallow_result)
    )


def get_parsed_object(parsed: Column) -> Column:
    """Return the parsed object. Fields that are missing or do not match their type are null."""
    return F.get(parsed["values"], 1)


def matches_schema(text: Column, parsed: Column) -> Column:
    """Check whether the text is a single JSON object whose schema fields parsed without errors."""
    checksums = [F.get(parsed["values"], index)[_CHECKSUM_FIELD] for index in (0, 2)]
    return (
        parsed["misfit"].isNull()
        & get_parsed_object(parsed).isNotNull()
        & _checksums_match(text, *checksums)
    )


def parse_entries(text: Column, parent_fields: Sequence[str] = ()) -> Column:
    """Parse an arbitrary JSON object, or each of its ``parent_fields``, as a map of variants.

    Extract the result with ``get_parsed_object``. JSON deeper than ``MAX_VALUE_DEPTH`` is not parsed.
    """
    map_type = MapType(TEXT, JSON_VALUE)
    value_type = (
        build_schema(**dict.fromkeys(parent_fields, map_type))
        if parent_fields
        else map_type
    )
    return _parse_json(text, value_type, MAX_VALUE_DEPTH + 2)


def is_single_object(text: Column, entries: Column) -> Column:
    """Check whether text parsed by ``parse_entries`` without parent fields is exactly one object."""
    checksums = [
        F.get(entries["values"], index)[_CHECKSUM_FIELD].try_cast("long").cast("string")
        for index in (0, 2)
    ]
    return (
        entries["misfit"].isNull()
        & get_parsed_object(entries).isNotNull()
        & _checksums_match(text, *checksums)
    )


def json_type(value: Column) -> Column:
    """Return ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``; null if absent."""
    is_object = F.try_variant_get(value, "$", "struct<>").isNotNull()
    is_array = F.try_variant_get(value, "$", "array<struct<>>").isNotNull()
    # Inferring the schema of a nested variant would use far more stack than building it did.
    scalar_type = F.schema_of_variant(F.when(~is_object & ~is_array, value))
    return (
        F.when(value.isNull(), None)
        .when(is_object, "object")
        .when(is_array, "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .when(scalar_type == "VOID", "null")
        .otherwise("number")
    )


def _parse_json(text: Column, value_type: DataType, max_depth: int) -> Column:
    options = {**_STRICT_JSON_OPTIONS, "maxNestingDepth": str(max_depth)}
    return F.from_json(
        _wrap_with_checksums(text),
        build_schema(values=ArrayType(value_type), misfit=TEXT),
        options,
    )


def _add_checksum_field(schema: StructType) -> StructType:
    return build_schema(*schema, **{_CHECKSUM_FIELD: TEXT})


def _json_values_as_strings(schema: StructType) -> StructType:
    fields = {}
    for field in schema:
        if field.dataType == JSON_VALUE:
            fields[field.name] = TEXT
        elif isinstance(field.dataType, StructType):
            fields[field.name] = _json_values_as_strings(field.dataType)
    return build_schema(**fields)


def _wrap_with_checksums(text: Column) -> Column:
    checksum = F.crc32(text).cast("string")
    prefix = [F.lit(f'{{"values":[{{"{_CHECKSUM_FIELD}":'), checksum, F.lit("},")]
    suffix = [F.lit(f',{{"{_CHECKSUM_FIELD}":'), checksum, F.lit("}]}")]
    is_short = F.octet_length(text) <= 2 * MAX_KEY_LENGTH
    sanitized_text = F.when(is_short, text).otherwise(
        F.regexp_replace(text, _JSON_STRING_PATTERN, "$1$2$3")
    )
    return F.concat(*prefix, sanitized_text, *suffix)


def _checksums_match(text: Column, leading_crc: Column, trailing_crc: Column) -> Column:
    return leading_crc.eqNullSafe(
        F.crc32(text).cast("string")
    ) & leading_crc.eqNullSafe(trailing_crc)
