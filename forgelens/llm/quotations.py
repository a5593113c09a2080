"""Column expressions that split a message into unquoted text and nested quotations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTE_PREFIX_PATTERN = r"^[> \t]*"
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
_SENTENCE_BREAK_PATTERN = r"\n|(?<=[.!?])\s"
_NON_WORD_PATTERN = r"[^\p{L}\p{N}]+"
_TRIM_PATTERN = r"\A\s*\n|(?<!\s)\s++\z"


def parse_quote_levels(text: Column) -> Column:
    """Parse each line into its quote ``level`` (">" depth) and the ``line`` without the prefix.

    Lines inside a fenced code block are never treated as quotations.
    """

    def parse_line(line: Column, is_code: Column) -> Column:
        prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.length(prefix) - F.length(F.replace(prefix, F.lit(">")))
        quoted = F.struct(
            level.alias("level"), F.substr(line, F.length(prefix) + 1).alias("line")
        )
        unquoted = F.struct(F.lit(0).alias("level"), line.alias("line"))
        return F.when(~is_code & line.rlike(r"^[ \t]*>"), quoted).otherwise(unquoted)

    def parse_section(section: Column, index: Column) -> Column:
        return F.transform(
            F.split(section, r"\r?\n"), lambda line: parse_line(line, index % 2 == 1)
        )

    sections = F.split(
        F.concat(F.lit("\n"), F.coalesce(text, F.lit(""))), r"\r?\n(?=```)"
    )
    return F.flatten(F.transform(sections, parse_section))


def strip_quotations(lines: Column) -> Column:
    """Return the text without quotations, their "... wrote:" lines, or surrounding blank lines."""

    def is_original_line(line: Column, index: Column) -> Column:
        precedes_quote = F.coalesce(F.get(lines, index + 1)["level"] > 0, F.lit(False))
        return (line["level"] == 0) & ~(
            precedes_quote & line["line"].rlike(_ATTRIBUTION_PATTERN)
        )

    return F.regexp_replace(
        F.array_join(F.filter(lines, is_original_line)["line"], "\n"), _TRIM_PATTERN, ""
    )


def extract_passages(lines: Column, level: Column) -> Column:
    """Return the distinct lines and sentences at a quote level, lowercased, without punctuation.

    Sentences are unaffected by how an email client has wrapped the lines.
    """

    def prose_or_newline(line: Column) -> Column:
        is_prose = (line["level"] == level) & (F.trim(line["line"]) != "")
        return F.when(is_prose, line["line"]).otherwise("\n")

    def normalise(passage: Column) -> Column:
        return F.trim(F.regexp_replace(F.lower(passage), _NON_WORD_PATTERN, " "))

    sentences = F.split(
        F.array_join(F.transform(lines, prose_or_newline), " "), _SENTENCE_BREAK_PATTERN
    )
    lines_at_level = F.filter(lines, lambda line: line["level"] == level)["line"]
    passages = F.transform(F.array_union(lines_at_level, sentences), normalise)
    return F.array_remove(F.array_distinct(passages), "")
