"""Synthetic corpus generators and simple reference tokenizers for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "...",
    "x",
    "ÉCOLE École \U0001f600",
    "nul\x00byte",
    "x",
]


def table(spark: SparkSession, rows: Iterable, schema_ddl: str) -> DataFrame:
    return create_df(spark, rows, StructType.fromDDL(schema_ddl))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return table(spark, enumerate(texts), "doc_id long, text string").coalesce(3)


def generate_random_words(
    rng: random.Random, count: int, vocab_size: int = 100_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def prose(
    rng: random.Random, words: int, syllables: str = "ka lo mi nu re sa ti vo"
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    sentences = []
    syllable_choices = syllables.split()
    while words > 0:
        length = min(words, rng.randint(4, 14))
        sentence = (
            "".join(rng.choices(syllable_choices, k=rng.randint(1, 4)))
            for _ in range(length)
        )
        sentences.append(" ".join(sentence).capitalize() + ".")
        words -= length
    return " ".join(sentences)


def junk(rng: random.Random, words: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol noise or a repeated word."""
    tokens = prose(rng, words).split()
    uppercase_text = "!! ".join(tokens).upper()
    repeated_text = f"{tokens[0]} " * words
    return rng.choice(
        [uppercase_text, " | ".join(tokens), "### ".join(tokens), repeated_text]
    )


def tokenize_on_whitespace(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def tokenize_alphanumeric(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
