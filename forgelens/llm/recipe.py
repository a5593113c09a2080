"""Defaults for processing a data directory, shared by the reports and the corpus pipeline."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm.bpe import read_ranks
from forgelens.llm.fitting import in_fold
from forgelens.llm.quality import QualityModel, fit_quality
from forgelens.llm.toxicity import ToxicityModel, fit_toxicity
from forgelens.sources.tables import table_path

# Minimum scores for classifying a document as high-quality or toxic. Both favour keeping it.
GOOD_FROM, TOXIC_FROM = 0.3, 0.7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table: documents, labels, benchmark, pages, embeddings or conversations."""
    return spark.read.parquet(table_path(data_dir, table))


def load_default_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the 50,000-token vocabulary from ``tokenizer_dir``, defaulting to $TOKENIZER_DIR."""
    return read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    )


def quality_test_fold() -> Column:
    """Return a predicate for the fifth of documents whose quality labels are held out."""
    return in_fold(0, 5)


def toxicity_test_fold() -> Column:
    """Return a predicate for the third of documents whose toxicity labels are held out."""
    return in_fold(1, 3)


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train on the positive labels outside the test fold, with all documents as unlabelled data."""
    return fit_quality(
        docs, labels.filter(~quality_test_fold() & (F.col("quality") == 1))
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the toxicity labels outside the test fold."""
    return fit_toxicity(docs, labels.filter(~toxicity_test_fold()))
