"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes the session, the previous stage's output, and the data directory containing
``labels`` and ``benchmark``. All stages but the last preserve the input columns, whatever their
names. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm import bpe, recipe
from forgelens.llm.columns import utf8
from forgelens.llm.decontamination import drop_contaminated
from forgelens.llm.jaccard import drop_near_duplicates
from forgelens.scratch import Scratch, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as toxic. Keeps all rows if there are no labels."""
    model = recipe.train_toxicity_model(
        docs, recipe.read_table(spark, sf_dir, "labels")
    )
    return docs.filter(model.score() < recipe.TOXIC_FROM)


def remove_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows whose text is classified as low quality. Keeps all rows if there are no labels."""
    model = recipe.train_quality_model(docs, recipe.read_table(spark, sf_dir, "labels"))
    return docs.filter(model.score() >= recipe.GOOD_FROM)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group, and all rows with no id or no words."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, recipe.read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` per row. Fails if the text does not round-trip."""
    encoded = bpe.encode(
        docs.select("doc_id", "text"), recipe.load_default_ranks(), round_trip=True
    )
    is_lossless = F.col("decoded") == utf8(F.make_valid_utf8("text"))
    n_tokens = F.when(is_lossless, F.size("token_ids").cast("long"))
    validated_count = n_tokens.otherwise(
        F.raise_error("Token ids do not decode to their document's text.")
    )
    return encoded.select("doc_id", validated_count.alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving intermediate results as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    *filters, (_, last_stage) = STAGES
    with Scratch(spark) as scratch:
        for _, stage in filters:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
