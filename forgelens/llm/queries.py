"""Queries that run the corpus operators on a data directory, each as ``name(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgelens.llm import bpe, recipe, warc
from forgelens.llm.decontamination import find_contamination
from forgelens.llm.fitting import in_fold
from forgelens.llm.jaccard import jaccard_components
from forgelens.llm.language_model import fit_language_model, score_documents
from forgelens.llm.licenses import scan_licenses
from forgelens.llm.neighbours import nearest_neighbours
from forgelens.llm.recipe import read_table
from forgelens.scratch import Scratch


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and hashes of ids and bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(docs, recipe.load_default_ranks(), round_trip=True)
    serialised_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialised_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out one fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    return _build_predictions(
        docs, recipe.quality_test_fold(), model.score(), recipe.GOOD_FROM
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out one third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = recipe.train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return _build_predictions(
        docs, recipe.toxicity_test_fold(), model.score(), recipe.TOXIC_FROM
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licence phrase matches (the baseline) and phrase and span labels.

    The score is the highest coverage of any licence text. A phrase match counts as full coverage.
    """
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    num_matches = F.size("phrases")
    score = F.when(num_matches > 0, 1.0).otherwise(
        F.coalesce(F.array_max("spans.coverage"), F.lit(0.0))
    )
    return scanned.select(
        "doc_id",
        "n_words",
        num_matches.cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        _join_distinct_names(F.col("phrases.label")).alias("base_labels"),
        _join_distinct_names(F.concat("phrases.label", "spans.label")).alias("labels"),
        score.alias("score"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back and summarise them."""
    archive_dir = Scratch(spark).new_path()
    warc.write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.describe_archived_pages(warc.read_warc(spark, archive_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and edges at a Jaccard threshold of 0.75 on word 5-grams."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap benchmark 10-grams, and which items match."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_distinct_names(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's log10 probability, holding out one seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    model = fit_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _build_predictions(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _join_distinct_names(names: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(names)), ",")
