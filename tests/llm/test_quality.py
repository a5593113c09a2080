"""The low-quality texts in these tests are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from forgelens.llm import queries, recipe
from forgelens.llm.fitting import sigmoid
from forgelens.llm.quality import fit_quality, minimise_risk
from forgelens.llm.text_statistics import text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    junk,
    prose,
    table,
)


def generate_labeled_corpus(good_fraction, num_docs=900):
    rng = random.Random(1)
    labels = [rng.random() < good_fraction for _ in range(num_docs)]
    return labels, [
        (prose if is_good else junk)(rng, rng.randint(40, 300)) for is_good in labels
    ]


def create_trusted_ids_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def score_documents(docs_df, model):
    rows = index_by_id(docs_df.select("doc_id", model.score().alias("score")))
    return np.array([rows[doc_id].score for doc_id in sorted(rows)])


@pytest.mark.parametrize(("good_share", "sample_rows"), [(0.5, 20_000), (0.85, 300)])
def test_detects_low_quality_texts_and_estimates_prior_without_negative_labels(
    spark, good_share, sample_rows
):
    labels, texts = generate_labeled_corpus(good_share)
    docs_df = create_documents_df(spark, texts)
    trusted_df = create_trusted_ids_df(spark, np.flatnonzero(labels)[::2].tolist())
    model = fit_quality(docs_df, trusted_df, sample_rows=sample_rows)
    assert model.prior == pytest.approx(np.mean(labels), abs=0.04)
    assert (
        (score_documents(docs_df, model) >= recipe.GOOD_FROM) == labels
    ).mean() > 0.98


def test_risk_stays_non_negative_when_model_can_overfit_positives():
    rng = np.random.default_rng(0)
    positives = rng.normal(size=(20, 60))
    unlabeled = rng.normal(size=(30, 60))
    weights = minimise_risk(positives, unlabeled, prior=0.7)
    assert (
        sigmoid(unlabeled @ weights).mean() - 0.7 * sigmoid(positives @ weights).mean()
        > -0.02
    )


def test_handles_edge_case_texts_long_texts_duplicate_rows_and_column_name_collisions(
    spark,
):
    rng, (labels, texts) = random.Random(2), generate_labeled_corpus(0.8, 400)
    docs_df = create_documents_df(spark, texts + EDGE_CASE_TEXTS)
    trusted_ids = np.flatnonzero(labels).tolist()
    model = fit_quality(docs_df, create_trusted_ids_df(spark, trusted_ids))
    duplicated_df = docs_df.union(docs_df).withColumn("statistics", F.lit("x"))
    retrained_model = fit_quality(
        duplicated_df, create_trusted_ids_df(spark, [*trusted_ids, *trusted_ids, None])
    )
    assert retrained_model.weights == pytest.approx(model.weights)

    clean_text = prose(rng, 200)
    scores = score_documents(
        create_documents_df(
            spark, [clean_text, clean_text + " $$$ buy" * 200_000, *EDGE_CASE_TEXTS]
        ),
        model,
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]
    assert scores[2] == scores[3] and ((0 <= scores) & (scores <= 1)).all()


def test_statistics_do_not_depend_on_other_texts_in_batch():
    texts = pa.array(["a b a b", "", "a b", "b B b!", "a"])
    unbatched_stats = np.vstack(
        [text_statistics(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert (text_statistics(texts) == unbatched_stats).all()


def test_scores_default_to_one_half_without_documents_or_trusted_ids(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_TEXTS)
    for train_df, trusted_ids in ((docs_df.limit(0), [1, 2]), (docs_df, [])):
        assert set(
            score_documents(
                docs_df,
                fit_quality(train_df, create_trusted_ids_df(spark, trusted_ids)),
            )
        ) == {0.5}


def test_quality_scores_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir
):
    docs_df, labels_df = (
        recipe.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = index_by_id(
        queries.quality_scores(spark, data_dir).join(labels_df, "doc_id", "left")
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows.values() if row.held_out and row.quality == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9

    flipped_label = F.when(recipe.quality_test_fold(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    model = recipe.train_quality_model(
        docs_df, labels_df.withColumn("quality", flipped_label)
    )
    assert score_documents(docs_df, model) == pytest.approx(
        [rows[doc_id].score for doc_id in sorted(rows)]
    )
