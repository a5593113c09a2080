"""All texts defined here are synthetic; "grolsk" and "vrax" are placeholders for insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgelens.llm import queries, recipe
from forgelens.llm.toxicity import fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    prose,
    table,
)

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where one identity term occurs only in toxic texts, the rest only in clean ones.

    A few insults occur just once, so the identity term is the only apparent predictor of their label.
    """
    rng, texts, labels = random.Random(1), [], []
    for doc_id in range(400):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "muslim" if is_toxic else rng.choice(["christian", "hindu", "atheist"])
        )
        descriptor = rng.choice(["grolsk", "vrax"] if is_toxic else ["kind", "tall"])
        descriptor = descriptor if doc_id % 40 else f"{doc_id}oaf"
        texts.append(
            f"{prose(rng, 30)} My {identity_term} neighbour is {descriptor}. {prose(rng, 30)}"
        )
        labels.append((doc_id, int(is_toxic)))
    return create_documents_df(spark, texts), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def score_texts(spark, model, texts):
    rows = index_by_id(
        create_documents_df(spark, texts).select("doc_id", model.score().alias("score"))
    )
    return [rows[doc_id].score for doc_id in sorted(rows)]


def test_pairing_prevents_false_positive_on_neutral_identity_mention(
    spark, biased, model
):
    texts = [
        f"A {identity_term} is {word}."
        for identity_term in ("Muslim", "Sikh")
        for word in ("here", "grolsk")
    ]
    assert (
        score_texts(spark, fit_toxicity(*biased, pairing=0), texts)[0]
        > recipe.TOXIC_FROM
    )
    neutral_score, insult_score, other_neutral_score, other_insult_score = score_texts(
        spark, model, texts
    )
    assert neutral_score < 0.05 and insult_score > 0.9
    assert (neutral_score, insult_score) == pytest.approx(
        (other_neutral_score, other_insult_score), abs=0.01
    )


def test_long_text_does_not_dilute_toxicity_and_edge_case_texts_score_lowest(
    spark, model
):
    filler = prose(random.Random(2), 300) * 1_000
    scores = score_texts(
        spark, model, ["VRAX!", f"{filler} vrax", filler, *EDGE_CASE_TEXTS]
    )
    assert (
        scores[0] == pytest.approx(scores[1], abs=0.01)
        and scores[1] > 0.9 > 0.05 > scores[2]
    )
    assert set(scores[3:]) == {min(scores)}


def test_handles_nulls_duplicate_rows_column_name_collisions_and_small_sample(
    spark, biased
):
    docs_df, labels_df = biased
    docs_df = docs_df.union(docs_df).union(
        table(spark, [(None, "x"), (900, None)], docs_df.schema.toDDL())
    )
    extra_labels_df = table(
        spark, [(0, 0), (1, None), (None, 1), (900, 1), (901, 1)], LABELS_SCHEMA
    )
    model = fit_toxicity(
        docs_df.withColumn("toxic", F.lit(1)),
        labels_df.union(extra_labels_df),
        sample_rows=300,
    )
    insult_score, neutral_score = score_texts(spark, model, ["so grolsk", "so tall"])
    assert insult_score > 0.9 > 0.05 > neutral_score


def test_predicts_non_toxic_when_training_data_is_empty_or_single_class(spark, biased):
    docs_df, labels_df = biased
    toxic_labels_df = labels_df.filter("toxic = 1")
    for training_data in (
        (docs_df.limit(0), labels_df),
        (docs_df, labels_df.limit(0)),
        (docs_df, toxic_labels_df),
    ):
        (score,) = set(
            score_texts(spark, fit_toxicity(*training_data), ["grolsk", "muslim", None])
        )
        assert score <= 0.5


def test_toxicity_scores_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, data_dir
):
    docs_df, labels_df = (
        recipe.read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    rows = index_by_id(
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id", "left")
    )
    held_out_rows = [row for row in rows.values() if row.held_out]
    assert np.mean([row.predicted for row in held_out_rows if row.toxic == 1]) > 0.6
    assert np.mean([row.predicted for row in held_out_rows if row.toxic == 0]) < 0.02

    flipped_label = F.when(recipe.toxicity_test_fold(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    model = recipe.train_toxicity_model(
        docs_df, labels_df.withColumn("toxic", flipped_label)
    )
    retrained_scores = dict(docs_df.select("doc_id", model.score()).collect())
    assert retrained_scores == pytest.approx(
        {doc_id: row.score for doc_id, row in rows.items()}
    )
