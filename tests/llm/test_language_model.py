import math
import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from forgelens.llm import queries
from forgelens.llm.hmm import HiddenMarkovModel
from forgelens.llm.language_model import fit_language_model, score_documents
from forgelens.statements import sql_text
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    create_documents_df,
    prose,
    tokenize_on_whitespace,
    table,
)
from tests.support import connect_duckdb

SEQUENCES = [[0, 2, 1], [3], [1, 1, 0, 3, 2], [2, 2, 0]]
SYMBOLS = np.concatenate(SEQUENCES)
OFFSETS = np.cumsum([0, *map(len, SEQUENCES)])


def make_random_hmm():
    rng = np.random.default_rng(1)
    initial = rng.dirichlet(np.ones(3))
    transitions = rng.dirichlet(np.ones(3), 3)
    return HiddenMarkovModel(initial, transitions, rng.dirichlet(np.ones(4), 3).T)


def compute_path_probabilities(hmm, sequence):
    return {
        path: hmm.initial[path[0]]
        * math.prod(hmm.transitions[transition] for transition in pairwise(path))
        * math.prod(hmm.emissions[emission] for emission in zip(sequence, path))
        for path in product(range(3), repeat=len(sequence))
    }


def test_likelihoods_and_expected_counts_match_sums_over_all_paths():
    hmm = make_random_hmm()
    likelihoods, (initial, transitions, emissions) = [], map(np.zeros_like, hmm)
    for sequence in SEQUENCES:
        path_probs = compute_path_probabilities(hmm, sequence)
        likelihoods.append(sum(path_probs.values()))
        for path, probability in path_probs.items():
            posterior = probability / likelihoods[-1]
            initial[path[0]] += posterior
            for transition in pairwise(path):
                transitions[transition] += posterior
            np.add.at(emissions, (sequence, path), posterior)
    assert hmm.log10_likelihoods(SYMBOLS, OFFSETS) == pytest.approx(
        np.log10(likelihoods)
    )
    expected = np.vstack([initial, transitions, emissions])
    assert np.vstack(hmm.expected_counts(SYMBOLS, OFFSETS)) == pytest.approx(expected)


@pytest.fixture(scope="module")
def training_texts():
    rng = random.Random(2)
    languages = ["ka lo mi", "zu pe ry"]
    return [
        prose(rng, rng.randint(5, 300), languages[n % 2]) for n in range(120)
    ] + EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def model(spark, training_texts):
    docs_df = create_documents_df(spark, training_texts)
    return fit_language_model(docs_df, states=3, frequent_words=50, training_span=100)


def test_scores_match_reference_forward_algorithm_and_unigram_counts(
    spark, model, training_texts
):
    counts = Counter(
        word for text in training_texts for word in [*tokenize_on_whitespace(text), b""]
    )
    texts = [
        *training_texts[:6],
        *EDGE_CASE_TEXTS,
        "unseen KA words",
        "ka lo zu unseen " * 4_000,
    ]
    rows = index_by_id(score_documents(create_documents_df(spark, texts), model))
    assert (model.train_tokens, model.distinct_tokens) == (counts.total(), len(counts))
    for doc_id, text in enumerate(texts):
        train_counts = np.array(
            [counts[token] for token in [*tokenize_on_whitespace(text), b""]]
        )
        symbols, _, _ = model.alphabet.read(pa.array([text or ""]))
        probs_given_symbol = (train_counts + 1) / model.alphabet.mass[symbols]
        log_predicted = np.log(model.hmm.initial)
        for log_emission in np.log(
            model.hmm.emissions[symbols] * probs_given_symbol[:, None]
        ):
            log_joint = log_predicted + log_emission
            log_predicted = np.logaddexp.reduce(
                log_joint[:, None] + np.log(model.hmm.transitions)
            )
        unigram_score = np.log10(
            (train_counts + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        hmm_score = np.logaddexp.reduce(log_joint) / math.log(10)
        expected = (
            doc_id,
            len(train_counts),
            np.count_nonzero(train_counts),
            unigram_score,
            hmm_score,
        )
        assert tuple(rows[doc_id]) == pytest.approx(expected, rel=1e-9)


def test_token_probabilities_sum_to_one_per_symbol(model, training_texts):
    counts = Counter(
        word for text in training_texts for word in tokenize_on_whitespace(text)
    )
    symbols, _, _ = model.alphabet.read(pa.array([b" ".join(counts)]))
    smoothed_counts = np.array([*counts.values(), len(training_texts)]) + 1
    oov_mass = model.alphabet.counts == 0
    assert (
        np.bincount(symbols, smoothed_counts) + oov_mass == model.alphabet.mass
    ).all()


def test_hmm_penalises_frequent_language_switching(spark, model):
    rng = random.Random(3)
    words_a, words_b = (
        prose(rng, 100, syllables).split() for syllables in ("ka lo mi", "zu pe ry")
    )
    texts = [
        " ".join(words_a + words_b),
        " ".join(word for pair in zip(words_a, words_b) for word in pair),
    ]
    rows = index_by_id(score_documents(create_documents_df(spark, texts), model))
    assert rows[0].base_score == pytest.approx(rows[1].base_score)
    assert rows[1].score < rows[0].base_score < rows[0].score - 40


def test_partitioning_does_not_change_the_model(spark, model, training_texts):
    docs_df = create_documents_df(spark, reversed(training_texts)).coalesce(1)
    retrained_model = fit_language_model(
        docs_df, states=3, frequent_words=50, training_span=100
    )
    assert np.vstack(retrained_model.hmm) == pytest.approx(
        np.vstack(model.hmm), rel=1e-6
    )


def test_handles_empty_inputs_duplicate_rows_and_column_name_collisions(spark):
    docs_df = table(
        spark, [(None, "a b", 1, 2)] * 2, "doc_id long, text string, row int, score int"
    )
    empty_model = fit_language_model(docs_df.limit(0), iterations=1)
    first, second = score_documents(docs_df, empty_model).collect()
    assert first == second and first[:4] == (None, 3, 0, 0.0) and -20 < first.score < 0
    assert score_documents(docs_df.limit(0), empty_model).collect() == []


def test_query_baseline_matches_unigram_sql_and_hmm_outperforms_it_on_held_out_texts(
    spark, data_dir
):
    rows = index_by_id(queries.language_model_scores(spark, data_dir))
    expected = (
        connect_duckdb(data_dir)
        .sql(sql_text("forgelens.llm", "unigram_scores"))
        .fetchall()
    )
    assert len(rows) == len(expected)
    assert all(
        rows[expected_row[0]][:6] == pytest.approx(expected_row, rel=1e-9)
        for expected_row in expected
    )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0
