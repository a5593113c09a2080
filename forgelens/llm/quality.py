"""Quality classifier trained without negative examples, using positive-unlabelled (PU) learning.

Web text is a mixture of high-quality (positive) and low-quality (negative) documents. Given trusted
positives and the positive class prior, the negative-class risk is the loss on the unlabelled data
minus the prior-weighted loss on the positives. This estimator is unbiased, and constraining it to
be non-negative prevents overfitting (Kiryo, Niu, du Plessis and Sugiyama, 2017). The prior comes
from best-bin estimation (Garg, Wu, Smola, Balakrishnan and Lipton, 2021).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import apply_text_udf
from forgelens.llm.fitting import collect_bounded_sample, minimise_with_adam, sigmoid
from forgelens.llm.text_statistics import NUM_STATISTICS, text_statistics
from forgelens.scratch import Scratch

# Knots of each statistic's piecewise-linear effect, in standard deviations from the trusted mean.
_KNOTS = (2, 3, 4, 5, 6)
_MIN_SPREAD = 0.02
_NUM_WEIGHTS = 1 + 2 * len(_KNOTS) * NUM_STATISTICS

# Quantiles of the trusted documents' logits, used as bin thresholds when estimating the prior.
_BIN_QUANTILES = np.array([0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7])
_STEPS, _RATE, _CORPUS_PASSES = 200, 0.1, 3


@dataclass(frozen=True)
class QualityModel:
    """Logistic model of how far a text's statistics deviate from those of trusted texts."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 (low quality) to 1 (high). Null is treated as empty."""
        return apply_text_udf(
            lambda texts: pa.array(sigmoid(self.logits(text_statistics(texts)))),
            text,
            "double",
        )

    def logits(self, statistics: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of statistics."""
        return (self.inputs(statistics) * self.weights).sum(axis=1)

    def inputs(self, statistics: np.ndarray) -> np.ndarray:
        """Build the features: an intercept, plus a clipped ramp per statistic, sign and knot."""
        z_scores = (statistics - self.mean) / self.spread
        features = np.ones((len(statistics), _NUM_WEIGHTS))
        for index, (sign, knot) in enumerate(product((1, -1), _KNOTS)):
            start = 1 + index * NUM_STATISTICS
            features[:, start : start + NUM_STATISTICS] = (sign * z_scores - knot).clip(
                0, 1
            )
        return features


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    sample_rows: int = 20_000,
) -> QualityModel:
    """Fit a model on unlabelled ``doc_id, text`` rows and the ``doc_id`` of trusted positives.

    ``prior`` is the fraction of high-quality documents, estimated on the full corpus if omitted.
    Training samples up to roughly ``sample_rows`` trusted documents and as many unlabelled ones.
    Between optimisation rounds, the unlabelled risk and its gradient are computed on the full
    corpus and used to correct the sampling error.

    Null text is treated as empty. Documents are deduplicated on id and text, and trusted ids are
    deduplicated too. A row with a null id is never trusted. With fewer than two trusted documents
    (e.g. on empty input), every text scores 0.5. Other columns are ignored.
    """
    statistics_col = apply_text_udf(_statistics_lists, "text", "array<double>").alias(
        "statistics"
    )
    with Scratch(docs.sparkSession) as scratch:
        corpus = scratch.save(docs.select("doc_id", statistics_col).distinct())
        trusted_docs = corpus.join(
            trusted.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        positive_stats = _collect_sample_statistics(trusted_docs, sample_rows)
        if len(positive_stats) < 2:
            return QualityModel(
                np.zeros(NUM_STATISTICS),
                np.ones(NUM_STATISTICS),
                np.zeros(_NUM_WEIGHTS),
                1.0,
            )

        std = positive_stats.std(axis=0).clip(min=_MIN_SPREAD)
        model = QualityModel(
            positive_stats.mean(axis=0), std, np.zeros(_NUM_WEIGHTS), 1.0
        )
        positives = model.inputs(positive_stats)
        unlabelled = model.inputs(_collect_sample_statistics(corpus, sample_rows))
        if prior is None:
            ranker = replace(model, weights=_fit_ranker(positives[::2], unlabelled))
            prior = _estimate_prior(ranker, positive_stats[1::2], corpus)
        model = replace(
            model, weights=minimise_risk(positives, unlabelled, prior), prior=prior
        )
        for _ in range(_CORPUS_PASSES):
            sampling_error = _corpus_loss(model, corpus) - _negative_class_loss(
                unlabelled, model.weights
            )
            # Round so that Spark's summation order does not affect the weights.
            gradient = partial(
                _risk_gradient, positives, unlabelled, prior, sampling_error.round(10)
            )
            model = replace(
                model,
                weights=minimise_with_adam(
                    gradient, model.weights, _STEPS // 5, _RATE / 5
                ),
            )
    return model


def minimise_risk(good: np.ndarray, mixed: np.ndarray, prior: float) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the sigmoid loss."""
    gradient = partial(_risk_gradient, good, mixed, prior, 0.0)
    return minimise_with_adam(gradient, np.zeros(good.shape[1]), _STEPS, _RATE)


def _risk_gradient(
    good: np.ndarray,
    mixed: np.ndarray,
    prior: float,
    sampling_error: np.ndarray | float,
    weights: np.ndarray,
) -> np.ndarray:
    """Return the PU risk gradient. If the negative-class risk is below zero, ascend it instead."""
    positive_term = prior * _negative_class_loss(good, weights)
    negative_risk = (
        _negative_class_loss(mixed, weights) + sampling_error - positive_term
    )
    if negative_risk[0] < 0:
        return -negative_risk[1:]
    return negative_risk[1:] - positive_term[1:] + _ridge_gradient(weights, len(good))


def _negative_class_loss(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return ``[mean loss, *gradient]`` for negative labels. The positive loss is ``1 - loss``."""
    scores = sigmoid(features @ weights)
    return np.append(scores.sum(), (scores * (1 - scores)) @ features) / max(
        1, len(features)
    )


def _corpus_loss(model: QualityModel, corpus: DataFrame) -> np.ndarray:
    def sum_partition_loss(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 + _NUM_WEIGHTS)
        row_counts = np.zeros(1 + _NUM_WEIGHTS)
        for batch in batches:
            features = model.inputs(_to_feature_matrix(batch["statistics"]))
            totals += len(features) * _negative_class_loss(features, model.weights)
            row_counts += len(features)
        yield pa.record_batch(
            {"place": np.arange(len(totals)), "total": totals, "rows": row_counts}
        )

    partial_sums = corpus.mapInArrow(
        sum_partition_loss, "place long, total double, rows double"
    )
    means = partial_sums.groupBy("place").agg(F.sum("total") / F.sum("rows")).collect()
    return np.array([mean for _, mean in sorted(means)])


def _fit_ranker(good: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    """Fit a trusted-versus-unlabelled logistic regression, which ranks documents by quality."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        loss_gradient = sigmoid(mixed @ weights) @ mixed / len(mixed)
        loss_gradient -= sigmoid(-(good @ weights)) @ good / len(good)
        return loss_gradient + _ridge_gradient(weights, len(good))

    return minimise_with_adam(gradient, np.zeros(good.shape[1]), _STEPS, _RATE)


def _ridge_gradient(weights: np.ndarray, num_examples: int) -> np.ndarray:
    """Return the gradient of the ridge (L2) penalty, which excludes the intercept."""
    return np.append(0, weights[1:]) * (0.2 / num_examples + 1e-4)


def _estimate_prior(
    ranker: QualityModel, held_out_stats: np.ndarray, corpus: DataFrame
) -> float:
    """Estimate the positive class prior by best-bin estimation.

    Above a threshold that excludes all negatives, the fraction of the corpus equals the prior times
    the fraction of positives.
    """
    positive_logits = ranker.logits(held_out_stats)
    thresholds = np.quantile(positive_logits, _BIN_QUANTILES, method="lower")
    logit_udf = F.arrow_udf(
        lambda statistics: pa.array(ranker.logits(_to_feature_matrix(statistics))),
        "double",
    )
    fraction_exprs = [
        F.avg((F.col("logit") >= threshold).cast("int"))
        for threshold in thresholds.tolist()
    ]
    corpus_fractions = np.array(
        corpus.select(logit_udf("statistics").alias("logit"))
        .agg(*fraction_exprs)
        .first()
    )
    positive_fractions = (positive_logits >= thresholds[:, None]).mean(axis=1)
    best_bin = np.argmin(
        (corpus_fractions + len(positive_logits) ** -0.5) / positive_fractions
    )
    return min(1.0, float(corpus_fractions[best_bin] / positive_fractions[best_bin]))


def _statistics_lists(texts: pa.Array) -> pa.Array:
    return arrays.lists(
        text_statistics(texts).ravel(), np.arange(len(texts) + 1) * NUM_STATISTICS
    )


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return arrays.flat_values(statistics)[0].reshape(-1, NUM_STATISTICS)


def _collect_sample_statistics(df: DataFrame, limit: int) -> np.ndarray:
    """Collect a sample's statistics, sorted so that the fit does not depend on row order."""
    matrix = _to_feature_matrix(
        collect_bounded_sample(df, limit, "statistics")["statistics"].combine_chunks()
    )
    return matrix[np.lexsort(matrix.T)]
