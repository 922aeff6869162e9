"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negative labels.

Training minimises the non-negative PU risk of Kiryo et al. (2017). This requires the class prior (the fraction of good
documents in the unlabelled data), which is estimated following Garg et al. (2021).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, stddev_pop

from oreflow.llm.fitting import (
    descend,
    extract_text_features,
    to_feature_matrix,
    sample_features,
    sigmoid,
    select_texts,
    downsample,
)
from oreflow.llm.tasks import annotate_documents
from oreflow.llm.text_statistics import FEATURES, count_statistics, feature_matrix
from oreflow.operators.frames import checkpoint

# A feature value is an outlier if it falls outside these quantiles of the trusted documents.
INLIER_QUANTILES = (0.01, 0.99)
# L2 regularisation strength, relative to the summed loss of the trusted documents.
RIDGE = 0.05
PRIOR_THRESHOLDS = 200
# Rows aggregated in a single process (32 MB of features). Larger inputs are split across tasks, with the same result.
ROWS_PER_PROCESS = 32 * 2**20 // (8 * len(FEATURES))

# A function that sums a quantity over the rows of a model input matrix.
Measure = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear model that penalises how far features fall outside their inlier ranges. The last weight is the bias."""

    lows: np.ndarray
    highs: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    class_prior: float | None = None

    def inputs(self, features: np.ndarray) -> np.ndarray:
        excesses = [
            np.maximum(excess, 0) / self.scales
            for excess in (features - self.highs, self.lows - features)
        ]
        return np.column_stack([-np.hstack(excesses), np.ones(len(features))])

    def margins(self, features: np.ndarray) -> np.ndarray:
        return self.inputs(features) @ self.weights


@dataclass(frozen=True)
class Mixture:
    """Model inputs for all unlabelled documents. Inliers share one input row, which is stored once with a count."""

    size: int
    n_usual: int
    usual: np.ndarray
    unusual: np.ndarray | RDD

    def __len__(self) -> int:
        return self.size


def fit_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, max_rows: int = 30_000
) -> QualityModel:
    """Fit the model on up to ``max_rows`` ``trusted`` documents and all ``unlabelled`` documents.

    ``trusted`` should be a random sample of good documents. If either DataFrame is empty, the returned model scores
    0.5 for every text with at least one word.
    """
    positives, _ = sample_features(
        downsample(select_texts(trusted), max_rows), max_rows
    )
    zero_weights = np.zeros(2 * len(FEATURES) + 1)
    if not len(positives) or unlabelled.isEmpty():
        return QualityModel(*np.ones((3, len(FEATURES))), zero_weights)

    features = checkpoint(
        extract_text_features(select_texts(unlabelled).select("text"))
    )
    # Round because the last digits depend on Spark's summation order.
    stddevs = np.round(features.agg(*map(stddev_pop, FEATURES)).first(), 9)
    model = QualityModel(
        *np.quantile(positives, INLIER_QUANTILES, axis=0), stddevs + 1e-3, zero_weights
    )
    positives, mixture = model.inputs(positives), _build_mixture(features, model)
    ridge = np.append(np.full(len(zero_weights) - 1, RIDGE / len(positives)), 0)
    lower_bounds = np.append(np.zeros(len(zero_weights) - 1), -np.inf)

    # A positive-vs-unlabelled classifier ranks documents like a positive-vs-negative one, and needs no class prior.
    ranking = descend(
        lambda w: _contrast_gradient(w, positives, mixture) + ridge * w,
        zero_weights,
        floor=lower_bounds,
    )
    prior = _estimate_prior(ranking, positives @ ranking, mixture)
    weights = descend(
        lambda w: risk_gradient(w, positives, mixture, prior) + ridge * w,
        ranking,
        floor=lower_bounds,
    )
    return replace(model, weights=weights, class_prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality_score``, from 0 (low quality) to 1 (high quality). Null texts and texts with no words score 0."""
    return annotate_documents(
        docs, partial(_score_texts, model=model), "quality_score double"
    )


def risk_gradient(
    weights: np.ndarray,
    positives: np.ndarray,
    mixture: Mixture | np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk under the sigmoid loss.

    The negative-class risk is the risk of accepting the whole mixture, minus the contribution of its positives.
    An estimate below zero indicates overfitting, so its gradient is reversed to push it back up.
    """
    pos_term = prior * _score_sum_and_gradient(positives, weights) / len(positives)
    neg_term = (
        _sum_measure(mixture, partial(_score_sum_and_gradient, weights=weights))
        / len(mixture)
        - pos_term
    )
    neg_risk = neg_term[0]
    neg_grad = neg_term[1:]
    pos_grad = pos_term[1:]
    return (neg_grad if neg_risk >= 0 else -neg_grad) - pos_grad


def _score_sum_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return one array holding the sum of the row scores, followed by its gradient."""
    scores = sigmoid(inputs @ weights)
    return np.append(scores.sum(), inputs.T @ (scores * (1 - scores)))


def _contrast_gradient(
    weights: np.ndarray, positives: np.ndarray, mixture: Mixture
) -> np.ndarray:
    unlabelled_grad = _sum_measure(
        mixture, lambda inputs: inputs.T @ sigmoid(inputs @ weights)
    ) / len(mixture)
    return unlabelled_grad - positives.T @ sigmoid(-(positives @ weights)) / len(
        positives
    )


def _build_mixture(features: DataFrame, model: QualityModel) -> Mixture:
    inlier_ranges = zip(FEATURES, model.lows.tolist(), model.highs.tolist())
    is_outlier = reduce(
        or_, (~col(name).between(low, high) for name, low, high in inlier_ranges)
    )
    n_rows, n_outliers = features.agg(count("*"), count_if(is_outlier)).first()
    outliers = features.filter(is_outlier)
    if n_outliers <= ROWS_PER_PROCESS:
        collected = to_feature_matrix(outliers.toArrow())
        outlier_inputs = model.inputs(collected[np.lexsort(collected.T)])
    else:
        repartitioned = outliers.repartition(n_outliers // ROWS_PER_PROCESS + 1)
        blocks = checkpoint(
            repartitioned.mapInArrow(
                partial(_serialize_input_batches, model=model), "inputs binary"
            )
        )
        outlier_inputs = blocks.rdd.map(
            lambda block: np.frombuffer(block.inputs).reshape(-1, len(model.weights))
        )
    return Mixture(
        n_rows,
        n_rows - n_outliers,
        model.inputs(model.lows[np.newaxis]),
        outlier_inputs,
    )


def _serialize_input_batches(
    batches: Iterator[pa.RecordBatch], model: QualityModel
) -> Iterator[pa.RecordBatch]:
    """Pack each batch's model inputs into one binary value, to avoid decoding rows on every training iteration."""
    for batch in batches:
        yield pa.RecordBatch.from_pydict(
            {"inputs": [model.inputs(to_feature_matrix(batch)).tobytes()]}
        )


def _sum_measure(inputs: Mixture | RDD | np.ndarray, measure: Measure) -> np.ndarray:
    if isinstance(inputs, Mixture):
        return inputs.n_usual * measure(inputs.usual) + _sum_measure(
            inputs.unusual, measure
        )
    return (
        inputs.map(measure).treeReduce(add)
        if isinstance(inputs, RDD)
        else measure(inputs)
    )


def _estimate_prior(
    ranking: np.ndarray, trusted_margins: np.ndarray, mixture: Mixture
) -> float:
    """Estimate the class prior from the fractions of unlabelled and trusted documents above a margin threshold.

    Above a margin that no negative reaches, the unlabelled fraction is the prior times the trusted fraction. Every
    threshold therefore gives an upper bound on the prior. The lowest bound is used, allowing for sampling error.
    """
    quantiles = np.quantile(
        trusted_margins, np.linspace(0, 1, PRIOR_THRESHOLDS), method="lower"
    )
    thresholds = np.unique(quantiles) - 1e-9
    bin_counts = _sum_measure(
        mixture, partial(_margin_histogram, ranking=ranking, thresholds=thresholds)
    )

    unlabelled_fractions = 1 - np.cumsum(bin_counts)[:-1] / bin_counts.sum()
    trusted_fractions = 1 - np.searchsorted(np.sort(trusted_margins), thresholds) / len(
        trusted_margins
    )
    # Dvoretzky-Kiefer-Wolfowitz bound on the error of both fractions, at 95% confidence.
    error_bound = np.sqrt(np.log(40) / 2) * (
        len(trusted_margins) ** -0.5 + bin_counts.sum() ** -0.5
    )
    best_index = np.argmin((unlabelled_fractions + error_bound) / trusted_fractions)
    return min(
        float(unlabelled_fractions[best_index] / trusted_fractions[best_index]), 1.0
    )


def _margin_histogram(
    inputs: np.ndarray, ranking: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    return np.bincount(
        np.searchsorted(thresholds, inputs @ ranking), minlength=len(thresholds) + 1
    )


def _score_texts(texts: pa.StringArray, model: QualityModel) -> dict[str, np.ndarray]:
    counts = count_statistics(texts)
    return {
        "quality_score": sigmoid(model.margins(feature_matrix(counts)))
        * (counts["n_words"] > 0)
    }
