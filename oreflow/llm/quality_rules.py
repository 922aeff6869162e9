"""Quality filtering with two fixed rules, plus boosted trees that learn further thresholds on text statistics."""

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from oreflow.llm.boosted_trees import Forest, fit_forest
from oreflow.llm.fitting import sample_labelled_texts, sample_features
from oreflow.llm.tasks import annotate_documents
from oreflow.llm.text_statistics import FEATURES, count_statistics, feature_matrix

# Monotonic constraints: increasing these features never raises the score, regardless of the training labels.
JUNK_DIRECTIONS = dict.fromkeys(
    [
        "symbol_share",
        "capital_share",
        "exclamation_share",
        "echo_share",
        "repeat_word_share",
        "dup_line_share",
    ],
    -1,
)

_REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_OUTPUT_SCHEMA = (
    "".join(f"{name} bigint, " for name in _REPORTED_STATISTICS)
    + "base_failed boolean, kept boolean, rule_score double"
)


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    constraints: Mapping[str, int] = JUNK_DIRECTIONS,
    max_rows: int = 30_000,
) -> Forest:
    """Fit boosted trees on up to ``max_rows`` documents with a ``label`` in ``labels``: 1 for high quality, 0 for low.

    ``constraints`` maps names in ``FEATURES`` to a monotonic constraint on the score: increasing (1) or decreasing
    (-1). With no labelled documents the trees score everything 0.5, which passes the default threshold.
    """
    if unknown := constraints.keys() - FEATURES:
        raise ValueError(f"No such features: {sorted(unknown)}")
    features, sample = sample_features(
        sample_labelled_texts(docs, labels, max_rows), max_rows
    )
    return fit_forest(
        features,
        sample["label"].to_numpy(),
        np.array([constraints.get(name, 0) for name in FEATURES]),
    )


def apply_quality_rules(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the text statistics for the fixed rules, ``base_failed``, ``kept`` and the model's ``rule_score``.

    A document fails the fixed rules if it has fewer than ``min_words`` words (including null or empty text), or if
    more than ``max_repeat_percent`` percent of its words are in repeated 5-grams. Any other document is kept if it
    scores at least ``min_score``.
    """
    thresholds = {
        "min_words": min_words,
        "max_repeat_percent": max_repeat_percent,
        "min_score": min_score,
    }
    return annotate_documents(
        docs, partial(_evaluate_rules, forest=forest, **thresholds), _OUTPUT_SCHEMA
    )


def _evaluate_rules(
    texts: pa.StringArray,
    forest: Forest,
    min_words: int,
    max_repeat_percent: int,
    min_score: float,
) -> dict[str, np.ndarray]:
    counts = count_statistics(texts)
    failed = (counts["n_words"] < min_words) | (
        100 * counts["n_repeat_words"] > max_repeat_percent * counts["n_words"]
    )
    scores = forest.probabilities(feature_matrix(counts))
    return counts | {
        "base_failed": failed,
        "kept": ~failed & (scores >= min_score),
        "rule_score": scores,
    }
