"""Shared training utilities for the model-based operators: bounded sampling and gradient descent."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from oreflow.llm.corpus import Corpus
from oreflow.llm.tasks import map_texts
from oreflow.llm.text_statistics import FEATURES, count_statistics, feature_matrix
from oreflow.operators.lookup import join_lookup


def select_texts(docs: DataFrame) -> DataFrame:
    return Corpus.of(docs).rows.select("doc_id", "text")


def downsample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample about ``max_rows`` rows, or all if there are fewer. Hashing ``doc_id`` makes the sample deterministic."""
    fraction = max_rows / max(df.count(), 1)
    return df.filter(pmod(xxhash64("doc_id"), lit(2**48)) < fraction * 2**48)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of about ``max_rows`` labelled documents.

    Null ids and labels are ignored. If an id has several labels, the maximum is used.
    """
    sample = downsample(
        labels.select("doc_id", col("label").cast("int")).dropna(), max_rows
    )
    return join_lookup(
        select_texts(docs),
        sample.groupBy("doc_id").agg(F.max("label").alias("label")),
        ["doc_id"],
        "inner",
    )


def collect_sample(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect at most ``max_rows`` rows of a downsampled DataFrame, in an order independent of partitioning."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows).toArrow()


def extract_text_features(df: DataFrame) -> DataFrame:
    """Replace ``text`` with one column for each of ``FEATURES``."""
    return map_texts(
        df, _compute_features, ", ".join(f"{name} double" for name in FEATURES)
    ).drop("text")


def to_feature_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([features[name].to_numpy() for name in FEATURES])


def sample_features(df: DataFrame, max_rows: int) -> tuple[np.ndarray, pa.Table]:
    """Extract ``FEATURES`` from ``text``, collect a sample, and return its feature matrix and remaining columns."""
    sample = collect_sample(extract_text_features(df), max_rows)
    return to_feature_matrix(sample), sample.drop_columns(list(FEATURES))


def _compute_features(texts: pa.StringArray) -> dict[str, np.ndarray]:
    return dict(zip(FEATURES, feature_matrix(count_statistics(texts)).T))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def descend(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    steps: int = 400,
    lr: float = 0.1,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam (Kingma and Ba, 2015) with linear learning rate decay, clipping weights to the lower bound ``floor``."""
    weights = start
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(weights)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
        )
        weights = np.maximum(weights - lr * (1 - (step - 1) / steps) * update, floor)
    return weights
