"""Tests for text statistics, boosted-tree quality rules and the positive-unlabelled classifier."""

import random
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from oreflow.llm import quality_classifier, queries
from oreflow.llm.boosted_trees import fit_forest
from oreflow.llm.fitting import collect_sample, descend, sample_labelled_texts, sigmoid
from oreflow.llm.quality_classifier import (
    fit_quality_model,
    risk_gradient,
    score_quality,
)
from oreflow.llm.text_statistics import count_statistics, feature_matrix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    f1_score,
    generate_prose,
    generate_fuzz_texts,
    load_labels,
    words_of,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    collect_rows,
    write_parquet,
)


def base_statistics(text):
    words = words_of(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(words_of(line)) and line in lines[:line_idx]
            for line_idx, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_falls_back_to_base_rules_with_exact_statistics_without_labels(spark, tmp_path):
    rng = random.Random(6)
    boundary_texts = [
        "a b c d e " * 2 + " ".join(map(str, range(n_unique))) for n_unique in (39, 40)
    ]
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n"], k=rng.randrange(40)))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *repetitive_texts,
        *generate_fuzz_texts(300),
    ]
    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    write_parquet(
        make_df(spark, "doc_id bigint, quality int", [(1, None)]),
        tmp_path / "labels.parquet",
    )
    expected = [
        (doc_id, *stats, not stats[-1], 0.5)
        for doc_id, stats in enumerate(map(base_statistics, texts))
    ]
    assert_rows_equal(queries.quality_rule_results(spark, str(tmp_path)), expected)


def test_trees_learn_feature_interaction_and_enforce_monotonic_constraints():
    rng = np.random.default_rng(1)
    x_train, x_test = rng.random((2, 3000, 3))

    def compute_labels(points):
        return (np.sin(9 * points[:, 0]) > 0) & (np.abs(points[:, 1] - 0.4) < 0.35) | (
            points[:, 2] > 0.9
        )

    unconstrained = fit_forest(x_train, compute_labels(x_train), np.zeros(3, int))
    assert (
        np.mean((unconstrained.probabilities(x_test) > 0.5) == compute_labels(x_test))
        > 0.96
    )

    constrained = fit_forest(x_train, compute_labels(x_train), np.array([-1, 1, 0]))
    for feature, direction in ((0, -1), (1, 1)):
        x_shifted = x_test + np.eye(3)[feature] * rng.random((3000, 1))
        assert (
            direction
            * (constrained.probabilities(x_shifted) - constrained.probabilities(x_test))
            >= -1e-12
        ).all()
        assert (
            direction
            * (
                unconstrained.probabilities(x_shifted)
                - unconstrained.probabilities(x_test)
            )
            < -0.5
        ).any()


def test_learned_rules_reject_held_out_low_quality_docs_missed_by_base_rules(spark):
    labels = load_labels("quality", "sf0.1")
    results = collect_rows(
        queries.quality_rule_results(spark, data_dir("sf0.1")).select(
            "doc_id", "base_failed", "kept"
        )
    )
    held_out_ids = {doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 5 == 0}
    pairs = [
        (labels[doc_id], kept)
        for doc_id, base_failed, kept in results
        if doc_id in held_out_ids and not base_failed
    ]
    assert f1_score(pairs, 0) > 0.97 and f1_score(pairs, 1) > 0.99


def test_classifier_is_accurate_on_held_out_documents(spark):
    labels = load_labels("quality", "sf0.1")
    scores = collect_rows(queries.quality_scores(spark, data_dir("sf0.1")))
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert f1_score(pairs, 0) > 0.97 and f1_score(pairs, 1) > 0.99


def test_classifier_ignores_held_out_and_negative_labels(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    write_parquet(
        queries.read_documents(spark, input_dir), tmp_path / "documents.parquet"
    )
    relabel_expr = (
        "IF(crc32(string(doc_id)) % 5 = 0, 1 - quality, nullif(quality, 0)) AS quality"
    )
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    write_parquet(
        labels_df.selectExpr("doc_id", relabel_expr), tmp_path / "labels.parquet"
    )
    assert_rows_equal(
        queries.quality_scores(spark, str(tmp_path)),
        collect_rows(queries.quality_scores(spark, input_dir)),
    )


@pytest.mark.parametrize("good_share", [0.4, 0.8])
def test_estimates_class_prior_without_negative_labels(spark, good_share):
    rng = random.Random(8)
    clean_texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(1500)]
    n_clean = int(1000 * good_share)
    # Synthetic negatives: prose corrupted by either uppercasing or inserting symbols.
    corrupted_texts = [
        rng.choice([text.upper(), text.replace(" ", " ## ")])
        for text in clean_texts[n_clean:1000]
    ]
    unlabelled_df = make_documents_df(spark, clean_texts[:n_clean] + corrupted_texts)
    model = fit_quality_model(
        make_documents_df(spark, clean_texts[1000:]), unlabelled_df, max_rows=600
    )
    assert model.class_prior == pytest.approx(good_share, abs=0.04)
    scores = collect_rows(
        score_quality(unlabelled_df, model).select("doc_id", "quality_score")
    )
    assert (
        np.mean([(score >= 0.3) == (doc_id < n_clean) for doc_id, score in scores])
        > 0.99
    )


def test_negatives_too_rare_to_sample_affect_weights_and_feature_scales(spark):
    rng = random.Random(7)
    clean_texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(3300)]
    # Synthetic negatives: many texts are uppercased, but only three are corrupted with digits.
    texts = (
        [text.replace("a", "4") for text in clean_texts[:3]]
        + [text.upper() for text in clean_texts[3:600]]
        + clean_texts[600:3000]
    )
    model = fit_quality_model(
        make_documents_df(spark, clean_texts[3000:]),
        make_documents_df(spark, texts),
        max_rows=300,
    )
    assert (
        score_quality(make_documents_df(spark, texts[:3]), model)
        .filter("quality_score < 0.3")
        .count()
        == 3
    )
    assert model.scales == pytest.approx(
        feature_matrix(count_statistics(pa.array(texts))).std(axis=0) + 1e-3
    )


def test_distributed_aggregation_produces_same_model(spark, monkeypatch):
    # Each distributed gradient step runs a Spark job, and a few steps are enough to expose any difference.
    monkeypatch.setattr(quality_classifier, "descend", partial(descend, steps=5))
    expected = queries.train_quality_model(spark, data_dir("sf0.01"))
    monkeypatch.setattr(quality_classifier, "ROWS_PER_PROCESS", 150)
    model = queries.train_quality_model(spark, data_dir("sf0.01"))
    assert (
        model.weights == pytest.approx(expected.weights, abs=1e-9)
        and model.class_prior == expected.class_prior
    )


@pytest.mark.parametrize(("prior", "sign"), [(0.2, 1), (1.0, -1)])
def test_risk_gradient_applies_non_negative_correction(prior, sign):
    rng = np.random.default_rng(2)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def objective(w):
        negative_class_risk = (
            sigmoid(unlabelled @ w).mean() - prior * sigmoid(positives @ w).mean()
        )
        assert np.sign(negative_class_risk) == sign
        return prior * sigmoid(-positives @ w).mean() + abs(negative_class_risk)

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(weights, positives, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, ["text"] * 2000)
    labels_df = spark.range(2000).selectExpr("id AS doc_id", "1 AS label")
    sample_a, sample_b = (
        collect_sample(sample_labelled_texts(docs.repartition(n), labels_df, 100), 100)
        for n in (1, 6)
    )
    assert sample_a == sample_b and 70 < len(sample_a) <= 100
