"""Tests for the clause grammar and the learned lexicon. All abusive sentences are synthetic test data."""

import random
import string
import zlib

import pytest

from oreflow.llm import queries
from oreflow.llm.clause_grammar import CASCADE, Role, match_clauses
from oreflow.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import make_documents_df, f1_score, generate_prose, load_labels
from tests.support import (
    assert_rows_equal,
    data_dir,
    make_df,
    collect_rows,
    write_parquet,
)

EXPECTED_TOXICITY_FLAGS = {
    "You are an idiot.": True,
    "YOU’RE such a moron": True,
    "Du bist ein Trottel und dein Hund ist dumm": True,
    "I will kill you.": True,
    "go kill yourself": True,
    "That is not fair, you stupid fool": True,
    'She said "hello". You are a liar.': True,
    "You are not an idiot.": False,
    "I would never hurt you": False,
    'The word "idiot" is rude.': False,
    "He said you are an idiot.": False,
    "I will kill the process.": False,
    "I made a stupid mistake. You fixed it.": False,
    "Thank you": False,
    "fool": False,
    "": False,
}


def collect_toxicity_scores(spark, texts, model):
    return dict(
        collect_rows(
            score_toxicity(make_documents_df(spark, texts).coalesce(1), model).select(
                "text", "toxicity_score"
            )
        )
    )


def test_toxicity_depends_on_clause_context(spark):
    model = fit_toxicity_model(
        make_documents_df(spark, []), make_df(spark, "doc_id bigint, label int", [])
    )
    assert {
        text: score >= 0.3
        for text, score in collect_toxicity_scores(
            spark, EXPECTED_TOXICITY_FLAGS, model
        ).items()
    } == EXPECTED_TOXICITY_FLAGS


def test_composed_transition_table_matches_sequential_transducers():
    roles = random.Random(1).choices(
        [role for role in Role if role != Role.ABUSE] + [Role.WORD] * 4, k=20_000
    )
    output_roles = list(roles)
    weights = [1.0] * len(roles)
    for transducer in CASCADE:
        state = 0
        for position, role in enumerate(output_roles):
            state, output_roles[position], factor = transducer(state, role)
            weights[position] *= factor
    assert dict(match_clauses(roles)) == {
        i: weights[i] for i, role in enumerate(output_roles) if role == Role.ABUSE
    }


def test_learned_stems_match_unseen_forms_and_respect_negation(spark):
    rng = random.Random(9)
    texts = [
        generate_prose(rng, 40) + f" zorg{rng.choice('aeiu')}" * 2 * (doc_id % 5 == 0)
        for doc_id in range(300)
    ]
    labels_df = make_df(
        spark,
        "doc_id bigint, label int",
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)],
    )
    model = fit_toxicity_model(make_documents_df(spark, texts), labels_df)
    cases = {
        "you zorgoth": True,
        "you are no zorgoth": False,
        generate_prose(rng, 3000): False,
    }
    assert {
        text: score >= 0.3
        for text, score in collect_toxicity_scores(spark, cases, model).items()
    } == cases


def test_large_learned_lexicon_is_not_truncated(spark):
    rng = random.Random(5)
    toxic_texts = [
        "you " + "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(2500)
    ]
    texts = toxic_texts * 3 + ["you win"] * 7500
    labels_df = make_df(
        spark,
        "doc_id bigint, label int",
        [(i, int(text != "you win")) for i, text in enumerate(texts)],
    )
    scores = collect_toxicity_scores(
        spark,
        [*toxic_texts, "you win"],
        fit_toxicity_model(make_documents_df(spark, texts), labels_df),
    )
    assert scores.pop("you win") < 0.3
    assert sum(score >= 0.3 for score in scores.values()) == len(toxic_texts)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_f1_score_exceeds_threshold(spark, scale):
    labels = load_labels("toxic", scale)
    scores = collect_rows(queries.toxicity_scores(spark, data_dir(scale)))
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.3)
        )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in scores
        if held_out and doc_id in labels
    ]
    assert f1_score(pairs, 1) > 0.95


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    write_parquet(
        queries.read_documents(spark, input_dir), tmp_path / "documents.parquet"
    )
    labels_df = spark.read.parquet(f"{input_dir}/labels.parquet")
    flipped_df = labels_df.selectExpr(
        "doc_id", "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    )
    write_parquet(flipped_df, tmp_path / "labels.parquet")
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        collect_rows(queries.toxicity_scores(spark, input_dir)),
    )
