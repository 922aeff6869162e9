"""Test every operator and stage on nulls, long texts, duplicate rows, column name collisions and empty tables."""

import random

import pytest

import corpus_pipeline
from oreflow.llm import queries
from oreflow.llm.exact_dedup import mark_exact_copies
from oreflow.llm.line_dedup import drop_template_lines
from oreflow.llm.quality_classifier import fit_quality_model, score_quality
from oreflow.llm.quality_rules import apply_quality_rules, fit_quality_rules
from oreflow.llm.sentence_pieces import encode_pieces
from oreflow.llm.simhash import mark_near_copies
from oreflow.llm.substring_dedup import remove_repeated_passages
from oreflow.llm.token_counts import count_tokens
from oreflow.llm.toxicity import fit_toxicity_model, score_toxicity
from oreflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_rows_equal, data_dir, make_df, collect_rows

# Column names the operators use internally, plus names and types that need special handling.
PASSTHROUGH_COLUMNS = {
    **dict.fromkeys(
        [
            "rank",
            "block",
            "bucket",
            "computed",
            "length",
            "label",
            "lines",
            "carried_0",
            "origin",
        ],
        "7",
    ),
    "a.b `c`": "map('key', array(1, NULL))",
    "seen_at": "TIMESTAMP_LTZ'2025-01-01 00:00:00Z'",
    "nothing": "NULL",
}
OUTPUT_NAMES = [
    "kept",
    "N_WORDS",
    "fingerprint",
    "ids",
    "n_tokens",
    "n_lines",
    "quality_score",
    "toxicity_score",
]


def make_labels_df(docs):
    return docs.selectExpr("doc_id", "nullif(doc_id % 3, 2) AS label")


OPERATORS = {
    "exact": mark_exact_copies,
    "near": mark_near_copies,
    "lines": drop_template_lines,
    "passages": remove_repeated_passages,
    "pieces": lambda docs: encode_pieces(
        docs, resolve_vocabulary_path(queries.PIECE_MODEL)
    ),
    "tokens": lambda docs: count_tokens(
        docs, resolve_vocabulary_path(queries.COUNTING_TOKENIZER)
    ),
    "classifier": lambda docs: score_quality(docs, fit_quality_model(docs, docs)),
    "rules": lambda docs: apply_quality_rules(
        docs, fit_quality_rules(docs, make_labels_df(docs))
    ),
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, make_labels_df(docs))
    ),
}


@pytest.fixture(scope="module", params=["odd rows", "no words", "no rows"])
def docs(request, spark):
    rng = random.Random(1)
    duplicate_text = generate_prose(rng, 50)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, generate_prose(rng, 400_000)),
        (21, "z" * 100_000),
        (-(2**63), "a"),
        (2**63 - 1, "a"),
    ]
    rows += [
        (None, None),
        (None, duplicate_text),
        (30, duplicate_text),
        (30, duplicate_text),
        (30, "other text"),
    ]
    rows_by_case = {"odd rows": rows, "no words": [(0, None), (1, "")], "no rows": []}
    texts_df = make_df(spark, "doc_id bigint, text string", rows_by_case[request.param])
    extra_columns = PASSTHROUGH_COLUMNS | dict.fromkeys(OUTPUT_NAMES, "'own'")
    return texts_df.selectExpr("*", *extra_columns.values()).toDF(
        "doc_id", "text", *extra_columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(docs, name):
    result = OPERATORS[name](docs).toArrow()
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    preserved_columns = ["doc_id", *PASSTHROUGH_COLUMNS]
    actual_rows = [
        tuple(row.values()) for row in result.select(preserved_columns).to_pylist()
    ]
    assert_rows_equal(actual_rows, collect_rows(docs.drop("text", *OUTPUT_NAMES)))
    added_columns = set(result.column_names) - {
        *preserved_columns,
        "text",
        "keep_id",
        "component_id",
    }
    assert not any(result[column].null_count for column in added_columns)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_filter_stage_preserves_input_columns(spark, docs, name, stage):
    filtered_df = stage(spark, docs, data_dir("sf0.001"))
    assert filtered_df.dtypes == docs.dtypes
    input_rows = collect_rows(docs)
    output_rows = collect_rows(filtered_df)
    assert all(row[2:] == input_rows[0][2:] for row in output_rows)
    input_empty_count = sum(not row[1] for row in input_rows)
    expected_empty_count = {
        "quality_classifier": 0,
        "substring_dedup": input_empty_count,
    }.get(name, min(input_empty_count, 1))
    assert sum(not row[1] for row in output_rows) == expected_empty_count
    assert len(output_rows) < len(input_rows) or len(input_rows) == input_empty_count


def test_packing_includes_every_row(spark, docs):
    pieces_df = corpus_pipeline.pack_sequences(spark, docs, data_dir("sf0.001"))
    assert_rows_equal(
        pieces_df.filter("start = 0").select("doc_id"),
        collect_rows(docs.select("doc_id")),
    )


def test_rejects_input_without_text_column(spark):
    with pytest.raises(ValueError, match="column text"):
        mark_exact_copies(spark.range(1).toDF("doc_id"))
