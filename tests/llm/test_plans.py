"""Tests for query plan properties that determine how the operators scale on a large cluster."""

import re
from unittest import mock

import pytest

from oreflow.llm import queries
from tests.support import assert_rows_equal, data_dir, plan_of, collect_rows


def collect_rows_and_plans(spark, query):
    """Return a query's rows and the concatenated plans of its result and all checkpointed DataFrames."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        result_df = query(spark, data_dir("sf0.001"))
    return collect_rows(result_df), "".join(
        map(
            plan_of,
            [result_df, *(call.args[0] for call in checkpoint_spy.call_args_list)],
        )
    )


def get_plan_node_input_columns(node_name, plans):
    """Return the distinct input column tuples of the plan nodes named ``node_name``."""
    inputs = re.findall(
        rf"^\(\d+\) {node_name}\nInput \[\d+\]: (.*)", plans, re.MULTILINE
    )
    return {tuple(re.findall(r"(\w+)#", columns)) for columns in inputs}


@pytest.mark.parametrize(
    ("query", "python_steps", "fixed_broadcasts"),
    [
        (queries.exact_copies, 0, {("word", "bits")}),
        (queries.texts_without_boilerplate, 0, set()),
        (queries.near_copies, 1, set()),
    ],
)
def test_results_are_unchanged_when_lookups_are_too_large_to_broadcast(
    spark, request, query, python_steps, fixed_broadcasts
):
    expected, plans = collect_rows_and_plans(spark, query)
    assert (
        len(re.findall(r"^\(\d+\) \w*(?:Python|Arrow|Pandas)", plans, re.MULTILINE))
        == python_steps
    )

    request.getfixturevalue("large_lookups")
    rows, plans = collect_rows_and_plans(spark, query)
    assert not re.search("NestedLoop|Cartesian", plans)
    assert get_plan_node_input_columns("BroadcastExchange", plans) == fixed_broadcasts
    assert_rows_equal(rows, expected)


def test_exact_dedup_does_not_shuffle_text_even_with_large_lookups(
    spark, large_lookups
):
    shuffle_inputs = get_plan_node_input_columns(
        "Exchange", collect_rows_and_plans(spark, queries.exact_copies)[1]
    )
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)


@pytest.mark.parametrize("query", [queries.token_counts, queries.piece_segmentations])
def test_tokenization_avoids_shuffle_and_prunes_columns(spark, query):
    plan = plan_of(query(spark, data_dir("sf0.001")))
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    )
    assert plan.count("apply_kernel(") == 1
