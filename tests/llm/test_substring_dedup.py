import random

import pytest

from oreflow.llm import queries
from oreflow.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_df,
    collect_rows,
)


def expected_retained_words(texts, window_words):
    seen = set()
    for words in map(words_of, texts):
        removed_positions = set()
        for start in range(len(words) - window_words + 1):
            if (passage := tuple(words[start : start + window_words])) in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(passage)
        yield [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ], sorted(removed_positions)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (3, 2), (7, 3), (13, 4), (20, 6), (21, 5)]
)
def test_difference_cover_has_expected_size_and_covers_every_shift(period, size):
    cover = set(difference_cover(period))
    assert len(cover) == size
    assert all(
        any({offset, (offset + shift) % period} <= cover for offset in range(period))
        for shift in range(period)
    )


@pytest.mark.parametrize(
    ("window", "period", "block_bytes"),
    [(20, 13, 2**20), (20, 20, 1000), (5, 3, 2**20), (1, 1, 2**20)],
)
def test_removed_spans_match_brute_force(spark, window, period, block_bytes):
    rng = random.Random(window)
    passage = generate_prose(rng, 2000).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "echo " * 90,
        "tick tock " * 30,
        *(" ".join(rng.choices("ab", k=300)) for _ in range(5)),
    ]
    for _ in range(200):
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + window + rng.choice([-1, 0, 0, 1, 30])]
        texts.append(
            rng.choice([" ", "\n", " \t"]).join(
                [
                    generate_prose(rng, rng.randrange(15)),
                    *excerpt,
                    generate_prose(rng, 3),
                ]
            )
        )
    rng.shuffle(texts)

    cleaned_rows = sorted(
        collect_rows(
            remove_repeated_passages(
                make_documents_df(spark, texts), window, period, block_bytes
            )
        )
    )
    for (_, text, n_words, n_removed, spans), (
        retained_words,
        removed_positions,
    ) in zip(cleaned_rows, expected_retained_words(texts, window), strict=True):
        assert (words_of(text), n_words, n_removed) == (
            retained_words,
            len(retained_words) + len(removed_positions),
            len(removed_positions),
        )
        assert [
            position
            for span in spans
            for position in range(span["start"], span["stop"])
        ] == removed_positions


def test_preserves_whitespace_in_retained_text(spark):
    texts = [" a b\tc \n", "x\n\na b c  y\tz ", "w\na b c", "a b c", None]
    cleaned_df = remove_repeated_passages(
        make_documents_df(spark, texts), window_words=3, period=3
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"),
        enumerate([" a b\tc \n", "x\n\ny\tz ", "w", "", None]),
    )


def test_keeps_text_in_one_duplicate_row_and_orders_null_ids_last(spark):
    docs = make_df(
        spark,
        "doc_id bigint, text string",
        [(None, "a b c d"), (-4, "a b c"), (-4, "a b c")],
    )
    cleaned_df = remove_repeated_passages(docs, window_words=3, period=2)
    assert_rows_equal(
        cleaned_df.select("doc_id", "text"), [(None, "d"), (-4, "a b c"), (-4, "")]
    )


def test_query_matches_reference_sql_and_shuffles_text_once(spark):
    input_dir = data_dir("sf0.001")
    result_df = queries.repeated_passages(spark, input_dir)
    assert_matches_sql(result_df, queries.SUBSTRING_DEDUP_SQL, input_dir)
    executed_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert (executed_plan.count("FileScan"), executed_plan.count("ReusedExchange")) == (
        1,
        2,
    )
