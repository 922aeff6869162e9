import hashlib
import re

import pytest

from oreflow.llm import queries
from oreflow.llm.exact_dedup import FILTER_BITS, mark_exact_copies
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    make_df,
    write_parquet,
)


def normalised(text):
    return re.sub(r"[\x20\x09-\x0d]+", " ", text or "")


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    long_prefix = "x" * 400
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\n b",
        "a  b",
        " a b",
        "a c",
        "A b",
        "a b",
        long_prefix + "1",
        long_prefix + "2",
        long_prefix + "1",
    ]
    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    keys = list(map(normalised, texts))
    expected = [
        (
            doc_id,
            keys.index(key),
            keys.count(key),
            keys.index(key) == doc_id,
            hashlib.sha256(key.encode()).hexdigest(),
        )
        for doc_id, key in enumerate(keys)
    ]
    assert_rows_equal(queries.exact_copies(spark, str(tmp_path)), expected)


def test_keeps_one_row_per_duplicate_group_and_orders_null_ids_last(spark):
    rows = [(None, "a"), (7, "a"), (7, "a"), (7, "b"), (None, "c")]
    marked_df = mark_exact_copies(make_df(spark, "doc_id bigint, text string", rows))
    annotations = [
        (7, 3, False),
        (7, 3, True),
        (7, 3, False),
        (7, 1, True),
        (None, 1, True),
    ]
    assert_rows_equal(
        marked_df,
        [row + annotation for row, annotation in zip(rows, annotations, strict=True)],
    )


@pytest.mark.parametrize("filter_bits", [1, 67, FILTER_BITS])
def test_distinguishes_ids_that_collide_in_bitmap_filter(spark, filter_bits):
    ids = [
        -(2**63),
        -FILTER_BITS,
        -1,
        0,
        31,
        63,
        64,
        67,
        130,
        FILTER_BITS,
        FILTER_BITS + 63,
        2**63 - 1,
    ]
    texts = [
        "a",
        "only",
        "bb",
        "a",
        "a",
        "bb",
        "single",
        "alone",
        "the one",
        "x",
        "unmatched",
        "bb",
    ]
    marked_df = mark_exact_copies(
        make_df(spark, "doc_id bigint, text string", zip(ids, texts)),
        filter_bits=filter_bits,
    )
    keep_ids = [ids[texts.index(text)] for text in texts]
    expected = [
        (doc_id, text, keep_id, texts.count(text), doc_id == keep_id)
        for doc_id, text, keep_id in zip(ids, texts, keep_ids)
    ]
    assert_rows_equal(marked_df, expected)


def test_query_matches_reference_sql(spark):
    input_dir = data_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, input_dir), queries.EXACT_DEDUP_SQL, input_dir
    )
