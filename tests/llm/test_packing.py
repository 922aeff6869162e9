import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer

from oreflow.llm import queries
from oreflow.llm.hilbert import hilbert_keys
from oreflow.llm.packing import assemble_sequences, pack_documents
from oreflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_fuzz_texts,
    load_texts,
)
from tests.support import assert_rows_equal, collect_rows, settings, write_parquet


@pytest.fixture
def tokenizer_path():
    return resolve_vocabulary_path(queries.PACKING_TOKENIZER)


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packs_each_token_once_and_fills_all_but_last_sequence(
    spark, tmp_path, tokenizer_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        "word " * 4095,
        "long text " * 9000,
        *generate_fuzz_texts(2000),
        *load_texts().values(),
    ]
    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    expected_ids = reference_token_ids(tokenizer_path, texts)
    packed_counts = defaultdict(int)
    position = 0
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        pieces = (
            queries.packed_pieces(spark, str(tmp_path))
            .orderBy("sequence_id", "offset")
            .collect()
        )
    for piece in pieces:
        token_ids = expected_ids[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 4096
        ) and 0 < piece.length <= 4096 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == dict(enumerate(map(len, expected_ids)))


def test_clusters_documents_by_topic_regardless_of_partitioning(spark, tokenizer_path):
    rng = random.Random(4)
    topics = [
        "oven flour sugar dough bake",
        "goal match striker league coach",
        "orbit planet comet star moon",
    ]
    docs = make_documents_df(
        spark,
        [
            " ".join(rng.choices(topics[doc_id % 3].split(), k=60))
            for doc_id in range(150)
        ],
    )
    pieces_df = pack_documents(docs, tokenizer_path, end_id=2, sequence_tokens=256)
    topic_order = [
        doc_id % 3
        for (doc_id,) in collect_rows(
            pieces_df.orderBy("sequence_id", "offset").select("doc_id")
        )
    ]
    assert sum(a != b for a, b in pairwise(topic_order)) <= 10
    assert_rows_equal(
        pack_documents(
            docs.repartition(5), tokenizer_path, end_id=2, sequence_tokens=256
        ),
        collect_rows(pieces_df),
    )


def test_packing_and_assembly_preserve_duplicate_rows_and_large_token_ids(
    spark, tokenizer_path
):
    docs = make_documents_df(spark, ["the cat sat"])
    pieces_df = pack_documents(
        docs.union(docs), tokenizer_path, end_id=70_000, sequence_tokens=5
    )
    token_stream = np.array(
        [*reference_token_ids(tokenizer_path, ["the cat sat"])[0][:-1], 70_000] * 2,
        "<u4",
    )
    expected = [
        (0, token_stream[:5].tobytes(), [0, 0], [4, 1]),
        (1, token_stream[5:].tobytes(), [0], [3]),
    ]
    assert_rows_equal(assemble_sequences(pieces_df), expected)
