import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, array_compact, expr
from sentencepiece import SentencePieceProcessor

from oreflow.llm import queries
from oreflow.llm.piece_lattice import PieceModel
from oreflow.llm.sentence_pieces import (
    PieceEncoder,
    decode_pieces,
    encode_pieces,
    nth_best_ids,
)
from oreflow.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_prose,
    generate_fuzz_texts,
    load_texts,
)
from tests.support import assert_rows_equal, data_dir, make_df, collect_rows


@pytest.fixture(scope="module")
def path():
    return resolve_vocabulary_path(queries.PIECE_MODEL)


def enumerate_segmentations(text, processor, prev_ids=()):
    """Yield (ids, score) for every segmentation, with a 10^12 penalty per pair that BPE merges would change."""
    if not text:
        yield (), 0.0
    for end in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:end]):
            pair = [*prev_ids, piece_id]
            is_canonical = (
                processor.encode("\n" + "".join(map(processor.id_to_piece, pair)))[2:]
                == pair
            )
            score = processor.get_score(piece_id) - (0 if is_canonical else 1e12)
            for suffix_ids, suffix_score in enumerate_segmentations(
                text[end:], processor, [piece_id]
            ):
                yield (piece_id, *suffix_ids), score + suffix_score


def collect_segmentations(spark, texts, model_path, n_best):
    encoded_df = encode_pieces(make_documents_df(spark, texts), model_path, n_best)
    segmentations = array_compact(array(*map(nth_best_ids, range(n_best + 1))))
    return collect_rows(
        encoded_df.select(
            "text", segmentations, expr("array_prepend(alternatives.score, score)")
        )
    )


def test_n_best_segmentations_match_brute_force(spark, path):
    rng = random.Random(2)
    processor = SentencePieceProcessor(model_file=path)
    texts = [
        "a",
        "aaaaaa",
        "to to to to",
        "a   b",
        "so, so.",
        *(generate_prose(rng, 4)[:12] for _ in range(40)),
    ]
    for text, segmentations, scores in collect_segmentations(
        spark, texts, path, n_best=6
    ):
        reference_scores = dict(
            enumerate_segmentations(processor.normalize(text), processor)
        )
        assert scores == sorted(reference_scores.values(), reverse=True)[:6]
        assert scores == [reference_scores[tuple(ids)] for ids in segmentations]
        assert len(set(map(tuple, segmentations))) == len(segmentations)


@pytest.mark.parametrize("n_best", [1, 2])
def test_best_segmentation_matches_sentencepiece(path, n_best, monkeypatch):
    monkeypatch.setattr("oreflow.llm.piece_lattice.ARCS_PER_BLOCK", 1001)
    character_runs = [
        character * length for character in "a -=.*" for length in range(1, 70)
    ]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *character_runs,
        *generate_fuzz_texts(2000),
        *load_texts().values(),
    ]
    texts = [text.replace("▁", "") for text in texts]
    encoded = PieceEncoder(PieceModel(path), n_best)(pa.array(texts))
    assert encoded["ids"].to_pylist() == SentencePieceProcessor(model_file=path).encode(
        texts
    )


def test_unigram_n_best_scores_match_sentencepiece(path, tmp_path):
    # Later protobuf fields override earlier ones, so appending these bytes sets the model type to unigram.
    unigram_path = tmp_path / "unigram.model"
    unigram_path.write_bytes(Path(path).read_bytes() + b"\x12\x02\x18\x01")
    processor = SentencePieceProcessor(model_file=str(unigram_path))
    texts = [generate_prose(random.Random(seed), 12) for seed in range(30)]
    encoded = PieceEncoder(PieceModel(str(unigram_path)), n_best=4)(pa.array(texts))
    for text, score, alternatives in zip(
        texts, encoded["score"], encoded["alternatives"], strict=True
    ):
        expected = [
            sum(map(processor.get_score, ids))
            for ids in processor.nbest_encode(text, nbest_size=4)
        ]
        assert [
            score,
            *(alternative["score"] for alternative in alternatives),
        ] == expected


def test_sentencepiece_decodes_every_segmentation_to_original_text(spark, path):
    processor = SentencePieceProcessor(model_file=path)
    for text, segmentations, scores in collect_segmentations(
        spark, [*EDGE_CASE_TEXTS, "a" * 5000, *generate_fuzz_texts(500)], path, n_best=3
    ):
        assert [processor.decode(ids) for ids in segmentations] == [text or ""] * len(
            scores
        )


def test_decoding_skips_control_and_unknown_ids(spark, path):
    hello_ids = SentencePieceProcessor(model_file=path).encode("Hello  you")
    id_lists = [[1, *hello_ids, 2], [], None, [None, -5, 10**6, 0], [3 + 0xFF]]
    decoded_df = make_df(spark, "ids array<int>", ([ids] for ids in id_lists)).select(
        decode_pieces(spark, "ids", path)
    )
    assert collect_rows(decoded_df) == [
        ("Hello  you",),
        ("",),
        (None,),
        ("",),
        ("\ufffd",),
    ]


def test_all_corpus_documents_round_trip(spark, path):
    result_df = queries.piece_segmentations(spark, data_dir("sf0.001"))
    decoded_df = result_df.select(
        "doc_id", decode_pieces(spark, "ids", path), "round_trip"
    )
    assert_rows_equal(
        decoded_df, [(*document, True) for document in load_texts().items()]
    )
