"""SentencePiece N-best encoding and decoding of documents.

The best segmentation matches the model's own encoder, with one exception: that encoder treats U+2581 as a space.
This module encodes it with byte fallback instead, so that every text round-trips.
"""

import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import count, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    regexp_replace,
    reverse,
    size,
    when,
)

from oreflow.llm.piece_lattice import Lattice, PieceModel
from oreflow.llm.tasks import annotate_documents, iter_chunks, ship_package
from oreflow.llm.words import (
    CachedWordFunction,
    to_byte_buffer,
    split_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

_OUTPUT_SCHEMA = """
    ids array<int>,
    score double,
    alternatives array<struct<score: double, edits: array<struct<start: int, stop: int, ids: array<int>>>>>,
    round_trip boolean"""
# A word's best path is cached as a header (score, margin over the second-best path), followed by its ids.
_HEADER_STRUCT = struct.Struct("<dd")
# Approximate memory use per character in a lattice, relative to other kernels.
_LATTICE_WEIGHT = 12


def encode_pieces(docs: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Add the best segmentation's ``ids`` and ``score``, and up to ``n_best - 1`` ``alternatives``.

    Alternatives are sorted best first; a text may have fewer than requested. Each differs from the best in only a few
    words, so it is stored as ``edits`` that replace the half-open range from ``start`` to ``stop`` of the best ids.
    Use ``nth_best_ids`` to apply them. A null or empty text has no ids, score 0 and no alternatives.

    The ids are also decoded in the same task, and ``round_trip`` indicates whether the result matches the input text.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    return annotate_documents(
        docs, PieceEncoder(PieceModel(model_path), n_best), _OUTPUT_SCHEMA
    )


def nth_best_ids(n: Column | int) -> Column:
    """Return the ids of a row's ``n``-th best segmentation (0 is the best), or null if there is none."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["stop"] + 1, size(ids)),
        )

    edits = get("alternatives", lit(n) - 1)["edits"]
    return when(lit(n) == 0, col("ids")).otherwise(
        aggregate(reverse(edits), "ids", apply_edit)
    )


def decode_pieces(spark: SparkSession, ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    Null input returns null. Control and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    ship_package(spark)
    decoder = PieceDecoder(PieceModel(model_path))

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(decoder, iter_chunks(batch, 4 * np.diff(batch.offsets)))

    return regexp_replace(
        make_valid_utf8(decode_batches(ids).cast("string")), r"\A ", ""
    )


class PieceDecoder:
    """Decodes lists of piece ids to UTF-8 bytes, keeping the leading space that the model adds."""

    def __init__(self, model: PieceModel) -> None:
        id_to_bytes = {
            piece_id: piece.encode() for piece_id, piece in model.pieces.items()
        }
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(model.byte_ids)
        }
        self._known_ids = pa.array(id_to_bytes.keys(), pa.int32())
        self._spellings = pa.array([*id_to_bytes.values(), b""])

    def __call__(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        indices = pc.index_in(id_lists.flatten(), self._known_ids).fill_null(
            len(self._known_ids)
        )
        offsets = pa.array(
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
            pa.int32(),
        )
        pieces = pa.ListArray.from_arrays(
            offsets, self._spellings.take(indices), mask=id_lists.is_null()
        )
        return pc.binary_join(pieces, b"")


class PieceEncoder:
    """Segments texts word by word, where a word boundary is any position that no piece can span.

    A document's lattice is the concatenation of its word lattices. Resegmenting a word costs at least its margin (the
    gap between its two best scores), so the N best paths change only the N - 1 words with the smallest margins. The
    A* search is restricted to those words.
    """

    def __init__(self, model: PieceModel, n_best: int) -> None:
        self._model = model
        self._n_best = n_best
        self._decode = PieceDecoder(model)
        self._joins = np.zeros(2**16, bool)
        for piece in model.pieces.values():
            self._joins[
                [left << 8 | right for left, right in pairwise(piece.encode())]
            ] = True
        self._joins.reshape(256, 256)[
            :, 0x80:0xC0
        ] = True  # Never split before a UTF-8 continuation byte.

    def __call__(
        self, texts: pa.StringArray
    ) -> dict[str, pa.Array | np.ndarray | list]:
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
        words, offsets = split_texts(
            prefixed,
            lambda data: ~self._joins[data[:-1].astype(np.uint16) << 8 | data[1:]],
        )
        paths = self._best_paths(words)
        scores, margins = (
            to_byte_buffer(pc.binary_slice(paths, 0, _HEADER_STRUCT.size))[0]
            .view("<f8")
            .reshape(-1, 2)
            .T
        )
        id_bytes, byte_offsets = to_byte_buffer(
            pc.binary_replace_slice(paths, 0, _HEADER_STRUCT.size, b"")
        )
        id_offsets = byte_offsets // 4
        doc_scores = np.bincount(offsets_to_parent_indices(offsets), scores, len(texts))

        candidates = [
            low + _n_smallest_indices(margins[low:high], self._n_best - 1)
            for low, high in pairwise(offsets)
        ]
        lattice = Lattice(self._model, words.take(np.concatenate(candidates)))
        alternatives, word_counter = [], count()
        for word_indices, doc_offset, doc_score in zip(
            candidates, id_offsets[offsets], doc_scores.tolist()
        ):
            spans = {
                next(word_counter): (id_offsets[i : i + 2] - doc_offset).tolist()
                for i in word_indices
            }
            alternatives.append(
                self._alternatives(lattice, spans, doc_score) if spans else []
            )
        ids = pa.ListArray.from_arrays(
            pa.array(id_offsets[offsets], pa.int32()), id_bytes.view(np.int32)
        )
        round_trip = pc.equal(self._decode(ids), prefixed.cast(pa.binary()))
        return {
            "ids": ids,
            "score": doc_scores,
            "alternatives": alternatives,
            "round_trip": round_trip,
        }

    @cached_property
    def _best_paths(self) -> Callable[[pa.StringArray], pa.Array]:
        model = self._model

        def pack_best_paths(words: list[str]) -> Iterator[bytes]:
            for chunk in iter_chunks(
                pa.array(words), _LATTICE_WEIGHT * np.fromiter(map(len, words), int)
            ):
                for score, margin, ids in zip(*Lattice(model, chunk).best_paths()):
                    yield _HEADER_STRUCT.pack(score, margin) + ids.tobytes()

        return CachedWordFunction(pack_best_paths, pa.binary())

    def _alternatives(
        self, lattice: Lattice, spans: dict[int, list[int]], best_score: float
    ) -> list[dict]:
        """Return a document's alternatives. ``spans`` maps lattice word indices to their ranges in its best ids."""
        (_, best), *other_paths = islice(lattice.paths(list(spans)), self._n_best)
        return [
            {
                "score": best_score - loss,
                "edits": [
                    (*span, ids)
                    for span, ids, best_ids in zip(spans.values(), path, best)
                    if ids != best_ids
                ],
            }
            for loss, path in other_paths
        ]


def _n_smallest_indices(values: np.ndarray, n: int) -> np.ndarray:
    """Return the sorted indices of the ``n`` smallest values. Ties go to the lowest index."""
    if not 0 < n < len(values):
        return np.arange(min(n, len(values)))
    candidates = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:n]])
