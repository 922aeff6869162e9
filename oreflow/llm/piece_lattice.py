"""Subword segmentation lattices: a forward Viterbi pass, then a backward A* N-best search (Nagata, 1994).

For a unigram model, the score of a segmentation is the sum of its piece scores. A BPE model merges greedily instead,
and produces the unique segmentation in which every adjacent pair of pieces is unchanged when re-encoded in isolation.
For BPE, any other adjacent pair therefore gets a penalty that outweighs the piece scores. In both cases the best path
matches the model's own encoding.
"""

import heapq
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from oreflow.llm.words import (
    to_byte_buffer,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Number of arcs whose incoming transitions are held in memory at once.
ARCS_PER_BLOCK = 2**17
PAIR_CACHE_SIZE = 300_000

# SentencePiece represents a space with this character.
_SPACE_SYMBOL = "▁"
# Sentinel bytes that mark the start and end of each word in a lattice. Neither occurs in valid UTF-8.
_OPEN, _CLOSE = b"\xfe", b"\xff"


class PieceModel:
    """A lossless SentencePiece model: it has byte fallback and no normalisation rules."""

    def __init__(self, path: str) -> None:
        self._model = model = SentencePieceProcessor(model_file=path)
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        probe = " A\u00a0\ufb01  b\n"
        if not all(map(model.is_byte, self.byte_ids)) or model.normalize(
            probe
        ) != f" {probe}".replace(" ", _SPACE_SYMBOL):
            raise ValueError(
                f"The model {path} must have byte fallback, add a leading blank and change nothing else."
            )

        exclusions = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = (
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in exclusions)
        )
        self.pieces = {
            piece_id: model.id_to_piece(piece_id).replace(_SPACE_SYMBOL, " ")
            for piece_id in normal_ids
        }
        # An extra id with score 0 represents word boundaries.
        self.edge_id = len(model)
        self.scores = np.array([*map(model.get_score, range(len(model))), 0.0])
        self.pair_penalty = (
            -1000 * float(self.scores.min()) if _is_bpe_model(model) else 0.0
        )

    def find_arcs(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and id of every piece found in a UTF-8 buffer.

        A character that is not in the vocabulary gets one fallback arc per byte.
        """
        trie_keys, node_piece_ids = self._trie
        char_indices = np.cumsum((data & 0xC0) != 0x80)
        in_vocab = np.zeros(len(data) + 1, bool)
        starts = np.arange(len(data))
        nodes = np.full(len(data), -1)
        length = 0
        arcs = []
        while len(starts):
            nodes = trie_keys.get_indexer(
                nodes << 8 | data.take(starts + length, mode="clip")
            )
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            length = length + 1
            ids = node_piece_ids[nodes]
            matches = starts[ids >= 0]
            arcs.append((matches, matches + length, ids[ids >= 0]))
            in_vocab[
                char_indices[
                    matches[char_indices[matches] == char_indices[matches + length - 1]]
                ]
            ] = True
        fallback_starts = np.flatnonzero(~in_vocab[char_indices])
        arcs.append(
            (
                fallback_starts,
                fallback_starts + 1,
                np.take(self.byte_ids, data[fallback_starts]),
            )
        )
        return [np.concatenate(part, dtype=np.int32) for part in zip(*arcs)]

    @cached_property
    def pair_cost(self) -> Callable[[int], float]:
        """Cached cost function for two adjacent pieces, keyed by ``left << 32 | right``.

        A NUL prefix stops the model's leading space from merging with the pair.
        """

        @lru_cache(PAIR_CACHE_SIZE)
        def compute_cost(pair_key: int) -> float:
            ids = [
                piece_id
                for piece_id in divmod(pair_key, 2**32)
                if piece_id in self.pieces
            ]
            valid = (
                not self.pair_penalty
                or self._model.encode("".join(["\0", *map(self.pieces.get, ids)]))[2:]
                == ids
            )
            return 0.0 if valid else self.pair_penalty

        return compute_cost

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """Vocabulary trie: each node's ``parent << 8 | byte`` key (the root is -1) and piece id (-1 if none)."""
        ids = {piece.encode(): piece_id for piece_id, piece in self.pieces.items()}
        ids |= dict.fromkeys([_OPEN, _CLOSE], self.edge_id)
        prefixes = sorted(
            {piece[: end + 1] for piece in ids for end in range(len(piece))}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        trie_keys = pd.Index(
            [nodes.get(prefix[:-1], -1) << 8 | prefix[-1] for prefix in prefixes]
        )
        return trie_keys, np.array([ids.get(prefix, -1) for prefix in prefixes])


class Lattice:
    """Segmentation lattice for a batch of words. Each arc stores the best path score from the start of its word."""

    def __init__(self, model: PieceModel, words: pa.StringArray) -> None:
        self._model = model
        data, self._offsets = to_byte_buffer(
            pc.binary_join_element_wise(_OPEN, words.cast(pa.binary()), _CLOSE, b"")
        )
        starts, ends, ids = model.find_arcs(data)

        # Sort the arcs topologically, keeping arcs with the same end position contiguous.
        depths = (
            np.arange(len(data))
            - self._offsets[offsets_to_parent_indices(self._offsets)]
        )[ends - 1]
        order = np.argsort(depths << 32 | ends, kind="stable")
        self._starts = starts[order]
        self._ids = ids[order]
        self._count_ending = np.bincount(ends)
        self._first_ending = np.full(len(data) + 1, len(order))
        np.minimum.at(self._first_ending, ends[order], np.arange(len(order)))
        self._closings = self._first_ending[self._offsets[1:]]

        self._totals = np.zeros(len(order))
        self._leads = np.full(len(order), np.inf)
        self._best_before = np.full(len(order), -1)
        for first_arc in range(len(words), len(order), ARCS_PER_BLOCK):
            self._forward(
                first_arc, depths[order[first_arc : first_arc + ARCS_PER_BLOCK]]
            )

    def best_paths(self) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the score, margin over the second-best path, and piece ids of each word's best path."""
        is_on_path = np.zeros(len(self._ids), bool)
        arcs = self._closings
        while len(arcs):
            is_on_path[arcs] = True
            arcs = self._best_before[arcs]
            arcs = arcs[arcs >= 0]
        arcs = np.flatnonzero(is_on_path)[np.argsort(self._starts[is_on_path])]
        offsets = np.searchsorted(self._starts[arcs], self._offsets)
        ids = self._ids[arcs]
        paths = [
            ids[start + 1 : stop - 1] for start, stop in pairwise(offsets.tolist())
        ]
        return (
            self._totals[self._closings],
            np.minimum.reduceat(self._leads[arcs], offsets[:-1]),
            paths,
        )

    def paths(
        self, word_indices: Sequence[int]
    ) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all joint segmentations of the given words, best first, as (score loss against the best, ids per word).

        Hypotheses are extended backward from the end. The forward score of a hypothesis's first arc is an exact A*
        heuristic, so only hypotheses on the returned paths are expanded. The first path matches ``best_paths``.
        """
        # Break ties in LIFO order, so that one path is completed before the next is started.
        tiebreaker = count(0, -1)
        heap = [
            (
                0.0,
                next(tiebreaker),
                len(word_indices) - 1,
                self._closings[word_indices[-1]],
                None,
            )
        ]
        while heap:
            loss, _, index, arc, tail = heapq.heappop(heap)
            if arc < len(self._closings):  # The word-start arcs come first.
                if index == 0:
                    yield loss, self._unwind(tail, len(word_indices))
                    continue
                index, arc = index - 1, self._closings[word_indices[index - 1]]
            predecessors = self._choices_before(arc)
            best = max(predecessors)[0]
            for score, prev, piece_id in predecessors:
                heapq.heappush(
                    heap,
                    (
                        loss + (best - score),
                        next(tiebreaker),
                        index,
                        prev,
                        (index, piece_id, tail),
                    ),
                )

    def _forward(self, first_arc: int, depths: np.ndarray) -> None:
        """Run the Viterbi pass over a block of arcs. Each arc is linked to the arcs that end where it starts."""
        block = slice(first_arc, first_arc + len(depths))
        starts = self._starts[block]
        ids = self._ids[block]
        totals = self._totals
        offsets = lengths_to_offsets(self._count_ending[starts])
        dst = offsets_to_parent_indices(offsets)
        src = (self._first_ending[starts] - offsets[:-1])[dst] + np.arange(len(dst))
        pair_codes, unique_pairs = pd.factorize(
            self._ids[src].astype(np.int64) << 32 | ids[dst]
        )
        costs = np.fromiter(map(self._model.pair_cost, unique_pairs.tolist()), float)[
            pair_codes
        ]

        best = np.empty(len(depths))
        scores = self._model.scores[ids]
        for low, high in pairwise(
            [*np.flatnonzero(np.diff(depths, prepend=-1)).tolist(), len(depths)]
        ):
            links = slice(offsets[low], offsets[high])
            best[low:high] = np.maximum.reduceat(
                totals[src[links]] - costs[links], offsets[low:high] - offsets[low]
            )
            totals[first_arc + low : first_arc + high] = (
                best[low:high] + scores[low:high]
            )

        losses = best[dst] - (totals[src] - costs)
        optimal_links = np.flatnonzero(losses == 0)
        selected = optimal_links[np.diff(dst[optimal_links], append=-1) != 0]
        losses[selected] = np.inf
        self._best_before[block], self._leads[block] = src[
            selected
        ], np.minimum.reduceat(losses, offsets[:-1])

    def _choices_before(self, arc: int) -> list[tuple[float, int, int]]:
        """Return (forward score minus pair cost, arc index, piece id) for each predecessor of ``arc``."""
        start = self._starts.item(arc)
        right_id = self._ids.item(arc)
        pair_cost = self._model.pair_cost
        first_arc = self._first_ending.item(start)
        prev_arcs = slice(first_arc, first_arc + self._count_ending.item(start))
        predecessors = zip(
            self._totals[prev_arcs].tolist(),
            count(first_arc),
            self._ids[prev_arcs].tolist(),
        )
        return [
            (score - pair_cost(left_id << 32 | right_id), prev, left_id)
            for score, prev, left_id in predecessors
        ]

    def _unwind(self, tail: tuple | None, n_words: int) -> list[list[int]]:
        segmentations: list[list[int]] = [[] for _ in range(n_words)]
        while tail:
            index, piece_id, tail = tail
            if piece_id != self._model.edge_id:
                segmentations[index].append(piece_id)
        return segmentations


def _is_bpe_model(model: SentencePieceProcessor) -> bool:
    """Detect a BPE model. SentencePiece does not expose the model type, but N-best encoding raises for BPE."""
    try:
        model.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False
