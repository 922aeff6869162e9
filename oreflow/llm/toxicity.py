"""Toxicity scoring using a weighted clause grammar and an insult lexicon learned from labelled documents.

Each matched clause contributes its grammar weight times the strength of the word that completes it. A document's score
is the sigmoid of its summed contributions, minus a length penalty that offsets spurious matches in long texts.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    count,
    explode,
    expr,
    left,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from oreflow.llm.clause_grammar import ROLE_WORDS, Role, match_clauses
from oreflow.llm.fitting import collect_sample, descend, sample_labelled_texts, sigmoid
from oreflow.llm.tasks import annotate_documents, map_texts
from oreflow.llm.vocabulary import word_gaps
from oreflow.llm.words import (
    CachedWordFunction,
    to_byte_buffer,
    split_texts,
    lengths_to_offsets,
    offsets_to_parent_indices,
)

# Without labels, a single insult scores below 0.3, while one directed at the reader scores well above it.
DEFAULT_BIAS = -3.0
DEFAULT_STRENGTH = 2.0
# Regularisation: L1 penalises each unit of strength; L2 shrinks the strengths and bias towards their defaults.
L1_PENALTY = 0.3
L2_PENALTY = 0.1

STEM_LENGTHS = range(4, 9)
MIN_TOXIC_DOC_FREQ = 3

_WORD = "[^\\W\\d_]+(?:'[^\\W\\d_]+)?"
_TOKEN = re.compile(f'{_WORD}|["“”„«»,;:.!?\\n]')
_KNOWN_ROLES = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
} | {"\n": Role.STOP}


class Lexicon:
    """Maps built-in words and additional insults to grammar roles. Entries ending in ``*`` are insult stems."""

    def __init__(self, insults: Sequence[str] = ()) -> None:
        roles = {"": Role.WORD} | dict.fromkeys(insults, Role.INSULT) | _KNOWN_ROLES
        self.entries = list(roles)
        self.roles = np.array(list(roles.values()), np.uint8)
        self._numbers = {entry: entry_id for entry_id, entry in enumerate(roles)}

    def matches(self, word: str) -> Iterator[int]:
        """Return the IDs of the entries that match a word or stem, most specific first."""
        stems = [
            word[:length] + "*"
            for length in reversed(STEM_LENGTHS)
            if length <= len(word)
        ]
        return (
            self._numbers[entry]
            for entry in dict.fromkeys([word, *stems])
            if entry in self._numbers
        )

    def clauses(self, texts: pa.StringArray) -> dict[str, pa.Array | np.ndarray]:
        """Return each text's ``n_tokens``, the ``entries`` that complete a clause, and their summed clause ``weights``."""
        words, word_offsets = split_texts(texts, word_gaps)
        data, byte_offsets = to_byte_buffer(self._look_up(words))
        offsets = byte_offsets[word_offsets] // 4
        tokens = np.insert(data.view(np.int32), offsets[1:], self._numbers["\n"])
        roles = self.roles[tokens]

        # The grammar resets at sentence boundaries, so only sentences that could contain a match need parsing.
        sentence_ends = np.flatnonzero(roles == Role.STOP)
        is_candidate = np.zeros(len(sentence_ends), bool)
        is_candidate[
            np.searchsorted(
                sentence_ends,
                np.flatnonzero((roles == Role.INSULT) | (roles == Role.HARM)),
            )
        ] = True
        candidate_positions = np.flatnonzero(
            np.repeat(is_candidate, np.diff(sentence_ends, prepend=-1))
        )
        matches = np.fromiter(
            match_clauses(roles[candidate_positions].tobytes()),
            [("place", np.int64), ("weight", float)],
        )

        match_positions = candidate_positions[matches["place"]]
        text_indices = (
            np.searchsorted(
                offsets + np.arange(len(offsets)), match_positions, side="right"
            )
            - 1
        )
        pairs, pair_indices = np.unique(
            text_indices << 32 | tokens[match_positions], return_inverse=True
        )
        pair_offsets = pa.array(
            lengths_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
            pa.int32(),
        )
        weights = np.bincount(pair_indices, matches["weight"]).astype(float)
        return {
            "n_tokens": np.diff(offsets),
            "entries": pa.ListArray.from_arrays(pair_offsets, pairs.astype(np.int32)),
            "weights": pa.ListArray.from_arrays(pair_offsets, weights),
        }

    @cached_property
    def _look_up(self) -> Callable[[pa.StringArray], pa.Array]:
        def encode_word(word: str) -> bytes:
            tokens = _TOKEN.findall(word.lower().replace("’", "'"))
            return np.array(
                [next(self.matches(token), 0) for token in tokens], np.int32
            ).tobytes()

        return CachedWordFunction(partial(map, encode_word), pa.binary())


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    strengths: np.ndarray
    bias: float
    length_allowance: float

    def margins(self, clauses: dict[str, pa.Array | np.ndarray]) -> np.ndarray:
        text_indices, entry_ids, weights = _flatten_clauses(clauses)
        evidence = np.bincount(
            text_indices, weights * self.strengths[entry_ids], len(clauses["n_tokens"])
        )
        return self.bias + evidence - self.length_allowance * _length_scale(clauses)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 40_000
) -> ToxicityModel:
    """Learn insult words and stems from at most ``max_rows`` labelled documents, where ``label`` 1 means toxic.

    Candidates are selected in Spark by co-occurrence with the label. Sparse logistic regression on the matched clauses
    then fits their strengths, zeroing out words that merely co-occur with real insults. Without labels, the model falls
    back to the built-in lexicon.
    """
    labelled_df = sample_labelled_texts(docs, labels, max_rows)
    lexicon = Lexicon(_find_candidate_insults(labelled_df))
    clauses_df = map_texts(
        labelled_df,
        lexicon.clauses,
        "n_tokens bigint, entries array<int>, weights array<double>",
    )
    sample = collect_sample(clauses_df.drop("text"), max_rows)
    return _fit_strengths(
        lexicon, {name: sample[name].combine_chunks() for name in sample.column_names}
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score``, ranging from 0 to 1. Null or empty texts are scored using only the model's bias."""
    return annotate_documents(
        docs, partial(_score_texts, model=model), "toxicity_score double"
    )


def _score_texts(texts: pa.StringArray, model: ToxicityModel) -> dict[str, np.ndarray]:
    return {"toxicity_score": sigmoid(model.margins(model.lexicon.clauses(texts)))}


def _find_candidate_insults(labelled_df: DataFrame) -> list[str]:
    """Return the words and stems that occur mostly in toxic documents, counting each word once per document."""
    words = array_distinct(regexp_extract_all(lower("text"), lit(f"(?U){_WORD}"), 0))
    doc_freqs = labelled_df.select("label", explode(words).alias("word")).groupBy(
        "word"
    )
    doc_freqs = doc_freqs.agg(F.sum("label").alias("toxic"), count("*").alias("total"))

    stems = [
        when(F.length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    ]
    entries = (
        doc_freqs.select(
            "toxic", "total", explode(array("word", *stems)).alias("entry")
        )
        .dropna()
        .groupBy("entry")
    )
    entries = entries.agg(
        *map(
            expr,
            [
                "sum(toxic) AS toxic",
                "sum(total) AS total",
                "count_if(toxic > 0) AS forms",
            ],
        )
    )
    candidates_df = entries.filter(
        f"toxic >= {MIN_TOXIC_DOC_FREQ} AND 2 * toxic > total AND (forms > 1 OR entry NOT LIKE '%*')"
    )
    return sorted(row.entry for row in candidates_df.select("entry").collect())


def _fit_strengths(lexicon: Lexicon, sample: dict[str, pa.Array]) -> ToxicityModel:
    """Fit entry strengths with regularised logistic regression.

    An entry's strength is its own coefficient plus those of its stems, so rare forms share parameters with common ones.
    """
    n_entries = len(lexicon.entries)
    target_ids, source_ids = np.array(
        [
            (i, j)
            for i, entry in enumerate(lexicon.entries)
            for j in lexicon.matches(entry)
        ]
    ).T
    is_builtin = np.array([entry in _KNOWN_ROLES for entry in lexicon.entries])
    defaults = np.append(DEFAULT_STRENGTH * is_builtin, [DEFAULT_BIAS, 0])
    l1_penalties = np.append(L1_PENALTY * ~is_builtin, [0, 0])
    text_indices, entry_ids, weights = _flatten_clauses(sample)
    labels = sample["label"].to_numpy()
    lengths = _length_scale(sample)

    def build_model(params: np.ndarray) -> ToxicityModel:
        return ToxicityModel(
            lexicon,
            np.bincount(target_ids, params[source_ids], n_entries),
            *params[n_entries:],
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = sigmoid(build_model(params).margins(sample)) - labels
        strength_grad = np.bincount(
            entry_ids, weights * errors[text_indices], n_entries
        )
        loss_grad = np.append(
            np.bincount(source_ids, strength_grad[target_ids], n_entries),
            [errors.sum(), -errors @ lengths],
        )
        return loss_grad + l1_penalties + L2_PENALTY * (params - defaults)

    return build_model(
        descend(
            compute_gradient,
            defaults,
            floor=np.append(np.zeros(n_entries), [-np.inf, 0]),
        )
    )


def _flatten_clauses(
    clauses: dict[str, pa.Array | np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    entries = clauses["entries"]
    weights = clauses["weights"]
    return (
        offsets_to_parent_indices(entries.offsets.to_numpy()),
        entries.flatten().to_numpy(),
        weights.flatten().to_numpy(),
    )


def _length_scale(clauses: dict[str, pa.Array | np.ndarray]) -> np.ndarray:
    return np.log1p(np.asarray(clauses["n_tokens"]) / 1000)
