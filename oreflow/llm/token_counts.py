"""BPE token counting with a fast path for pre-tokens known to encode to a single token."""

import re
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from oreflow.llm.tasks import annotate_documents
from oreflow.llm.vocabulary import load_tokenizer, make_plain_word_splitter, word_gaps
from oreflow.llm.words import CachedWordFunction, split_texts, lengths_to_offsets


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_bytes`` (in UTF-8) and ``n_tokens``, both 0 for a null or empty text.

    Counts match the tokenizer's output without adding special tokens; a special token in the text counts as one token.
    The file at ``tokenizer_path`` only needs to exist on the driver.
    """
    return annotate_documents(
        docs,
        TokenCounter(load_tokenizer(tokenizer_path)),
        "n_bytes bigint, n_tokens bigint",
    )


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that BPE encodes as exactly one token.

    Vocabulary membership is not sufficient: a higher-priority merge can block the merge that would produce the string.
    """
    tokenize = tokenizer.model.tokenize
    return frozenset(
        string
        for string in tokenizer.get_vocab(with_added_tokens=False)
        if len(tokenize(string)) == 1
    )


class TokenCounter:
    """Token counting kernel that skips BPE merges for the pre-tokens returned by ``find_single_token_strings``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._whole_tokens = find_single_token_strings(tokenizer)

    def __call__(self, texts: pa.StringArray) -> dict[str, np.ndarray]:
        words, offsets = split_texts(texts, word_gaps)
        cumulative_counts = lengths_to_offsets(self._count_words(words).to_numpy())
        return {
            "n_bytes": pc.binary_length(texts).to_numpy(),
            "n_tokens": np.diff(cumulative_counts[offsets]),
        }

    @cached_property
    def _count_words(self) -> Callable[[pa.StringArray], pa.Array]:
        tokenizer = self._tokenizer
        single_tokens = self._whole_tokens
        tokenize = self._tokenizer.model.tokenize
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        split_plain_word = make_plain_word_splitter(tokenizer)
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        split_on_special_tokens = re.compile(
            "|".join(map(re.escape, reversed(special_tokens))) or "(?!)"
        ).split

        def count_word_tokens(word: str) -> int:
            pre_tokens, total = split_plain_word(word), 0
            if pre_tokens is None:
                segments = split_on_special_tokens(word)
                pre_tokens = [
                    piece
                    for segment in segments
                    for piece, _ in pre_tokenize(normalize(segment))
                ]
                total = len(segments) - 1
            for pre_token in pre_tokens:
                total += 1 if pre_token in single_tokens else len(tokenize(pre_token))
            return total

        return CachedWordFunction(partial(map, count_word_tokens), pa.int32())
