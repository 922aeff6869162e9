"""Helpers for loading pretrained tokenizers and splitting text into segments that can be encoded independently."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from oreflow.llm.words import split_texts, is_blank

# Synthetic text covering every kind of split point, plus contractions and whitespace runs that splitting could break.
_PROBE_TEXT = "It's a test,  isn't\n\nit?  \u00a0 \u3000x 12 34.5 Déjà vu.\r\n\t end.\n"
# These letters never combine with each other under any Unicode normalisation form.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with padding and truncation disabled.

    Raises ``ValueError`` if splitting the probe text at ``word_gaps`` changes its token IDs.
    """
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    encode = make_word_encoder(tokenizer)
    probe = "  ".join(
        [
            _PROBE_TEXT,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    segments, _ = split_texts(pa.array([probe]), word_gaps)
    segmented_ids = [
        token_id for segment in segments.to_pylist() for token_id in encode(segment)
    ]
    if segmented_ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(
            f"The tokenizer {path} doesn't encode words independently of each other."
        )
    return tokenizer


def make_plain_word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str] | None]:
    """Build a fast pre-tokenizer for Latin-letter words prefixed by a space or line feed. It returns None otherwise.

    Most words match this pattern, and the library spends longer normalising and pre-tokenizing a word than applying
    BPE merges. Its output is therefore precomputed for each prefix and for each letter inside a word.
    """
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str

    def pre_tokenize(text: str) -> list[str]:
        return [
            pre_token
            for pre_token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
                normalize(text)
            )
        ]

    prefixes = {whitespace: pre_tokenize(f"{whitespace}x") for whitespace in " \n"}
    letter_probes = {letter: pre_tokenize(f"x{letter}x") for letter in _LATIN_LETTERS}
    letter_map = {
        letter: pieces[0].partition("x")[2][:-1]
        for letter, pieces in letter_probes.items()
        if len(pieces) == 1
    }
    is_plain = re.compile(
        f"[ \n][{''.join(letter_map)}]+" if letter_map else "(?!)"
    ).fullmatch
    translation_table = str.maketrans(letter_map)

    def split(word: str) -> list[str] | None:
        if not is_plain(word):
            return None
        prefix = prefixes[word[0]]
        return [*prefix[:-1], prefix[-1][:-1] + word[1:].translate(translation_table)]

    return split


def make_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a function that encodes a word as token IDs without adding special tokens."""
    split_plain_word = make_plain_word_splitter(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if pre_tokens := split_plain_word(word):
            return [
                token.id for pre_token in pre_tokens for token in tokenize(pre_token)
            ]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return encode


def word_gaps(data: np.ndarray) -> np.ndarray:
    """Mark byte boundaries that no pre-token spans: where whitespace begins, and between a letter and ``.`` or ``,``.

    Non-ASCII whitespace is encoded as two bytes starting with 0xC2 or three starting with 0xE1 to 0xE3. Such a character
    may be part of a whitespace run, so the text is never split directly after it.
    """
    is_whitespace = is_blank(data)
    may_be_whitespace = data <= 0x20
    may_be_whitespace[1:] |= data[:-1] == 0xC2
    may_be_whitespace[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_letter[1:] |= (
        (data[:-1] == 0xC3) & (data[1:] >= 0x9F) & (data[1:] != 0xB7)
    )  # U+00DF to U+00FF, except U+00F7.
    is_period_or_comma = (data == ord(".")) | (data == ord(","))
    return (~may_be_whitespace[:-1] & is_whitespace[1:]) | (
        is_letter[:-1] & is_period_or_comma[1:]
    )
