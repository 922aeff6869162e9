"""Language-agnostic text quality features: counts and ratios of symbols, uppercase, and repeated words and lines."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from oreflow.llm.words import Words, to_byte_buffer

REPEAT_WINDOW_WORDS = 5
SHORT_WORD_BYTES = 3

# Byte values counted by each statistic. Every UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": {*range(0x80), *range(0xC0, 0x100)} - set(string.whitespace.encode()),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_exclamations": b"!?",
    "n_pauses": b".,;:",
}
_BYTE_CLASSES = np.array(
    [[byte in members for members in _COUNTED_BYTES.values()] for byte in range(256)],
    float,
)

# Maps each ratio feature to its (numerator, denominator) counts.
_RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamation_share": ("n_exclamations", "word_chars"),
    "pause_share": ("n_pauses", "word_chars"),
    "words_per_char": ("n_words", "word_chars"),
    "short_word_share": ("n_short_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echo_share": ("n_echoes", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}
FEATURES = ("log_words", *_RATIOS)


def count_statistics(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Compute exact counts for each text. Lines are split on line feeds, and blank lines are ignored.

    ``n_dup_lines`` counts duplicates of an earlier line, ``n_echoes`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    words = Words(texts)
    codes = words.codes()
    per_text_codes, n_distinct_words = _recode_within_texts(
        codes, words.owners, len(texts)
    )

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[mask], minlength=len(texts))

    return {
        "n_words": words.counts,
        "n_distinct_words": n_distinct_words,
        "n_short_words": count_per_text(words.byte_lengths() <= SHORT_WORD_BYTES),
        "n_echoes": count_per_text(np.diff(per_text_codes, prepend=-1) == 0),
        "n_repeat_words": count_per_text(_repeated_window_mask(words, per_text_codes)),
        **_byte_counts(texts),
        **_line_counts(texts),
    }


def feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``. A ratio of 0/0 is treated as 0."""
    ratios = (
        counts[numerator] / np.maximum(counts[denominator], 1)
        for numerator, denominator in _RATIOS.values()
    )
    return np.column_stack([np.log1p(counts["n_words"]), *ratios])


def _byte_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return dict(zip(_COUNTED_BYTES, (histograms @ _BYTE_CLASSES).astype(np.int64).T))


def _line_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
    text_indices = lines.value_parent_indices().filter(has_word).to_numpy()
    codes = lines.flatten().filter(has_word).dictionary_encode().indices.to_numpy()
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return {
        "n_lines": n_lines,
        "n_dup_lines": n_lines
        - _recode_within_texts(codes, text_indices, len(texts))[1],
    }


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> pa.DictionaryArray:
    return pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()


def _recode_within_texts(
    codes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode (text, code) pairs and return the new codes and the distinct count per text."""
    encoded = _encode_pairs(text_indices, codes)
    return encoded.indices.to_numpy(), np.bincount(
        encoded.dictionary.to_numpy() >> 32, minlength=n_texts
    )


def _repeated_window_mask(words: Words, per_text_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that repeats within its text.

    Candidate n-grams are extended one word at a time and pruned as soon as they become unique.
    """
    starts = np.flatnonzero(words.starts_run(REPEAT_WINDOW_WORDS))
    ngram_codes = per_text_codes[starts]
    for offset in range(1, REPEAT_WINDOW_WORDS):
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = _encode_pairs(
            ngram_codes[is_repeated], per_text_codes[starts + offset]
        ).indices.to_numpy()
    starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    is_covered = np.zeros(len(words), bool)
    for offset in range(REPEAT_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
