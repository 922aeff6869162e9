"""Synthetic corpora and shared helpers for the training-data operator tests."""

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import data_dir, make_df

# Synthetic texts covering whitespace variants, non-Latin scripts, combining marks and special-token literals.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "Two words",
    "  leading and trailing \n",
    "It's 12.5% off, isn't it?  We'll   see...\r\n\r\nNext\tline.\n\nEnd",
    "no\u00a0break \u00a0 \u3000wide\u2028 \x85 \x1c space",
    "ÉCOLE école e\u0301cole J\u030c İstanbul ΟΔΟΣ ǅ ß. é, ×. ÷, ª µ ﬁn",
    "日本語のテキスト。 😀👩\u200d👧 \U0001f9ff \x00 \ufffd ▁mark",
    "a <|endoftext|> b<|endoftext|>  <|startoftext|>c <|ENDOFTEXT|> <s></s> <0x41>",
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate synthetic sentences from words built out of random syllables."""
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "de", "an", "el", "or"]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." if rng.random() < 0.1 else word for word in words)


def generate_fuzz_texts(count: int, seed: int = 1) -> list[str]:
    """Generate random strings from edge-case characters and text fragments."""
    rng = random.Random(seed)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[1:]),
        *" " * 40,
        "'s",
        "'re",
        " the",
        "\nWord",
        "<|endoftext|>",
        "ing.",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(count)]


def load_texts(scale: str = "sf0.001") -> dict[int, str]:
    table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def load_labels(name: str, scale: str) -> dict[int, int]:
    table = pq.read_table(f"{data_dir(scale)}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[name].to_pylist(), strict=True))


def f1_score(pairs: Iterable[tuple[int, int]], pos_label: int) -> float:
    """Compute the F1 score for class ``pos_label`` from (label, prediction) pairs."""
    positive_counts = [
        (label == pos_label) + (predicted == pos_label) for label, predicted in pairs
    ]
    return 2 * positive_counts.count(2) / sum(positive_counts)
