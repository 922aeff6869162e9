"""Exact deduplication by progressive refinement, in built-in expressions only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    expr,
    left,
    lit,
    octet_length,
    pmod,
    sha2,
    shiftright,
    unhex,
    xxhash64,
)

from oreflow.llm.corpus import Corpus, normalize_whitespace
from oreflow.operators.frames import checkpoint
from oreflow.operators.lookup import join_lookup

# A prime, so that ids of any stride use all bits. They fill at most 2**20 words of 64 bits.
FILTER_BITS = 2**26 - 5


def mark_exact_copies(
    docs: DataFrame, prefix_chars: int = 256, filter_bits: int = FILTER_BITS
) -> DataFrame:
    """Group the documents whose texts are equal once each run of white space is one blank.

    Adds ``keep_id`` (the ``doc_id`` of the group's earliest row), ``group_size`` and ``kept``, which is true for
    exactly one row of each group, even among identical rows. Null and empty texts form one group.

    Documents are grouped by length, the groups of two or more by a hash of the first ``prefix_chars`` characters, and
    only those that are still not alone are fetched again for a SHA-256 of the whole text. Each step counts before it
    shuffles, so a group of any size costs one row per task.

    The survivors are fetched through a bit filter of fixed size and hashed where they lie, so the search shuffles no
    text. ``filter_bits`` never changes the result: a document whose id differs from a survivor's by a multiple of it is
    hashed needlessly, and found to be alone.
    """
    corpus = Corpus.ranked(docs)
    text = expr(normalize_whitespace("text"))

    suspects = corpus.rows.select("rank", text.alias("text")).select(
        "rank",
        octet_length("text").alias("length"),
        xxhash64(left("text", lit(prefix_chars))).alias("prefix"),
    )
    for keys in (["length"], ["length", "prefix"]):
        suspects = _filter_duplicate_keys(checkpoint(suspects), keys)

    fetched = _prefilter_by_rank(corpus.rows, suspects, filter_bits)
    digests = checkpoint(
        fetched.select("rank", "doc_id", unhex(sha2(text, 256)).alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("rank").alias("keep_rank"),
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    )
    copies = join_lookup(
        digests, groups.filter("group_size > 1"), ["digest"], "inner"
    ).drop("digest", "doc_id")

    marked = join_lookup(corpus.rows, copies, ["rank"]).withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
            "kept": coalesce("keep_rank", "rank") == col("rank"),
        }
    )
    return corpus.result(marked, "keep_id", "group_size", "kept")


def _filter_duplicate_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    shared = rows.groupBy(*keys).count().filter("count > 1").select(*keys)
    return join_lookup(rows, shared, keys, "left_semi")


def _prefilter_by_rank(
    rows: DataFrame, wanted: DataFrame, filter_bits: int
) -> DataFrame:
    """The rows whose ``rank`` equals a wanted one modulo ``filter_bits``, which also bounds what is broadcast."""
    slot = pmod("rank", lit(filter_bits))
    word = shiftright(slot, 6)
    bit = call_function("shiftleft", lit(1).cast("bigint"), (slot % 64).cast("int"))
    words = wanted.groupBy(word.alias("word")).agg(bit_or(bit).alias("bits"))
    return rows.join(
        broadcast(words),
        (word == col("word")) & (bit.bitwiseAND(col("bits")) != 0),
        "left_semi",
    )
