"""Substring deduplication using anchors sampled with a difference cover (Burkhardt and Kärkkäinen, 2003).

A difference cover modulo ``period`` is a set of residues whose pairwise differences include every residue. Wherever two
identical windows start, both reach a cover position at the same offset within ``period`` words, so the n-grams starting
there (the anchors) also match. Only anchors are hashed across the whole corpus. Duplicate anchors are expanded to their
enclosing windows, which are compared using 96 hash bits plus the bits that determine their bucket.

Documents are hash-partitioned into blocks of bounded size, which is the only shuffle of their text. Each block
deduplicates locally and emits each hash at most once, batched by bucket, so frequent passages do not become hot keys.
A block's output depends only on its documents, so task retries are deterministic.
"""

import math
from collections.abc import Iterator
from functools import cache
from itertools import combinations, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from oreflow.llm.corpus import Corpus
from oreflow.llm.tasks import ship_package
from oreflow.llm.words import (
    Words,
    to_byte_buffer,
    from_byte_buffer,
    is_blank,
    offsets_to_parent_indices,
)

# The minimum cover is found by brute force, which is fast up to this period.
MAX_PERIOD = 31

_ADDED_COLUMNS_SCHEMA = "n_words bigint, n_removed bigint, removed_spans array<struct<start: int, stop: int>>"
_MESSAGE_SCHEMA = "bucket int, block int, records binary, settled binary"
_REPLY_SCHEMA = "block int, positions binary"

# A position is a word's index within its block. Anchors only generate candidates, so a short hash is sufficient.
_POSITION_DTYPE = np.dtype("<u4")
_ANCHOR_DTYPE = np.dtype([("low", "<u4"), ("position", _POSITION_DTYPE)])
_WINDOW_DTYPE = np.dtype(
    [("low", "<u4"), ("high", "<u8"), ("rank", "<i8"), ("position", _POSITION_DTYPE)]
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    period: int = 13,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Remove all words covered by a window of ``window_words`` words that also occurs earlier in the corpus.

    An earlier occurrence starts in a preceding document or earlier in the same one; windows are compared on the input.
    Words are removed from ``text`` with their trailing whitespace (leading whitespace at the end of the text). All other
    text is unchanged and nulls are preserved. Adds ``n_words``, ``n_removed`` and ``removed_spans``, the zero-based,
    half-open ranges of removed words.

    ``period`` and ``block_bytes`` only affect performance. A longer period gives fewer but shorter anchors, with more
    false positives. A task needs about 25 times ``block_bytes`` of memory; larger blocks emit fewer shuffle messages.
    """
    if not 1 <= period <= min(window_words, MAX_PERIOD):
        raise ValueError(
            f"period must be from 1 to window_words, and at most {MAX_PERIOD}."
        )
    spark = docs.sparkSession
    ship_package(spark)
    corpus = Corpus.ranked(docs)

    # Assume 64 bytes of overhead per row so that blocks of empty texts are also bounded in size.
    total_bytes = corpus.rows.agg(
        expr("coalesce(sum(octet_length(text)), 0) + 64 * count(*)")
    ).first()[0]
    n_blocks = max(
        math.ceil(total_bytes / block_bytes), 4 * spark.sparkContext.defaultParallelism
    )
    blocks = corpus.rows.withColumn(
        "block", pmod(xxhash64("rank"), lit(n_blocks)).cast("int")
    ).groupBy("block")
    schema = StructType(
        [*corpus.rows.schema.toNullable(), *StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)]
    )

    def emit_anchors(block: pa.Table) -> pa.Table:
        return _emit_anchors(block, window_words, period, n_buckets=n_blocks)

    def emit_windows(block: pa.Table, shared_anchors: pa.Table) -> pa.Table:
        return _emit_windows(
            block, shared_anchors, window_words, period, n_buckets=n_blocks
        )

    def remove_duplicates(block: pa.Table, duplicate_windows: pa.Table) -> pa.Table:
        return _remove_duplicate_spans(
            block, duplicate_windows, window_words, to_arrow_schema(schema)
        )

    anchors_df = blocks.applyInArrow(emit_anchors, _MESSAGE_SCHEMA)
    shared_anchors_df = anchors_df.groupBy("bucket").applyInArrow(
        _find_shared_anchors, _REPLY_SCHEMA
    )
    windows_df = blocks.cogroup(shared_anchors_df.groupBy("block")).applyInArrow(
        emit_windows, _MESSAGE_SCHEMA
    )
    duplicates_df = windows_df.groupBy("bucket").applyInArrow(
        _find_duplicate_windows, _REPLY_SCHEMA
    )
    deduplicated_df = blocks.cogroup(duplicates_df.groupBy("block")).applyInArrow(
        remove_duplicates, schema
    )
    return corpus.result(deduplicated_df, "n_words", "n_removed", "removed_spans")


@cache
def difference_cover(period: int) -> tuple[int, ...]:
    """Return a minimum set of residues whose pairwise differences cover all residues modulo ``period``."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _emit_anchors(
    block: pa.Table, window_words: int, period: int, n_buckets: int
) -> pa.Table:
    """Emit the block's distinct anchor hashes, grouped by bucket.

    An anchor is the longest n-gram that still fits in a window when it starts at offset ``period - 1``.
    """
    block, words = _read_block(block)
    anchor_words = window_words - period + 1
    is_in_cover = np.isin(np.arange(period), difference_cover(period))
    starts = np.flatnonzero(
        is_in_cover[words.places() % period] & words.starts_run(anchor_words)
    )
    keys, _ = _hash_phrases(words.phrases(starts, anchor_words), n_buckets)

    order = np.argsort(keys)
    keys, starts = keys[order], starts[order]
    is_duplicate = _equals_previous(keys)
    records = _build_records(
        _ANCHOR_DTYPE, low=keys[~is_duplicate], position=starts[~is_duplicate]
    )
    return _build_messages(
        block,
        keys[~is_duplicate] >> 32,
        records,
        settled=starts[_duplicate_mask(is_duplicate)],
    )


def _emit_windows(
    block: pa.Table,
    shared_anchors: pa.Table,
    window_words: int,
    period: int,
    n_buckets: int,
) -> pa.Table:
    """Emit the distinct hashes of all windows that start up to ``period - 1`` words before a shared anchor."""
    block, words = _read_block(block)
    anchor_starts = _unpack_positions(shared_anchors)
    contains_anchor = _ranges_to_mask(
        np.maximum(anchor_starts - period + 1, 0), anchor_starts + 1, len(words)
    )
    starts = np.flatnonzero(contains_anchor & words.starts_run(window_words))
    keys, high_bits = _hash_phrases(words.phrases(starts, window_words), n_buckets)

    order = np.lexsort(
        (high_bits, keys)
    )  # The sort is stable, so each window's earliest occurrence comes first.
    keys = keys[order]
    high_bits = high_bits[order]
    starts = starts[order]
    is_first = ~_equals_previous(keys, high_bits)
    ranks = block["rank"].to_numpy()[words.owners[starts[is_first]]]
    records = _build_records(
        _WINDOW_DTYPE,
        low=keys[is_first],
        high=high_bits[is_first],
        rank=ranks,
        position=starts[is_first],
    )
    return _build_messages(
        block, keys[is_first] >> 32, records, settled=starts[~is_first]
    )


def _hash_phrases(
    phrases: Iterator[bytes], n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each phrase's key (bucket ID in the upper 32 bits, hash in the lower 32) and 64 additional hash bits."""
    digests = bytearray()
    while batch_digests := b"".join(map(xxh3_128_digest, islice(phrases, 2**16))):
        digests += batch_digests
    low_bits, high_bits = np.frombuffer(digests, "<u8").reshape(-1, 2).T
    return ((low_bits >> 32) % n_buckets) << 32 | (low_bits & 0xFFFFFFFF), high_bits


def _find_shared_anchors(messages: pa.Table) -> pa.Table:
    anchors, block_ids = _unpack_column(messages, "records", _ANCHOR_DTYPE)
    order = np.argsort(anchors["low"])
    shared_indices = order[_duplicate_mask(_equals_previous(anchors["low"][order]))]
    return _build_replies(
        messages, block_ids[shared_indices], anchors["position"][shared_indices]
    )


def _find_duplicate_windows(messages: pa.Table) -> pa.Table:
    windows, block_ids = _unpack_column(messages, "records", _WINDOW_DTYPE)
    order = np.lexsort((windows["rank"], windows["high"], windows["low"]))
    duplicate_indices = order[
        _equals_previous(windows["low"][order], windows["high"][order])
    ]
    return _build_replies(
        messages, block_ids[duplicate_indices], windows["position"][duplicate_indices]
    )


def _remove_duplicate_spans(
    block: pa.Table, duplicate_windows: pa.Table, window_words: int, schema: pa.Schema
) -> pa.Table:
    block, words = _read_block(block)
    starts = _unpack_positions(duplicate_windows)
    is_removed = _ranges_to_mask(starts, starts + window_words, len(words))
    n_removed = np.bincount(words.owners[is_removed], minlength=len(block))

    texts = block["text"].cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for index in np.flatnonzero(n_removed):
        runs = _find_true_runs(
            is_removed[words.offsets[index] : words.offsets[index + 1]]
        )
        spans[index] = list(map(tuple, runs.tolist()))
        texts[index] = _remove_word_spans(texts[index], runs)
    added_columns = {
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed_spans": spans,
    }
    columns = dict(zip(block.column_names, block.columns)) | {
        "text": pa.array(texts, pa.binary()).view(pa.string())
    }
    return pa.Table.from_pydict(columns | added_columns, schema)


def _remove_word_spans(text: bytes, spans: np.ndarray) -> bytes:
    data = np.frombuffer(text, np.uint8)
    starts, ends = _find_true_runs(~is_blank(data)).T
    byte_ranges = np.append(starts, ends[-1])[spans]
    last_start, last_stop = spans[-1]
    if last_start > 0 and last_stop == len(starts):
        byte_ranges[-1, 0] = ends[last_start - 1]
    return data[~_ranges_to_mask(*byte_ranges.T, len(data))].tobytes()


def _read_block(block: pa.Table) -> tuple[pa.Table, Words]:
    block = block.sort_by("rank")
    return block, Words(block["text"].fill_null("").cast(pa.string()).combine_chunks())


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop indices of each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _ranges_to_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, stops, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _equals_previous(*sorted_keys: np.ndarray) -> np.ndarray:
    is_equal = np.zeros(len(sorted_keys[0]), bool)
    is_equal[1:] = np.logical_and.reduce(
        [keys[1:] == keys[:-1] for keys in sorted_keys]
    )
    return is_equal


def _duplicate_mask(equals_previous: np.ndarray) -> np.ndarray:
    return equals_previous | np.roll(equals_previous, -1)


def _build_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    return np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype)


def _pack_by_key(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Return the distinct keys and each key's values packed as bytes."""
    starts = np.flatnonzero(~_equals_previous(sorted_keys))
    packed = from_byte_buffer(
        values.tobytes(), np.append(starts, len(values)) * values.itemsize, pa.binary()
    )
    return pa.array(sorted_keys[starts], pa.int32()), packed


def _unpack_column(
    messages: pa.Table, column: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column and return its values along with each value's block ID."""
    data, offsets = to_byte_buffer(
        messages[column].fill_null(b"").cast(pa.binary()).combine_chunks()
    )
    return (
        data.view(dtype),
        messages["block"].to_numpy()[
            offsets_to_parent_indices(offsets // dtype.itemsize)
        ],
    )


def _build_messages(
    block: pa.Table,
    sorted_buckets: np.ndarray,
    records: np.ndarray,
    settled: np.ndarray,
) -> pa.Table:
    """Pack a block's records by bucket. Locally resolved positions (``settled``) are passed through to the replies."""
    block_id = block["block"][0]
    buckets, packed = _pack_by_key(sorted_buckets, records)
    messages = pa.table(
        {
            "bucket": buckets,
            "block": pa.repeat(block_id, len(buckets)),
            "records": packed,
        }
    )
    passthrough = pa.table(
        {
            "bucket": [block_id],
            "block": [block_id],
            "settled": [np.sort(settled.astype(_POSITION_DTYPE)).tobytes()],
        }
    )
    return pa.concat_tables([messages, passthrough], promote_options="default")


def _build_replies(
    messages: pa.Table, block_ids: np.ndarray, positions: np.ndarray
) -> pa.Table:
    resolved_positions, resolved_block_ids = _unpack_column(
        messages, "settled", _POSITION_DTYPE
    )
    block_ids = np.concatenate([block_ids, resolved_block_ids])
    positions = np.concatenate([positions, resolved_positions])
    order = np.lexsort((positions, block_ids))
    return pa.table(
        _pack_by_key(block_ids[order], positions[order]), names=["block", "positions"]
    )


def _unpack_positions(replies: pa.Table) -> np.ndarray:
    return np.frombuffer(
        b"".join(replies["positions"].to_pylist()), _POSITION_DTYPE
    ).astype(np.int64)
