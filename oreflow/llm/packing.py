"""Packing tokenised documents into training sequences, with similar documents next to each other."""

from array import array
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    sort_array,
    spark_partition_id,
    struct,
)
from tokenizers import Tokenizer

from oreflow.llm.corpus import Corpus
from oreflow.llm.hilbert import hilbert_keys
from oreflow.llm.tasks import map_texts
from oreflow.llm.vocabulary import load_tokenizer, make_word_encoder, word_gaps
from oreflow.llm.words import (
    CachedWordFunction,
    to_byte_buffer,
    split_texts,
    from_byte_buffer,
)
from oreflow.operators.frames import checkpoint
from oreflow.operators.lookup import sort_merge_join
from oreflow.session import new_scratch_path

KEY_BITS = 60
PROJECTION_SEED = 7


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = 4096,
    dimensions: int = 5,
) -> DataFrame:
    """Concatenate the documents' token ids in Hilbert curve order and split them every ``sequence_tokens`` tokens.

    Every sequence but the last is full. Each document ends with ``end_id``, so a null or empty text yields only that
    id. A document's Hilbert key comes from a random projection of its token counts to a few ``dimensions``, with ties
    broken by rank. The layout doesn't depend on how the input is partitioned.

    Returns one row per document chunk, without the input's other columns: ``doc_id``, ``doc_tokens``, ``curve_key``,
    ``start`` (in the document), ``length``, ``sequence_id`` (zero-based), ``offset`` (in the sequence) and ``ids``,
    encoded as little-endian uint32.

    Texts are tokenised once and written to a table in the shared scratch directory. Only keys and lengths are sorted.
    """
    encoder = DocumentEncoder(load_tokenizer(tokenizer_path), end_id, dimensions)
    df = Corpus.ranked(docs).rows.select("rank", "doc_id", "text")
    encoded = _materialize_as_table(
        map_texts(df, encoder, "ids binary, doc_tokens bigint, curve_key bigint").drop(
            "text"
        )
    )
    with_positions = sort_merge_join(
        encoded, _stream_positions(encoded), ["rank"], "inner"
    )

    seq_len = int(sequence_tokens)
    bytes_per_id = encoder.id_type.itemsize
    sequence_ids = expr(
        f"sequence(position DIV {seq_len}, (position + doc_tokens - 1) DIV {seq_len})"
    )
    chunks = (
        with_positions.withColumn("sequence_id", explode(sequence_ids))
        .withColumn("start", expr(f"greatest(sequence_id * {seq_len} - position, 0)"))
        .withColumn("offset", expr(f"(position + start) % {seq_len}"))
        .withColumn("length", expr(f"least(doc_tokens - start, {seq_len} - offset)"))
        .withColumn(
            "ids",
            expr(
                f"substring(ids, int(start * {bytes_per_id} + 1), int(length * {bytes_per_id}))"
            ),
        )
    )
    ids = _widen_to_32_bits(col("ids"), encoder.id_type).alias("ids")
    return chunks.select(
        "doc_id",
        "doc_tokens",
        "curve_key",
        "start",
        "length",
        "sequence_id",
        "offset",
        ids,
    )


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``lengths`` for the attention mask."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


class DocumentEncoder:
    """Encodes each text as token ids, in the narrowest dtype that fits, and computes its Hilbert key."""

    def __init__(self, tokenizer: Tokenizer, end_id: int, dimensions: int) -> None:
        self._tokenizer = tokenizer
        self._end_id = end_id
        vocab_size = max(end_id, *tokenizer.get_vocab().values()) + 1
        self.id_type = np.dtype(np.uint16 if vocab_size <= 2**16 else np.uint32)
        # One random projection vector per id. Integer values keep the sums exact and reproducible across machines.
        self._directions = np.random.default_rng(PROJECTION_SEED).choice(
            [-1.0, 1.0], (vocab_size, dimensions)
        )

    def __call__(self, texts: pa.StringArray) -> dict[str, pa.Array | np.ndarray]:
        words, word_offsets = split_texts(texts, word_gaps)
        data, byte_offsets = to_byte_buffer(self._encode_words(words))
        offsets = byte_offsets[word_offsets] // self.id_type.itemsize
        ids = np.insert(data.view(self.id_type), offsets[1:], self._end_id)
        offsets += np.arange(len(offsets))
        return {
            "ids": from_byte_buffer(ids, offsets * self.id_type.itemsize, pa.binary()),
            "doc_tokens": np.diff(offsets),
            "curve_key": self._curve_keys(np.split(ids, offsets[1:-1])),
        }

    @cached_property
    def _encode_words(self) -> Callable[[pa.StringArray], pa.Array]:
        encode = make_word_encoder(self._tokenizer)
        type_code = self.id_type.char
        return CachedWordFunction(
            lambda words: [array(type_code, encode(word)).tobytes() for word in words],
            pa.binary(),
        )

    def _curve_keys(self, documents: list[np.ndarray]) -> np.ndarray:
        points = np.array([self._project(ids) for ids in documents])
        bits = KEY_BITS // points.shape[1]
        # Map the roughly standard normal coordinates to a near-uniform distribution on (0, 1).
        unit_points = (1 + points / np.sqrt(1 + points**2)) / 2
        return hilbert_keys(unit_points * (2**bits - 1), bits)

    def _project(self, ids: np.ndarray) -> np.ndarray:
        """Project the token counts, with square-root weighting so that the most frequent tokens don't dominate."""
        unique_ids, counts = np.unique(ids, return_counts=True)
        weights = np.round(16 * np.sqrt(counts))
        return (
            weights
            @ self._directions.take(unique_ids, axis=0)
            / np.sqrt(weights @ weights)
        )


def _materialize_as_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this is compressed and supports column pruning."""
    path = new_scratch_path(df.sparkSession, "token-ids")
    df.write.option("parquet.block.size", 32 * 2**20).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _stream_positions(encoded: DataFrame) -> DataFrame:
    """Return the first token's ``position`` for each ``rank``: a per-partition running sum plus a partition offset."""
    sorted_df = encoded.orderBy("curve_key", "rank").select(
        "rank", "doc_tokens", spark_partition_id().alias("range")
    )
    sums = checkpoint(
        sorted_df.mapInArrow(
            _add_running_sum, "rank bigint, doc_tokens bigint, range int, end bigint"
        )
    )
    totals = dict(sums.groupBy("range").max("end").collect())  # One row per partition.
    partition_offsets = accumulate(
        (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in partition_offsets)})[range]"
    )
    return sums.selectExpr("rank", f"{offset_expr} + `end` - doc_tokens AS position")


def _add_running_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        lengths = batch["doc_tokens"].to_numpy()
        yield batch.append_column("end", pa.array(total + np.cumsum(lengths)))
        total += lengths.sum()


def _widen_to_32_bits(ids: Column, id_type: np.dtype) -> Column:
    @arrow_udf("binary")
    def widen(values: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(values.cast(pa.binary()))
        return from_byte_buffer(
            data.view(id_type).astype("<u4"), offsets * 2, pa.binary()
        )

    return ids if id_type.itemsize == 4 else widen(ids)
