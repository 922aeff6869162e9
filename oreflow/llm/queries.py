"""Queries that run the operators with production parameters on a directory's ``documents`` and ``labels`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, lower, lpad, sha2, size, trim

from oreflow.llm.corpus import normalize_whitespace
from oreflow.llm.exact_dedup import mark_exact_copies
from oreflow.llm.fitting import sample_labelled_texts
from oreflow.llm.line_dedup import drop_template_lines
from oreflow.llm.packing import pack_documents
from oreflow.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from oreflow.llm.quality_rules import apply_quality_rules, fit_quality_rules
from oreflow.llm.sentence_pieces import encode_pieces
from oreflow.llm.simhash import mark_near_copies
from oreflow.llm.substring_dedup import remove_repeated_passages
from oreflow.llm.token_counts import count_tokens
from oreflow.llm.toxicity import fit_toxicity_model, score_toxicity
from oreflow.llm.vocabulary import resolve_vocabulary_path
from oreflow.queries.tables import table_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
CONTEXT_TOKENS = 1024
TRUSTED_DOCUMENTS = 30_000
SCORE_THRESHOLD = 0.3
# Maps each label to (number of folds, fold held out from training).
HELD_OUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out(label_col: str) -> Column:
    n_folds, held_out_fold = HELD_OUT_FOLDS[label_col]
    return crc32(col("doc_id").cast("string")) % n_folds == held_out_fold


def _training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return labels.filter(~_is_held_out(label_col)).select(
        "doc_id", col(label_col).alias("label")
    )


def _add_predictions(scored: DataFrame, score_col: str, label_col: str) -> DataFrame:
    scores = scored.select(
        "doc_id",
        _is_held_out(label_col).alias("held_out"),
        col(score_col).alias("score"),
    )
    return scores.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    marked = mark_near_copies(_read_texts(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return marked.select(
        "doc_id", fingerprint.alias("fingerprint"), "component_id", "kept"
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template appears in five or more documents, and report which lines were dropped."""
    cleaned = drop_template_lines(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id",
        "n_lines",
        size("dropped_lines").alias("n_dropped"),
        "dropped_lines",
        "text",
    )


def piece_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best SentencePiece segmentations, and whether the best one decodes to its text."""
    encoded = encode_pieces(
        _read_texts(spark, data_dir), resolve_vocabulary_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id",
        size("ids").alias("n_pieces"),
        "ids",
        "score",
        "alternatives",
        "round_trip",
    )


EXACT_DEDUP_SQL = r"""
WITH hashed AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = min(doc_id) OVER copies AS kept, text_sha256
FROM hashed
WINDOW copies AS (PARTITION BY text_sha256)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates by whitespace-normalised text, returning the id to keep and that text's SHA-256."""
    digest = sha2(expr(normalize_whitespace("text")), 256)
    marked = mark_exact_copies(
        _read_texts(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model, using positives from the training folds as trusted and all documents as unlabelled."""
    docs = _read_texts(spark, data_dir)
    positive_labels = _training_labels(spark, data_dir, "quality").filter("label = 1")
    return fit_quality_model(
        sample_labelled_texts(docs, positive_labels, TRUSTED_DOCUMENTS), docs
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether its label was held out from training."""
    scored = score_quality(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return _add_predictions(scored, "quality_score", "quality")


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, and whether it passes the fixed and learned quality rules."""
    docs = _read_texts(spark, data_dir)
    return apply_quality_rules(
        docs, fit_quality_rules(docs, _training_labels(spark, data_dir, "quality"))
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out from training."""
    docs = _read_texts(spark, data_dir)
    model = fit_toxicity_model(docs, _training_labels(spark, data_dir, "toxic"))
    return _add_predictions(score_toxicity(docs, model), "toxicity_score", "toxic")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 4,096-token sequences, returning one row per chunk with its token ids and their CRC-32."""
    chunks = pack_documents(
        docs, resolve_vocabulary_path(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, and the CRC-32 of its token ids."""
    return pack_for_training(_read_texts(spark, data_dir)).drop("ids")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and byte-level BPE token counts, and whether it exceeds a 1,024-token context."""
    counts = count_tokens(
        _read_texts(spark, data_dir), resolve_vocabulary_path(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 20 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, passage IS NOT NULL AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows, returning each document's removed word count and a digest of the remaining words."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    digest = sha2(trim(expr(normalize_whitespace("text"))), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
