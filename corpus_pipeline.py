"""Pipeline from raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Each stage takes the Spark session, the previous stage's output, and the directory containing the ``documents`` and
``labels`` tables. All stages except the last preserve the input columns, regardless of name, and return an empty
result for empty input. Rows with a null or duplicate ``doc_id`` are treated as separate documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from oreflow.llm import queries
from oreflow.llm.corpus import Corpus
from oreflow.llm.exact_dedup import mark_exact_copies
from oreflow.llm.packing import assemble_sequences
from oreflow.llm.quality_classifier import score_quality
from oreflow.llm.simhash import mark_near_copies
from oreflow.llm.substring_dedup import remove_repeated_passages
from oreflow.session import build_session, new_scratch_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``data_dir``. Drop null and empty texts."""
    corpus = Corpus.of(docs)
    scored_df = score_quality(corpus.rows, queries.train_quality_model(spark, data_dir))
    return corpus.result(
        scored_df.filter(col("quality_score") >= queries.SCORE_THRESHOLD)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping only the earliest row. Null text is treated as empty."""
    corpus = Corpus.of(docs)
    return corpus.result(mark_exact_copies(corpus.rows).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the earliest document in each SimHash cluster. Texts with no words, including nulls, form one cluster."""
    corpus = Corpus.of(docs)
    return corpus.result(
        mark_near_copies(corpus.rows, shingle_words=3, max_distance=2).filter("kept")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove later occurrences of duplicate passages of 20 or more words, and recompute ``n_chars`` if present.

    Documents that lose every word are dropped. Those with nothing removed, such as null or empty texts, are unchanged.
    """
    corpus = Corpus.of(docs)
    clean_df = corpus.result(
        remove_repeated_passages(corpus.rows).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
    )
    return (
        clean_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else clean_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return training sequence segments with token IDs. Null or empty text yields only the end-of-document token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = queries.read_documents(spark, data_dir)
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.data_dir)).write.parquet(
        args.output_dir
    )


if __name__ == "__main__":
    main()
