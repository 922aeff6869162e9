"""The operators' internal document table, with standard column names and a unique, ordered key for each row."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    spark_partition_id,
    xxhash64,
)

from oreflow.operators.ranking import add_row_numbers


def normalize_whitespace(text_expr: str) -> str:
    """Return a SQL expression that collapses each run of ASCII whitespace to one space.

    Null becomes an empty string. The pattern skips single spaces, which need no replacement.
    """
    return rf"regexp_replace(coalesce({text_expr}, ''), r'\s(?:\s+|(?<! ))', ' ')"


@dataclass(frozen=True)
class Corpus:
    """Documents whose ``rows`` hold ``doc_id``, ``text`` and passthrough columns renamed to avoid collisions."""

    rows: DataFrame
    original_names: Mapping[str, str]

    @classmethod
    def of(cls, docs: DataFrame) -> Self:
        internal_names = [f"carried_{index}" for index in range(len(docs.columns))]
        for required in ("doc_id", "text"):
            if required not in docs.columns:
                raise ValueError(
                    f"Documents need a column {required}, but have {docs.columns}."
                )
            internal_names[docs.columns.index(required)] = required
        return cls(docs.toDF(*internal_names), dict(zip(internal_names, docs.columns)))

    @classmethod
    def ranked(cls, docs: DataFrame) -> Self:
        """Build a corpus with a ``rank`` column: a unique, non-null bigint that is smaller for earlier rows.

        If ``doc_id`` is unique and non-null, it is the rank. Otherwise the rows are sorted, numbered and materialised.
        """
        corpus = cls.of(docs)
        row_count, id_count = corpus.rows.agg(
            count("*"), count_distinct("doc_id")
        ).first()
        if row_count == id_count:
            return replace(
                corpus,
                rows=corpus.rows.withColumn("rank", col("doc_id").cast("bigint")),
            )
        sort_keys = [asc_nulls_last("doc_id"), xxhash64("text"), "origin"]
        numbered = add_row_numbers(
            corpus.rows.withColumn("origin", spark_partition_id()), sort_keys, "rank"
        )
        return replace(corpus, rows=numbered.drop("origin"))

    def result(self, df: DataFrame, *new_cols: str) -> DataFrame:
        """Select the input columns under their original names, then ``new_cols``. ``df`` derives from ``self.rows``."""
        renames = {
            name: original
            for name, original in self.original_names.items()
            if original.lower() not in new_cols
        }
        return df.select(*renames, *new_cols).toDF(*renames.values(), *new_cols)
