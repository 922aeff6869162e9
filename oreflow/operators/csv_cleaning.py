"""Clean CSV chunks: drop empty and duplicate records, and number the rest in file order.

Single-chunk files are processed within their own row. Only multi-chunk files shuffle their deduplication keys.
"""

from pyspark.sql import DataFrame

from oreflow.functions.numbers import number_identity
from oreflow.operators.csv_reading import (
    CHUNK_KEYS,
    FILE_COLUMNS,
    ORDERED_FILE_WINDOW,
    NUMERIC_TYPES,
    PADDED_CELLS,
    VERSION_KEYS,
    Chunks,
    parse_chunks,
)
from oreflow.operators.frames import (
    aggregate,
    checkpoint,
    compute_once,
    union_all,
    with_columns,
)
from oreflow.operators.lookup import join_lookup, sort_merge_join


def clean_chunks(chunks: Chunks) -> DataFrame:
    """Trim cells, drop empty records, and deduplicate, keeping the first occurrence. Numeric columns compare by value.

    The result feeds ``clean_rows`` and ``file_outcomes``. It still has one row per chunk, with the cleaned ``records``,
    the number of cleaned rows preceding them, and the chunk's raw and non-empty record counts.
    """
    single_chunk_df, *multi_chunk_dfs = map(
        _drop_empty_records, parse_chunks(chunks, trim=True)
    )
    marked_df = union_all(
        [
            _deduplicate_within_chunk(single_chunk_df),
            *map(_deduplicate_within_file, multi_chunk_dfs),
        ]
    )
    projected_df = marked_df.select(
        *FILE_COLUMNS,
        "error",
        "column_names",
        "column_types",
        "raw_rows",
        "filled_rows",
        "row_offset",
        "records",
        "kept",
    )
    deduplicated_expr = (
        "transform(coalesce(kept, array()), position -> records[position])"
    )
    return compute_once(projected_df, {"records": deduplicated_expr}, drop=["kept"])


def clean_rows(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per cleaned record, numbered from 1 in file order, with its file's column names and types."""
    metadata_columns = [*FILE_COLUMNS, "column_names", "column_types"]
    records_df = cleaned_df.selectExpr(
        *metadata_columns, "row_offset", "posexplode(records) AS (position, record)"
    )
    return records_df.selectExpr(
        *metadata_columns, "row_offset + position + 1 AS row_number", PADDED_CELLS
    )


def file_outcomes(cleaned_df: DataFrame) -> DataFrame:
    """Return one row per file with its read error, if any, and counts where raw = cleaned + dropped + duplicate."""
    non_null_count_expr = "size(filter(flatten(records), cell -> cell IS NOT NULL))"
    count_exprs = {
        "raw_rows": "raw_rows",
        "cleaned_rows": "size(records)",
        "dropped_rows": "raw_rows - filled_rows",
        "duplicate_rows": "filled_rows - size(records)",
        "null_cells": f"IF(error IS NULL, bigint(size(records)) * size(column_types) - {non_null_count_expr}, 0)",
    }
    sum_exprs = (f"sum({name}) AS {name}" for name in count_exprs)
    return aggregate(
        with_columns(cleaned_df, count_exprs),
        FILE_COLUMNS,
        "max(error) AS error",
        *sum_exprs,
    )


def _drop_empty_records(chunks: DataFrame) -> DataFrame:
    non_empty_expr = (
        "filter(records, record -> exists(record, cell -> cell IS NOT NULL))"
    )
    filtered_df = compute_once(
        chunks, {"raw_rows": "size(records)", "records": non_empty_expr}
    )
    return filtered_df.selectExpr("*", "size(records) AS filled_rows")


def _record_keys_expr() -> str:
    """Return a SQL expression for each record's position and deduplication key. Keys match exactly when records do.

    The key lists non-null cells with their column indexes. Strings are length-prefixed to avoid delimiter collisions.
    """
    text_expr = "concat(string(length(cell)), ':', cell)"
    value_expr = f"IF(column_types[place] IN ({NUMERIC_TYPES}), {number_identity('cell')}, {text_expr})"
    key_expr = f"concat_ws(',', transform(record, (cell, place) -> concat(string(place), '=', {value_expr})))"
    return (
        f"transform(records, (record, i) -> struct({key_expr} AS key, i AS position))"
    )


def _deduplicate_within_chunk(chunks: DataFrame) -> DataFrame:
    """Add ``kept``, the positions of first occurrences, by sorting each chunk's keys and comparing adjacent entries."""
    sorted_keys_df = compute_once(
        chunks, {"ordered": f"sort_array({_record_keys_expr()})"}
    )
    first_entries_expr = (
        "filter(ordered, (entry, i) -> i = 0 OR entry.key != ordered[i - 1].key)"
    )
    return sorted_keys_df.selectExpr(
        "* EXCEPT (ordered)",
        f"sort_array({first_entries_expr}.position) AS kept",
        "0L AS row_offset",
    )


def _deduplicate_within_file(chunks: DataFrame) -> DataFrame:
    """Add ``kept`` and ``row_offset`` to the chunks of multi-chunk files.

    The shuffle partitions by deduplication key after map-side aggregation, so neither a huge file nor a heavily
    duplicated record causes skew. Only positions are joined back to the chunks.
    """
    first_occurrences_df = aggregate(
        chunks.selectExpr(*CHUNK_KEYS, f"inline({_record_keys_expr()})"),
        [*VERSION_KEYS, "key"],
        "min(shiftleft(bigint(chunk_no), 32) + position) AS place",
    )
    positions_expr = f"sort_array(collect_list(int(place % {2**32}))) AS kept"
    positions_df = checkpoint(
        aggregate(
            first_occurrences_df,
            [*VERSION_KEYS, "int(shiftright(place, 32)) AS chunk_no"],
            positions_expr,
        )
    )
    offsets_df = positions_df.selectExpr(
        *CHUNK_KEYS, "size(kept) AS row_count"
    ).selectExpr(
        *CHUNK_KEYS,
        f"sum(row_count) OVER ({ORDERED_FILE_WINDOW}) - row_count AS row_offset",
    )
    return join_lookup(
        chunks, sort_merge_join(positions_df, offsets_df, CHUNK_KEYS), CHUNK_KEYS
    )
