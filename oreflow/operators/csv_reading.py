"""Parse any number of CSV files and infer each file's schema in a single Spark plan.

The unit of work is a chunk: a row holding a bounded sequence of complete records from one file. Most files fit in one
chunk and need no shuffle. Large files are split into chunks distributed across the cluster, which exchange only
file-level metadata: the header, column types, errors and record counts.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from oreflow.functions.csv import CsvFormat, is_null_token
from oreflow.functions.names import normalize_header, deduplicate_name_array
from oreflow.functions.numbers import INTEGER, NUMBER
from oreflow.functions.sql import literal, sql_literals, matches
from oreflow.functions.text import null_if_missing, strip
from oreflow.operators.frames import (
    aggregate,
    checkpoint,
    compute_once,
    union_all,
    with_columns,
)
from oreflow.operators.lookup import join_lookup, sort_merge_join

VERSION_KEYS = ["source_key", "etag"]
FILE_COLUMNS = [*VERSION_KEYS, "source_size", "source_last_modified"]
CHUNK_KEYS = [*VERSION_KEYS, "chunk_no"]

# Windows over the chunks of one file. They are applied only to small per-chunk summaries, never to the records.
FILE_WINDOW = "PARTITION BY source_key, etag"
ORDERED_FILE_WINDOW = f"{FILE_WINDOW} ORDER BY chunk_no"

UNCLOSED_QUOTE_ERROR = "A quoted field is never closed"

# Type codes are bitmasks: the bitwise OR of a column's per-chunk codes gives its file-level code.
_TYPE_CODES = {
    "empty": 0b000,
    "integer": 0b001,
    "number": 0b011,
    "boolean": 0b100,
    "text": 0b111,
}
_TYPE_PATTERNS = {"integer": INTEGER, "number": NUMBER, "boolean": "(?i)true|false"}
NUMERIC_TYPES = sql_literals(["integer", "number"])

# Pad short records only after exploding the chunk, so chunk size scales with its text rather than the header width.
PADDED_CELLS = "concat(record, array_repeat(string(NULL), size(column_names) - size(record))) AS cells"


@dataclass(frozen=True)
class Chunks:
    """Chunked text of files in the given ``csv`` format, as read from an inbox.

    Rows have the ``FILE_COLUMNS``, ``chunk_no``, ``has_header``, ``text`` (null if it can't be decoded) and ``error``.
    ``whole`` holds single-chunk files, and ``split`` holds the chunks of multi-chunk files, if there are any.
    """

    csv: CsvFormat
    whole: DataFrame
    split: DataFrame | None = None


def read_records(chunks: Chunks) -> DataFrame:
    """Return one row per data record of each readable file, with its number and untrimmed cells padded to header width.

    A file is unreadable if it has invalid bytes, an unclosed quote, a record wider than its header, or no data record.
    """
    parsed_df = union_all(parse_chunks(chunks, trim=False))
    records_df = parsed_df.selectExpr(
        *VERSION_KEYS,
        "column_names",
        "record_offset",
        "posexplode(records) AS (position, record)",
    )
    return records_df.selectExpr(
        *VERSION_KEYS, "record_offset + position + 1 AS record_no", PADDED_CELLS
    )


def find_unreadable_files(chunks: Chunks) -> DataFrame:
    """Return the files that ``read_records`` skips, each with its ``error``."""
    parsed_df = union_all(parse_chunks(chunks, trim=False))
    return parsed_df.filter("chunk_no = 0 AND error IS NOT NULL").select(
        *FILE_COLUMNS, "error"
    )


def infer_column_schemas(chunks: Chunks) -> DataFrame:
    """Return one row per column of each readable file, with its name, narrowest matching type and non-null count."""
    header_chunks_df = union_all(parse_chunks(chunks, trim=True)).filter(
        "has_header AND error IS NULL"
    )
    columns_expr = "posexplode(arrays_zip(header, column_names, column_types, profile)) AS (column_index, found)"
    return header_chunks_df.selectExpr(*VERSION_KEYS, columns_expr).selectExpr(
        *VERSION_KEYS,
        "column_index",
        "found.header AS raw_header",
        "found.column_names AS column_name",
        "found.column_types AS inferred_type",
        "found.profile.filled AS filled_cells",
    )


def parse_chunks(chunks: Chunks, trim: bool) -> list[DataFrame]:
    """Parse chunks into one DataFrame for single-chunk files and another for multi-chunk files, if there are any.

    Each row has its data ``records`` as arrays of cells, and ``record_offset``, the number of preceding records. It also
    carries the file-level ``header``, ``column_names``, ``column_types``, ``profile`` and ``error``.
    """
    parsed_dfs = [_profile_chunks(_split_cells(chunks.whole, chunks.csv, trim))]
    if chunks.split is not None:
        parsed_dfs.append(
            _merge_chunk_profiles(
                _profile_chunks(_split_cells(chunks.split, chunks.csv, trim))
            )
        )
    return [_apply_file_profile(df) for df in parsed_dfs]


def _split_cells(chunks_df: DataFrame, csv_format: CsvFormat, trim: bool) -> DataFrame:
    """Replace each chunk's text with its parsed ``records`` and the file ``header``, if the chunk contains it."""
    decode_error_expr = f"IF(text IS NULL, {literal(f'The file is not valid {csv_format.encoding}')}, NULL)"
    lines_df = compute_once(
        chunks_df,
        {
            "lines": csv_format.records("coalesce(text, '')"),
            "error": f"coalesce(error, {decode_error_expr})",
        },
        drop=["text"],
    )

    cell_expr = (
        f"IF({is_null_token('field')}, NULL, {strip('field') if trim else 'field'})"
    )
    cells_expr = f"transform({csv_format.fields('line')}, field -> {cell_expr})"
    if trim:
        cells_expr = f"transform({cells_expr}, cell -> {null_if_missing('cell')})"
    quote_error_expr = f"IF({csv_format.ends_inside_quotes('try_element_at(lines, -1)')}, {literal(UNCLOSED_QUOTE_ERROR)}, NULL)"
    column_exprs = {
        "header": f"IF(has_header, {csv_format.fields('get(lines, 0)')}, NULL)",
        "records": f"transform(slice(lines, IF(has_header, 2, 1), size(lines)), line -> {cells_expr})",
        "error": f"coalesce(error, {quote_error_expr})",
    }
    return compute_once(lines_df, column_exprs, drop=["lines"])


def _profile_chunks(chunks_df: DataFrame) -> DataFrame:
    """Profile each chunk as if it were a complete file. ``profile`` has each column's type code and non-null count."""
    width_expr = "greatest(array_size(header), array_max(transform(records, record -> size(record))), 0)"
    type_cases = " ".join(
        f"WHEN forall(cells, cell -> {matches('cell', pattern)}) THEN {_TYPE_CODES[name]}"
        for name, pattern in _TYPE_PATTERNS.items()
    )
    type_code_expr = f"CASE WHEN size(cells) = 0 THEN {_TYPE_CODES['empty']} {type_cases} ELSE {_TYPE_CODES['text']} END"
    column_cells_expr = _non_empty_cells_by_column(width_expr)
    profile_exprs = {
        "width": width_expr,
        "profile": f"transform({column_cells_expr}, cells -> struct({type_code_expr} AS code, bigint(size(cells)) AS filled))",
        "file_records": "bigint(size(records))",
        "record_offset": "0L",
    }
    return with_columns(chunks_df, profile_exprs)


def _non_empty_cells_by_column(width_expr: str) -> str:
    """Return a SQL expression that collects the non-null cells of each column in a chunk.

    Columns are processed in ranges that grow fourfold, each scanning only the records wide enough to reach it. The cost
    therefore scales with the number of cells, even when one record is far wider than the rest.
    """
    range_starts_expr = f"filter(array({sql_literals([0, *(64 * 4**step for step in range(13))])}), first -> first < {width_expr})"
    range_expr = (
        f"sequence(first, int(least(greatest(4L * first, 64), {width_expr})) - 1)"
    )
    cells_expr = "filter(transform(reaching, record -> get(record, i)), cell -> cell IS NOT NULL)"
    range_records_expr = "array(filter(records, record -> size(record) > first))"
    columns_expr = f"transform({range_records_expr}, reaching -> transform({range_expr}, i -> {cells_expr}))[0]"
    return f"flatten(transform({range_starts_expr}, first -> {columns_expr}))"


def _merge_chunk_profiles(parsed_df: DataFrame) -> DataFrame:
    """Replace each chunk's profile and metadata with the values aggregated over its whole file."""
    parsed_df = checkpoint(parsed_df)
    metadata_df = parsed_df.select(
        *CHUNK_KEYS, "header", "width", "error", "file_records"
    ).selectExpr(
        *CHUNK_KEYS,
        *(
            f"max({name}) OVER ({FILE_WINDOW}) AS {name}"
            for name in ("header", "width", "error")
        ),
        f"sum(file_records) OVER ({ORDERED_FILE_WINDOW}) - file_records AS record_offset",
        f"sum(file_records) OVER ({FILE_WINDOW}) AS file_records",
    )
    column_stats_df = aggregate(
        parsed_df.selectExpr(*VERSION_KEYS, "posexplode(profile) AS (position, found)"),
        [*VERSION_KEYS, "position"],
        "struct(bit_or(found.code) AS code, sum(found.filled) AS filled) AS found",
    )
    profiles_df = aggregate(
        column_stats_df,
        VERSION_KEYS,
        "sort_array(collect_list(struct(position, found))).found AS profile",
    )
    chunk_records_df = parsed_df.select(
        *FILE_COLUMNS, "chunk_no", "has_header", "records"
    )
    return join_lookup(
        chunk_records_df,
        sort_merge_join(metadata_df, profiles_df, VERSION_KEYS),
        CHUNK_KEYS,
    )


def _apply_file_profile(parsed_df: DataFrame) -> DataFrame:
    """Derive column names and types, and clear the records of unreadable files."""
    error_expr = """coalesce(error, CASE
        WHEN header IS NULL THEN 'The file is empty'
        WHEN width > size(header) THEN 'A record has more fields than the header'
        WHEN file_records = 0 THEN 'The file has no data record'
    END)"""
    type_cases = " ".join(
        f"WHEN {code} THEN '{name}'" for name, code in _TYPE_CODES.items()
    )
    validated_df = compute_once(
        parsed_df,
        {
            "error": error_expr,
            "records": f"IF({error_expr} IS NULL, records, array())",
            "column_names": normalize_header(f"IF({error_expr} IS NULL, header, NULL)"),
            "column_types": f"transform(profile, found -> CASE found.code {type_cases} ELSE 'text' END)",
        },
    )
    return validated_df.withColumn(
        "column_names", deduplicate_name_array(validated_df["column_names"])
    )
