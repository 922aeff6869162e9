"""Transformations for cleaned upload rows, which store ``column_names`` and ``column_types`` alongside their ``cells``.

This format is lossless and lets files with different schemas share one table and one write. Silver rows also expose
the same cells as a typed ``record``, which SQL can query by column name: ``record:order_id::bigint``.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    FractionalType,
    IntegralType,
)

from oreflow.functions.casts import to_double, to_text
from oreflow.functions.dates import parse_date, year_month
from oreflow.functions.numbers import (
    json_number,
    money_sum,
    null_if_negative,
    parse_number,
    parse_whole_number,
)
from oreflow.functions.sql import literal, quoted
from oreflow.functions.text import json_string
from oreflow.operators.conform import conform_to_schema
from oreflow.operators.csv_reading import NUMERIC_TYPES, VERSION_KEYS
from oreflow.operators.frames import aggregate, column_types, compute_once, with_columns
from oreflow.operators.lineage import add_lineage_columns
from oreflow.runs import EXTRACTED_AT, RUN_ID, SILVER_PROCESSED_AT, SOURCE_TABLE, Run

UPLOAD_SOURCE = "csv_upload"
NULL_CELL_COUNT_EXPR = "size(cells) - size(array_compact(cells))"

# Upload column names never start with an underscore, so they cannot collide with these.
_LINEAGE = [
    RUN_ID,
    SOURCE_TABLE,
    "source_key AS _source_file_key",
    "etag AS _source_file_etag",
    EXTRACTED_AT,
    SILVER_PROCESSED_AT,
]
_SQL_TYPES = {
    "integer": "BIGINT",
    "number": "DOUBLE",
    "boolean": "BOOLEAN",
    "text": "STRING",
    "empty": "STRING",
}


def cell_expr(name: str) -> str:
    """Return a SQL expression for the named column's cell, which is null if the row's file lacks that column."""
    return f"get(cells, int(array_position(column_names, {literal(name)})) - 1)"


def add_run_lineage(df: DataFrame, run: Run) -> DataFrame:
    """Build silver rows by adding run lineage columns to the existing file lineage."""
    return with_columns(
        add_lineage_columns(df, UPLOAD_SOURCE, run),
        {SILVER_PROCESSED_AT: literal(run.time)},
    )


def with_record(df: DataFrame) -> DataFrame:
    """Set the ``record`` column. It is null for rows that Spark's variant type can't hold, e.g. those over 128 MB."""
    return with_columns(
        df, {"record": f"try_parse_json(concat('{{', {_json_members_expr()}, '}}'))"}
    )


def with_row_json(silver: DataFrame) -> DataFrame:
    """Add ``row_json``, a JSON object of the typed cells (including nulls) and lineage. Numbers keep full precision."""
    lineage_json = f"to_json(struct({', '.join(_LINEAGE)}), map('timeZone', 'UTC'))"
    return silver.selectExpr(
        "*",
        f"concat('{{', {_json_members_expr()}, ',', substring({lineage_json}, 2)) AS row_json",
    )


def row_store_rows(silver: DataFrame) -> DataFrame:
    """Add the columns required by the row store to silver rows."""
    aliases = {
        "pipeline_run_id": RUN_ID,
        "source_etag": "etag",
        "processed_at": SILVER_PROCESSED_AT,
    }
    return with_columns(with_row_json(silver), aliases)


def move_into_cells(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Move top-level columns into each row's name, type and cell arrays, overwriting entries with the same name."""
    for name in names:
        if not re.fullmatch("[a-z][a-z0-9_]*", name):
            raise ValueError(
                f"An upload's column names have only a-z, 0-9 and _, and begin with a letter: {name!r}"
            )
        text_expr, cell_type = _to_cell_exprs(quoted(name), column_types(df)[name])
        position = f"array_position(column_names, {literal(name)})"
        array_exprs = {
            array: f"IF({position} = 0, array_append({array}, {value}), "
            f"transform({array}, (_old, _index) -> IF(_index + 1 = {position}, {value}, _old)))"
            for array, value in {
                "column_names": literal(name),
                "column_types": literal(cell_type),
                "cells": text_expr,
            }.items()
        }
        df = compute_once(df, array_exprs, drop=[name])
    return df


def _to_cell_exprs(value: str, data_type: DataType) -> tuple[str, str]:
    """Return a SQL expression that casts the value to a string, and the matching upload column type."""
    match data_type:
        case IntegralType():
            return f"string({value})", "integer"
        case DecimalType():
            return f"string({value})", "number"
        case FractionalType():
            return f"string({to_double(value, data_type)})", "number"
    return to_text(value, data_type), (
        "boolean" if isinstance(data_type, BooleanType) else "text"
    )


def _json_members_expr() -> str:
    value_expr = f"""CASE
        WHEN cell IS NULL THEN 'null'
        WHEN column_types[i] IN ({NUMERIC_TYPES}) THEN {json_number("cell")}
        WHEN column_types[i] = 'boolean' THEN string(boolean(cell))
        ELSE {json_string("cell")}
    END"""
    return f"""array_join(transform(cells, (cell, i) -> concat('"', column_names[i], '":', {value_expr})), ',')"""


def _filter_by_required_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    for name in names:
        df = df.filter(f"array_contains(column_names, {literal(name)})")
    return df


def select_columns(
    silver: DataFrame, columns: Mapping[str, str], required: Iterable[str] = ()
) -> DataFrame:
    """Project all files that have the ``required`` columns into one flat table, regardless of their schemas.

    The result has the given columns and SQL types, plus row numbers and lineage. A value is null if its file lacks the
    column or if it can't be cast to the target type.
    """
    cell_exprs = (f"{cell_expr(name)} AS {quoted(name)}" for name in columns)
    projected_df = _filter_by_required_columns(silver, required).selectExpr(
        *cell_exprs, "row_number AS _row_number", *_LINEAGE
    )
    return conform_to_schema(projected_df, {**dict(projected_df.dtypes), **columns})


def explode_typed_cells(silver: DataFrame) -> DataFrame:
    """Explode to one row per cell, with ``column_name``, ``inferred_type`` and the value in the matching typed column.

    Integers that overflow 64 bits go in ``number_value``.
    """
    inline_expr = "inline(arrays_zip(column_names, column_types, cells)) AS (column_name, inferred_type, cell)"
    integer_expr = "IF(inferred_type = 'integer', try_cast(cell AS BIGINT), NULL)"
    return silver.selectExpr(
        "* EXCEPT (record, column_names, column_types, cells)", inline_expr
    ).selectExpr(
        "* EXCEPT (cell)",
        f"{integer_expr} AS integer_value",
        f"IF(inferred_type IN ({NUMERIC_TYPES}) AND {integer_expr} IS NULL, double(cell), NULL) AS number_value",
        "IF(inferred_type = 'boolean', boolean(cell), NULL) AS boolean_value",
        "IF(inferred_type = 'text', cell, NULL) AS text_value",
    )


def file_version_to_table(silver: DataFrame, source_key: str, etag: str) -> DataFrame:
    """Return one file version as a flat table with its own typed columns, row numbers and lineage.

    A column containing integers that overflow 64 bits remains a string column.
    """
    version_df = silver.filter(
        f"source_key = {literal(source_key)} AND etag = {literal(etag)}"
    )
    file_schema = version_df.select("column_names", "column_types").first()
    if file_schema is None:
        raise LookupError(f"No rows are stored for version {etag!r} of {source_key!r}")
    cast_exprs = [
        f"try_cast(cells[{i}] AS {_SQL_TYPES[type_name]})"
        for i, type_name in enumerate(file_schema.column_types)
    ]
    is_castable = version_df.selectExpr(
        *(f"count({expr}) = count(cells[{i}])" for i, expr in enumerate(cast_exprs))
    ).first()
    value_exprs = (
        expr if is_castable[i] else f"cells[{i}]" for i, expr in enumerate(cast_exprs)
    )
    columns = (
        f"{expr} AS {quoted(name)}"
        for expr, name in zip(value_exprs, file_schema.column_names, strict=True)
    )
    return version_df.selectExpr(*columns, "row_number AS _row_number", *_LINEAGE)


def summarize_upload_schemas(df: DataFrame) -> DataFrame:
    """Count files and cleaned rows for each distinct set of column names. A rare set may indicate schema drift."""
    file_counts_df = aggregate(
        df, [*VERSION_KEYS, "column_names"], "count(*) AS row_count"
    )
    return aggregate(
        file_counts_df,
        ["array_join(sort_array(column_names), ',') AS layout"],
        "count(*) AS file_count",
        "sum(row_count) AS row_count",
        "min(source_key) AS example_key",
    )


def aggregate_monthly_sales(df: DataFrame) -> DataFrame:
    """Aggregate sales by month across all uploads that have ``order_date`` and ``value`` columns, in any position.

    Rows without a valid date are dropped. Unparseable or negative amounts and quantities count as 0. The query fails
    if a month's total quantity overflows 64 bits.
    """
    raw_df = _filter_by_required_columns(df, ["order_date", "value"]).selectExpr(
        *VERSION_KEYS,
        *(
            f"{cell_expr(name)} AS {name}"
            for name in ("order_date", "value", "quantity")
        ),
    )
    parse_exprs = {
        "month_start": f"trunc({parse_date('order_date')}, 'month')",
        "value": parse_number("value"),
        "quantity": parse_whole_number("quantity"),
    }
    revenue_expr = f"coalesce({money_sum(null_if_negative('value'))}, 0)"
    monthly_df = aggregate(
        compute_once(raw_df, parse_exprs).filter("month_start IS NOT NULL"),
        ["month_start"],
        "count(DISTINCT source_key, etag) AS file_count",
        "count(*) AS order_count",
        f"{revenue_expr} AS total_revenue",
        f"{revenue_expr} / count(*) AS avg_order_value",
        "sum(greatest(quantity, 0)) AS total_quantity",
    )
    return monthly_df.selectExpr(
        f"{year_month('month_start')} AS year_month", "* EXCEPT (month_start)"
    )
