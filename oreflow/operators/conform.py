"""Conform DataFrames with arbitrary schemas to a target schema, or cast all columns to strings."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NullType, StringType

from oreflow.functions.casts import (
    to_boolean,
    to_date,
    to_double,
    to_long,
    to_text,
    to_timestamp,
)
from oreflow.functions.dates import truncate_to_millis
from oreflow.functions.names import sanitize_identifiers
from oreflow.functions.sql import Value, literal, quoted
from oreflow.functions.text import strip
from oreflow.operators.frames import column_types, with_columns

Conversion = Callable[[str, DataType], str]

_CONVERSIONS: dict[str, Conversion] = {
    "string": to_text,
    "double": to_double,
    "bigint": to_long,
    "int": lambda value, data_type: f"try_cast({to_long(value, data_type)} AS INT)",
    "boolean": to_boolean,
    "date": to_date,
    "timestamp": lambda value, data_type: truncate_to_millis(
        to_timestamp(value, data_type)
    ),
}


def convert_column(df: DataFrame, name: str, conversion: Conversion) -> str:
    """Return a SQL expression that applies ``conversion`` to a column of any type. A missing column yields null."""
    data_type = column_types(df).get(name)
    if data_type is None:
        return conversion("NULL", NullType())
    needs_trim = isinstance(data_type, StringType) and conversion is not to_text
    return conversion(strip(quoted(name)) if needs_trim else quoted(name), data_type)


def conform_to_schema(
    df: DataFrame,
    schema: Mapping[str, str],
    defaults: Mapping[str, Value] | None = None,
) -> DataFrame:
    """Select the columns in ``schema`` and cast them to its SQL types, truncating timestamps to milliseconds.

    Extra columns are dropped, missing columns get their default or null, and values that can't be cast become null.
    """
    missing_columns = schema.keys() - set(df.columns)
    df = with_columns(
        df,
        {
            name: literal(value)
            for name, value in (defaults or {}).items()
            if name in missing_columns
        },
    )
    return df.selectExpr(
        *(
            f"{convert_column(df, name, _CONVERSIONS[sql_type])} AS {quoted(name)}"
            for name, sql_type in schema.items()
        )
    )


def stringify_columns(df: DataFrame, reserved: Iterable[str] = ()) -> DataFrame:
    """Cast every column to string and sanitize its name, avoiding ``reserved`` names. Nulls are preserved."""
    renamed_df = df.toDF(*sanitize_identifiers(df.columns, reserved))
    return conform_to_schema(renamed_df, dict.fromkeys(renamed_df.columns, "string"))
