"""Compact row keys for counting distinct rows without shuffling the full rows."""

from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampType,
)

from oreflow.functions.sql import quoted


def row_key_exprs(columns: Mapping[str, DataType]) -> list[str]:
    """Build key expressions that match if and only if two rows are equal on all ``columns`` (null-safe).

    Strings, exact numerics, dates and timestamps are hashed into one SHA-256 digest. Other columns are passed through,
    because equal values of types such as double and map can have different string representations.
    """
    exprs = {
        name: _serialize_value(quoted(name), data_type)
        for name, data_type in columns.items()
    }
    hash_inputs = (f"coalesce({expr}, '')" for expr in exprs.values() if expr)
    concat_args = ", ".join(["','", *hash_inputs])
    return [
        f"unhex(sha2(concat_ws({concat_args}), 256))",
        *(quoted(name) for name, expr in exprs.items() if not expr),
    ]


def _serialize_value(value: str, data_type: DataType) -> str | None:
    """Serialize a value uniquely within its type. Strings are length-prefixed to keep concatenation unambiguous."""
    match data_type:
        case StringType(collation="UTF8_BINARY"):
            return f"concat(string(octet_length({value})), ':', {value})"
        case IntegralType() | DecimalType() | BooleanType():
            return f"string({value})"
        case DateType():
            return f"string(unix_date({value}))"
        case TimestampType():
            return f"string(unix_micros({value}))"
    return None
