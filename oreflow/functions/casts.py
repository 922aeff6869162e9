"""Safe casts that return null instead of failing when a value can't be converted to the target type.

Each function takes a SQL expression and its source data type. Strings must already be trimmed.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from oreflow.functions.dates import (
    iso_instant,
    format_iso_timestamp,
    parse_date,
    parse_timestamp,
    utc_date,
)
from oreflow.functions.numbers import (
    null_if_not_finite,
    parse_number,
    parse_whole_number,
)


def to_double(value: str, data_type: DataType) -> str:
    """Cast to double. NaN and infinite values become null."""
    match data_type:
        case StringType():
            return parse_number(value)
        case FloatType() | DoubleType():
            return null_if_not_finite(f"double({value})")
        case NumericType() | BooleanType():
            return f"double({value})"
    return "double(NULL)"


def to_long(value: str, data_type: DataType) -> str:
    """Cast to bigint without truncating. Fractional values and values that overflow 64 bits become null."""
    match data_type:
        case StringType():
            return parse_whole_number(value)
        case IntegralType() | BooleanType():
            return f"bigint({value})"
        case FractionalType():
            return f"CASE WHEN {value} % 1 = 0 THEN try_cast({value} AS BIGINT) END"
    return "bigint(NULL)"


def to_boolean(value: str, data_type: DataType) -> str:
    """Cast to boolean. The only valid strings are "true" and "false" (case-insensitive)."""
    match data_type:
        case StringType():
            return (
                f"CASE lower({value}) WHEN 'true' THEN true WHEN 'false' THEN false END"
            )
        case BooleanType():
            return value
    return "boolean(NULL)"


def to_date(value: str, data_type: DataType) -> str:
    """Cast to date, using the UTC date for timezone-aware timestamps."""
    match data_type:
        case StringType():
            return parse_date(value)
        case TimestampType():
            return utc_date(value)
        case DateType() | TimestampNTZType():
            return f"CAST({value} AS DATE)"
    return "CAST(NULL AS DATE)"


def to_timestamp(value: str, data_type: DataType) -> str:
    """Cast to timestamp, interpreting dates and timezone-naive timestamps as UTC."""
    match data_type:
        case StringType():
            return parse_timestamp(value)
        case TimestampType():
            return value
        case DateType() | TimestampNTZType():
            return f"try_cast(concat(string(CAST({value} AS TIMESTAMP_NTZ)), 'Z') AS TIMESTAMP_LTZ)"
    return "CAST(NULL AS TIMESTAMP_LTZ)"


def to_text(value: str, data_type: DataType) -> str:
    """Cast to string: timestamps as ISO 8601, booleans as True/False, binary as hex, nested as JSON (nulls kept)."""
    match data_type:
        case TimestampType():
            return iso_instant(value)
        case TimestampNTZType():
            return format_iso_timestamp(value)
        case BooleanType():
            return f"CASE {value} WHEN true THEN 'True' WHEN false THEN 'False' END"
        case BinaryType():
            return f"hex({value})"
        case ArrayType() | MapType() | StructType():
            return (
                f"to_json({value}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"
            )
    return f"string({value})"
