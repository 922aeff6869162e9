"""Quoting and escaping of identifiers and literals in Spark SQL expressions."""

import datetime as dt
import re
from collections.abc import Iterable, Mapping

from oreflow.runs import as_utc

Value = str | int | dt.date | dt.datetime | None

# Control characters, quotes, backslashes, and the "$" in "${...}", which triggers Spark's variable substitution.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x1f'\\]|\$(?=\{)")


def quoted(name: str) -> str:
    """Quote a column name that may contain spaces, dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Value) -> str:
    """Format a value as a SQL literal that is independent of the session time zone."""
    match value:
        case None:
            return "NULL"
        case str():
            return "'" + _NEEDS_ESCAPE.sub(lambda m: f"\\u{ord(m[0]):04x}", value) + "'"
        case int():
            return str(value)
        case dt.datetime():
            return f"TIMESTAMP_LTZ'{as_utc(value).isoformat()}'"
        case dt.date():
            return f"DATE'{value.isoformat()}'"
    raise TypeError(f"No SQL constant for {value!r}")


def sql_literals(values: Iterable[Value]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to SQL types."""
    return ", ".join(f"{quoted(name)} {sql_type}" for name, sql_type in columns.items())
