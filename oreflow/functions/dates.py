"""Strict date and timestamp parsing and formatting, independent of the session time zone."""

from oreflow.functions.sql import matches

# Spark's casts ignore trailing text and accept partial dates, so validate strings against these patterns first.
_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
ISO_DATE = _YEAR + r"-[0-9]{2}-[0-9]{2}"
YEAR_FIRST_DATE = _YEAR + r"-[0-9]{1,2}-[0-9]{1,2}" + f"(?: {_TIME})?"
MONTH_FIRST_DATE = r"[0-9]{1,2}/[0-9]{1,2}/" + _YEAR
LOCAL_TIMESTAMP = rf"{ISO_DATE}[T ]{_TIME}(?:\.[0-9]+)?"
ZONED_TIMESTAMP = LOCAL_TIMESTAMP + r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_date(text: str) -> str:
    """Parse a date in yyyy-M-d (with optional HH:mm:ss) or M/d/yyyy format. Invalid dates become null."""
    year_first = f"regexp_replace({text}, '(.+)/(.+)/(.+)', '$3-$1-$2')"
    return f"""CASE
        WHEN {matches(text, YEAR_FIRST_DATE)} THEN try_cast({text} AS DATE)
        WHEN {matches(text, MONTH_FIRST_DATE)} THEN try_cast({year_first} AS DATE)
    END"""


def parse_timestamp(text: str) -> str:
    """Parse an ISO date with optional time, fractional seconds and offset (default UTC). Invalid input becomes null."""
    return f"""try_cast(CASE
        WHEN {matches(text, ZONED_TIMESTAMP)} THEN {text}
        WHEN {matches(text, LOCAL_TIMESTAMP)} THEN concat({text}, 'Z')
        WHEN {matches(text, ISO_DATE)} THEN concat({text}, 'T00:00:00Z')
    END AS TIMESTAMP_LTZ)"""


def to_utc_timestamp_ntz(instant: str) -> str:
    """Convert a timestamp to TIMESTAMP_NTZ in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def utc_date(instant: str) -> str:
    return f"CAST({to_utc_timestamp_ntz(instant)} AS DATE)"


def utc_hour(instant: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_seconds(unix_seconds({instant}) - pmod(unix_seconds({instant}), 3600))"


def truncate_to_millis(instant: str) -> str:
    return f"timestamp_millis(unix_millis({instant}))"


def seconds_between(start: str, end: str) -> str:
    """Count the second boundaries crossed between two timestamps, e.g. 1 from 00.900 to 01.100."""
    return f"(unix_seconds({end}) - unix_seconds({start}))"


def iso_week(day: str) -> str:
    """Format a date as its ISO week-year and week, e.g. 2024-12-30 becomes 2025-W01."""
    return f"concat(lpad(extract(YEAROFWEEK FROM {day}), 4, '0'), '-W', lpad(weekofyear({day}), 2, '0'))"


def year_month(day: str) -> str:
    return f"date_format({day}, 'yyyy-MM')"


def format_iso_timestamp(timestamp_ntz: str) -> str:
    """A timestamp without zone as 2025-01-31T08:05:09, with six fraction digits only if they aren't all zero."""
    text = f"replace(string({timestamp_ntz}), ' ', 'T')"
    return (
        f"IF(contains({text}, '.'), rpad({text}, instr({text}, '.') + 6, '0'), {text})"
    )


def iso_instant(instant: str) -> str:
    """An instant in UTC, as 2025-01-31T08:05:09+00:00."""
    return f"concat({format_iso_timestamp(to_utc_timestamp_ntz(instant))}, '+00:00')"
