"""Built-in enrichment transforms for a job's user-defined steps."""

from pyspark.sql import DataFrame

from oreflow.functions.casts import to_double
from oreflow.functions.numbers import null_if_negative
from oreflow.functions.sql import quoted
from oreflow.functions.text import phone_digits
from oreflow.operators.conform import convert_column
from oreflow.operators.frames import aggregate, with_columns
from oreflow.operators.lookup import join_lookup


def with_plain_phones(rows: DataFrame, column: str = "phone_number") -> DataFrame:
    """Normalize free-form phone numbers to digits and plus signs. Length and country code aren't validated."""
    return with_columns(rows, {column: phone_digits(quoted(column))})


def with_value(rows: DataFrame, amount_column: str) -> DataFrame:
    """Derive ``value``, which the gold layer sums, from ``amount_column``. Unparseable and negative amounts become null."""
    parsed_df = with_columns(
        rows, {"value": convert_column(rows, amount_column, to_double)}
    )
    return with_columns(parsed_df, {"value": null_if_negative("value")})


def with_names(
    rows: DataFrame, names: DataFrame, code: str, name: str, into: str | None = None
) -> DataFrame:
    """Add ``name`` from the ``names`` lookup table by exact match on the join key ``code``. Unmatched codes yield null.

    If a code has several names, the minimum is used, so the join never duplicates rows.
    """
    rows = rows.drop(into or name)
    output_column = quoted(into or name)
    lookup_df = aggregate(
        names, [quoted(code)], f"min({quoted(name)}) AS {output_column}"
    )
    return join_lookup(rows, lookup_df, [code]).select(
        *map(quoted, rows.columns), output_column
    )
