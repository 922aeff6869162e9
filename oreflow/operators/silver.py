"""Bronze-to-silver transformations: deduplicate rows, normalize and cast columns, and set invalid values to null.

No rows are rejected. Each rule applies only if its column exists, and other columns pass through unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from oreflow.functions.casts import to_date, to_double, to_long, to_timestamp
from oreflow.functions.numbers import null_if_negative
from oreflow.functions.sql import literal, quoted
from oreflow.functions.text import email_or_null, null_if_missing, strip, title_case
from oreflow.operators.frames import aggregate, column_types, with_columns
from oreflow.operators.lineage import value_by_run
from oreflow.runs import SILVER_PROCESSED_AT, Run

TEXT_RULES = {
    "name": null_if_missing,
    "notes": null_if_missing,
    "category": lambda text: title_case(null_if_missing(text)),
    "region": lambda text: title_case(null_if_missing(text)),
    "status": lambda text: f"lower({null_if_missing(text)})",
    "customer_email": email_or_null,
}
CONVERSIONS = {
    "id": to_long,
    "value": to_double,
    "quantity": to_long,
    "order_date": to_date,
    "created_at": to_timestamp,
}
NON_NEGATIVE_COLUMNS = ("value", "quantity")

# Ingestion timestamp added by the staging table on each load. It is metadata, not order data.
INGESTED_AT = "ingested_at"


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``_copies``. Nulls compare as equal.

    Partial aggregation combines duplicates before the shuffle, so a heavily duplicated row doesn't cause skew.
    """
    return aggregate(df, [quoted(name) for name in df.columns], "count(*) AS _copies")


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Unlike ``distinct``, this supports map columns."""
    return deduplicate_with_counts(df).drop("_copies")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim strings, normalize labels, validate emails, and parse numbers, dates and timestamps. Negatives are kept."""
    types = column_types(df)
    text_exprs = {
        name: rule(name) for name, rule in TEXT_RULES.items() if name in types
    }
    cast_exprs = {
        name: convert(name, types[name])
        for name, convert in CONVERSIONS.items()
        if name in types
    }
    columns_to_trim = [
        *text_exprs,
        *(name for name in cast_exprs if isinstance(types[name], StringType)),
    ]
    trimmed = with_columns(
        df, {name: strip(f"string({name})") for name in columns_to_trim}
    )
    return with_columns(trimmed, text_exprs | cast_exprs)


def nullify_negatives(df: DataFrame) -> DataFrame:
    """Replace a negative ``value`` or ``quantity`` with null. Zero is kept."""
    return with_columns(
        df,
        {
            name: null_if_negative(name)
            for name in NON_NEGATIVE_COLUMNS
            if name in df.columns
        },
    )


def apply_cleaning_rules(df: DataFrame) -> DataFrame:
    """Apply all column cleaning rules. This requires no shuffle and also works on streaming DataFrames."""
    return nullify_negatives(normalize_columns(df))


def build_silver(
    bronze: DataFrame, runs: Sequence[Run], has_primary_key: bool = False
) -> DataFrame:
    """Build the silver rows for one or more runs.

    Deduplication runs before cleaning, so rows that differ only in surrounding whitespace are both kept. Set
    ``has_primary_key`` if the source has a primary key, to skip deduplication and avoid the only shuffle.
    """
    cleaned = apply_cleaning_rules(
        bronze if has_primary_key else drop_duplicate_rows(bronze)
    )
    return with_columns(
        cleaned, {SILVER_PROCESSED_AT: value_by_run(runs, (run.time for run in runs))}
    )


def clean_staged(staged: DataFrame) -> DataFrame:
    """Deduplicate an all-string staging table across loads, then clean and cast its columns."""
    return apply_cleaning_rules(drop_duplicate_rows(staged.drop(INGESTED_AT)))


def build_cleaning_loss_report(df: DataFrame) -> DataFrame:
    """Count the values in each column that were dropped as duplicates, already null, nulled by cleaning, or kept."""
    not_null_flags = {name: f"_filled_{index}" for index, name in enumerate(df.columns)}
    flag_exprs = {
        flag: f"{quoted(name)} IS NOT NULL" for name, flag in not_null_flags.items()
    }
    report_exprs = (f"""struct(
            {literal(name)} AS column_name,
            coalesce(sum(_copies), 0) AS raw_rows,
            coalesce(sum(_copies - 1), 0) AS duplicate_rows,
            count_if(NOT {flag}) AS null_before,
            count_if({flag}) - count({quoted(name)}) AS nulled,
            count({quoted(name)}) AS kept
        )""" for name, flag in not_null_flags.items())
    cleaned = apply_cleaning_rules(
        with_columns(deduplicate_with_counts(df), flag_exprs)
    )
    return cleaned.selectExpr(
        f"array({', '.join(report_exprs)}) AS reports"
    ).selectExpr("inline(reports)")
