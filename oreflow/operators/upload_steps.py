"""Built-in transforms for the upload job's ``Steps``. They look up cells by column name, so any file schema works."""

from pyspark.sql import DataFrame

from oreflow.functions.numbers import NUMBER
from oreflow.functions.sql import matches
from oreflow.operators.frames import aggregate
from oreflow.operators.lookup import join_lookup
from oreflow.operators.upload_rows import cell_expr

# Match on the string, since casting to double would underflow tiny values to zero.
_NEGATIVE_NUMBER_PATTERN = f"(?=-[0.]*+[1-9]){NUMBER}"


def without_negative_values(rows: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows where ``column`` is a negative number. Rows with a non-numeric, null or missing cell are kept."""
    return rows.filter(
        f"{matches(cell_expr(column), _NEGATIVE_NUMBER_PATTERN)} IS NOT TRUE"
    )


def with_region_code(
    rows: DataFrame, region_codes: DataFrame, column: str = "region"
) -> DataFrame:
    """Add ``region_code``: the minimum code whose ``region_name`` exactly matches ``column``, or null if unmatched."""
    lookup_df = aggregate(
        region_codes, ["region_name"], "min(region_code) AS region_code"
    )
    keyed_df = rows.selectExpr("*", f"{cell_expr(column)} AS region_name")
    return join_lookup(keyed_df, lookup_df, ["region_name"]).drop("region_name")
