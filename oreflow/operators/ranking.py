"""Sort and number rows without moving a large DataFrame into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from oreflow.functions.sql import sql_literals, quoted
from oreflow.operators.frames import aggregate, checkpoint

Order = Sequence[Column | str]


def sort_with_skew_handling(df: DataFrame, sort_order: Order) -> DataFrame:
    """Sort with the input partition ID as a tiebreaker, so a skewed sort key can be split across tasks."""
    return (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .orderBy(*sort_order, "_origin")
        .drop("_origin")
    )


def rank_small_table(
    df: DataFrame, sort_order: Order, name: str = "row_rank"
) -> DataFrame:
    """Add 1-based row numbers with a global window. The input must be bounded, e.g. by a limit or calendar grain."""
    return df.select(row_number().over(Window.orderBy(*sort_order)).alias(name), "*")


def top_rows(df: DataFrame, sort_order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``row_rank``. Each task emits only its local top N."""
    return rank_small_table(df.orderBy(*sort_order).limit(limit), sort_order)


def add_row_numbers(
    df: DataFrame, sort_order: Order, name: str, sql_type: str = "bigint"
) -> DataFrame:
    """Add consecutive 1-based row numbers to a DataFrame of any size.

    The sort range-partitions the data. Each row's number is its position within its partition plus the row count of
    all preceding partitions.
    """
    id_exprs = (
        "spark_partition_id() AS _range",
        "monotonically_increasing_id() AS _serial",
    )
    indexed = checkpoint(df.orderBy(*sort_order).selectExpr("*", *id_exprs))
    row_number_expr = (
        f"_serial + array({sql_literals(_compute_partition_offsets(indexed))})[_range]"
    )
    return indexed.selectExpr(
        f"CAST({row_number_expr} AS {sql_type}) AS {quoted(name)}",
        *map(quoted, df.columns),
    )


def _compute_partition_offsets(indexed: DataFrame) -> list[int]:
    """Compute each partition's offset from ``_serial`` to row number. Collects one row per partition to the driver."""
    partition_stats = sorted(
        aggregate(indexed, ["_range"], "min(_serial)", "count(*)").collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    return offsets
