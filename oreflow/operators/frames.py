"""DataFrame helpers shared by the operators."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType

from oreflow.functions.sql import quoted
from oreflow.session import get_checkpoint_dir


def column_types(df: DataFrame) -> dict[str, DataType]:
    return {field.name: field.dataType for field in df.schema}


def empty_frame(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and SQL types."""
    null_exprs = (
        f"CAST(NULL AS {sql_type}) AS {quoted(name)}"
        for name, sql_type in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def aggregate(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Group by ``keys`` and aggregate ``measures``, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, measures))


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Like ``withColumns``, but for SQL expressions. Existing columns are replaced in place and new ones are appended."""
    if not expressions:
        return df
    aliased_exprs = {
        name: f"{expression} AS {quoted(name)}"
        for name, expression in expressions.items()
    }
    return df.selectExpr(
        *({name: quoted(name) for name in df.columns} | aliased_exprs).values()
    )


def compute_once(
    df: DataFrame, expressions: Mapping[str, str], drop: Sequence[str] = ()
) -> DataFrame:
    """Like ``with_columns``, but evaluate expensive expressions only once per row.

    The optimizer inlines projected expressions into the filters and lambdas that use them, where they are re-evaluated
    (once per element in a lambda). It never inlines generator output, so the columns come from a single-row generator.
    """
    passthrough_columns = (
        quoted(name)
        for name in df.columns
        if name not in expressions and name not in drop
    )
    struct_fields = ", ".join(
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    )
    return df.selectExpr(
        *passthrough_columns, f"inline(array(struct({struct_fields})))"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    result_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        result_df = result_df.unionByName(df, allowMissingColumns=True)
    return result_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, so all downstream reads see the same data."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def observe(
    df: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, Observation]:
    """Collect aggregate ``measures`` during the DataFrame's next action, avoiding a second pass."""
    observation = Observation()
    measure_columns = (
        expr(f"{measure} AS {quoted(name)}") for name, measure in measures.items()
    )
    return df.observe(observation, *measure_columns), observation


def checkpoint_and_measure(
    df: DataFrame, measures: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with the aggregate ``measures`` collected during the write."""
    observed_df, observation = observe(df, measures)
    return checkpoint(observed_df), observation.get
