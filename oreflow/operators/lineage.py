"""Add and query the lineage columns that record each row's run and source table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.sql import Value, literal, sql_literals
from oreflow.operators.frames import aggregate, checkpoint, with_columns
from oreflow.runs import EXTRACTED_AT, RUN_ID, SOURCE_TABLE, Run


def add_lineage_columns(df: DataFrame, source_table: str, run: Run) -> DataFrame:
    """Build bronze rows by adding the run ID, source table and extraction time. Source columns are unchanged."""
    lineage_values = {
        RUN_ID: run.run_id,
        SOURCE_TABLE: source_table,
        EXTRACTED_AT: run.time,
    }
    return with_columns(
        df, {name: literal(value) for name, value in lineage_values.items()}
    )


def build_runs_table(spark: SparkSession, runs: Iterable[Run]) -> DataFrame:
    """Create a DataFrame with the ``run_id`` and date ``dt`` of each run."""
    records = [{"run_id": run.run_id, "dt": run.date} for run in runs]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            records, pa.schema({"run_id": pa.string(), "dt": pa.date32()})
        )
    )


def filter_by_runs(df: DataFrame, runs: Sequence[Run]) -> DataFrame:
    """Keep rows from the given runs. Predicate pushdown lets the scan skip row groups from other runs."""
    return (
        df.filter(f"{RUN_ID} IN ({sql_literals(run.run_id for run in runs)})")
        if runs
        else df.limit(0)
    )


def value_by_run(runs: Sequence[Run], values: Iterable[Value]) -> str:
    """Build a SQL expression mapping each run ID to its value. A single run yields a literal that reads no column."""
    literals = [literal(value) for value in values]
    if len(runs) == 1:
        return literals[0]
    when_clauses = (
        f"WHEN {literal(run.run_id)} THEN {value}"
        for run, value in zip(runs, literals, strict=True)
    )
    return f"CASE {RUN_ID} {' '.join(when_clauses)} END"


def summarise_by_source(df: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return the row count, run count and extraction time range for each source table.

    The lowest ``sample_size`` run IDs are included for follow-up.
    """
    run_stats = checkpoint(
        aggregate(
            df,
            [f"{SOURCE_TABLE} AS source_table", f"{RUN_ID} AS run_id"],
            "count(*) AS row_count",
            f"min({EXTRACTED_AT}) AS first_at",
            f"max({EXTRACTED_AT}) AS last_at",
        )
    )
    totals = aggregate(
        run_stats,
        ["source_table"],
        "sum(row_count) AS row_count",
        "count(*) AS run_count",
        "min(first_at) AS first_extracted_at",
        "max(last_at) AS last_extracted_at",
    )
    ranked_runs = run_stats.selectExpr(
        "*", "row_number() OVER (PARTITION BY source_table ORDER BY run_id) AS place"
    )
    samples = aggregate(
        ranked_runs.filter(f"place <= {literal(sample_size)}"),
        ["source_table"],
        "array_join(sort_array(collect_list(run_id)), ',') AS first_run_ids",
    )
    return totals.join(samples, "source_table", "left").select(
        "source_table",
        "row_count",
        "run_count",
        "first_run_ids",
        "first_extracted_at",
        "last_extracted_at",
    )
