"""Stages of the table job. Each reads the upstream layer from the lake and commits only validated output.

Stages skip runs they have already completed, which makes every job safe to retry.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oreflow.operators import checks
from oreflow.operators.frames import observe
from oreflow.operators.gold import SUMMARIES, build_gold
from oreflow.operators.history import list_runs
from oreflow.operators.lineage import filter_by_runs, add_lineage_columns
from oreflow.operators.silver import build_silver
from oreflow.plans.steps import Steps
from oreflow.runs import (
    RUN_ID,
    SILVER_PROCESSED_AT,
    SOURCE_TABLE,
    Run,
    split_into_batches,
)
from oreflow.session import run_in_parallel
from oreflow.sources.source import Source
from oreflow.storage.snapshots import Dataset, Lake, Snapshot, get_max_runs_per_batch


def extract(
    lake: Lake, source: Source, run: Run, required_columns: Sequence[str] = ()
) -> Snapshot:
    """Read the full source once and write it as a bronze snapshot with lineage. Fails if the extract is empty."""
    source_name, source_df = source.open()
    checks.require_columns(source_df, required_columns, f"The source {source_name}")
    bronze = lake.bronze(source.dataset)
    (snapshot,) = bronze.stage(add_lineage_columns(source_df, source_name, run), [run])
    if snapshot.row_count == 0:
        raise checks.CheckFailed(f"The extract of {source_name} has no rows")
    bronze.commit([snapshot])
    return snapshot


def import_extracts(bronze: Dataset, extracts_df: DataFrame) -> list[Run]:
    """Import extracts with lineage columns as one bronze snapshot per run, preserving each run's date and id."""
    runs = list_runs(extracts_df)
    existing_run_ids = {snapshot.run.run_id for snapshot in bronze.snapshots()}
    pending_runs = [run for run in runs if run.run_id not in existing_run_ids]
    for batch in split_into_batches(
        pending_runs, get_max_runs_per_batch(extracts_df.columns)
    ):
        bronze.commit(bronze.stage(filter_by_runs(extracts_df, batch), batch))
    return runs


def store_silver(
    silver: Dataset,
    bronze_df: DataFrame,
    runs: Sequence[Run],
    steps: Steps = Steps(),
    unique_rows: bool = False,
) -> list[Snapshot]:
    """Clean the bronze rows for ``runs``, apply user-defined steps, and return each run's committed silver snapshot."""
    snapshots_by_run = {run: silver.of_run(run) for run in runs}
    if pending_runs := [
        run for run, snapshot in snapshots_by_run.items() if snapshot is None
    ]:
        pending_df = (
            bronze_df
            if len(pending_runs) == len(runs)
            else filter_by_runs(bronze_df, pending_runs)
        )
        staged = _stage_silver(
            silver,
            steps.transform(build_silver(pending_df, pending_runs, unique_rows)),
            pending_runs,
        )
        if steps.checks:
            steps.check(silver.read(*staged))
        silver.commit(staged)
        snapshots_by_run |= {snapshot.run: snapshot for snapshot in staged}
    return list(snapshots_by_run.values())


def _stage_silver(
    silver: Dataset, df: DataFrame, runs: Sequence[Run]
) -> list[Snapshot]:
    """Stage silver rows and validate them using metrics observed during the write."""
    checks.require_columns(df, [RUN_ID, SOURCE_TABLE, SILVER_PROCESSED_AT], silver.path)
    metric_exprs = {
        name: checks.null_count(df, name)
        for name in checks.REQUIRED_FIELDS
        if name in df.columns
    }
    metric_exprs["negatives"] = (
        "count_if(try_cast(value AS DOUBLE) < 0)"
        if "value" in df.columns
        else "count(NULL)"
    )
    observed_df, observation = observe(df, metric_exprs)
    staged = silver.stage(observed_df, runs)
    metrics = observation.get
    if negative_count := metrics.pop("negatives"):
        raise checks.CheckFailed(f"{silver.path} has {negative_count} negative values")
    if any(snapshot.row_count == 0 for snapshot in staged):
        raise checks.CheckFailed(f"{silver.path} has a run without rows")
    checks.warn_about_nulls(metrics, silver.path)
    return staged


def store_gold(
    lake: Lake, dataset: str, silver_snapshots: Sequence[Snapshot]
) -> dict[str, list[Snapshot]]:
    """Aggregate silver snapshots into gold and return each summary's snapshots. Empty summaries are also written."""
    runs = [snapshot.run for snapshot in silver_snapshots]
    gold = {name: lake.gold(dataset, name) for name in SUMMARIES}
    existing = {
        name: list(filter(None, map(gold_dataset.of_run, runs)))
        for name, gold_dataset in gold.items()
    }
    if all(len(snapshots) == len(runs) for snapshots in existing.values()):
        return existing

    silver_df = lake.silver(dataset).read(*silver_snapshots)
    summaries = build_gold(silver_df, runs)

    def stage_summary(name: str) -> list[Snapshot]:
        completed_runs = {snapshot.run for snapshot in existing[name]}
        pending_runs = [run for run in runs if run not in completed_runs]
        pending_df = (
            filter_by_runs(summaries[name], pending_runs)
            if completed_runs
            else summaries[name]
        )
        return gold[name].stage(pending_df, pending_runs) if pending_runs else []

    staged = run_in_parallel(lake.spark, stage_summary, gold)
    snapshots = {name: existing[name] + staged[name] for name in gold}
    checks.validate_summaries(
        silver_df, {name: gold[name].read(*snapshots[name]) for name in gold}, runs
    )
    run_in_parallel(lake.spark, lambda name: gold[name].commit(staged[name]), gold)
    return snapshots
