"""Table job: load a source into bronze, silver and gold snapshots, then publish to the serving tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from oreflow.plans import stages
from oreflow.plans.steps import Steps
from oreflow.runs import Clock, Run, utc_now
from oreflow.sources.source import Source
from oreflow.storage.run_log import RowCounts, RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake, Snapshot


def run_table_job(
    spark: SparkSession,
    source: Source,
    lake_root: str,
    run_id: str | None = None,
    clock: Clock = utc_now,
    *,
    zone: str = "UTC",
    steps: Steps = Steps(),
    required_columns: Sequence[str] = (),
) -> Run:
    """Extract, clean, aggregate and publish a source, logging the outcome under the job name ``sync_<dataset>``.

    Raises ``CheckFailed`` on an empty extract, missing columns, negative silver values or invalid summaries, leaving
    the serving tables on the previous run. A retry with the same run id resumes after the last completed stage, using
    the original run time and date. ``zone`` is the time zone that determines a new run's date.
    """
    lake = Lake(spark, lake_root)
    run = Run.start(run_id, clock, zone)
    with RunLog(lake).recording(
        f"sync_{source.dataset}", [run.run_id], clock
    ) as counts:
        existing_snapshot = lake.bronze(source.dataset).find(run_id) if run_id else None
        bronze_snapshot = existing_snapshot or stages.extract(
            lake, source, run, required_columns
        )
        build_silver_and_gold(
            lake, source.dataset, [bronze_snapshot], counts, steps, source.unique_rows
        )
        tables = lake.read_bundle(source.dataset, [bronze_snapshot.run])
        Serving(lake, source.dataset).publish([bronze_snapshot.run], tables)
        steps.deliver(tables["silver"], bronze_snapshot.run)
    return bronze_snapshot.run


def build_silver_and_gold(
    lake: Lake,
    dataset: str,
    bronze_snapshots: Sequence[Snapshot],
    counts: Mapping[str, RowCounts],
    steps: Steps = Steps(),
    unique_rows: bool = False,
) -> None:
    """Build silver and gold from bronze snapshots, recording row counts in ``counts`` as each stage completes."""

    def record_row_counts(table: str, snapshots: Sequence[Snapshot]) -> None:
        for snapshot in snapshots:
            counts[snapshot.run.run_id][table] = snapshot.row_count

    record_row_counts("bronze", bronze_snapshots)
    runs = [snapshot.run for snapshot in bronze_snapshots]
    silver_snapshots = stages.store_silver(
        lake.silver(dataset),
        lake.bronze(dataset).read(*bronze_snapshots),
        runs,
        steps,
        unique_rows,
    )
    record_row_counts("silver", silver_snapshots)
    for summary_name, snapshots in stages.store_gold(
        lake, dataset, silver_snapshots
    ).items():
        record_row_counts(summary_name, snapshots)
