"""Jobs that read only from the lake: publishing, rebuilding serving tables, reprocessing and backfilling."""

import datetime as dt
import itertools
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame

from oreflow.functions.numbers import money_sum
from oreflow.functions.sql import literal
from oreflow.operators.frames import aggregate, union_all, with_columns
from oreflow.operators.lineage import build_runs_table
from oreflow.operators.upload_rows import row_store_rows
from oreflow.plans import stages
from oreflow.plans.steps import Steps
from oreflow.plans.table_job import build_silver_and_gold
from oreflow.runs import RUN_ID, Clock, Run, split_into_batches, new_run_id, utc_now
from oreflow.storage.run_log import COUNT_COLUMNS, RowCounts, RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake, Snapshot, get_max_runs_per_batch
from oreflow.storage.uploads import UploadStore

# Small runs are batched up to roughly this many rows. A large run gets its own batch, which produces larger files and
# loses less work if the job is interrupted.
MAX_ROWS_PER_BATCH = 200_000_000


def publish(
    lake: Lake, dataset: str, run: Run | None = None, clock: Clock = utc_now
) -> RowCounts:
    """Append a run's silver and gold data to the serving tables, defaulting to the latest complete run.

    Earlier runs are retained, and republishing a run adds no rows. The load is logged under the published run's id.
    Returns the number of rows added to each table.
    """
    run = run or lake.latest_whole_run(dataset)
    log_run_id = run.run_id if run else new_run_id()
    with RunLog(lake).recording(f"publish_{dataset}", [log_run_id], clock) as counts:
        counts[log_run_id] |= _publish_run(lake, dataset, run, replace=False)
    return counts[log_run_id]


def rebuild_serving(lake: Lake, dataset: str, clock: Clock = utc_now) -> RowCounts:
    """Overwrite the serving tables with the lake's latest complete run, without reading their existing data."""
    log_run_id = new_run_id()
    with RunLog(lake).recording(f"rebuild_{dataset}", [log_run_id], clock) as counts:
        counts[log_run_id] |= _publish_run(
            lake, dataset, lake.latest_whole_run(dataset), replace=True
        )
    return counts[log_run_id]


def rebuild_row_store(lake: Lake, clock: Clock = utc_now) -> int:
    """Rebuild the JSON row store for uploads from silver, and return the row count.

    Rows keep their original run id. Neither the inbox nor the existing row store is read, and no other table changes.
    """
    log_run_id = new_run_id()
    with RunLog(lake).recording("rebuild_row_store", [log_run_id], clock) as counts:
        counts[log_run_id]["silver"] = UploadStore(lake).replace_row_store(
            row_store_rows
        )
    return counts[log_run_id]["silver"]


def _publish_run(lake: Lake, dataset: str, run: Run | None, replace: bool) -> RowCounts:
    if run is None:
        raise FileNotFoundError(f"No run of {dataset} has silver and all six summaries")
    return Serving(lake, dataset).publish(
        [run], lake.read_bundle(dataset, [run]), replace
    )


def zero_missing_values(silver: DataFrame) -> DataFrame:
    """Fill nulls in ``value`` with 0 if the column exists. This is the default reprocessing transform."""
    return with_columns(
        silver, {"value": "coalesce(value, 0)"} if "value" in silver.columns else {}
    )


def reprocess(
    lake: Lake,
    dataset: str,
    run_date: dt.date | None = None,
    steps: Steps = Steps(transforms=[zero_missing_values]),
    clock: Clock = utc_now,
    zone: str = "UTC",
) -> Snapshot | None:
    """Reprocess the latest bronze snapshot for ``run_date`` (default: yesterday) into silver under a new run id.

    Returns the new silver snapshot, or ``None`` if the date has no run. Existing snapshots are not modified.
    """
    run = Run.start(clock=clock, zone=zone)
    bronze = lake.bronze(dataset)
    if (
        bronze_snapshot := bronze.latest(run_date or run.date - dt.timedelta(days=1))
    ) is None:
        return None
    with RunLog(lake).recording(f"reprocess_{dataset}", [run.run_id], clock) as counts:
        bronze_df = with_columns(
            bronze.read(bronze_snapshot), {RUN_ID: literal(run.run_id)}
        )
        (silver_snapshot,) = stages.store_silver(
            lake.silver(dataset), bronze_df, [run], steps
        )
        counts[run.run_id] |= {
            "bronze": bronze_snapshot.row_count,
            "silver": silver_snapshot.row_count,
        }
        if steps.sinks:
            steps.deliver(lake.silver(dataset).read(silver_snapshot), run)
    return silver_snapshot


def backfill(
    lake: Lake,
    dataset: str,
    runs: Sequence[Run] | None = None,
    steps: Steps = Steps(),
    clock: Clock = utc_now,
) -> None:
    """Build silver and gold for the stored bronze ``runs`` (default: all), preserving each run's date and id.

    Small runs are batched, but their data stays separate. A run is logged as successful once its snapshots are
    complete; a retry skips those runs and finishes the rest. Existing snapshots are kept.
    """
    completed_run_ids = {
        row.run_id
        for row in _read_successful_backfills(lake, dataset).select("run_id").collect()
    }
    bronze_snapshots = lake.bronze(dataset).snapshots()
    pending = [
        s
        for s in bronze_snapshots
        if s.run.run_id not in completed_run_ids and (runs is None or s.run in runs)
    ]
    # User-defined steps expect rows from a single run, so they disable batching.
    for batch in (
        _batch_snapshots_by_schema(pending)
        if steps == Steps()
        else split_into_batches(pending, 1)
    ):
        with RunLog(lake).recording(
            f"backfill_{dataset}", (s.run.run_id for s in batch), clock
        ) as counts:
            build_silver_and_gold(lake, dataset, batch, counts, steps)
            if steps.sinks:
                steps.deliver(
                    lake.read_bundle(dataset, [batch[0].run])["silver"], batch[0].run
                )


def build_backfill_report(lake: Lake, dataset: str) -> DataFrame:
    """Return the log entry for each backfilled run, with its run date and the total revenue from its daily summary."""
    daily_dataset = lake.gold(dataset, "daily")
    snapshots = daily_dataset.snapshots()
    daily_revenue_df = daily_dataset.read(*snapshots).selectExpr(
        f"{RUN_ID} AS run_id", "total_revenue"
    )
    totals_df = aggregate(
        union_all(
            [
                build_runs_table(lake.spark, (snapshot.run for snapshot in snapshots)),
                daily_revenue_df,
            ]
        ),
        ["run_id"],
        "max(dt) AS dt",
        f"coalesce({money_sum('total_revenue')}, 0) AS dated_revenue",
    )
    report_df = _read_successful_backfills(lake, dataset).join(totals_df, "run_id")
    return report_df.select(
        "run_id", "dt", "status", *COUNT_COLUMNS.values(), "dated_revenue"
    )


def _read_successful_backfills(lake: Lake, dataset: str) -> DataFrame:
    return (
        RunLog(lake)
        .read()
        .filter(
            f"pipeline_name = {literal(f'backfill_{dataset}')} AND status = 'success'"
        )
    )


def _batch_snapshots_by_schema(
    snapshots: Sequence[Snapshot],
) -> Iterator[Sequence[Snapshot]]:
    """Yield batches of consecutive snapshots with the same schema, since the schema determines which rules apply."""
    for schema, group in itertools.groupby(snapshots, lambda snapshot: snapshot.schema):
        schema_group = list(group)
        max_row_count = max(snapshot.row_count for snapshot in schema_group)
        yield from split_into_batches(
            schema_group,
            min(
                MAX_ROWS_PER_BATCH // (max_row_count + 1),
                get_max_runs_per_batch(schema.names),
            )
            or 1,
        )
