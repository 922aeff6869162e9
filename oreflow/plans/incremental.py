"""Jobs that update stored tables incrementally instead of rebuilding them."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from oreflow.operators import history
from oreflow.operators.frames import checkpoint_and_measure, empty_frame
from oreflow.operators.inventory import LOCATION_COLUMNS
from oreflow.runs import MAX_RUNS_PER_BATCH, Run, split_into_batches
from oreflow.storage.files import new_attempt_id
from oreflow.storage.snapshots import Dataset
from oreflow.storage.tables import KeyedTable

TRACKED_COLUMNS = ("created_at", "status", "value", "order_date")


class CurrentState:
    """A table holding the latest known state of each ``key`` across all merged full extracts.

    Merged runs are recorded in the same commit as the data, so merges are idempotent. A full extract touches nearly
    every key, so each merge rewrites the entire table.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str = "id",
        columns: Sequence[str] = TRACKED_COLUMNS,
    ) -> None:
        self._table = KeyedTable(spark, root, [key])
        self._key = key
        self._columns = columns

    def merge_extracts(self, extracts_df: DataFrame) -> None:
        """Merge the runs in a DataFrame of extracts with lineage columns."""
        self._merge(history.list_runs(extracts_df), lambda runs: extracts_df)
        if not self._table.exists():
            placeholder_run = Run.start()
            self._table.replace(
                history.merge_runs(
                    None,
                    extracts_df,
                    [placeholder_run],
                    placeholder_run,
                    self._key,
                    self._columns,
                ),
                "empty",
            )

    def merge_snapshots(self, bronze: Dataset) -> None:
        """Merge a dataset's snapshots, reading only those that have not been merged yet."""
        snapshots_by_run = {snapshot.run: snapshot for snapshot in bronze.snapshots()}
        self._merge(
            snapshots_by_run, lambda runs: bronze.read(*map(snapshots_by_run.get, runs))
        )

    def read(self) -> DataFrame:
        """Return one row per key with its tracked columns, first and last run, run count and deletion flag."""
        return self._table.read().drop("_first_run_at", "_last_run_at")

    def _merge(
        self, runs: Iterable[Run], read_batch: Callable[[Sequence[Run]], DataFrame]
    ) -> None:
        merged_runs = [
            Run.from_record(record) for record in self._table.notes().get("runs", [])
        ]
        merged_run_ids = {run.run_id for run in merged_runs}
        for batch in split_into_batches(
            [run for run in runs if run.run_id not in merged_run_ids],
            MAX_RUNS_PER_BATCH,
        ):
            state_df = self._table.read() if merged_runs else None
            merged_runs += batch
            merged_df = history.merge_runs(
                state_df,
                read_batch(batch),
                batch,
                max(merged_runs),
                self._key,
                self._columns,
            )
            self._table.replace(
                merged_df,
                batch[-1].run_id,
                {"runs": [run.to_record() for run in merged_runs]},
            )


def update_daily_table(daily_df: DataFrame, table_root: str) -> DataFrame:
    """Sync the stored daily table with a new daily summary, writing only the days that changed.

    Returns the diff for each day. Reapplying the same summary writes nothing.
    """
    spark = daily_df.sparkSession
    table = KeyedTable(spark, table_root, ["order_date"])
    existing_df = (
        table.read()
        if table.exists()
        else empty_frame(spark, history.DAILY_METRIC_COLUMNS)
    )
    is_changed = "change_type != 'unchanged' OR total_revenue != previous_revenue"
    diff_df, counts = checkpoint_and_measure(
        history.diff_daily_summaries(existing_df, daily_df),
        {"days": f"count_if({is_changed})"},
    )
    if counts["days"] or not table.exists():
        table.upsert(
            diff_df.filter(is_changed).select(*history.DAILY_METRIC_COLUMNS),
            new_attempt_id(),
            "order_count IS NULL",
        )
    return diff_df


def update_catalog(entries_df: DataFrame, table_root: str) -> DataFrame:
    """Upsert new and changed entries into the object catalog, keyed by location, and return the updated catalog."""
    table = KeyedTable(entries_df.sparkSession, table_root, LOCATION_COLUMNS)
    if table.exists():
        is_unchanged = expr(
            " AND ".join(
                f"listed.{name} <=> stored.{name}" for name in entries_df.columns
            )
        )
        entries_df = entries_df.alias("listed").join(
            table.read().alias("stored"), is_unchanged, "left_anti"
        )
    table.upsert(entries_df, new_attempt_id())
    return table.read()
