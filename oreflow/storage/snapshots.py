"""Data lake storage: one immutable snapshot per dataset per run.

::

    <root>/<layer>/<dataset>/dt=<date>/run_id=<run>/attempt=<token>/part-*.parquet
    <root>/<layer>/<dataset>/dt=<date>/run_id=<run>/_manifest.json

The manifest is written last and identifies the successful attempt. A run without a manifest is invisible to readers.
"""

import datetime as dt
import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oreflow.functions.sql import literal
from oreflow.operators.frames import empty_frame, observe, union_all, with_columns
from oreflow.operators.gold import SUMMARIES
from oreflow.operators.lineage import value_by_run
from oreflow.runs import RUN_ID, MAX_RUNS_PER_BATCH, Run
from oreflow.storage.files import FileStore, new_attempt_id, path_segment

MANIFEST = "_manifest.json"
PARTITION_COLUMNS = ("dt", "run_id", "attempt")


@dataclass(frozen=True)
class Snapshot:
    """Location and metadata of the dataset version written by one run."""

    run: Run
    folder: str
    schema: StructType
    row_count: int
    file_count: int


def get_max_runs_per_batch(columns: Iterable[str]) -> int:
    """Return the maximum number of runs per write, which is 1 if a column name collides with a partition column."""
    return (
        1
        if any(name.lower() in PARTITION_COLUMNS for name in columns)
        else MAX_RUNS_PER_BATCH
    )


class Dataset:
    """All snapshots of one dataset in one layer. ``columns`` is the schema used when a read finds no snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileStore,
        path: str,
        columns: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._files = files
        self._columns = columns or {RUN_ID: "string"}

    def stage(self, df: DataFrame, runs: Sequence[Run]) -> list[Snapshot]:
        """Write the rows of ``runs`` in a single pass without a shuffle. They are not visible until ``commit``."""
        if len(runs) > get_max_runs_per_batch(df.columns):
            raise ValueError(f"Can't write {len(runs)} runs of {self.path} at once")
        if committed_run_ids := [
            run.run_id for run in runs if self._files.exists(self._manifest(run))
        ]:
            raise FileExistsError(
                f"{self.path} already has the runs {', '.join(committed_run_ids)}"
            )
        attempt_id = new_attempt_id()
        folders = [f"{self._run_folder(run)}/attempt={attempt_id}" for run in runs]
        if len(runs) == 1:
            observed_df, observation = observe(df, {"0": "count(*)"})
            observed_df.write.parquet(self._files.write_uri(folders[0]))
        else:
            count_exprs = {
                str(index): f"count_if({RUN_ID} = {literal(run.run_id)})"
                for index, run in enumerate(runs)
            }
            observed_df, observation = observe(df, count_exprs)
            partition_exprs = {
                "dt": value_by_run(runs, (run.date.isoformat() for run in runs)),
                "run_id": value_by_run(
                    runs, (path_segment(run.run_id) for run in runs)
                ),
                "attempt": literal(attempt_id),
            }
            writer = with_columns(observed_df, partition_exprs).write.partitionBy(
                *PARTITION_COLUMNS
            )
            writer.parquet(self._files.write_uri(self.path), mode="append")
        row_counts = observation.get
        return [
            Snapshot(
                run, folder, df.schema, row_counts[str(index)], self._file_count(folder)
            )
            for index, (run, folder) in enumerate(zip(runs, folders, strict=True))
        ]

    def commit(self, snapshots: Iterable[Snapshot]) -> None:
        """Make staged snapshots visible. Raises ``FileExistsError`` if a run is already committed."""
        for snapshot in snapshots:
            manifest = {
                **snapshot.run.to_record(),
                "attempt": snapshot.folder.rpartition("=")[2],
                "row_count": snapshot.row_count,
                "file_count": snapshot.file_count,
                "schema": snapshot.schema.jsonValue(),
            }
            self._files.create_json(self._manifest(snapshot.run), manifest)

    def write(self, df: DataFrame, run: Run) -> Snapshot:
        """Stage and commit one run's rows."""
        (snapshot,) = self.stage(df, [run])
        self.commit([snapshot])
        return snapshot

    def dates(self) -> list[dt.date]:
        """Return the dates that have a snapshot, newest first."""
        manifest_paths = self._files.find(f"{self.path}/dt=*/run_id=*/{MANIFEST}")
        return sorted(
            {_parse_partition_date(path.split("/")[-3]) for path in manifest_paths},
            reverse=True,
        )

    def snapshots(self, date: dt.date | None = None) -> list[Snapshot]:
        """Return snapshots oldest first, optionally filtered by date."""
        return self._load(f"{self.path}/dt={date or '*'}/run_id=*/{MANIFEST}")

    def newest_first(self) -> Iterator[Snapshot]:
        """Yield all snapshots newest first, loading each date partition lazily."""
        for folder in reversed(self._files.find(f"{self.path}/dt=????-??-??")):
            yield from reversed(self.snapshots(_parse_partition_date(folder)))

    def latest(self, date: dt.date | None = None) -> Snapshot | None:
        """Return the latest snapshot, optionally restricted to an exact date."""
        return next(
            reversed(self.snapshots(date)) if date else self.newest_first(), None
        )

    def find(self, run_id: str) -> Snapshot | None:
        """Look up a snapshot by run ID across all dates. Returns ``None`` if the ID is empty or not found."""
        matches = (
            self._load(f"{self.path}/dt=*/run_id={path_segment(run_id)}/{MANIFEST}")
            if run_id
            else []
        )
        return matches[-1] if matches else None

    def of_run(self, run: Run) -> Snapshot | None:
        """Return a run's snapshot. Unlike ``find``, this checks only the run's date partition."""
        return next(iter(self._load(self._manifest(run))), None)

    def read(self, *snapshots: Snapshot | None) -> DataFrame:
        """Union snapshots by column name, skipping ``None``. Raises ``OSError`` on a file count mismatch."""
        folders_by_schema = defaultdict(list)
        for snapshot in filter(None, snapshots):
            if (num_files := self._file_count(snapshot.folder)) != snapshot.file_count:
                raise OSError(
                    f"{self._files.write_uri(snapshot.folder)} has {num_files} of {snapshot.file_count} files"
                )
            folders_by_schema[snapshot.schema] += (
                [self._files.read_uri(snapshot.folder)] if num_files else []
            )
        if not folders_by_schema:
            return empty_frame(self.spark, self._columns)
        return union_all(
            self.spark.read.schema(schema).parquet(*uris)
            for schema, uris in folders_by_schema.items()
        )

    def read_dated(self, *snapshots: Snapshot | None) -> DataFrame:
        """Read snapshots as ``read`` does, adding each snapshot's date as the ``dt`` column."""
        by_date = itertools.groupby(
            filter(None, snapshots), lambda snapshot: snapshot.run.date
        )
        dated_dfs = [
            with_columns(self.read(*group), {"dt": literal(date)})
            for date, group in by_date
        ]
        return (
            union_all(dated_dfs)
            if dated_dfs
            else empty_frame(self.spark, {**self._columns, "dt": "date"})
        )

    def _run_folder(self, run: Run) -> str:
        return f"{self.path}/dt={run.date}/run_id={path_segment(run.run_id)}"

    def _manifest(self, run: Run) -> str:
        return f"{self._run_folder(run)}/{MANIFEST}"

    def _file_count(self, folder: str) -> int:
        return self._files.count(f"{folder}/*.parquet")

    def _load(self, pattern: str) -> list[Snapshot]:
        snapshots = []
        for path in self._files.find(pattern):
            manifest = self._files.read_json(path)
            run = Run.from_record(manifest)
            schema = StructType.fromJson(manifest["schema"])
            folder = f"{self._run_folder(run)}/attempt={manifest['attempt']}"
            snapshots.append(
                Snapshot(
                    run, folder, schema, manifest["row_count"], manifest["file_count"]
                )
            )
        return sorted(snapshots, key=lambda snapshot: snapshot.run)


def _parse_partition_date(folder: str) -> dt.date:
    return dt.date.fromisoformat(folder.rpartition("dt=")[2])


class Lake:
    """The bronze, silver and gold datasets under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.files = FileStore(spark, root)

    def bronze(self, dataset: str, columns: Mapping[str, str] | None = None) -> Dataset:
        return Dataset(
            self.spark, self.files, f"bronze/{path_segment(dataset)}", columns
        )

    def silver(self, dataset: str, columns: Mapping[str, str] | None = None) -> Dataset:
        return Dataset(
            self.spark, self.files, f"silver/{path_segment(dataset)}", columns
        )

    def gold(self, dataset: str, summary: str) -> Dataset:
        return Dataset(
            self.spark,
            self.files,
            f"gold/{path_segment(dataset)}_{summary}",
            SUMMARIES[summary].columns,
        )

    def bundle(self, dataset: str) -> dict[str, Dataset]:
        """Return a source's silver dataset and six gold summaries, keyed by serving table name."""
        return {"silver": self.silver(dataset)} | {
            name: self.gold(dataset, name) for name in SUMMARIES
        }

    def latest_whole_run(self, dataset: str) -> Run | None:
        """Return the latest run with silver and all six summaries committed, skipping newer incomplete runs."""
        silver, *summaries = self.bundle(dataset).values()
        runs = (snapshot.run for snapshot in silver.newest_first())
        return next(
            (run for run in runs if all(summary.of_run(run) for summary in summaries)),
            None,
        )

    def read_bundle(self, dataset: str, runs: Sequence[Run]) -> dict[str, DataFrame]:
        """Read silver and the six summaries for exactly these runs, giving readers a consistent view."""
        tables = {}
        for name, table in self.bundle(dataset).items():
            snapshots = [table.of_run(run) for run in runs]
            if None in snapshots:
                raise FileNotFoundError(
                    f"{table.path} lacks the run {runs[snapshots.index(None)].run_id}"
                )
            tables[name] = table.read(*snapshots)
        return tables
