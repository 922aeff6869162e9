"""Incrementally loaded tables. Each load is committed atomically across all the tables it writes to.

::

    <root>/<table>/load=<number>_<token>_<key>/part-*.parquet
    <root>/<commits>/<page>/<number>_<token>_<key>.<append or replace>.json
    <root>/<commits>_by_key/<key>/<number>_<token>_<key>.load

Each load has an idempotency key, such as a run ID, used to detect repeated loads. A load in replace mode supersedes
all earlier ones. The commit log is split into numbered pages, so finding the latest commits lists only the last page.
"""

from collections.abc import Iterator, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from oreflow.functions.sql import quoted
from oreflow.operators.frames import aggregate, observe
from oreflow.storage.files import FileStore, new_attempt_id, path_segment

# A keyed table is compacted once both its load count and its ratio of changed rows to base rows reach these thresholds.
# The ratio prevents small updates from repeatedly rewriting a large table.
COMPACTION_LOAD_THRESHOLD = 16
COMPACTION_RATIO_THRESHOLD = 0.1
COMMITS_PER_PAGE = 200


class ConcurrentWriteError(Exception):
    """Raised when another job committed to the tables after this job read their state. Retry the job."""


class TableGroup:
    """Tables whose loads are committed together through a commit log in ``commits_path``.

    Uses optimistic concurrency control: a commit fails if another load was committed since this one began or, in a
    ``shared`` group, if a full page of loads was. No lock is taken, so two simultaneous commits can go undetected.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: FileStore,
        commits_path: str = "_commits",
        shared: bool = False,
    ) -> None:
        self.spark = spark
        self.files = files
        self.allowed_lag = COMMITS_PER_PAGE if shared else 0
        self._commits = commits_path

    def loads(self, after: int = 0) -> list[str]:
        """Return the visible loads with a sequence number greater than ``after``, oldest first."""
        visible_loads = []
        for load, mode in self._newest_first():
            if number_of(load) <= after:
                break
            visible_loads.append(load)
            if mode == "replace":
                break
        return visible_loads[::-1]

    def find(self, key: str) -> str | None:
        """Return the latest committed load with the given key, if any."""
        marker_paths = self.files.find(
            f"{self._commits}_by_key/{path_segment(key)}/*.load"
        )
        return max(
            filter(
                self.is_committed, (PurePosixPath(path).stem for path in marker_paths)
            ),
            default=None,
        )

    def is_committed(self, load: str) -> bool:
        return any(map(self.files.exists, self._commit_paths(load)))

    def details(self, load: str) -> dict[str, Any]:
        """Return a load's commit metadata."""
        return self.files.read_json(
            next(filter(self.files.exists, self._commit_paths(load)))
        )

    def latest_details(self) -> dict[str, Any]:
        return next((self.details(load) for load, _ in self._newest_first()), {})

    def begin(self, key: str) -> str:
        """Generate the ID for a new load."""
        return f"{self._last_number() + 1:09d}_{new_attempt_id()}_{path_segment(key)}"

    def write(
        self,
        load: str,
        table: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        order: Sequence[str] = (),
        subfolder: str = "",
    ) -> int:
        """Write a load's rows to one table, sorted by ``order`` within each file, and return the row count."""
        observed_df, observation = observe(rows, {"rows": "count(*)"})
        output_df = (
            observed_df.sortWithinPartitions(*partition_by, *order)
            if order
            else observed_df
        )
        output_df.write.partitionBy(*partition_by).parquet(
            self.files.write_uri(f"{table}/load={load}/{subfolder}")
        )
        return observation.get["rows"]

    def commit(
        self,
        load: str,
        metadata: Mapping[str, Any] | None = None,
        replace: bool = False,
    ) -> None:
        """Make all of a load's writes visible. With ``replace``, the load supersedes all earlier loads."""
        if self._last_number() >= number_of(load) + self.allowed_lag:
            raise ConcurrentWriteError(
                f"Another job has written to {self.files.write_uri(self._commits)} meanwhile"
            )
        self.files.create(
            f"{self._commits}_by_key/{load.split('_', 2)[2]}/{load}.load", b""
        )
        append_path, replace_path = self._commit_paths(load)
        self.files.create_json(replace_path if replace else append_path, metadata or {})

    def holds(self, table: str, loads: Sequence[str]) -> bool:
        """Return whether the table has a folder for every given load."""
        return {f"{table}/load={load}" for load in loads} <= set(
            self.files.find(f"{table}/load=*")
        )

    def read(
        self,
        table: str,
        schema: StructType | str,
        loads: Sequence[str],
        partitioned: bool = False,
    ) -> DataFrame:
        """Read the given loads. If they are ``partitioned``, ``schema`` must include their partition columns."""
        reader = self.spark.read.schema(schema)
        folders = [self.files.read_uri(f"{table}/load={load}") for load in loads]
        if not (partitioned and folders):
            return reader.parquet(*folders)
        return (
            reader.option("basePath", self.files.write_uri(table))
            .parquet(*folders)
            .drop("load")
        )

    def _commit_paths(self, load: str) -> list[str]:
        page = number_of(load) // COMMITS_PER_PAGE
        return [
            f"{self._commits}/{page:07d}/{load}.{mode}.json"
            for mode in ("append", "replace")
        ]

    def _newest_first(self) -> Iterator[list[str]]:
        """Yield each commit's load ID and mode, newest first, listing pages lazily."""
        for page in reversed(self.files.find(f"{self._commits}/*")):
            for path in reversed(self.files.find(f"{page}/*.json")):
                yield PurePosixPath(path).stem.rsplit(".", 1)

    def _last_number(self) -> int:
        return next((number_of(load) for load, _ in self._newest_first()), 0)


def number_of(load: str) -> int:
    return int(load.partition("_")[0])


class AppendTable:
    """An append-only table at ``root``. Later loads may add columns, which are null in earlier rows."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._group = TableGroup(spark, FileStore(spark, root))

    def exists(self) -> bool:
        return bool(self._group.latest_details())

    def has(self, key: str) -> bool:
        """Return whether a load with the given key has been committed."""
        return self._group.find(key) is not None

    def notes(self, key: str) -> dict[str, Any]:
        """Return the custom metadata committed by the load with the given key."""
        return self._group.details(self._group.find(key))["notes"]

    def append(
        self, rows: DataFrame, key: str, notes: Mapping[str, Any] | None = None
    ) -> int:
        """Append rows unless a load with this key is already committed. Returns that load's row count."""
        if load := self._group.find(key):
            return self._group.details(load)["row_count"]
        fields = {field.name: field for field in self._schema()}
        for field in rows.schema.toNullable():
            if fields.setdefault(field.name, field).dataType != field.dataType:
                raise TypeError(
                    f"The column {field.name} is stored as {fields[field.name].dataType.simpleString()}"
                )
        load = self._group.begin(key)
        row_count = self._group.write(load, "rows", rows)
        merged_schema = StructType(list(fields.values()))
        self._group.commit(
            load,
            {
                "row_count": row_count,
                "schema": merged_schema.jsonValue(),
                "notes": notes or {},
            },
        )
        return row_count

    def read(self, key: str | None = None) -> DataFrame:
        """Read the whole table, or only the load with the given key."""
        loads = (
            self._group.loads()
            if key is None
            else list(filter(None, [self._group.find(key)]))
        )
        return self._group.read("rows", self._schema(), loads)

    def _schema(self) -> StructType:
        metadata = self._group.latest_details()
        return StructType.fromJson(metadata["schema"]) if metadata else StructType()


class KeyedTable:
    """A merge-on-read table at ``root`` with ``key_columns`` as its primary key.

    Upserts write only the changed rows, and reads merge them with the base load. Once enough changes accumulate,
    the table is compacted into a new base load.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key_columns: Sequence[str],
        compact_after: int = COMPACTION_LOAD_THRESHOLD,
    ) -> None:
        self._group = TableGroup(spark, FileStore(spark, root))
        self._keys = [quoted(column) for column in key_columns]
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self._group.latest_details())

    def has(self, key: str) -> bool:
        """Return whether a load with the given key triggered the last compaction or was committed after it."""
        return self._group.find(key) in self._group.loads()

    def notes(self) -> dict[str, Any]:
        """Return the custom metadata from the latest commit."""
        return self._group.latest_details().get("notes", {})

    def upsert(self, rows: DataFrame, key: str, delete_where: str = "false") -> None:
        """Upsert ``rows``, which must be unique by primary key. Those matching ``delete_where`` are deleted."""
        base_count, change_count = self._store(
            rows, key, delete_where, replace=False, notes={}
        )
        if (
            len(self._group.loads()) >= self._compact_after
            and change_count >= COMPACTION_RATIO_THRESHOLD * base_count
        ):
            self.replace(self.read(), key)

    def replace(
        self, rows: DataFrame, key: str, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Overwrite the table with ``rows`` and record ``notes`` in the same commit."""
        self._store(rows, key, "false", replace=True, notes=notes or {})

    def read(self) -> DataFrame:
        """Read the current rows. The base load isn't shuffled as long as the changes are small enough to broadcast."""
        loads = self._group.loads()
        if not loads:
            raise FileNotFoundError("The table has no committed load")
        schema = StructType.fromJson(self._group.details(loads[-1])["schema"])
        df = self._group.read("rows", schema, loads[:1])
        if loads[1:]:
            changes_df = self._group.read("rows", schema, loads[1:])
            join_condition = expr(
                " AND ".join(f"stored.{key} <=> changed.{key}" for key in self._keys)
            )
            unchanged_df = df.alias("stored").join(
                changes_df.alias("changed"), join_condition, "left_anti"
            )
            latest_df = aggregate(
                changes_df, self._keys, "max_by(struct(*), _load) AS _newest"
            ).select("_newest.*")
            df = unchanged_df.unionByName(latest_df)
        return df.filter("NOT _deleted").drop("_load", "_deleted")

    def _store(
        self,
        rows: DataFrame,
        key: str,
        delete_where: str,
        replace: bool,
        notes: Mapping[str, Any],
    ) -> list[int]:
        """Write and commit a load. Returns the base load's row count and the total row count of all later loads."""
        prev_commit = {} if replace else self._group.latest_details()
        load = self._group.begin(key)
        versioned_df = rows.selectExpr(
            "*", f"'{load}' AS _load", f"({delete_where}) IS TRUE AS _deleted"
        )
        rows_written = self._group.write(load, "rows", versioned_df)
        sizes = (
            [prev_commit["sizes"][0], prev_commit["sizes"][1] + rows_written]
            if prev_commit
            else [rows_written, 0]
        )
        self._group.commit(
            load,
            {"schema": versioned_df.schema.jsonValue(), "sizes": sizes, "notes": notes},
            replace,
        )
        return sizes
