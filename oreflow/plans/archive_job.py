"""Raw archive job: export a table or query result to CSV with a manifest, and to an all-string staging table.

::

    <root>/archive/<name>/dt=<date>/<name>_<time>_<run>_<attempt_id>/part-*.csv
    <root>/archive/<name>/dt=<date>/<name>_<time>_<run>_<attempt_id>.json
    <root>/staging/<name>/

Archives are stored outside the lake layers and upload inboxes, so the upload job never ingests them.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.sql import to_ddl, literal
from oreflow.operators.conform import stringify_columns
from oreflow.operators.frames import with_columns
from oreflow.operators.silver import INGESTED_AT
from oreflow.runs import Clock, Run, utc_now
from oreflow.sources.database import Database
from oreflow.storage.files import FileStore, new_attempt_id, path_segment
from oreflow.storage.tables import AppendTable

# Standard CSV that preserves values: quotes are escaped by doubling, and whitespace and backslashes are left as is.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class Archive:
    """A completed archive export."""

    spark: SparkSession
    files: FileStore
    folder: str
    manifest: dict[str, Any]
    staging: AppendTable

    def records(self) -> DataFrame:
        """Read the CSV files. They don't distinguish nulls from empty strings, so both are read as empty strings."""
        reader = self.spark.read.schema(
            to_ddl(dict.fromkeys(self.manifest["columns"], "string"))
        )
        return (
            reader.options(**_CSV_OPTIONS, multiLine=True)
            .csv(self.files.read_uri(self.folder))
            .fillna("")
        )


def run_archive_job(
    spark: SparkSession,
    lake_root: str,
    name: str,
    *,
    table: str | None = None,
    query: str | None = None,
    database: Database | None = None,
    split_column: str | None = None,
    run_id: str | None = None,
    clock: Clock = utc_now,
) -> Archive:
    """Archive the raw result of ``query``, or all of ``table`` if no query is given, with sanitized column names.

    Both resolve against ``database`` (where tables are named schema.table) if given, otherwise Spark's catalog. The
    source is read once into staging, and the CSV is exported from there. A retry with the same run id resumes with the
    original start time: it never stages duplicate rows, and returns a completed archive unchanged.
    """
    run = Run.start(run_id, clock)
    file_store = FileStore(spark, lake_root)
    segment = path_segment(name)
    string_df = stringify_columns(
        _read_source(spark, table, query, database, split_column),
        reserved=[INGESTED_AT],
    )

    staging_uri = file_store.write_uri(f"staging/{segment}")
    staging = AppendTable(spark, staging_uri)
    row_count = staging.append(
        with_columns(string_df, {INGESTED_AT: literal(run.time)}),
        run.run_id,
        run.to_record(),
    )
    run = Run.from_record(staging.notes(run.run_id))

    path_prefix = f"archive/{segment}/dt={run.date}/{segment}_{run.time:%Y%m%dT%H%M%SZ}_{path_segment(run.run_id)}_"
    attempt_id = new_attempt_id()
    if manifest_paths := file_store.find(f"{path_prefix}{'?' * len(attempt_id)}.json"):
        return Archive(
            spark,
            file_store,
            manifest_paths[0].removesuffix(".json"),
            file_store.read_json(manifest_paths[0]),
            staging,
        )

    folder = path_prefix + attempt_id
    # Quote single-column output: an unquoted empty field would be a blank line, which CSV readers skip.
    empty_field_options = (
        {"quoteAll": True} if len(string_df.columns) == 1 else {"emptyValue": ""}
    )
    export_df = staging.read(run.run_id).select(*string_df.columns).fillna("")
    export_df.write.options(**_CSV_OPTIONS, **empty_field_options).csv(
        file_store.write_uri(folder)
    )

    manifest = {
        "run_id": run.run_id,
        "source": {"table": table, "query": query},
        "row_count": row_count,
        "columns": string_df.columns,
        "exported_at": run.time.isoformat(),
        "destinations": {
            "csv": file_store.write_uri(folder),
            "staging_table": staging_uri,
        },
    }
    file_store.create_json(f"{folder}.json", manifest)
    return Archive(spark, file_store, folder, manifest, staging)


def _read_source(
    spark: SparkSession,
    table: str | None,
    query: str | None,
    database: Database | None,
    split_column: str | None,
) -> DataFrame:
    if query:
        return (
            database.read_query(query, split_column) if database else spark.sql(query)
        )
    if not table:
        raise ValueError("Name a table or a query to archive")
    if database is None:
        return spark.table(table)
    schema, separator, table_name = table.partition(".")
    if not separator:
        raise ValueError(f"Name the table as schema.table, not {table!r}")
    return database.read_table(schema, table_name, split_column).rows
