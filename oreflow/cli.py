"""The command line: one subcommand for each job, for a scheduler or ``spark-submit`` to call."""

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.csv import CsvFormat
from oreflow.operators.upload_queue import Scope
from oreflow.operators.upload_rows import select_columns
from oreflow.plans import recovery
from oreflow.plans.analysis import run_sql
from oreflow.plans.archive_job import run_archive_job
from oreflow.plans.incremental import TRACKED_COLUMNS, CurrentState
from oreflow.plans.reports import REPORTS, Stored
from oreflow.plans.table_job import run_table_job
from oreflow.plans.upload_job import UploadJob
from oreflow.queries.tables import TABLES
from oreflow.runs import utc_now
from oreflow.session import build_session, new_scratch_path
from oreflow.sources.database import Database
from oreflow.sources.inbox import FolderInbox
from oreflow.sources.source import Source, Table
from oreflow.storage.files import path_segment
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import AppendTable, KeyedTable
from oreflow.storage.uploads import UploadStore
from oreflow.streaming import logs, orders
from oreflow.streaming.batches import read_parquet_stream
from oreflow.streaming.uploads import watch_folder

Command = Callable[[SparkSession, argparse.Namespace], None]

# Each streaming job, the table whose columns its input has, and the key of its result, if it has one.
STREAMS = {
    "silver": (orders.maintain_silver, "staged_orders", None),
    "gold_daily": (orders.maintain_daily_summary, "source_orders", orders.DAILY_KEY),
    "run_health": (logs.maintain_run_health, "job_runs", logs.RUN_HEALTH_KEY),
    "upload_state": (
        logs.maintain_upload_state,
        "upload_events",
        logs.UPLOAD_STATE_KEY,
    ),
}


def _get_database(spark: SparkSession, args: argparse.Namespace) -> Database | None:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    as_text = {
        name: value if isinstance(value, str) else json.dumps(value)
        for name, value in options.items()
    }
    return (
        Database(spark, args.jdbc_url, as_text, args.connections)
        if args.jdbc_url
        else None
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)


def table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract a table, build its bronze, silver and gold snapshots, and publish them."""
    database = _get_database(spark, args)

    def open_table() -> Table:
        if args.query:
            rows = (
                database.read_query(args.query, args.split_column)
                if database
                else spark.sql(args.query)
            )
            return Table(args.table or args.dataset, rows)
        if database:
            candidates = args.candidates or [args.dataset]
            return database.read_first_match(
                args.schemas, candidates, args.table, args.split_column
            )
        return Table(
            args.table or args.dataset, spark.table(args.table or args.dataset)
        )

    source = Source(args.dataset, open_table, args.unique_rows)
    run = run_table_job(
        spark,
        source,
        args.lake,
        args.run_id,
        zone=args.zone,
        required_columns=args.require,
    )
    print(f"Published run {run.run_id}")


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive a table or query as CSV with a manifest, and append it to a staging table."""
    source = {
        "table": args.table,
        "query": args.query,
        "database": _get_database(spark, args),
    }
    done = run_archive_job(
        spark,
        args.lake,
        args.dataset,
        **source,
        split_column=args.split_column,
        run_id=args.run_id,
    )
    print(json.dumps(done.manifest, indent=2))


def uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pending CSV files of an inbox folder."""
    scope = Scope(args.prefix, anywhere=not args.prefix_only)
    csv = CsvFormat(args.separator, args.encoding)
    job = UploadJob(spark, args.lake, scope=scope, csv=csv)
    inbox = FolderInbox(spark, args.inbox, listing=args.inventory, verify=args.verify)
    if args.watch:
        watch_folder(
            job, inbox, new_scratch_path(spark, "watch"), args.watch
        ).awaitTermination()
    elif args.drain:
        print(
            "Runs needed to drain the backlog:",
            len(job.drain(inbox, args.drain, args.run_id)),
        )
    elif run := job.run(inbox, args.run_id, args.file_limit):
        print(f"Finished run {run.run_id}")
        job.store.read("ledger", run.run_id).groupBy("status").count().show()
    else:
        print("No upload is pending")


def read_uploads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read stored uploads of any layout as one table with the given columns."""
    silver = UploadStore(Lake(spark, args.lake)).silver
    if args.run_id is not None:
        rows = silver.of_run(args.run_id)
    else:
        rows = silver.latest(args.date) if args.latest or args.date else silver.all()
    columns = {
        name: sql_type or "string"
        for name, _, sql_type in (each.partition(":") for each in args.columns)
    }
    _output_result(select_columns(rows, columns, args.require), args)


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the lake's newest whole run to the serving tables."""
    print(
        "Rows added:",
        json.dumps(recovery.publish(Lake(spark, args.lake), args.dataset)),
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the content of the serving tables by the lake's newest whole run."""
    print(
        "Rows served:",
        json.dumps(recovery.rebuild_serving(Lake(spark, args.lake), args.dataset)),
    )


def rebuild_rows(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the content of the uploads' JSON row store by what silver holds."""
    print("Rows stored:", recovery.rebuild_row_store(Lake(spark, args.lake)))


def reprocess(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a date's bronze snapshot again, with missing amounts as 0, under a new run id."""
    snapshot = recovery.reprocess(Lake(spark, args.lake), args.dataset, args.date)
    print(
        f"Stored {snapshot.row_count} rows as run {snapshot.run.run_id}"
        if snapshot
        else "That date has no run"
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build silver and gold for every stored bronze run."""
    lake = Lake(spark, args.lake)
    recovery.backfill(lake, args.dataset)
    _output_result(recovery.build_backfill_report(lake, args.dataset), args)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge new bronze snapshots into a table with the current state of each key."""
    lake = Lake(spark, args.lake)
    state = CurrentState(
        spark,
        lake.files.write_uri(f"state/{path_segment(args.dataset)}"),
        args.key,
        args.columns,
    )
    state.merge_snapshots(lake.bronze(args.dataset))
    _output_result(state.read(), args)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that arrive in a folder."""
    job, shaped_like, key = STREAMS[args.name]
    root = f"{args.lake}/streams/{args.name}"
    target = KeyedTable(spark, root, key) if key else AppendTable(spark, root)
    arrivals = read_parquet_stream(spark, args.arrivals, TABLES[shaped_like])
    job(arrivals, target, f"{root}/_progress", args.every).awaitTermination()
    _output_result(target.read(), args)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show a sales report, monitoring report or audit."""
    stored = Stored(
        Lake(spark, args.lake), args.now or utc_now(), args.dataset, args.inbox
    )
    _output_result(REPORTS[args.name](stored), args)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on the served tables and the logs."""
    _output_result(run_sql(Lake(spark, args.lake), args.dataset, args.statement), args)


def _build_parser() -> argparse.ArgumentParser:
    dataset = argparse.ArgumentParser(add_help=False)
    dataset.add_argument(
        "--dataset", required=True, help="the source's name in the lake"
    )

    restartable = argparse.ArgumentParser(add_help=False)
    restartable.add_argument(
        "--run-id", help="give the same id again to finish a stopped run"
    )

    source = argparse.ArgumentParser(add_help=False)
    source.add_argument(
        "--table", help="a table of the database or, without one, of Spark's catalog"
    )
    source.add_argument("--query", help="a query to read in place of the whole table")
    source.add_argument(
        "--split-column", help="a whole-number column whose ranges are read in parallel"
    )
    source.add_argument("--jdbc-url")
    source.add_argument(
        "--jdbc-options",
        type=Path,
        help="a JSON file with options such as user and password",
    )
    source.add_argument(
        "--connections",
        type=int,
        default=8,
        help="the most connections to read on at once",
    )

    result = argparse.ArgumentParser(add_help=False)
    result.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )
    result.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --output",
    )

    parser = argparse.ArgumentParser(
        prog="oreflow", description="Bronze, silver and gold data jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        purpose = command.__doc__
        added = subparsers.add_parser(
            command.__name__, help=purpose, description=purpose, parents=parents
        )
        added.add_argument(
            "--lake", required=True, help="the lake's root folder or URI"
        )
        added.set_defaults(command=command)
        return added

    options = add(table, dataset, source, restartable)
    options.add_argument(
        "--schemas",
        nargs="+",
        default=["public"],
        help="database schemas to search, in order",
    )
    options.add_argument(
        "--candidates", nargs="+", help="table names to try, in order, without --table"
    )
    options.add_argument(
        "--unique-rows", action="store_true", help="the table has a primary key"
    )
    options.add_argument(
        "--require",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="fail if the table lacks one",
    )
    options.add_argument(
        "--zone", default="UTC", help="the time zone that dates the run"
    )

    add(archive, dataset, source, restartable)

    options = add(uploads, restartable)
    options.add_argument(
        "--inbox", required=True, help="the folder that files are uploaded to"
    )
    options.add_argument(
        "--inventory",
        help="a Parquet listing of the inbox to use in place of listing it",
    )
    options.add_argument(
        "--verify",
        action="store_true",
        help="hash every file, even if its size and time are known",
    )
    options.add_argument(
        "--prefix", default=Scope().prefix, help="files under it go first"
    )
    options.add_argument(
        "--prefix-only", action="store_true", help="take no files from elsewhere"
    )
    options.add_argument("--separator", default=CsvFormat().separator)
    options.add_argument("--encoding", default=CsvFormat().encoding)
    pace = options.add_mutually_exclusive_group()
    pace.add_argument(
        "--file-limit", type=int, metavar="FILES", help="load at most that many files"
    )
    pace.add_argument(
        "--drain", type=int, metavar="FILES", help="try all files, in runs of that many"
    )
    pace.add_argument(
        "--watch",
        metavar="INTERVAL",
        help='keep loading new files, say every "5 minutes"',
    )

    options = add(read_uploads, result)
    options.add_argument(
        "columns",
        nargs="+",
        metavar="NAME[:TYPE]",
        help="such as order_id:bigint region",
    )
    options.add_argument(
        "--require",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="take only files that have these",
    )
    snapshot = options.add_mutually_exclusive_group()
    snapshot.add_argument(
        "--latest",
        action="store_true",
        help="read only the newest snapshot, not all of them",
    )
    snapshot.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        help="read the newest snapshot of that date",
    )
    snapshot.add_argument("--run-id", help="read the snapshot of that run")

    add(publish, dataset)
    add(rebuild, dataset)
    add(rebuild_rows)
    add(reprocess, dataset).add_argument(
        "--date", type=dt.date.fromisoformat, help="by default yesterday"
    )
    add(backfill, dataset, result)
    add(sql, dataset, result).add_argument("statement")

    options = add(merge, dataset, result)
    options.add_argument("--key", default="id")
    options.add_argument(
        "--columns",
        nargs="+",
        default=TRACKED_COLUMNS,
        help="the columns whose state is kept",
    )

    options = add(stream, result)
    options.add_argument("name", choices=STREAMS)
    options.add_argument(
        "--arrivals", required=True, help="the folder that new files appear in"
    )
    options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running; without it, stop when all has been read",
    )

    options = add(report, result)
    options.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    options.add_argument("--dataset", help="needed for the reports on one source")
    options.add_argument(
        "--inbox", help="needed for the reports on pending and stuck uploads"
    )
    options.add_argument(
        "--now", type=dt.datetime.fromisoformat, help="the time to report for"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the command that the arguments name, in ``spark`` or else in a new session."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    args.command(spark or build_session(), args)
