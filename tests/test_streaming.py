"""Tests for the streaming jobs, including failures before and after a micro-batch is committed."""

import os
import time
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oreflow.operators.monitoring import upload_outcomes
from oreflow.plans.upload_job import UploadJob
from oreflow.queries.gold import GOLD_DAILY_SQL
from oreflow.queries.silver import SILVER_FROM_STAGING_SQL
from oreflow.queries.tables import TABLES, table_path
from oreflow.storage.tables import AppendTable, KeyedTable
from oreflow.streaming import logs, orders, uploads
from oreflow.streaming.batches import read_parquet_stream
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_inbox_df,
    stopping_at_commit,
    make_table_df,
    write_files,
    write_parquet,
)


def run_stream_with_failures(spark, tmp_path, folder, name, job, table):
    """Stream a table in three micro-batches, injecting a failure before and after the second commit."""
    source_table = pq.read_table(table_path(folder, name))
    (tmp_path / "arrivals").mkdir()
    for batch_id in range(3):
        pq.write_table(
            source_table.take(list(range(batch_id, source_table.num_rows, 3))),
            tmp_path / "arrivals" / f"{batch_id}.parquet",
        )

    def run_stream():
        stream = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), TABLES[name], files_per_batch=1
        )
        job(stream, table, str(tmp_path / "progress")).awaitTermination()

    for after_commit in (False, True):
        with stopping_at_commit("-1.append", after_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            run_stream()
    run_stream()
    return source_table.to_pylist()


def test_daily_summary(spark, tmp_path, folders, lake_root):
    table = KeyedTable(spark, lake_root, orders.DAILY_KEY)
    run_stream_with_failures(
        spark,
        tmp_path,
        folders["odd"],
        "source_orders",
        orders.maintain_daily_summary,
        table,
    )
    assert_matches_sql(table.read(), GOLD_DAILY_SQL, folders["odd"])


def test_lost_checkpoint_fails_instead_of_duplicating_data(spark, tmp_path, lake_root):
    write_parquet(
        make_table_df(spark, "source_orders", [{"order_date": day("2025-01-01")}]),
        tmp_path / "in" / "a.parquet",
    )
    stream = read_parquet_stream(spark, str(tmp_path / "in"), TABLES["source_orders"])
    table = KeyedTable(spark, lake_root, orders.DAILY_KEY)
    orders.maintain_daily_summary(
        stream, table, str(tmp_path / "progress")
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="would double"):
        orders.maintain_daily_summary(
            stream, table, str(tmp_path / "other progress")
        ).awaitTermination()


def test_processes_new_file_with_old_modification_time(spark, tmp_path, lake_root):
    table = KeyedTable(spark, lake_root, orders.DAILY_KEY)
    order = {"order_date": day("2025-01-01")}
    for name, age_in_days in (("fresh.parquet", 0), ("restored.parquet", 400)):
        write_parquet(
            make_table_df(spark, "source_orders", [order]), tmp_path / "in" / name
        )
        os.utime(tmp_path / "in" / name, (time.time() - age_in_days * 86400,) * 2)
        stream = read_parquet_stream(
            spark, str(tmp_path / "in"), TABLES["source_orders"]
        )
        orders.maintain_daily_summary(
            stream, table, str(tmp_path / "progress")
        ).awaitTermination()
    assert_rows_equal(table.read().select("order_count"), [(2,)])


def test_silver(spark, tmp_path, folders, lake_root):
    table = AppendTable(spark, lake_root)
    run_stream_with_failures(
        spark,
        tmp_path,
        folders["usual"],
        "staged_orders",
        orders.maintain_silver,
        table,
    )
    assert_matches_sql(table.read(), SILVER_FROM_STAGING_SQL, folders["usual"])


def test_rows_are_partially_deduplicated_before_state_store(spark, tmp_path, lake_root):
    write_parquet(
        make_table_df(spark, "staged_orders", [{"id": "1"}] * 30_000),
        tmp_path / "in" / "a.parquet",
    )
    stream = read_parquet_stream(spark, str(tmp_path / "in"), TABLES["staged_orders"])
    table = AppendTable(spark, lake_root)
    query = orders.maintain_silver(stream, table, str(tmp_path / "progress"))
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
    assert_rows_equal(table.read().select("id"), [(1,)])


def test_run_health(spark, tmp_path, folders, lake_root):
    table = KeyedTable(spark, lake_root, logs.RUN_HEALTH_KEY)
    hourly_runs = defaultdict(list)
    for run in run_stream_with_failures(
        spark, tmp_path, folders["odd"], "job_runs", logs.maintain_run_health, table
    ):
        hourly_runs[
            run["pipeline_name"],
            run["started_at"].replace(minute=0, second=0, microsecond=0),
        ].append(run)

    def compute_metrics(runs):
        statuses = [run["status"] for run in runs]
        finished_runs = (run for run in runs if run["ended_at"])
        durations = [
            int(run["ended_at"].timestamp()) - int(run["started_at"].timestamp())
            for run in finished_runs
        ]
        row_totals = (
            sum(run[column] for run in runs)
            for column in ("rows_extracted", "rows_silver")
        )
        return (
            len(runs),
            statuses.count("success"),
            statuses.count("failed"),
            *row_totals,
            max(durations, default=None),
        )

    assert_rows_equal(
        table.read(),
        [(*key, *compute_metrics(runs)) for key, runs in hourly_runs.items()],
    )


def test_upload_state(spark, tmp_path, folders, lake_root):
    table = KeyedTable(spark, lake_root, logs.UPLOAD_STATE_KEY, compact_after=2)
    events_by_version = defaultdict(list)
    for event in run_stream_with_failures(
        spark,
        tmp_path,
        folders["odd"],
        "upload_events",
        logs.maintain_upload_state,
        table,
    ):
        events_by_version[event["source_key"], event["etag"]].append(
            (event["processed_at"], event["status"])
        )

    def compute_state(events):
        success_times = [
            processed_at for processed_at, status in events if status == "success"
        ]
        failure_count = sum(status == "failed" for _, status in events)
        return (
            len(events),
            failure_count,
            bool(success_times),
            min(success_times, default=None),
            max(events)[0],
        )

    assert_rows_equal(
        table.read(),
        [(*key, *compute_state(events)) for key, events in events_by_version.items()],
    )


def test_each_file_version_is_ingested_exactly_once(spark, tmp_path, lake_root):
    job = UploadJob(spark, lake_root)

    def write_batches(name, *batches):
        for index, files in enumerate(batches):
            write_parquet(
                make_inbox_df(spark, files),
                tmp_path / "arrivals" / f"{name}-{index}.parquet",
            )

    def run_stream():
        stream = read_parquet_stream(
            spark, str(tmp_path / "arrivals"), TABLES["upload_objects"]
        )
        uploads.ingest_object_stream(
            job, stream, str(tmp_path / "progress")
        ).awaitTermination()

    initial_files = {"a.csv": b"x,y\n1,\n1,\n", "empty.csv": b""}
    write_batches("first", initial_files, initial_files)
    with stopping_at_commit("uploads/", after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_stream()
    write_batches("second", initial_files, {"a.csv": b"x\n1\n2\n3\n"})
    run_stream()
    assert job.store.read("ledger").count() == 3
    assert_rows_equal(
        upload_outcomes(*map(job.store.read, ("ledger", "quality", "row_store"))).drop(
            "etag"
        ),
        [
            ("a.csv", "success", 2, 1, 1),
            ("a.csv", "success", 3, 3, 0),
            ("empty.csv", "failed", 0, 0, 0),
        ],
    )


def test_watch_folder_ingests_overwritten_file(spark, tmp_path, lake_root):
    job = UploadJob(spark, lake_root)
    inbox = write_files(tmp_path / "inbox", {"a.csv": b"x\n1\n", "empty.csv": b""})
    query = uploads.watch_folder(
        job, inbox, str(tmp_path / "progress"), every="1 second"
    )

    def wait_for_events(count):
        deadline = time.monotonic() + 300
        while job.store.read("ledger").count() < count:
            assert time.monotonic() < deadline and not query.awaitTermination(2)

    try:
        wait_for_events(2)
        write_files(tmp_path, {"draft": b"x\n1\n2\n"})
        (tmp_path / "draft").replace(tmp_path / "inbox" / "a.csv")
        wait_for_events(3)
    finally:
        query.stop()
    events_df = job.store.read("ledger").select("source_key", "row_count")
    assert_rows_equal(events_df, [("a.csv", 1), ("a.csv", 2), ("empty.csv", 0)])
