"""Tests for the upload job: file versions, retries, failure recovery and user-defined steps."""

import hashlib
import json
import os
from pathlib import Path
from unittest import mock

import pytest

from oreflow.operators.checks import CheckFailed
from oreflow.operators.frames import with_columns
from oreflow.operators.monitoring import reconcile_uploads
from oreflow.operators.upload_queue import Scope
from oreflow.operators.upload_rows import (
    file_version_to_table,
    cell_expr,
    select_columns,
)
from oreflow.plans.analysis import run_sql
from oreflow.plans.recovery import rebuild_row_store
from oreflow.plans.steps import Steps
from oreflow.plans.upload_job import UploadJob
from oreflow.sources.inbox import CONTENT_WAS_READ, FolderInbox, TableInbox
from oreflow.storage.files import FileStore
from oreflow.storage.run_log import RunLog
from oreflow.storage.tables import ConcurrentWriteError
from tests.long_history import seed_run_history
from tests.support import (
    Stopped,
    assert_rows_equal,
    day,
    make_inbox_df,
    collect_rows,
    stopping_at_commit,
    utc,
    write_files,
)

STOCK_CSV = (
    b"SKU,On Hand,Checked?,Serial\n a ,1,true,1\na,01,true,1\n,,,\nb,2.5,NA,"
    + b"9" * 30
    + b"\n"
)
# Synthetic test data, deliberately malformed.
MALFORMED_CSV = b'a\n"open'


def read_ledger_events(job, run):
    return job.store.read("ledger", run.run_id).select(
        "source_key", "status", "row_count"
    )


def test_folder_ingestion_loads_each_version_once_and_retries_failures(
    spark, tmp_path, lake_root
):
    files = {
        "csv_upload/stock.csv": STOCK_CSV,
        "elsewhere/deep/er/copy.CSV": STOCK_CSV,
        "bad.csv": MALFORMED_CSV,
        "a.txt": STOCK_CSV,
    }
    job = UploadJob(spark, lake_root)
    inbox = write_files(tmp_path / "inbox", files)
    first_run = job.run(inbox)
    success_events = [
        ("csv_upload/stock.csv", "success", 2),
        ("elsewhere/deep/er/copy.CSV", "success", 2),
    ]
    assert_rows_equal(
        read_ledger_events(job, first_run), [*success_events, ("bad.csv", "failed", 0)]
    )

    write_files(Path(inbox), {"csv_upload/stock.csv": b"Other\nx\n"})
    second_run = job.run(inbox)
    assert_rows_equal(
        read_ledger_events(job, second_run),
        [("csv_upload/stock.csv", "success", 1), ("bad.csv", "failed", 0)],
    )
    ((row_json,),) = collect_rows(
        job.store.read("row_store", second_run.run_id).select("row_json")
    )
    assert (
        json.loads(row_json).items()
        >= {"other": "x", "_pipeline_run_id": second_run.run_id}.items()
    )

    run_log_df = RunLog(job.lake).read()
    assert_rows_equal(
        run_log_df.select("run_id", "rows_extracted", "rows_silver"),
        [(first_run.run_id, 8, 4), (second_run.run_id, 1, 1)],
    )
    audit_df = reconcile_uploads(
        job.store.read("ledger"), job.store.read("quality"), run_log_df
    )
    assert [row[3:] for row in collect_rows(audit_df)] == [(1, 1, 1, True, True)] * 3

    silver_df = job.store.silver.of_run(first_run.run_id)
    typed_df = file_version_to_table(
        silver_df, *silver_df.select("source_key", "etag").first()
    )
    assert_rows_equal(
        typed_df.select(
            "sku", "on_hand", "checked", "serial", "_row_number", "_source_table"
        ),
        [
            ("a", 1.0, True, "1", 1, "csv_upload"),
            ("b", 2.5, None, "9" * 30, 2, "csv_upload"),
        ],
    )
    assert (
        job.store.silver.of_run("").isEmpty()
        and job.store.silver.of_run("unknown").isEmpty()
    )


def test_inventory_replaces_listing_and_matches_existing_ledger(
    spark, tmp_path, lake_root
):
    files = {"old.csv": b"a\n1\n", "new.csv": STOCK_CSV}
    folder = write_files(tmp_path / "inbox", files | {"unlisted.csv": STOCK_CSV})
    inventory_df = make_inbox_df(spark, files)
    for key, mtime in collect_rows(
        inventory_df.select("source_key", "source_last_modified")
    ):
        os.utime(Path(folder, key), (mtime.timestamp(),) * 2)
    inbox = FolderInbox(spark, f"file://{folder}", listing=inventory_df.drop("content"))
    earlier_events_df = (
        inbox.files()
        .filter("source_key = 'old.csv'")
        .selectExpr("*", "'success' AS status")
    )
    job = UploadJob(spark, lake_root, earlier_events=earlier_events_df)
    assert_rows_equal(
        read_ledger_events(job, job.run(inbox)), [("new.csv", "success", 2)]
    )


def test_run_without_pending_files_writes_nothing(spark, lake_root):
    job = UploadJob(spark, lake_root, scope=Scope("wanted/", anywhere=False))
    assert (
        job.run(
            TableInbox(
                make_inbox_df(
                    spark, {"WANTED/a.csv": STOCK_CSV, "wanted/a.txt": STOCK_CSV}
                )
            )
        )
        is None
    )
    assert not Path(lake_root).exists()


def test_restart_after_failure_writes_rows_exactly_once(spark, lake_root):
    job = UploadJob(spark, lake_root)
    inbox = TableInbox(make_inbox_df(spark, {"stock.csv": STOCK_CSV}))
    with stopping_at_commit("uploads/"), pytest.raises(Stopped):
        job.run(inbox, "tick-1")
    assert job.store.read("row_store").isEmpty()
    with stopping_at_commit("uploads/", after=True), pytest.raises(Stopped):
        job.run(inbox, "tick-1")
    assert job.run(inbox, "tick-1").run_id == "tick-1"
    assert_rows_equal(job.store.read("row_store").select("row_number"), [(1,), (2,)])
    assert_rows_equal(
        RunLog(job.lake).read().select("status", "rows_silver"),
        [("failed", 0), ("failed", 0), ("success", 2)],
    )


def test_interrupted_drain_resumes_and_is_not_blocked_by_failed_file(spark, lake_root):
    files = {
        "csv_upload/oldest.csv": MALFORMED_CSV,
        "b.csv": STOCK_CSV,
        "csv_upload/c.csv": STOCK_CSV,
    }
    job = UploadJob(spark, lake_root)
    inbox = TableInbox(make_inbox_df(spark, files))
    with stopping_at_commit("_backlog-2"), pytest.raises(Stopped):
        job.drain(inbox, 2, "backlog")
    assert [run.run_id for run in job.drain(inbox, 2, "backlog")] == [
        "backlog-1",
        "backlog-2",
    ]
    assert_rows_equal(
        job.store.read("ledger").select("source_key", "pipeline_run_id"),
        [
            ("csv_upload/oldest.csv", "backlog-1"),
            ("csv_upload/c.csv", "backlog-1"),
            ("b.csv", "backlog-2"),
        ],
    )


def test_concurrent_write_conflict_fails_run_without_duplicates(spark, lake_root):
    concurrent_job = UploadJob(spark, lake_root)
    inbox = TableInbox(make_inbox_df(spark, {"stock.csv": STOCK_CSV}))

    def run_concurrent_job(df):
        concurrent_job.run(inbox, "fast")
        return df

    with pytest.raises(ConcurrentWriteError):
        UploadJob(spark, lake_root, steps=Steps([run_concurrent_job])).run(
            inbox, "slow"
        )
    assert_rows_equal(
        concurrent_job.store.read("row_store").select("pipeline_run_id", "row_number"),
        [("fast", 1), ("fast", 2)],
    )


def test_user_steps(spark, lake_root):
    def uppercase_cells(df):
        return with_columns(df, {"cells": "transform(cells, cell -> upper(cell))"})

    def skus_are_capitals(df):
        return df.filter(f"{cell_expr('sku')} != upper({cell_expr('sku')})")

    sink_rows = []
    inbox = TableInbox(make_inbox_df(spark, {"stock.csv": STOCK_CSV}))
    with pytest.raises(CheckFailed, match="2 rows fail the check skus_are_capitals"):
        UploadJob(spark, lake_root, steps=Steps(checks=[skus_are_capitals])).run(inbox)
    sinks = [
        lambda df, run: sink_rows.extend(collect_rows(df.selectExpr(cell_expr("sku"))))
    ]
    UploadJob(
        spark, lake_root, steps=Steps([uppercase_cells], [skus_are_capitals], sinks)
    ).run(inbox)
    assert_rows_equal(sink_rows, [("A",), ("B",)])


def test_added_columns_are_stored_and_logged_counts_reflect_user_steps(
    spark, lake_root
):
    def filter_in_stock(df):
        return df.filter("record:on_hand::double > 0")

    def add_derived_columns(df):
        return df.selectExpr(
            "*",
            "record:on_hand::int * 2 AS doubled",
            "row_number > 1 AS sku",
            "NULL AS note",
        )

    files = {
        "stock.csv": b"SKU,On Hand\na,1\nb,0\n,\nc,3\nc,3\n",
        "sold_out.csv": b"on_hand\n0\n0\n",
    }
    job = UploadJob(
        spark, lake_root, steps=Steps([filter_in_stock, add_derived_columns])
    )
    job.run(TableInbox(make_inbox_df(spark, files)))

    column_types = {"sku": "boolean", "doubled": "int", "note": "string"}
    stored_df = select_columns(job.store.silver.all(), column_types).select(
        "_row_number", *column_types
    )
    assert_rows_equal(stored_df, [(1, False, 2, None), (3, True, 6, None)])
    assert_rows_equal(
        run_sql(
            job.lake, "orders", "SELECT sum(record:doubled::bigint) FROM csv_silver"
        ),
        [(8,)],
    )
    row_json = job.store.read("row_store").filter("row_number = 3").first().row_json
    assert (
        json.loads(row_json).items()
        >= {"sku": True, "on_hand": 3, "doubled": 6, "note": None}.items()
    )

    ledger_df = job.store.read("ledger").select(
        "source_key", "status", "row_count", "dropped_rows", "duplicate_rows"
    )
    assert_rows_equal(
        ledger_df,
        [("stock.csv", "success", 2, 2, 1), ("sold_out.csv", "failed", 0, 0, 0)],
    )
    count_columns = [
        "raw_rows",
        "cleaned_rows",
        "dropped_rows",
        "duplicate_rows",
        "null_cells",
    ]
    assert_rows_equal(
        job.store.read("quality").select(*count_columns), [(5, 2, 2, 1, 2)]
    )
    assert_rows_equal(
        RunLog(job.lake).read().select("rows_extracted", "rows_silver"), [(7, 2)]
    )


def test_folder_inbox_identifies_versions_by_content_hash(
    spark, tmp_path, lake_root, monkeypatch
):
    monkeypatch.setattr("oreflow.sources.inbox.DIGEST_PART_BYTES", 5)
    job = UploadJob(spark, lake_root)
    folder = tmp_path / "inbox"

    def write_upload(content, mtime):
        write_files(folder, {"a.csv": content})
        os.utime(folder / "a.csv", (mtime, mtime))

    write_upload(b"n\n1\n", 1000)
    job.run(folder)
    write_upload(b"n\n1\n", 2000)
    assert job.run(folder) is None
    write_upload(b"n\n1\n2\n", 3000)
    job.run(folder)
    write_upload(b"n\n1\n3\n", 3000)
    assert job.run(folder) is None
    job.run(FolderInbox(spark, str(folder), verify=True))

    def compute_multipart_etag(content):
        return (
            hashlib.md5(
                hashlib.md5(content[:5]).digest() + hashlib.md5(content[5:]).digest()
            ).hexdigest()
            + "-2"
        )

    etags = [
        hashlib.md5(b"n\n1\n").hexdigest(),
        compute_multipart_etag(b"n\n1\n2\n"),
        compute_multipart_etag(b"n\n1\n3\n"),
    ]
    assert_rows_equal(
        job.store.read("ledger").select("etag", "row_count"),
        zip(etags, [1, 2, 2], strict=True),
    )


def test_drain_hashes_each_pending_file_once(spark, tmp_path, lake_root):
    hashed_file_counts = []
    original_with_digests = FolderInbox._with_digests

    def spy_with_digests(inbox, files):
        hashed_file_counts.append(files.count())
        return original_with_digests(inbox, files)

    folder = write_files(tmp_path / "inbox", {"a.csv": STOCK_CSV, "b.csv": STOCK_CSV})
    with mock.patch.object(FolderInbox, "_with_digests", spy_with_digests):
        assert len(UploadJob(spark, lake_root).drain(folder, file_limit=1)) == 2
    assert hashed_file_counts == [2, 0, 0]


def test_stream_retries_missing_file_but_not_malformed_file(spark, tmp_path, lake_root):
    files = {"late.csv": STOCK_CSV, "bad.csv": MALFORMED_CSV}
    job = UploadJob(spark, lake_root)
    inventory_df = make_inbox_df(spark, files)
    inbox = FolderInbox(spark, str(tmp_path), listing=inventory_df.drop("content"))
    mtimes = dict(
        collect_rows(inventory_df.select("source_key", "source_last_modified"))
    )

    def write_file_and_poll(key):
        write_files(tmp_path, {key: files[key]})
        os.utime(tmp_path / key, (mtimes[key].timestamp(),) * 2)
        return read_ledger_events(job, job.run(inbox, settled_by=CONTENT_WAS_READ))

    assert_rows_equal(
        write_file_and_poll("bad.csv"),
        [("bad.csv", "failed", 0), ("late.csv", "failed", 0)],
    )
    assert_rows_equal(write_file_and_poll("late.csv"), [("late.csv", "success", 2)])


def test_silver_is_read_by_date_and_empty_run_creates_no_snapshot(spark, lake_root):
    def run_job(run_id, run_time, *keys):
        inbox = TableInbox(
            make_inbox_df(
                spark, dict.fromkeys(keys, b"n\n1\n") | {"bad.csv": MALFORMED_CSV}
            )
        )
        UploadJob(spark, lake_root, clock=lambda: utc(run_time)).run(inbox, run_id)

    run_job("z", "2025-01-01T06:00", "a.csv")
    run_job("y", "2025-01-01T18:00", "b.csv")
    run_job("x", "2025-01-02", "c.csv")
    run_job("retry", "2025-01-03")
    with stopping_at_commit("uploads/"), pytest.raises(Stopped):
        run_job("stopped", "2025-01-04", "d.csv")

    silver = UploadJob(spark, lake_root).store.silver
    first_date = day("2025-01-01")
    second_date = day("2025-01-02")
    assert silver.dates() == [second_date, first_date]
    snapshot_dfs = [silver.latest(), silver.latest(first_date), silver.of_run("z")]
    snapshot_dfs += [
        silver.latest(day("2025-01-03")),
        silver.of_run("retry"),
        silver.of_run("stopped"),
    ]
    expected = [
        [("c.csv", second_date)],
        [("b.csv", first_date)],
        [("a.csv", first_date)],
        [],
        [],
        [],
    ]
    assert [
        collect_rows(df.select("source_key", "dt")) for df in snapshot_dfs
    ] == expected


def test_row_store_is_rebuilt_from_silver_and_accepts_appends(spark, lake_root):
    job = UploadJob(spark, lake_root)
    for key in ("a.csv", "b.csv"):
        job.run(TableInbox(make_inbox_df(spark, {key: STOCK_CSV})))
    original_rows = {
        table: collect_rows(job.store.read(table)) for table in job.store.tables
    }
    for path in Path(lake_root, "uploads/csv_clean_rows").rglob("*.parquet"):
        path.write_text("deliberately corrupted for the test")

    with stopping_at_commit("_packs"), pytest.raises(Stopped):
        rebuild_row_store(job.lake)
    assert [rebuild_row_store(job.lake) for _ in range(2)] == [4, 4]
    for table, rows in original_rows.items():
        assert_rows_equal(job.store.read(table), rows)
    job.run(TableInbox(make_inbox_df(spark, {"a.csv": STOCK_CSV, "c.csv": STOCK_CSV})))
    assert job.store.read("row_store").count() == 6


def test_file_listing_is_bounded_with_long_run_history(spark, lake_root):
    job = UploadJob(spark, lake_root)
    seed_run_history(job.lake, runs=10_010)
    listing_sizes, original_find = [], FileStore.find

    def spy_find(file_store, pattern):
        listing_sizes.append(len(matches := original_find(file_store, pattern)))
        return matches

    with mock.patch.object(FileStore, "find", spy_find):
        run = job.run(
            TableInbox(make_inbox_df(spark, {"stock.csv": STOCK_CSV})), "next"
        )
    assert len(listing_sizes) <= 20 and sum(listing_sizes) <= 600
    assert_rows_equal(read_ledger_events(job, run), [("stock.csv", "success", 2)])
    assert job.store.read("ledger").count() == RunLog(job.lake).read().count() == 10_011
