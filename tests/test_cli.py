"""Tests for the CLI and for every registered report, run against the output of the CLI jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from oreflow.cli import main
from oreflow.plans.reports import REPORTS, Stored
from oreflow.plans.upload_job import UploadJob
from oreflow.queries.gold import GOLD_DAILY_SQL
from oreflow.queries.sales import SALES_KPIS_SQL
from oreflow.queries.tables import AS_OF, table_path
from oreflow.runs import utc_now
from oreflow.sources.inbox import TableInbox
from oreflow.storage.snapshots import Lake
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_rows_equal,
    day,
    make_inbox_df,
    stopping_at_commit,
    utc,
    write_files,
)


@pytest.fixture(scope="module")
def inbox(tmp_path_factory):
    files = {"orders.csv": b"order_date;value\n2025-01-01;5\n", "empty.csv": b""}
    return write_files(tmp_path_factory.mktemp("inbox"), files)


@pytest.fixture(scope="module")
def root(spark, folders, inbox, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("lake"))
    table = f"parquet.`{table_path(folders['odd'], 'source_orders')}`"
    main(
        [
            "table",
            "--lake",
            root,
            "--dataset",
            "orders",
            "--table",
            table,
            "--run-id",
            "first",
        ],
        spark,
    )
    with stopping_at_commit("bronze/"), pytest.raises(Stopped):
        main(
            [
                "table",
                "--lake",
                root,
                "--dataset",
                "orders",
                "--query",
                f"SELECT id FROM {table}",
            ],
            spark,
        )
    old_inbox = TableInbox(make_inbox_df(spark, {"old.csv": b"a\n1\n"}))
    UploadJob(spark, root, clock=lambda: utc("2020-01-01")).run(old_inbox, "long-ago")
    main(
        [
            "uploads",
            "--lake",
            root,
            "--inbox",
            inbox,
            "--separator",
            ";",
            "--run-id",
            "intake",
        ],
        spark,
    )
    return root


@pytest.fixture(scope="module")
def stored(spark, root, inbox):
    return Stored(Lake(spark, root), utc_now(), "orders", inbox)


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_has_rows(stored, name):
    extracted_at = stored.serving.runs()[-1].time
    as_of_by_report = {
        "revenue_last_7_days": AS_OF,
        "snapshot_new_rows": extracted_at,
        "snapshot_changed_rows": extracted_at,
    }
    assert REPORTS[name](
        replace(stored, now=as_of_by_report.get(name, stored.now))
    ).collect()


def test_audits_report_complete_layers_and_lineage(stored):
    layers_df = REPORTS["audit_lake_layers"](stored).filter("dataset LIKE 'orders%'")
    assert_rows_equal(
        layers_df.select("verdict", "snapshot_count"), [("present", 1)] * 8
    )
    runs_df = REPORTS["audit_run_lineage"](stored).filter("verdict != 'unsuccessful'")
    expected_upload_runs = [
        (run_id, 0, 1, 0, "complete") for run_id in ("long-ago", "intake")
    ]
    assert_rows_equal(runs_df, [("first", 1, 1, 6, "complete"), *expected_upload_runs])
    assert_rows_equal(
        REPORTS["expired_snapshots"](stored).select("run_id"), [("long-ago",)]
    )


def test_read_uploads_and_rebuild_rows_commands(spark, root, tmp_path, capsys):
    output_dir = str(tmp_path / "orders")
    columns = ["value:double", "order_date:date", "a"]
    main(
        ["read_uploads", *columns, "--latest", "--lake", root, "--output", output_dir],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("value", "order_date", "a"),
        [(5.0, day("2025-01-01"), None)],
    )
    main(["rebuild_rows", "--lake", root], spark)
    assert capsys.readouterr().out == "Rows stored: 2\n"


def test_report_command_writes_parquet(spark, root, folders, tmp_path):
    main(
        [
            "report",
            "sales_kpis",
            "--lake",
            root,
            "--dataset",
            "orders",
            "--output",
            str(tmp_path / "kpis"),
        ],
        spark,
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "kpis")), SALES_KPIS_SQL, folders["odd"]
    )


def test_uploads_command_drains_backlog(spark, tmp_path, lake_root, capsys):
    arguments = [
        "uploads",
        "--lake",
        lake_root,
        "--inbox",
        write_files(tmp_path / "inbox", {"a.csv": b"x\n1\n"}),
    ]
    main([*arguments, "--drain", "5"], spark)
    main(arguments, spark)
    assert (
        capsys.readouterr().out
        == "Runs needed to drain the backlog: 1\nNo upload is pending\n"
    )


def test_stream_command_processes_available_files(spark, root, folders, tmp_path):
    orders_bytes = Path(table_path(folders["odd"], "source_orders")).read_bytes()
    input_dir = write_files(tmp_path / "arrivals", {"orders.parquet": orders_bytes})
    output_dir = str(tmp_path / "daily")
    main(
        [
            "stream",
            "gold_daily",
            "--lake",
            root,
            "--arrivals",
            input_dir,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert_matches_sql(spark.read.parquet(output_dir), GOLD_DAILY_SQL, folders["odd"])


@pytest.mark.parametrize(
    ("arguments", "output"),
    [
        (["sql", "SELECT concat(count(*), ' orders') FROM silver"], "150 orders"),
        (["publish"], 'Rows added: {"silver": 0'),
        (["rebuild"], 'Rows served: {"silver": 150'),
        (["backfill"], "success"),
        (["merge", "--columns", "status"], "is_deleted"),
        (["reprocess", "--date", "2020-01-01"], "That date has no run"),
        (["archive", "--query", "SELECT 1 AS `A b`"], '"a_b"'),
    ],
)
def test_commands_print_expected_output(spark, root, capsys, arguments, output):
    main([*arguments, "--lake", root, "--dataset", "orders"], spark)
    assert output in capsys.readouterr().out
