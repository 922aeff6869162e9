"""Test monitoring and inventory reports against hand-computed results: tie-breaking, range bounds and audit verdicts."""

from oreflow.operators import inventory, monitoring
from oreflow.operators.gold import SUMMARIES
from tests.support import (
    assert_rows_equal,
    day,
    make_df,
    collect_rows,
    make_table_df,
    utc,
)

NOW = utc("2025-06-30T20:00")


def run_log(spark, *runs):
    columns = ("run_id", "pipeline_name", "status", "started_at", "ended_at")
    return make_table_df(
        spark,
        "job_runs",
        (
            dict(zip(columns, (*run[:3], *map(utc, run[3:])), strict=False))
            for run in runs
        ),
    )


def snapshots(spark, objects):
    """Build a snapshot file listing from a mapping of "bucket/key" paths to last-modified hours."""
    listing = [
        (*path.split("/", 1), 10, utc(f"2025-06-30T{hour:02d}:00"))
        for path, hour in objects.items()
    ]
    schema = "bucket_name string, object_key string, object_size_bytes bigint, last_modified timestamp"
    return inventory.list_snapshot_files(make_df(spark, schema, listing))


def bundle(date, run_id, summaries=tuple(SUMMARIES)):
    return {
        f"gold/shop_{summary}/dt={date}/{run_id}.parquet": 1 for summary in summaries
    }


def test_time_range_is_inclusive_and_success_rate_has_no_upper_bound(spark):
    runs_df = run_log(
        spark,
        ("before", "job", "success", "2025-06-23T19:59:59.999999"),
        ("first", "job", "success", "2025-06-23T20:00"),
        ("last", "job", "failed", "2025-06-30T20:00"),
        ("after", "job", "running", "2025-06-30T20:00:00.000001"),
    )
    throughput_df = monitoring.throughput(
        runs_df, monitoring.TimeRange.last_days(7, until=NOW)
    )
    assert collect_rows(throughput_df.select("run_id")) == [("first",), ("last",)]
    assert_rows_equal(monitoring.success_rates(runs_df, NOW), [("job", 3, 1, 1, 33.3)])


def test_run_id_breaks_ties_and_durations_count_second_boundaries(spark):
    runs_df = run_log(
        spark,
        ("b", "job", "success", "2025-06-30T19:59:00.9", "2025-06-30T19:59:01.1"),
        ("a", "job", "running", "2025-06-30T19:59:00.9"),
        ("c", "never", "failed", "2025-06-30T10:00", "2025-06-30T09:59:58"),
    )
    latest_df = monitoring.latest_runs(runs_df, NOW).select(
        "row_rank", "run_id", "duration_sec", "finished_duration_sec"
    )
    assert_rows_equal(latest_df, [(1, "a", 60, None), (2, "b", 1, 1), (3, "c", -2, -2)])
    empty_upload_dfs = make_table_df(spark, "upload_quality", []), make_table_df(
        spark, "upload_events", []
    )
    assert_rows_equal(
        monitoring.pipeline_health_summary(runs_df, *empty_upload_dfs),
        [(3, "running", None, None, 0, 0)],
    )
    ages_df = monitoring.last_successes(runs_df, NOW).select("pipeline_name", "age_sec")
    assert_rows_equal(ages_df, [("job", 59), ("never", None), (None, 59)])


def test_file_version_is_stuck_only_if_never_loaded(spark):
    attempts = [("v1", "failed", 1)] * 2 + [
        ("v1", "failed", 2),
        ("v2", "success", 3),
        ("v2", "failed", 4),
    ]
    events = (
        {
            "source_key": "a.csv",
            "etag": etag,
            "status": status,
            "processed_at": utc(f"2025-06-0{day_of_month}"),
        }
        for etag, status, day_of_month in attempts
    )
    files_df = make_df(spark, "source_key string, etag string", [("a.csv", "v2")])
    stuck_df = monitoring.find_stuck_versions(
        make_table_df(spark, "upload_events", events), files_df
    )
    assert_rows_equal(
        stuck_df,
        [("a.csv", "v1", 2, utc("2025-06-01"), utc("2025-06-02"), None, False)],
    )


def test_latest_snapshot_is_selected_by_date_then_mtime_then_key(spark):
    objects = {
        "bronze/shop/dt=2025-06-01/touched.parquet": 9,
        "bronze/shop/dt=2025-06-02/z.parquet": 1,
        "bronze/shop/dt=2025-06-02/a.parquet": 2,
        "bronze/shop/dt=2025-06-02/b.parquet": 2,
        "bronze/shop/dt=2025-06-03/unfinished.parquet.tmp": 3,
        "bronze/shop/dt=2025-06-31/no-such-day.parquet": 4,
    }
    latest_df = inventory.get_latest_snapshots(snapshots(spark, objects))
    assert_rows_equal(latest_df.select("dt", "run_id"), [(day("2025-06-02"), "b")])


def test_retention_keeps_latest_snapshots_and_active_bundle(spark):
    objects = (
        bundle("2025-05-01", "old")
        | bundle("2025-05-02", "whole")
        | bundle("2025-05-03", "part", ["daily"])
    )
    objects |= {
        f"bronze/shop/dt=2025-{date}/{date}.parquet": 1
        for date in ("05-02", "06-15", "06-16", "06-17")
    }
    expired_df = inventory.expired_snapshots(
        snapshots(spark, objects), NOW.date(), retention_days=14
    )
    assert_rows_equal(
        expired_df.select("run_id"), [("old",)] * 6 + [("05-02",), ("06-15",)]
    )


def test_lineage_and_layer_audit_verdicts(spark):
    objects = bundle("2025-06-01", "whole") | bundle("2025-06-01", "short", ["daily"])
    for layer in ("bronze", "silver"):
        objects |= {
            f"{layer}/shop/dt=2025-06-01/{run_id}.parquet": 1
            for run_id in ("whole", "short")
        }
    objects |= {
        "silver/csv_upload/dt=2025-06-01/upload.parquet": 1,
        "bronze/new/dt=2025-06-01/stray.parquet": 1,
    }
    successes = [(run_id, "sync_shop", "success") for run_id in ("whole", "short")]
    runs_df = run_log(
        spark,
        *successes,
        ("upload", "csv_intake", "success"),
        ("broken", "sync_shop", "failed"),
    )

    lineage_df = inventory.run_lineage_audit(snapshots(spark, objects), runs_df)
    assert dict(collect_rows(lineage_df.select("run_id", "verdict"))) == {
        "whole": "complete",
        "upload": "complete",
        "short": "incomplete",
        "broken": "unsuccessful",
        "stray": "unlogged",
    }
    layers_df = inventory.audit_layers(snapshots(spark, objects))
    assert_rows_equal(
        layers_df.groupBy("verdict").count(),
        [("present", 9), ("missing", 7), ("extra", 1)],
    )
