"""Tests for the table and recovery jobs: data quality checks, logging, failures and restarts."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from oreflow.operators.checks import CheckFailed
from oreflow.operators.frames import union_all, with_columns
from oreflow.operators.lineage import add_lineage_columns
from oreflow.plans import analysis, incremental, recovery
from oreflow.plans.steps import Steps
from oreflow.plans.table_job import run_table_job
from oreflow.sources.source import Source
from oreflow.storage.run_log import COUNT_COLUMNS, RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import KeyedTable
from tests.support import (
    Stopped,
    assert_rows_equal,
    day,
    get_file_mtimes,
    make_df,
    collect_rows,
    make_run,
    stopping_at_commit,
    utc,
)

ORDERS_SCHEMA = "id bigint, value double, order_date date, category string"
ROWS = [(1, 10.0, day("2025-01-01"), "toys")] * 2 + [
    (2, None, day("2025-01-02"), "maps"),
    (3, 5.0, None, "toys"),
]
FIRST, SECOND, THIRD = (
    make_run(f"run-{number}", f"2025-02-0{number}T10:00") for number in (1, 2, 3)
)


def make_source(spark, rows=ROWS, schema=ORDERS_SCHEMA):
    return Source.of("shop.orders", make_df(spark, schema, rows))


def unreachable():
    raise ConnectionError("The database is down")


@pytest.fixture
def lake(spark, lake_root):
    return Lake(spark, lake_root)


def test_interrupted_run_is_not_published_until_restart_completes(
    spark, lake_root, lake
):
    serving = Serving(lake, "orders")
    sources = [make_source(spark)] * 2 + [Source("orders", unreachable)] * 3
    for stage, source in zip(
        ["bronze/", "silver/", "orders_weekly/", "serving/"], sources, strict=False
    ):
        with stopping_at_commit(stage), pytest.raises(Stopped):
            run_table_job(
                spark,
                source,
                lake_root,
                "nightly",
                lambda: utc("2025-02-01T23:30"),
                zone="Asia/Tokyo",
            )
        assert serving.runs() == []
        assert (lake.latest_whole_run("orders") is not None) == (stage == "serving/")

    run = run_table_job(
        spark, sources[-1], lake_root, "nightly", lambda: utc("2025-02-05")
    )
    assert (run.time, run.date) == (utc("2025-02-01T23:30"), day("2025-02-02"))
    mtimes_before = get_file_mtimes(lake_root)
    assert run_table_job(spark, sources[-1], lake_root, "nightly") == run
    assert get_file_mtimes(lake_root) == mtimes_before

    assert_rows_equal(serving.history("silver").select("id"), [(1,), (2,), (3,)])
    assert_rows_equal(
        serving.history("weekly").select("year_week", "order_count", "total_revenue"),
        [("2025-W01", 2, 10.0)],
    )
    assert_rows_equal(
        RunLog(lake)
        .read()
        .selectExpr("status", *COUNT_COLUMNS.values(), "left(error_message, 13)"),
        [
            ("failed", 0, 0, 0, 0, 0, "Stopped: bron"),
            ("failed", 4, 0, 0, 0, 0, "Stopped: silv"),
            ("failed", 4, 3, 0, 0, 0, "Stopped: gold"),
            ("failed", 4, 3, 2, 0, 2, "Stopped: serv"),
            ("success", 4, 3, 2, 0, 2, None),
        ],
    )


def test_write_task_retry_does_not_duplicate_rows_or_counts(spark, lake_root, lake):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("A made-up loss of the executor")

    orders_df = spark.range(50_000, numPartitions=2).selectExpr(
        "id", "1 AS value", "DATE'2025-01-01' AS order_date"
    )
    steps = Steps([lambda df: df.mapInArrow(fail_on_first_attempt, df.schema)])
    run_table_job(spark, Source.of("shop.orders", orders_df), lake_root, steps=steps)
    assert_rows_equal(
        Serving(lake, "orders").current("daily").select("order_count", "total_revenue"),
        [(50_000, 50_000.0)],
    )
    assert_rows_equal(
        RunLog(lake).read().select("rows_extracted", "rows_silver"), [(50_000, 50_000)]
    )


def test_failed_checks_abort_run_and_are_logged(spark, lake_root, lake):
    def has_a_date(silver_df):
        return silver_df.filter("order_date IS NULL")

    def negate_values(silver_df):
        return with_columns(silver_df, {"value": "-value"})

    failure_cases = {
        "has no rows": (make_source(spark, []), {}),
        "lacks the columns region": (
            make_source(spark),
            {"required_columns": ["id", "region"]},
        ),
        "lacks the columns _pipeline_run_id": (
            make_source(spark),
            {"steps": Steps([lambda df: df.select("id")])},
        ),
        "2 negative values": (make_source(spark), {"steps": Steps([negate_values])}),
        "1 rows fail the check has_a_date": (
            make_source(spark),
            {"steps": Steps(checks=[has_a_date])},
        ),
        "a run without rows": (
            make_source(spark),
            {"steps": Steps([lambda df: df.filter("id > 9")])},
        ),
        "database is down": (Source("orders", unreachable), {}),
    }
    for message, (source, options) in failure_cases.items():
        with pytest.raises((CheckFailed, ConnectionError), match=message):
            run_table_job(spark, source, lake_root, run_id=message, **options)
    assert (
        lake.silver("orders").snapshots() == []
        and lake.bronze("orders").find("has no rows") is None
    )
    run_log_df = (
        RunLog(lake)
        .read()
        .selectExpr("pipeline_name", "status", "contains(error_message, run_id)")
    )
    assert_rows_equal(
        run_log_df, [("sync_orders", "failed", True)] * len(failure_cases)
    )


def test_second_run_becomes_current_even_with_empty_summary(spark, lake_root, lake):
    run_table_job(spark, make_source(spark), lake_root)
    schema = "value double, order_date date, tags array<int>"
    uncategorised_source = make_source(
        spark, [(7.0, day("2025-01-01"), [None])], schema
    )
    assert_rows_equal(
        analysis.refresh_dashboard(spark, uncategorised_source, lake_root),
        [
            ("total_revenue", "all", 7.0),
            ("total_orders", "all", 1.0),
            ("avg_order_value", "all", 7.0),
            ("daily_revenue", "2025-01-01", 7.0),
            ("daily_sales", "2025-01-01", 1.0),
        ],
    )
    views = [
        "silver",
        "silver_history",
        "gold_by_category",
        "gold_by_category_history",
        "pipeline_runs",
    ]
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {view}) AS {view}" for view in views
    )
    assert collect_rows(
        analysis.run_sql(lake, "orders", f"SELECT {count_subqueries}")
    ) == [(1, 4, 0, 2, 2)]
    assert_rows_equal(
        lake.silver("orders").read(lake.silver("orders").latest()).select("tags"),
        [([None],)],
    )


@pytest.fixture
def lake_with_bronze(spark, lake):
    """Return a lake with three bronze snapshots, the last using unit_price and quantity instead of value."""
    unit_price_df = make_df(
        spark,
        "unit_price double, quantity int, order_date date",
        [(2.0, 3, day("2025-01-01"))],
    )
    for run, df in [
        (FIRST, make_df(spark, ORDERS_SCHEMA, ROWS)),
        (SECOND, make_df(spark, ORDERS_SCHEMA, ROWS[3:])),
        (THIRD, unit_price_df),
    ]:
        lake.bronze("orders").write(add_lineage_columns(df, "shop.orders", run), run)
    return lake


def test_backfill_resumes_and_rebuild_recovers_corrupted_serving_tables(
    lake_with_bronze, lake_root
):
    lake = lake_with_bronze
    serving = Serving(lake_with_bronze, "orders")
    with pytest.raises(FileNotFoundError):
        recovery.publish(lake, "orders")
    for failure_point in (
        "silver/orders/dt=2025-02-02",
        "orders_daily/dt=2025-02-02",
        "orders_yearly/dt=2025-02-03",
    ):
        with stopping_at_commit(failure_point), pytest.raises(Stopped):
            recovery.backfill(lake, "orders")
    assert recovery.publish(lake, "orders")["silver"] == 1 and serving.runs() == [
        SECOND
    ]

    recovery.backfill(lake, "orders")
    assert_rows_equal(
        recovery.build_backfill_report(lake, "orders"),
        [
            ("run-1", FIRST.date, "success", 4, 3, 2, 0, 2, 10.0),
            ("run-2", SECOND.date, "success", 1, 1, 0, 0, 1, 0.0),
            ("run-3", THIRD.date, "success", 1, 1, 1, 0, 0, 6.0),
        ],
    )

    mtimes_by_layer = {
        layer: get_file_mtimes(Path(lake_root, layer))
        for layer in ("bronze", "silver", "gold")
    }
    next(Path(lake_root, "serving/orders/_commits").rglob("*.json")).write_text(
        "deliberately corrupted for the test"
    )
    recovery.rebuild_serving(lake, "orders")
    assert_rows_equal(
        serving.history("daily").select("_pipeline_run_id", "total_revenue"),
        [("run-3", 6.0)],
    )
    assert serving.runs() == [THIRD] and mtimes_by_layer == {
        layer: get_file_mtimes(Path(lake_root, layer)) for layer in mtimes_by_layer
    }


def test_reprocess_defaults_to_yesterday_and_preserves_other_snapshots(
    lake_with_bronze, lake_root
):
    lake = lake_with_bronze
    mtimes_before = get_file_mtimes(lake_root)
    assert recovery.reprocess(lake, "orders", day("2025-01-31")) is None
    snapshot = recovery.reprocess(lake, "orders", clock=lambda: SECOND.time)
    silver_df = (
        lake.silver("orders").read(snapshot).select("id", "value", "_pipeline_run_id")
    )
    assert_rows_equal(
        silver_df,
        [
            (id, value, snapshot.run.run_id)
            for id, value in [(1, 10.0), (2, 0.0), (3, 5.0)]
        ],
    )
    assert (
        snapshot.run.run_id != FIRST.run_id
        and get_file_mtimes(lake_root).items() > mtimes_before.items()
    )


def test_backfill_and_reprocess_apply_user_steps_per_run(lake_with_bronze):
    sink_calls = []
    steps = Steps(
        [lambda df: df.filter("id = 3")],
        sinks=[lambda df, run: sink_calls.append((run, df.count()))],
    )
    recovery.backfill(lake_with_bronze, "orders", [FIRST, SECOND], steps)
    snapshot = recovery.reprocess(lake_with_bronze, "orders", FIRST.date, steps)
    assert sink_calls == [(FIRST, 1), (SECOND, 1), (snapshot.run, 1)]
    with pytest.raises(FileNotFoundError, match="lacks the run run-3"):
        recovery.publish(lake_with_bronze, "orders", THIRD)


def test_merges_all_runs_across_multiple_passes(spark, lake_root):
    extracts_df = spark.range(40).selectExpr(
        "int(id % 2) AS id",
        "string(id) AS _pipeline_run_id",
        "timestamp_seconds(id) AS _extracted_at",
        "id AS value",
    )
    state = incremental.CurrentState(spark, lake_root, columns=["value"])
    state.merge_extracts(extracts_df)
    assert_rows_equal(
        state.read(), [(0, 38, "0", "38", 20, True), (1, 39, "1", "39", 20, False)]
    )


def test_out_of_order_incremental_merge_matches_batch_merge(spark, tmp_path, lake):
    rows_by_run = {
        FIRST: [(1, "a"), (2, "b"), (3, "c"), (None, "x")],
        SECOND: [(1, None), (3, "z"), (3, "z")],
        THIRD: [(1, "d"), (1, None), (1, "é"), (2, None), (4, "e")],
    }
    schema = "id int, status string"
    extracts = {
        run: add_lineage_columns(make_df(spark, schema, rows), "shop.orders", run)
        for run, rows in rows_by_run.items()
    }
    expected = [
        (1, "é", "run-1", "run-3", 3, False),
        (2, None, "run-1", "run-3", 2, False),
        (3, "z", "run-1", "run-2", 2, True),
        (4, "e", "run-3", "run-3", 1, False),
    ]

    batch_state, incremental_state = (
        incremental.CurrentState(spark, str(tmp_path / name), columns=["status"])
        for name in "ab"
    )
    batch_state.merge_extracts(union_all(extracts.values()))
    assert_rows_equal(batch_state.read(), expected)

    bronze = lake.bronze("orders")
    for run in (SECOND, THIRD, FIRST):
        bronze.write(extracts[run], run)
        with stopping_at_commit(run.run_id), pytest.raises(Stopped):
            incremental_state.merge_snapshots(bronze)
        incremental_state.merge_snapshots(bronze)
    incremental_state.merge_extracts(extracts[THIRD])
    assert_rows_equal(incremental_state.read(), expected)


def test_updated_daily_table_matches_latest_summary(spark, lake_root):
    def merge_summary(rows):
        summary_df = make_df(
            spark,
            "order_date date, order_count bigint, total_revenue double, total_quantity bigint",
            rows,
        )
        return incremental.update_daily_table(summary_df, lake_root).selectExpr(
            "day(order_date)", "change_type"
        )

    dates = [day(f"2025-01-0{number}") for number in range(1, 5)]
    latest_rows = [(dates[1], 1, 5.0, 1), (dates[2], 1, 5.0, 2), (dates[3], 2, 0.0, 0)]
    merge_summary([(order_date, 1, 5.0, 1) for order_date in dates[:3]])
    assert_rows_equal(
        merge_summary(latest_rows),
        [(1, "deleted"), (2, "unchanged"), (3, "updated"), (4, "inserted")],
    )
    mtimes_before = get_file_mtimes(lake_root)
    assert_rows_equal(
        merge_summary(latest_rows), [(number, "unchanged") for number in (2, 3, 4)]
    )
    assert get_file_mtimes(lake_root) == mtimes_before
    assert_rows_equal(KeyedTable(spark, lake_root, ["order_date"]).read(), latest_rows)
