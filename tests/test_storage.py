"""Tests for read consistency of snapshots, loads and serving tables, including after interrupted writes."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oreflow.operators.frames import union_all
from oreflow.operators.inventory import build_catalog_entries
from oreflow.operators.lineage import add_lineage_columns
from oreflow.plans.incremental import update_catalog
from oreflow.plans.reports import REPORTS, Stored
from oreflow.plans.stages import import_extracts
from oreflow.runs import utc_now
from oreflow.storage import monthly, tables
from oreflow.storage.contents import LakeInventory
from oreflow.storage.monthly import MonthlyLayout, MonthlyTable
from oreflow.storage.run_log import RunLog
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import AppendTable, KeyedTable, TableGroup
from oreflow.storage.uploads import UploadStore
from tests.support import (
    Stopped,
    assert_rows_equal,
    day,
    get_file_mtimes,
    make_df,
    make_run,
    stopping_at_commit,
    make_table_df,
    utc,
)

EARLY_RUN = make_run("z-early", "2025-01-01T10:00")
NOON_RUN = make_run("007", "2025-01-02T12:00")
LATE_RUN = make_run("a/b *", "2025-01-02T18:00")
NEXT_MONTH_RUN = make_run("next", "2025-02-01T00:00")


def ids(spark, *values):
    return make_df(spark, "id bigint", ([value] for value in values))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "a lake [1]"))


def test_versioned_reads(spark, lake):
    orders = lake.bronze("orders")
    orders.write(
        make_df(spark, "note string, id bigint", [("new column", 3)]), LATE_RUN
    )
    orders.write(ids(spark, 1), EARLY_RUN)
    orders.write(ids(spark, 2, 2), NOON_RUN)
    orders.stage(ids(spark, 4), [NEXT_MONTH_RUN])

    assert orders.dates() == [day("2025-01-02"), day("2025-01-01")]
    assert (
        orders.latest().run,
        orders.latest(EARLY_RUN.date).run,
        orders.find("007").run,
    ) == (LATE_RUN, EARLY_RUN, NOON_RUN)
    assert not any(
        [orders.latest(day("2025-01-03")), *map(orders.find, ["", "7", "*", "next"])]
    )
    assert_rows_equal(
        orders.read_dated(*orders.snapshots(LATE_RUN.date)).select("id", "note", "dt"),
        [
            (2, None, LATE_RUN.date),
            (2, None, LATE_RUN.date),
            (3, "new column", LATE_RUN.date),
        ],
    )


def test_missing_dataset_reads_as_empty_but_missing_file_raises(spark, lake):
    orders = lake.silver("orders", {"id": "bigint"})
    assert orders.dates() == [] and orders.read(orders.latest()).select("id").isEmpty()
    snapshot = orders.write(ids(spark, 1), EARLY_RUN)
    next(Path(lake.files.write_uri(snapshot.folder)).glob("*.parquet")).unlink()
    with pytest.raises(OSError, match="files"):
        orders.read(orders.latest())


def test_snapshots_are_immutable_and_uncommitted_writes_are_not_visible(spark, lake):
    orders = lake.bronze("orders")
    with stopping_at_commit("orders"), pytest.raises(Stopped):
        orders.write(ids(spark, 1), EARLY_RUN)
    orders.write(ids(spark, 2), EARLY_RUN)
    with pytest.raises(FileExistsError):
        orders.write(ids(spark, 3), EARLY_RUN)
    assert_rows_equal(orders.read(orders.latest()), [(2,)])


@pytest.mark.parametrize("column", ["note", "run_id"])
def test_import_extracts_adds_only_missing_runs(spark, lake, column):
    early_df, noon_df, late_df = (
        add_lineage_columns(
            make_df(spark, f"{column} string", [[f"of {run.run_id}"]]),
            "shop.orders",
            run,
        )
        for run in (EARLY_RUN, NOON_RUN, LATE_RUN)
    )
    orders = lake.bronze("orders")
    import_extracts(orders, noon_df)
    assert import_extracts(orders, late_df.union(noon_df).union(early_df)) == [
        EARLY_RUN,
        NOON_RUN,
        LATE_RUN,
    ]
    assert_rows_equal(
        orders.read(*orders.snapshots()).select(column),
        [("of z-early",), ("of 007",), ("of a/b *",)],
    )


def test_append_is_idempotent_per_load_key_and_allows_new_columns(spark, lake_root):
    table = AppendTable(spark, lake_root)
    with stopping_at_commit("first"), pytest.raises(Stopped):
        table.append(ids(spark, 1, 2), "first")
    assert [table.append(ids(spark, 1, 2), "first") for _ in range(2)] == [2, 2]
    table.append(
        make_df(spark, "note struct<`a b`: int>", [[{"a b": 5}]]), "second.load"
    )
    assert_rows_equal(table.read(), [(1, None), (2, None), (None, {"a b": 5})])
    with pytest.raises(TypeError, match="id is stored as bigint"):
        table.append(make_df(spark, "id string", [["1"]]), "third")


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, lake_root):
    table, expected = KeyedTable(spark, lake_root, ["key"], compact_after=3), {}
    changes = [
        {"a": 1, "b": 2, None: 3},
        {"a": None, None: 4},
        {"c": 5, "b": 6},
        {"a": 7, "c": None, "x": None},
    ]
    for index, change in enumerate(changes):
        table.upsert(
            make_df(spark, "key string, value int", change.items()),
            f"change-{index}",
            "value IS NULL",
        )
        expected = {
            key: value
            for key, value in (expected | change).items()
            if value is not None
        }
        assert table.has(f"change-{index}")
        assert_rows_equal(table.read(), expected.items())


def test_large_keyed_table_is_compacted_only_after_change_threshold(spark, lake_root):
    table = KeyedTable(spark, lake_root, ["id"], compact_after=2)
    table.upsert(spark.range(100), "first")
    table.upsert(spark.range(6), "few")
    assert table.has("first")
    table.upsert(spark.range(6), "enough")
    assert not table.has("first") and table.read().count() == 100


def test_run_log_compaction_reduces_input_files(spark, lake, monkeypatch):
    monkeypatch.setattr(monthly, "LOADS_PER_PACK", 3)
    monkeypatch.setattr(tables, "COMMITS_PER_PAGE", 2)
    log = RunLog(lake)
    for index in range(7):
        with log.recording("job", [f"run-{index}"], utc_now):
            pass
    assert_rows_equal(
        log.read().select("run_id"), [(f"run-{index}",) for index in range(7)]
    )
    assert len(log.read().inputFiles()) == 2


def test_shared_log_compaction_does_not_lose_late_commits(spark, lake, monkeypatch):
    monkeypatch.setattr(monthly, "LOADS_PER_PACK", 2)
    group = TableGroup(spark, lake.files, shared=True)
    log = MonthlyTable(
        group,
        MonthlyLayout("log", {"name": "string", "time": "timestamp"}, "time", ["time"]),
    )

    def write_and_commit(load, name):
        log.write(
            load,
            make_df(spark, "name string, time timestamp", [(name, EARLY_RUN.time)]),
        )
        group.commit(load)
        log.pack_after(load)

    slow_load = group.begin("slow")
    for name in ("a", "b", "c"):
        write_and_commit(group.begin(name), name)
    write_and_commit(slow_load, "slow")
    assert_rows_equal(log.read().select("name"), [("a",), ("b",), ("c",), ("slow",)])


def test_monthly_partitions_are_sorted_and_reports_prune_older_months(spark, lake):
    timestamps = [
        "2025-06-30T01:00",
        "2025-05-31T23:59:59.999999",
        "2025-06-01",
        "2025-06-24",
        "2024-06-25",
    ]
    events = [
        {"source_key": key, "status": "failed", "processed_at": utc(ts)}
        for ts in timestamps
        for key in "ba"
    ]
    store = UploadStore(lake)
    for _ in range(2):
        store.load_history(
            {"ledger": make_table_df(spark, "upload_events", events)}, EARLY_RUN
        )

    partition_files = {
        path.parent.name: path for path in Path(lake.files.root).rglob("part-*.parquet")
    }
    june = pq.read_table(
        partition_files.pop("partition_month=202506"),
        columns=["source_key", "processed_at"],
    )
    assert len(june) == 6 and june == june.sort_by(
        [("source_key", "ascending"), ("processed_at", "ascending")]
    )
    assert partition_files.keys() == {
        "partition_month=202406",
        "partition_month=202505",
    }
    for path in partition_files.values():
        path.write_text("deliberately corrupted for the test")
    assert_rows_equal(
        REPORTS["csv_status_mix"](Stored(lake, utc("2025-06-30T20:00"))),
        [("failed", 4)],
    )


def test_unused_folders_lists_only_uncommitted_and_replaced_loads(
    spark, lake, monkeypatch
):
    orders = lake.bronze("orders")
    (uncommitted,) = orders.stage(ids(spark, 1), [LATE_RUN])
    orders.write(ids(spark, 2), LATE_RUN)
    table = KeyedTable(spark, lake.files.write_uri("state/orders"), ["id"])
    table.upsert(ids(spark, 1), "old")
    table.replace(ids(spark, 2), "new.replace")
    table.upsert(ids(spark, 3), "newer")
    monkeypatch.setattr(monthly, "LOADS_PER_PACK", 1)
    with RunLog(lake).recording("job", ["run"], utc_now):
        pass

    (replaced,) = lake.files.find("state/orders/rows/load=*_old")
    assert_rows_equal(
        LakeInventory(lake).unused_folders().select("folder"),
        [(uncommitted.folder,), (replaced,)],
    )


def test_update_catalog_upserts_only_new_or_changed_entries(spark, lake_root):
    def refresh_catalog(sizes):
        listing = (
            {"bucket_name": "gold", "object_key": key, "object_size_bytes": size}
            for key, size in sizes.items()
        )
        catalog_df = update_catalog(
            build_catalog_entries(make_table_df(spark, "lake_objects", listing)),
            lake_root,
        )
        return catalog_df.select("object_key", "object_size_bytes")

    refresh_catalog({"a": 1, "b": 2})
    for _ in range(2):
        assert_rows_equal(
            refresh_catalog({"a": 1, "b": 3, "c": 4}), [("a", 1), ("b", 3), ("c", 4)]
        )
    assert spark.read.parquet(f"{lake_root}/rows").count() == 4


def test_serving_keeps_history_and_latest_run_is_current(spark, lake):
    serving = Serving(lake, "orders")
    assert serving.current("silver").isEmpty()
    assert serving.publish([NEXT_MONTH_RUN], {"silver": ids(spark, 8, 9)}) == {
        "silver": 2
    }
    assert serving.publish([EARLY_RUN], {"silver": ids(spark, 1)}) == {"silver": 1}
    assert serving.publish([NOON_RUN], {"silver": ids(spark)}) == {"silver": 0}
    mtimes_before = get_file_mtimes(lake.files.root)
    assert serving.publish([EARLY_RUN], {"silver": ids(spark, 1)}) == {"silver": 0}
    assert get_file_mtimes(lake.files.root) == mtimes_before

    assert_rows_equal(
        serving.current("silver").select("id", "_pipeline_run_id"),
        [(8, "next"), (9, "next")],
    )
    history_df = serving.history("silver").select("id", "processed_month")
    assert_rows_equal(history_df, [(1, "2025-01"), (8, "2025-02"), (9, "2025-02")])
    assert_rows_equal(
        serving.audit(["silver", "daily"]),
        [
            ("silver", True, 3, 2, EARLY_RUN.time, NEXT_MONTH_RUN.time),
            ("daily", False, 0, 0, None, None),
        ],
    )


def test_publish_skips_already_published_runs(spark, lake):
    serving = Serving(lake, "orders")
    runs = [EARLY_RUN, NOON_RUN, NEXT_MONTH_RUN]
    df = union_all(
        add_lineage_columns(ids(spark, index), "shop.orders", run)
        for index, run in enumerate(runs)
    )
    serving.publish([NOON_RUN], {"silver": df.filter("id = 1")})
    assert serving.publish(runs, {"silver": df}) == {"silver": 2}
    assert_rows_equal(
        serving.history("silver").select("id", "_pipeline_run_id"),
        enumerate(run.run_id for run in runs),
    )
    assert_rows_equal(serving.current("silver").select("id"), [(2,)])


def test_publish_adds_missing_tables_to_partially_published_run(spark, lake):
    serving = Serving(lake, "orders")
    silver_df = ids(spark, 1, 2)
    daily_df = make_df(
        spark, "order_date date, order_count bigint", [(EARLY_RUN.date, 2)]
    )
    serving.publish([EARLY_RUN], {"silver": silver_df})
    assert serving.publish([EARLY_RUN], {"silver": silver_df, "daily": daily_df}) == {
        "silver": 0,
        "daily": 1,
    }
    assert (
        serving.runs(),
        serving.current("silver").count(),
        serving.current("daily").count(),
    ) == ([EARLY_RUN], 2, 1)
