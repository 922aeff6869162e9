"""Tests for physical plan properties that determine how jobs scale on a large cluster."""

import random
import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from oreflow.operators import csv_cleaning
from oreflow.operators.frames import checkpoint, checkpoint_and_measure
from oreflow.operators.gold import build_gold
from oreflow.operators.lookup import join_lookup
from oreflow.operators.ranking import sort_with_skew_handling, add_row_numbers
from oreflow.queries import gold, monitoring, sales, silver, uploads
from oreflow.queries.tables import ORDER_COLUMNS, REPORT_RUN, read_table
from oreflow.session import get_checkpoint_dir
from oreflow.sources.inbox import TableInbox
from tests.support import assert_rows_equal, make_df, make_inbox_df, plan_of, settings


def count_shuffles(df) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_of(df), re.MULTILINE))


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan_of(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


@pytest.mark.parametrize(
    ("query", "most_shuffles", "columns"),
    [
        (silver.silver_orders, 0, None),
        (silver.silver_from_staging, 1, None),
        (silver.normalize_phones, 0, {"id", "phone_number"}),
        (
            gold.gold_daily,
            2,
            {"order_date", "value", "quantity", "region", "category", "customer_email"},
        ),
        (gold.gold_by_region, 1, {"region", "value", "quantity"}),
        (sales.weekly_revenue, 1, {"order_date", "value"}),
        (sales.orders_by_region, 1, {"region"}),
        (sales.approx_unique_customers, 2, {"order_date", "customer_email"}),
        (
            monitoring.recent_failed_runs,
            0,
            {"run_id", "status", "started_at", "error_message"},
        ),
        (
            uploads.discover_csv_files,
            0,
            {"source_key", "etag", "source_size", "source_last_modified"},
        ),
    ],
)
def test_queries_limit_shuffles_prune_columns_and_avoid_python_udfs(
    spark, folders, query, most_shuffles, columns
):
    result_df = query(spark, folders["usual"])
    assert count_shuffles(result_df) <= most_shuffles
    assert columns in (None, get_scanned_columns(result_df))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(result_df)
    )


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (sales.revenue_last_7_days, "GreaterThanOrEqual(order_date,2025-06-23)"),
        (gold.gold_weekly, "IsNotNull(order_date)"),
        (sales.metric_query, "LessThan(order_date,2025-07-01)"),
        (monitoring.run_throughput, "LessThanOrEqual(started_at,"),
        (monitoring.failed_uploads, "EqualTo(status,failed)"),
    ],
)
def test_filters_are_pushed_down(spark, folders, query, pushed):
    assert pushed in plan_of(query(spark, folders["usual"]))


def test_gold_preaggregates_each_dimension_separately_in_two_scans(spark):
    num_days, num_regions, num_categories = 10, 11, 13
    orders_df = spark.range(num_days * num_regions * num_categories).selectExpr(
        f"date_add(DATE '2025-01-01', int(id % {num_days})) AS order_date",
        f"string(id % {num_regions}) AS region",
        f"string(id % {num_categories}) AS category",
        "string(IF(id % 5 = 0, 0, id)) AS customer_email",
    )
    with mock.patch(
        "oreflow.operators.gold.checkpoint", side_effect=checkpoint
    ) as checkpoint_spy:
        build_gold(checkpoint(orders_df), [REPORT_RUN])
    preaggregated_df = checkpoint_spy.call_args.args[0].select("*")
    assert preaggregated_df.count() <= 2 * num_days + num_regions + num_categories
    assert (
        len(re.findall(r"^\(\d+\) Scan", plan_of(preaggregated_df), re.MULTILINE)) == 2
    )
    assert not re.search(
        "Broadcast|ObjectHashAggregate|SortAggregate", plan_of(preaggregated_df)
    )


def test_required_field_check_scans_once_without_shuffling_order_columns(
    spark, folders
):
    with mock.patch(
        "oreflow.operators.checks.checkpoint_and_measure",
        side_effect=checkpoint_and_measure,
    ) as checkpoint_spy:
        silver.check_required_fields(spark, folders["usual"])
    plan = plan_of(checkpoint_spy.call_args.args[0])
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert len(shuffle_inputs) == 2 and ORDER_COLUMNS.keys().isdisjoint(
        re.findall(r"(\w+)#", "".join(shuffle_inputs))
    )
    assert plan.count("ReadSchema") == 1 and "Broadcast" not in plan


def test_small_files_are_cleaned_without_a_shuffle_and_split_into_records_once(spark):
    objects_df = checkpoint(
        make_inbox_df(spark, {f"{index}.csv": b"a\n1\n" for index in range(500)})
    )
    cleaned_df = csv_cleaning.clean_rows(
        csv_cleaning.clean_chunks(TableInbox(objects_df).chunks())
    )
    assert count_shuffles(cleaned_df) == 0
    assert plan_of(cleaned_df).count("regexp_extract_all(coalesce(") == 1


def test_pending_file_key_and_mtime_filters_are_pushed_down(spark, folders):
    inbox = TableInbox(read_table(spark, folders["usual"], "upload_objects"))
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = plan_of(inbox.chunks(files=checkpoint(inbox.files().limit(2))).whole)
    for column in ("source_key", "source_last_modified"):
        assert (
            f"GreaterThanOrEqual({column}," in plan
            and f"LessThanOrEqual({column}," in plan
        )


def test_inbox_with_duplicate_versions_materializes_only_requested_files(spark):
    objects_df = checkpoint(
        make_inbox_df(spark, dict.fromkeys(["a.csv", "loaded.csv", "z.csv"], b"n\n1\n"))
    )
    inbox = TableInbox(objects_df.union(objects_df), may_repeat=True)
    with mock.patch(
        "oreflow.sources.inbox.checkpoint", side_effect=checkpoint
    ) as checkpoint_spy:
        unsplit_df = inbox.chunks(
            files=inbox.files().where("source_key != 'loaded.csv'")
        ).whole
    for df in (checkpoint_spy.call_args.args[0], unsplit_df):
        assert_rows_equal(df.select("source_key"), [("a.csv",), ("z.csv",)])


def test_large_file_is_split_evenly_across_partitions(spark):
    content = b"n,text\n" + b"".join(b'%d,"a\nb"\n' % index for index in range(20_000))
    chunks_df = (
        TableInbox(make_inbox_df(spark, {"huge.csv": content}), chunk_bytes=1000)
        .chunks()
        .split
    )
    chunk_counts = [
        count for _, count in chunks_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        len(chunk_counts) == spark.sparkContext.defaultParallelism
        and max(chunk_counts) - min(chunk_counts) <= 1
    )


def test_add_row_numbers_uses_multiple_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, rng.randrange(50)]), f"key {index}") for index in range(5000)
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = add_row_numbers(
            make_df(spark, "score int, key string", rows), [desc("score"), "key"], "n"
        )
    assert (
        "Window" not in plan_of(numbered_df) and numbered_df.rdd.getNumPartitions() > 1
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        numbered_df,
        [(row_number, *row) for row_number, row in enumerate(sorted_rows, 1)],
    )


def test_sort_distributes_skewed_key_across_partitions(spark):
    df = spark.range(9000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 4500) AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        rows = (
            sort_with_skew_handling(df, ["time"])
            .select("time", spark_partition_id())
            .collect()
        )
    assert [time for time, _ in rows] == sorted(time for time, _ in rows)
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 2500


def test_join_lookup_broadcasts_small_table_and_otherwise_uses_skew_join(spark):
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 1000) AS code"
    )
    lookup_df = spark.range(1000).groupBy(expr("id % 500").alias("code")).count()
    assert "BroadcastHashJoin" in plan_of(join_lookup(df, lookup_df, ["code"]))

    size_configs = [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]
    with settings(
        spark, {f"spark.sql.adaptive.{name}": "32k" for name in size_configs}
    ):
        result_df = join_lookup(
            df, lookup_df, ["code"], broadcast_bytes=100
        ).selectExpr("max(id)", "count(count)")
        assert [tuple(row) for row in result_df.collect()] == [(199_999, 150_000)]
    assert "skew=true" in plan_of(result_df) and "Broadcast" not in plan_of(result_df)


def test_shuffle_join_distributes_null_keys_across_partitions(spark):
    df = spark.range(8000, numPartitions=32).selectExpr("IF(id < 2, id, NULL) AS code")
    lookup_df = make_df(spark, "code bigint, name string", [(1, "one"), (None, "none")])
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        rows = (
            join_lookup(df, lookup_df, ["code"], broadcast_bytes=0)
            .select("name", spark_partition_id())
            .collect()
        )
    assert Counter(name for name, _ in rows) == {None: 7999, "one": 1}
    assert max(Counter(partition_id for _, partition_id in rows).values()) < 3000


def test_checkpoint_dir_is_required_except_in_local_mode():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.sparkContext.master = "local[2]"
    assert Path(get_checkpoint_dir(session)).is_dir()
    session.conf.get.return_value = "hdfs://shared/"
    assert get_checkpoint_dir(session) == "hdfs://shared"
