"""Tests for JDBC extracts from an embedded database and for the raw archive."""

import csv
import json
import random
from decimal import Decimal
from pathlib import Path

import pytest
from oreflow.plans.archive_job import run_archive_job
from tests.support import (
    Stopped,
    assert_rows_equal,
    day,
    get_file_mtimes,
    make_df,
    stopping_at_commit,
    utc,
)

SCHEMA = "`Order No` bigint, value decimal(12,2), notes string, order_date date, created_at timestamp"
ROWS = [
    (None, None, None, None, None),
    (-5, Decimal("12.50"), "", day("1970-01-01"), utc("2025-01-31T08:05:09")),
    (
        10**12,
        Decimal("-0.01"),
        ' "quoted"\n' * 4000,
        day("2025-01-31"),
        utc("2025-01-31T08:05:09.000001"),
    ),
    *((i, None, "x", None, None) for i in range(20)),
]


@pytest.mark.parametrize("width", [1, 3])
def test_archive_round_trips_arbitrary_strings(spark, lake_root, width):
    rng = random.Random(width)
    texts = [
        None,
        *(
            "".join(rng.choices("a ,\"\\\n\r\t#é'", k=rng.randint(0, 5)))
            for _ in range(300)
        ),
    ]
    rows = [
        (None,) * width,
        ("",) * width,
        *(tuple(rng.choices(texts, k=width)) for _ in range(600)),
    ]
    make_df(
        spark, ", ".join(f"c{index} string" for index in range(width)), rows
    ).createOrReplaceTempView("texts")
    archive = run_archive_job(spark, lake_root, "texts", table="texts")

    expected_csv_rows = [tuple(text or "" for text in row) for row in rows]
    assert_rows_equal(archive.staging.read().drop("ingested_at"), rows)
    actual_csv_rows = []
    for path in Path(archive.manifest["destinations"]["csv"]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            actual_csv_rows += list(csv.reader(file, strict=True))[1:]
    assert_rows_equal(actual_csv_rows, expected_csv_rows)
    assert_rows_equal(archive.records(), expected_csv_rows)


def test_staging_appends_once_per_run_across_retries(spark, lake_root):
    def run_archive(run_id):
        return run_archive_job(
            spark,
            lake_root,
            "loads",
            query="SELECT 'own' AS ingested_at",
            run_id=run_id,
        )

    with stopping_at_commit("archive/"), pytest.raises(Stopped):
        run_archive("monday")
    assert run_archive("monday").manifest["row_count"] == 1
    staged_df = run_archive("tuesday").staging.read()
    assert_rows_equal(
        staged_df.selectExpr("ingested_at_2", "isnull(ingested_at)"),
        [("own", False)] * 2,
    )
    with pytest.raises(ValueError, match="table or a query"):
        run_archive_job(spark, lake_root, "nothing")


def test_archive_rerun_is_idempotent_across_days(spark, lake_root):
    def run_archive(run_id, started_at):
        return run_archive_job(
            spark,
            lake_root,
            "once",
            query="SELECT 1 AS n",
            run_id=run_id,
            clock=lambda: utc(started_at),
        )

    original = run_archive("slot_1", "2025-01-01")
    mtimes = get_file_mtimes(lake_root)
    rerun = run_archive("slot_1", "2025-01-02")
    assert (rerun.folder, rerun.manifest, get_file_mtimes(lake_root)) == (
        original.folder,
        original.manifest,
        mtimes,
    )
    assert run_archive("slot", "2025-01-01").folder != original.folder
