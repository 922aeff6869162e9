"""Tests comparing the built-in upload queries with the reference CSV model."""

import datetime as dt
import json
import math
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from oreflow.queries import uploads
from oreflow.queries.tables import AS_OF, table_path
from tests.csv_model import NUMBER, read_upload
from tests.support import assert_rows_equal, day, collect_rows, utc


@pytest.fixture(scope="module", params=["usual", "odd", "empty"])
def folder(request, folders):
    return folders[request.param]


@pytest.fixture(scope="module")
def files(folder):
    objects = pq.read_table(table_path(folder, "upload_objects")).to_pylist()
    return [
        obj | {"etag": obj["etag"].strip('"')}
        for obj in objects
        if obj["source_key"].lower().endswith(".csv")
    ]


@pytest.fixture(scope="module")
def readable(files):
    return {
        file["source_key"]: upload
        for file in files
        if (upload := read_upload(file["content"]))
    }


@pytest.fixture(scope="module")
def pending(folder, files):
    """Return pending files in the order that a run with a file limit processes them."""
    ledger = pq.read_table(table_path(folder, "upload_events")).to_pylist()
    events = {(event["source_key"], event["etag"], event["status"]) for event in ledger}

    def get_priority(file):
        key = file["source_key"]
        is_retry = (key, file["etag"], "failed") in events
        return (
            is_retry,
            not key.startswith("csv_upload/"),
            file["source_last_modified"],
            key,
        )

    pending_files = (
        file
        for file in files
        if file["etag"] and (file["source_key"], file["etag"], "success") not in events
    )
    return sorted(pending_files, key=get_priority)


def test_records(spark, folder, readable):
    expected = [
        (key, record_number, cells)
        for key, upload in readable.items()
        for record_number, cells in enumerate(upload.records, 1)
    ]
    assert_rows_equal(uploads.csv_read_records(spark, folder), expected)


def test_column_schemas(spark, folder, readable):
    expected = [
        (
            key,
            index,
            raw_name,
            upload.names[index],
            upload.types[index],
            len(upload.columns[index]),
        )
        for key, upload in readable.items()
        for index, raw_name in enumerate(upload.header)
    ]
    assert_rows_equal(uploads.csv_column_schemas(spark, folder), expected)


def test_clean_rows(spark, folder, readable):
    rows = collect_rows(uploads.csv_clean_rows(spark, folder))
    expected = [
        (key, row_number, row)
        for key, upload in readable.items()
        for row_number, row in enumerate(upload.rows, 1)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for key, _, cells, row_json in rows:
        assert (
            json.loads(row_json, parse_float=Decimal).items()
            >= readable[key].typed(cells).items()
        )


def test_quality_metrics(spark, folder, readable):
    expected = [
        (
            key,
            raw_count,
            len(upload.rows),
            upload.dropped,
            upload.duplicates,
            upload.null_cells,
            100 * len(upload.rows) / raw_count,
        )
        for key, upload in readable.items()
        if (raw_count := len(upload.records))
    ]
    assert_rows_equal(uploads.csv_quality_metrics(spark, folder), expected)


def test_unreadable_files(spark, folder, files, readable):
    expected = [
        (file["source_key"], file["source_size"])
        for file in files
        if file["source_key"] not in readable
    ]
    assert_rows_equal(uploads.unreadable_uploads(spark, folder).drop("error"), expected)


def test_layouts(spark, folder, readable):
    layouts = defaultdict(dict)
    for key, upload in readable.items():
        if upload.rows:
            layouts[",".join(sorted(upload.names))][key] = len(upload.rows)
    expected = [
        (layout, len(row_counts), sum(row_counts.values()), min(row_counts))
        for layout, row_counts in layouts.items()
    ]
    assert_rows_equal(uploads.upload_layouts(spark, folder), expected)


def parse_month(text):
    date_formats = {
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"[\d-]+ \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
        r"[\d/]+": "%m/%d/%Y",
    }
    try:
        date_format = next(
            fmt
            for pattern, fmt in date_formats.items()
            if re.fullmatch(pattern, text or "")
        )
        return f"{dt.datetime.strptime(text, date_format):%Y-%m}"
    except (StopIteration, ValueError):
        return None


def parse_amount(text):
    return (
        max(Decimal(text), 0)
        if NUMBER.fullmatch(text or "") and math.isfinite(float(text))
        else 0
    )


def test_monthly_sales(spark, folder, readable):
    orders_by_month = defaultdict(list)
    for key, upload in readable.items():
        for order in (dict(zip(upload.names, row, strict=True)) for row in upload.rows):
            if "value" in order and (month := parse_month(order.get("order_date"))):
                quantity = parse_amount(order.get("quantity"))
                valid_quantity = (
                    int(quantity)
                    if quantity < 2**63 and quantity == int(quantity)
                    else 0
                )
                orders_by_month[month].append(
                    (key, parse_amount(order["value"]), valid_quantity)
                )
    expected = []
    for month, orders in orders_by_month.items():
        keys, values, quantities = zip(*orders, strict=True)
        revenue = float(sum(values))
        expected.append(
            (
                month,
                len(set(keys)),
                len(orders),
                revenue,
                revenue / len(orders),
                sum(quantities),
            )
        )
    assert_rows_equal(uploads.uploaded_orders_monthly(spark, folder), expected)


def test_single_run_records_every_pending_file(spark, folder, pending, readable):
    def build_expected_event(file):
        upload = readable.get(file["source_key"])
        success_fields = (
            upload
            and upload.rows
            and ("success", len(upload.rows), upload.duplicates, upload.dropped, None)
        )
        return (
            file["source_key"],
            file["etag"],
            file["source_size"],
            *(success_fields or ("failed", 0, 0, 0, True)),
        )

    events_df = uploads.ingest_csv_uploads(spark, folder).selectExpr(
        "* EXCEPT (error_message)", "error_message != ''"
    )
    assert_rows_equal(events_df, map(build_expected_event, pending))


def test_legacy_folder(spark, folder, files):
    expected = [
        (file["source_key"], row_number, name, cell)
        for file in files
        if file["source_key"].startswith("legacy_upload/") and file["etag"]
        if (upload := read_upload(file["content"], ";", "latin-1"))
        for row_number, row in enumerate(upload.rows, 1)
        for name, cell in zip(upload.names, row, strict=True)
    ]
    assert_rows_equal(uploads.ingest_csv_legacy_format(spark, folder), expected)


def test_backlog_is_drained_in_order(spark, folder, pending, readable):
    expected = []
    for index, file in enumerate(pending):
        key = file["source_key"]
        row_count = len(readable[key].rows) if key in readable else 0
        expected.append(
            (
                key,
                index // math.ceil(len(pending) / 4) + 1,
                "success" if row_count else "failed",
                row_count,
            )
        )
    assert_rows_equal(uploads.drain_upload_backlog(spark, folder), expected)


def get_numbered_records(upload):
    return [
        (row_number, dict(zip(upload.names, row, strict=True)))
        for row_number, row in enumerate(upload.rows, 1)
    ]


def test_custom_steps(spark, folder, pending, readable):
    regions = (
        pq.read_table(table_path(folder, "region_codes"))
        .sort_by([("region_code", "descending")])
        .to_pylist()
    )
    region_codes = {region["region_name"]: region["region_code"] for region in regions}
    expected = []
    for key in readable.keys() & {file["source_key"] for file in pending}:
        upload = readable[key]
        rows_with_values = (
            (row_number, row, row.get("value") or "")
            for row_number, row in get_numbered_records(upload)
        )
        valid_rows = [
            (row_number, row)
            for row_number, row, value in rows_with_values
            if not (NUMBER.fullmatch(value) and Decimal(value) < 0)
        ]
        logged_counts = (
            len(valid_rows),
            upload.dropped + len(upload.rows) - len(valid_rows),
        )
        expected += [
            (key, row_number, region_codes.get(row.get("region")), *logged_counts)
            for row_number, row in valid_rows
        ]
    rows = collect_rows(uploads.ingest_csv_custom_steps(spark, folder))
    assert_rows_equal([row[:3] + row[4:] for row in rows], expected)
    assert all(json.loads(row[3])["region_code"] == row[2] for row in rows)


def test_snapshots(spark, folder, files, readable):
    def parse_typed_values(cell, column_type):
        if column_type == "integer" and cell and not -(2**63) <= int(cell) < 2**63:
            column_type = "number"
        parsers = {
            "integer": int,
            "number": float,
            "boolean": lambda text: text.lower() == "true",
            "text": str,
        }
        return [
            parse(cell) if cell and type_name == column_type else None
            for type_name, parse in parsers.items()
        ]

    snapshots = defaultdict(list)
    for file in sorted(files, key=lambda file: file["source_last_modified"]):
        key = file["source_key"]
        mtime = file["source_last_modified"]
        run_id = (
            "morning"
            if mtime < utc("2025-06-01")
            else "evening" if mtime < utc("2025-06-16") else "catchup"
        )
        run_date = day("2025-06-29" if run_id == "catchup" else "2025-06-28")
        for row_number, row in (
            get_numbered_records(readable[key])
            if file["etag"] and key in readable
            else []
        ):
            for (name, cell), column_type in zip(
                row.items(), readable[key].types, strict=True
            ):
                snapshots[run_id].append(
                    (
                        key,
                        row_number,
                        name,
                        run_date,
                        run_id,
                        column_type,
                        *parse_typed_values(cell, column_type),
                    )
                )
    latest_for_date = snapshots["evening"] or snapshots["morning"]
    cells_by_request = {
        "latest": snapshots["catchup"] or latest_for_date,
        "date": latest_for_date,
        "run": snapshots["morning"],
    }
    expected = [
        (request, *cell)
        for request, cells in cells_by_request.items()
        for cell in cells
    ]
    assert_rows_equal(uploads.read_upload_snapshots(spark, folder), expected)


def test_typed_table(spark, folder, files, readable):
    def try_cast(text, sql_type):
        if sql_type == "string" or not NUMBER.fullmatch(text or ""):
            return text if sql_type == "string" else None
        if sql_type == "double":
            return float(text) if math.isfinite(float(text)) else None
        number = Decimal(text)
        return (
            int(number)
            if -(2**63) <= number < 2**63 and number == int(number)
            else None
        )

    columns = uploads.UPLOADED_ORDER_COLUMNS.items()
    expected = [
        (
            file["source_key"],
            row_number,
            file["etag"],
            *(try_cast(row.get(name), sql_type) for name, sql_type in columns),
        )
        for file in files
        if file["etag"] and file["source_key"] in readable
        for row_number, row in get_numbered_records(readable[file["source_key"]])
        if "order_id" in row
    ]
    assert_rows_equal(uploads.read_upload_table(spark, folder), expected)


def test_reporting_history(spark, folder, files, readable):
    def read_log_entries(table_name, key_column, time_column):
        return [
            (row[key_column], row[time_column])
            for row in pq.read_table(table_path(folder, table_name)).to_pylist()
        ]

    mtimes = {file["source_key"]: file["source_last_modified"] for file in files}
    entries_by_table = {
        "run_log": read_log_entries("job_runs", "run_id", "started_at"),
        "ledger": read_log_entries("upload_events", "source_key", "processed_at"),
        "quality_log": read_log_entries("upload_quality", "source_key", "processed_at"),
        "row_store": [
            (key, mtimes[key]) for key, upload in readable.items() for _ in upload.rows
        ],
    }
    monthly_entries, expected = defaultdict(list), []
    for table, entries in entries_by_table.items():
        for key, timestamp in entries:
            monthly_entries[table, int(f"{timestamp:%Y%m}")].append(
                (
                    key,
                    timestamp.replace(microsecond=timestamp.microsecond // 1000 * 1000),
                )
            )
    for group_key, entries in monthly_entries.items():
        keys, timestamps = zip(*entries, strict=True)
        recent_count = sum(
            AS_OF - dt.timedelta(days=7) <= timestamp <= AS_OF
            for timestamp in timestamps
        )
        expected.append(
            (
                *group_key,
                len(entries),
                len(set(keys)),
                min(timestamps),
                max(timestamps),
                recent_count,
            )
        )
    assert_rows_equal(uploads.load_reporting_history(spark, folder), expected)
