"""Tests for whole-file and chunked CSV parsing and cleaning, checked against a reference implementation."""

import io
import json
import random
import time
from decimal import Decimal

import pytest

from oreflow.functions.csv import CsvFormat
from oreflow.operators import csv_cleaning, csv_reading, upload_rows
from oreflow.operators.frames import checkpoint
from oreflow.sources.folder_tasks import whole_lines
from oreflow.sources.inbox import FolderInbox, TableInbox
from tests.csv_model import generate_random_csv, read_upload
from tests.support import (
    assert_rows_equal,
    make_inbox_df,
    collect_rows,
    make_run,
    write_files,
)

MESSY_FILE = b'Order ID, Customer Name ,2024 Total,%%%\n1, Ann ,10,x\n1,Ann,10.0,x\n,,,\n2,None,,y\n,,,\n3,"Bo, Jr",NA,z\n'

# Synthetic test files; several are deliberately corrupted.
EDGE_CASE_FILES = {
    "messy.csv": MESSY_FILE,
    "sub folder/_a [1], 50%+é.CSV": b"a\n1\n",
    ".hidden.csv": b'\xef\xbb\xbf"a,b"\r\n""\r\n" "\r\nx',
    "empty.csv": b"",
    "blank.csv": b" \n\t\n" * 30,
    "header_only.csv": b"a,b\n",
    "all_null.csv": b"a,b\n,\nNA,null\n",
    "open_quote.csv": b'a,b\n1,"x\n' + b"2,y\n" * 30,
    "too_wide.csv": b"a,b\n" + b"1,2\n" * 30 + b"1,2,\n",
    "late_bad_byte.csv": b"a\n" + b"cafe\n" * 30 + b"caf\xe9\n",
    "late_text.csv": b"n\n" + b"1\n01\n" * 30 + b"one\n",
    "long_field.csv": b'a,b\n"' + b'line ""one"",\n' * 3000 + b'",1\nlast,2\n',
    "look_alike.csv": b'a,b\nx,y\n"x,1=1:y"\nx\nx,\n,x\n',
    "wide_header.csv": b"," * 300 + b"\n1\n2\n1,\n",
    "same_record.csv": b"a,b\n" + b"7,x\n" * 500,
}


@pytest.fixture(scope="module")
def files() -> dict[str, bytes]:
    rng = random.Random(7)
    return EDGE_CASE_FILES | {
        f"random/{i}.csv": generate_random_csv(rng).encode() for i in range(300)
    }


@pytest.fixture(scope="module")
def uploads(files):
    return {
        key: upload
        for key, content in files.items()
        if (upload := read_upload(content))
    }


@pytest.fixture(scope="module", params=["table", "table in chunks", "folder in chunks"])
def chunks(request, spark, files, tmp_path_factory):
    inbox_files = files | {"notes.txt": b"a\n1\n", "old.csv.bak": b"a\n1\n"}
    if request.param == "folder in chunks":
        inbox = FolderInbox(
            spark,
            write_files(tmp_path_factory.mktemp("inbox"), inbox_files),
            chunk_bytes=23,
        )
    else:
        inbox = TableInbox(
            make_inbox_df(spark, inbox_files),
            chunk_bytes=40 if "chunks" in request.param else 2**20,
        )
    csv_chunks = inbox.chunks()
    assert (csv_chunks.split is not None) == ("chunks" in request.param)
    return csv_chunks


@pytest.fixture(scope="module")
def cleaned(chunks):
    return checkpoint(csv_cleaning.clean_chunks(chunks))


def test_reference_matches_manually_cleaned_file():
    upload = read_upload(MESSY_FILE)
    assert upload.names == ["order_id", "customer_name", "col_2024_total", "col_3"]
    assert upload.rows == [
        ["1", "Ann", "10", "x"],
        ["2", None, None, "y"],
        ["3", "Bo, Jr", None, "z"],
    ]
    assert (
        len(upload.records),
        upload.dropped,
        upload.duplicates,
        upload.null_cells,
    ) == (6, 2, 1, 3)


def test_parsed_records_match_reference(chunks, uploads):
    expected = [
        (key, record_number, cells)
        for key, upload in uploads.items()
        for record_number, cells in enumerate(upload.records, 1)
    ]
    assert_rows_equal(csv_reading.read_records(chunks).drop("etag"), expected)


def test_inferred_schemas_match_reference(chunks, uploads):
    expected = [
        (
            key,
            index,
            raw_name,
            upload.names[index],
            upload.types[index],
            len(upload.columns[index]),
        )
        for key, upload in uploads.items()
        for index, raw_name in enumerate(upload.header)
    ]
    assert_rows_equal(csv_reading.infer_column_schemas(chunks).drop("etag"), expected)


def test_cleaned_rows_and_json_match_reference(cleaned, uploads):
    silver_df = upload_rows.add_run_lineage(
        csv_cleaning.clean_rows(cleaned), make_run("run-1", "2025-01-31T08:00")
    )
    rows = collect_rows(
        upload_rows.with_row_json(silver_df).select(
            "source_key", "row_number", "cells", "row_json"
        )
    )
    expected = [
        (key, row_number, row)
        for key, upload in uploads.items()
        for row_number, row in enumerate(upload.rows, 1)
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    for key, _, cells, row_json in rows:
        parsed = json.loads(row_json, parse_float=Decimal, parse_int=Decimal)
        assert {
            name: value for name, value in parsed.items() if name[0] != "_"
        } == uploads[key].typed(cells)
        assert (parsed["_source_file_key"], parsed["_pipeline_run_id"]) == (
            key,
            "run-1",
        )
        assert parsed["_extracted_at"] == "2025-01-31T08:00:00.000Z"


def test_every_file_has_one_outcome(cleaned, files, uploads):
    count_columns = [
        "raw_rows",
        "cleaned_rows",
        "dropped_rows",
        "duplicate_rows",
        "null_cells",
    ]
    readable = [
        (
            key,
            True,
            len(upload.records),
            len(upload.rows),
            upload.dropped,
            upload.duplicates,
            upload.null_cells,
        )
        for key, upload in uploads.items()
    ]
    unreadable = [(key, False, 0, 0, 0, 0, 0) for key in files.keys() - uploads.keys()]
    outcomes_df = csv_cleaning.file_outcomes(cleaned).selectExpr(
        "source_key", "error IS NULL", *count_columns
    )
    assert_rows_equal(outcomes_df, readable + unreadable)


def test_unreadable_files_report_error_messages(chunks, cleaned):
    error_rows = collect_rows(
        csv_reading.find_unreadable_files(chunks).select("source_key", "error")
    )
    assert_rows_equal(
        csv_cleaning.file_outcomes(cleaned).select("source_key", "error").dropna(),
        error_rows,
    )
    errors = dict(error_rows)
    assert errors["empty.csv"] == errors["blank.csv"] == "The file is empty"
    assert errors["header_only.csv"] == "The file has no data record"
    assert errors["open_quote.csv"] == "A quoted field is never closed"
    assert errors["too_wide.csv"] == "A record has more fields than the header"
    assert errors["late_bad_byte.csv"] == "The file is not valid UTF-8"


@pytest.mark.parametrize(
    ("separator", "encoding"), [(";", "ISO-8859-1"), ("\t", "UTF-16"), ("|", "cp1252")]
)
def test_reads_custom_separators_and_encodings(spark, tmp_path, separator, encoding):
    rng = random.Random(11)
    files = {
        f"{i}.csv": generate_random_csv(rng, separator).encode(encoding, "ignore")
        for i in range(60)
    }
    # Synthetic input: these bytes are deliberately invalid in two of the encodings.
    files["odd_bytes.csv"] = b"a\n\x81"
    chunks = FolderInbox(spark, write_files(tmp_path, files), chunk_bytes=200).chunks(
        CsvFormat(separator, encoding)
    )
    uploads = {
        key: upload
        for key, content in files.items()
        if (upload := read_upload(content, separator, encoding))
    }
    expected = [
        (key, record_number, cells)
        for key, upload in uploads.items()
        for record_number, cells in enumerate(upload.records, 1)
    ]
    assert_rows_equal(csv_reading.read_records(chunks).drop("etag"), expected)


def test_file_modified_or_deleted_after_listing_fails_in_isolation(spark, tmp_path):
    inbox = FolderInbox(
        spark,
        write_files(tmp_path, dict.fromkeys(["same.csv", "changed.csv"], b"a\n1\n")),
    )
    listing_df = inbox.files()
    missing_df = listing_df.filter("source_key = 'same.csv'").replace(
        "same.csv", "vanished.csv"
    )
    write_files(tmp_path, {"changed.csv": b"a\n1\n2\n"})
    cleaned_df = csv_cleaning.clean_chunks(
        inbox.chunks(files=listing_df.union(missing_df))
    )
    outcomes_df = csv_cleaning.file_outcomes(cleaned_df).selectExpr(
        "source_key", "split(error, ':')[0]", "cleaned_rows"
    )
    assert_rows_equal(
        outcomes_df,
        [
            ("same.csv", None, 1),
            ("changed.csv", "The file changed after it was listed", 0),
            ("vanished.csv", "The file can't be opened", 0),
        ],
    )


def test_unclosed_quote_does_not_load_whole_file_into_one_task(spark, tmp_path):
    files = {
        "stray.csv": b'a\n"' + b"x\n" * 2000 + b"last\n",
        "sound.csv": b"a\n" + b'"x\ny"\n' * 500,
    }
    chunks = FolderInbox(spark, write_files(tmp_path, files), chunk_bytes=100).chunks()
    assert chunks.split.selectExpr("max(length(text))").first()[0] < 200
    unreadable_df = csv_reading.find_unreadable_files(chunks).select(
        "source_key", "error"
    )
    assert_rows_equal(unreadable_df, [("stray.csv", csv_reading.UNCLOSED_QUOTE_ERROR)])


def test_very_long_line_is_not_truncated():
    line = b"x" * 130 * 2**20 + b"\n"
    assert len(
        whole_lines(io.BufferedReader(io.BytesIO(b"a\n" + line + b"last\n")), 2, 100)
    ) == len(line)


def test_wide_headers_are_normalized_quickly_without_blocking_other_files(spark):
    files = {
        "old_line_ends.csv": b"name,city,amount\r" + b"ann,paris,12\r" * 80_000,
        "distinct.csv": b",".join(b"c%d" % i for i in range(20_000)) + b"\n1\n",
        "equal.csv": b"c_3," + b",".join([b"c"] * 20_000) + b"\n1\n",
        "one_wide_record.csv": b"a\n" + b"1\n" * 100_000 + b"," * 100_000,
        "plain.csv": b"a\n1\n",
    }
    start_time = time.monotonic()
    cleaned_df = csv_cleaning.clean_chunks(
        TableInbox(make_inbox_df(spark, files)).chunks()
    )
    assert_rows_equal(
        cleaned_df.selectExpr(
            "source_key",
            "error",
            "try_element_at(column_names, -1)",
            "size(column_types)",
        ),
        [
            ("old_line_ends.csv", "The file has no data record", None, 160_003),
            (
                "one_wide_record.csv",
                "A record has more fields than the header",
                None,
                100_001,
            ),
            ("distinct.csv", None, "c19999", 20_000),
            ("equal.csv", None, "c_20001", 20_001),
            ("plain.csv", None, "a", 1),
        ],
    )
    assert time.monotonic() - start_time < 60


@pytest.mark.parametrize("separator", ["", ";;", '"', "\n"])
def test_rejects_invalid_separators(separator):
    with pytest.raises(ValueError, match="separator"):
        CsvFormat(separator)


def test_monthly_sales_resolves_columns_by_name(spark):
    files = {
        "a.csv": b"Order Date,Value ($),Quantity\n2025-1-5,10.5,2\n1/31/2025,-3,2.5\n2025-2-30,9,1\n2025-2-1,x,3.0\n",
        "b.csv": b"VALUE,order_date\n10.5,2025-1-5\n1e1,2025-01-06 23:59:59\n1,2025-01-06 soon\n",
        "c.csv": b"value,quantity,order_date\n1e999,1e30,2025-03-01\n",
        "no_orders.csv": b"order_date,amount\n2025-01-01,5\n",
    }
    rows_df = csv_cleaning.clean_rows(
        csv_cleaning.clean_chunks(TableInbox(make_inbox_df(spark, files)).chunks())
    )
    assert_rows_equal(
        upload_rows.aggregate_monthly_sales(rows_df),
        [
            ("2025-01", 2, 4, 31.0, 7.75, 2),
            ("2025-02", 1, 1, 0.0, 0.0, 3),
            ("2025-03", 1, 1, 0.0, 0.0, 0),
        ],
    )
