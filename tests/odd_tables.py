"""Small synthetic versions of all shop tables, covering ties, nulls, duplicates and boundary values."""

import datetime as dt
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from oreflow.functions.sql import to_ddl
from oreflow.queries.tables import TABLES, table_path
from tests.csv_model import generate_random_csv
from tests.support import make_arrow_table, day, utc

_LABELS = [
    "north",
    " NORTH\t",
    "k'tavi-9b",
    "Đơn vễ",
    "none",
    "None",
    "nan",
    "NaN",
    "",
    None,
    "Z",
    "é",
    "😀",
    "ｚ",
]
_DAYS = [
    *map(
        day,
        [
            "1970-01-01",
            "2020-12-31",
            "2021-01-03",
            "2023-01-01",
            "2024-12-30",
            "2025-01-01",
            "2025-01-02",
        ],
    ),
    *map(day, ["2025-06-22", "2025-06-23", "2025-06-30", "2025-07-01"]),
    None,
]
_TIMES = list(
    map(
        utc,
        [
            "2025-03-09T05:30:00",
            "2025-06-22T23:59:59.999999",
            "2025-06-23T00:00:00",
            "2025-06-23T20:00:00",
            "2025-06-30T00:00:00",
            "2025-06-30T00:00:00.900",
            "2025-06-30T00:00:01.100",
            "2025-06-30T21:00:00.5",
        ],
    )
)
_AMOUNTS = [
    *map(Decimal, ["0.00", "-5.00", "0.10", "0.20", "10.00", "9999999999.99"]),
    None,
]
_NUMBER_TEXTS = [
    "1",
    " 01 ",
    "-2",
    "3.0",
    "3.5",
    "1e3",
    ".5",
    "5.",
    "1d",
    "12,50",
    "1e999",
    "9" * 20,
    "",
    None,
]
_TEXTS = [
    "plain",
    " padded\n",
    'a "quoted", text\\',
    "two\r\nlines",
    "#",
    "",
    "None",
    None,
]
_STATUSES = ["active", "Active", " CANCELLED", "refunded", "nan", None]
_EMAILS = [
    "a@shop.example",
    " a@shop.example ",
    "A@shop.example",
    "b@shop.example",
    "a b@shop.example",
    "a@b",
    None,
]
_RUN_IDS = ["r1", "r2", "R1", "r10", "unassigned", "é"]
_KEYS = [
    "csv_upload/a.csv",
    "csv_upload/b.CSV",
    "CSV_UPLOAD/c.csv",
    "d.csv",
    "legacy_upload/e.csv",
    "f.txt",
]
_ERRORS = [None, "", "bad", "Worse"]


def _count_column_choices(table_name: str) -> dict[str, list[int]]:
    return {
        name: [0, 1, 2, 16]
        for name, sql_type in TABLES[table_name].items()
        if sql_type == "bigint"
    }


_ORDER_CHOICES = {
    "name": _TEXTS,
    "category": _LABELS,
    "value": _AMOUNTS,
    "quantity": [0, -1, 3, 2**31 - 1, None],
    "order_date": _DAYS,
    "region": _LABELS,
    "status": _STATUSES,
    "customer_email": _EMAILS,
    "notes": _TEXTS,
    "created_at": _TIMES,
}
_CHOICES = {
    "source_orders": _ORDER_CHOICES,
    "sales_orders": _ORDER_CHOICES
    | {
        "product_name": _TEXTS[:-1],
        "unit_price": _AMOUNTS[:-2] + [None],
        "customer": _TEXTS,
    },
    "custom_orders": {
        "phone_number": ["+999 (1) 2", "１２ ext", "none", None],
        "order_amount": _NUMBER_TEXTS,
        "region_code": ["n", "N", " n", "s", "?", None],
        "status": _STATUSES,
        "is_gift": [True, False, None],
        "tags": [[], ['say "hi"', None], None],
        "shipping": [
            {"carrier": "Ç", "weight_grams": None},
            {"carrier": None, "weight_grams": 5},
            None,
        ],
        "created_at": [*_TIMES, None],
    },
    "staged_orders": _ORDER_CHOICES
    | dict.fromkeys(["id", "value", "quantity"], _NUMBER_TEXTS)
    | {
        "order_date": [
            "2024-2-29",
            "2023-02-29",
            "1/5/2024",
            " 2024-01-05 10:00:00",
            "2024-01-05 about",
            "",
            None,
        ],
        "created_at": [
            *(
                f"2024-03-10{time}"
                for time in ("", " 02:30:00", "T01:00:00.25-03:30", "T25:00:00")
            ),
            None,
        ],
        "ingested_at": _TIMES,
    },
    "bronze_orders": _ORDER_CHOICES
    | {
        "id": [*range(40), None],
        "_source_table": ["a.t", "a.T"],
        "created_at": [*_TIMES[:2], None],
    },
    "upload_events": _count_column_choices("upload_events")
    | {
        "source_key": _KEYS,
        "etag": [f"e{i}" for i in range(5)],
        "status": ["success", *["failed"] * 6, "Success"],
        "processed_at": _TIMES,
        "pipeline_run_id": _RUN_IDS[:3],
        "error_message": _ERRORS,
    },
    "upload_quality": _count_column_choices("upload_quality")
    | {
        "pipeline_run_id": _RUN_IDS[:3],
        "source_key": _KEYS,
        "source_etag": ["e0", "e1", "e2"],
        "processed_at": _TIMES,
    },
    "job_runs": _count_column_choices("job_runs")
    | {
        "run_id": [*_RUN_IDS[1:], *(f"only-logged-{i}" for i in range(20))],
        "pipeline_name": [
            "csv_intake",
            "sync_a",
            "Sync_a",
            *(f"sync_{i}" for i in range(9)),
        ],
        "status": ["success", "failed", "running"],
        "started_at": _TIMES,
        "ended_at": [*_TIMES, None],
        "error_message": _ERRORS,
        "_created_at": _TIMES,
    },
}
# Two runs share a timestamp, one spans midnight, and some run IDs are not safe as directory names.
_EXTRACTS = [
    ("", "2025-06-26T10:00"),
    ("007", "2025-06-27T10:00"),
    ("a/b=c*", "2025-06-27T10:00"),
    ("night", "2025-06-28T23:59"),
    ("night", "2025-06-29T00:01"),
    ("it's", "2025-06-29T12:00:00.123456"),
    ("last", "2025-06-30T00:00"),
]


def _generate_lake_objects(rng: random.Random) -> list[dict]:
    suffixes = [
        "_daily",
        "_weekly",
        "_monthly",
        "_yearly",
        "_by_region",
        "_by_category",
    ]
    datasets = [
        ("bronze", ""),
        ("silver", ""),
        *(("gold", suffix) for suffix in suffixes),
    ]
    locations = [
        (bucket, f"{source}{suffix}/dt={date}/{run_id}.parquet")
        for source in ("shop", "shop_daily")
        for date in ("2025-06-01", "2025-06-02")
        for run_id in _RUN_IDS
        for bucket, suffix in datasets
        if rng.random() < 0.85
    ]
    edge_case_keys = [
        "x/dt=2025-02-30/r1.parquet",
        "x/dt=2025-6-1/r1.parquet",
        "x/dt=2025-06-03/",
        "x/dt=/a.b/c",
        "x/dt=1",
    ]
    edge_case_keys += [
        "/dt=2025-06-03/r.parquet",
        "x/dt=2025-06-03/.parquet",
        "x/dt=2025-06-03/a/b.parquet",
        "README.",
        ".X",
    ]
    locations += [
        ("gold", key) for key in [*edge_case_keys, "_daily/dt=2025-06-03/r1.parquet"]
    ]
    locations += [
        ("bronze", "lone/dt=2025-06-03/r2.parquet"),
        ("Gold", "x/dt=2025-06-03/q.parquet"),
    ]
    locations += [("bronze", "d.csv")]
    timestamps = _TIMES[2:5]
    return [
        {
            "bucket_name": bucket,
            "object_key": key,
            "object_size_bytes": len(key),
            "last_modified": rng.choice(timestamps),
        }
        for bucket, key in locations
    ]


def _generate_upload_objects(rng: random.Random) -> list[dict]:
    keys = [
        *_KEYS,
        *(
            f"{prefix}/{i}.csv"
            for prefix in ("csv_upload", "legacy_upload")
            for i in range(8)
        ),
    ]
    contents = [
        (
            generate_random_csv(rng, ";").encode("latin-1", "ignore")
            if key.startswith("legacy")
            else generate_random_csv(rng).encode()
        )
        for key in keys
    ]
    return [
        {
            "source_key": key,
            "etag": rng.choice(['"e0"', '"e1"', '"e2"', '"e3"', '""']),
            "source_size": len(content),
            "source_last_modified": utc("2025-06-01")
            + dt.timedelta(days=rng.randrange(3)),
            "content": content,
        }
        for key, content in zip(keys, contents, strict=True)
    ]


def generate_edge_case_records() -> dict[str, list[dict]]:
    rng = random.Random(1)

    def sample_record(choices: dict[str, list]) -> dict:
        return {column: rng.choice(values) for column, values in choices.items()}

    tables = {
        name: [{"id": i} | sample_record(choices) for i in range(150)]
        for name, choices in _CHOICES.items()
    }
    for record in tables["bronze_orders"]:
        run_id, extracted_at = rng.choice(_EXTRACTS)
        record |= {"_pipeline_run_id": run_id, "_extracted_at": utc(extracted_at)}
    for name in ("bronze_orders", "upload_events", "upload_quality", "job_runs"):
        tables[name] += rng.choices(tables[name], k=30)
    tables["staged_orders"] += [
        record | {"ingested_at": _TIMES[0]} for record in tables["staged_orders"][:30]
    ]
    region_codes = [
        {"region_code": "n", "region_name": "north cape"},
        {"region_code": "s", "region_name": "South"},
    ]
    return tables | {
        "lake_objects": _generate_lake_objects(rng),
        "upload_objects": _generate_upload_objects(rng),
        "region_codes": region_codes,
    }


def write_tables(output_dir: Path, records_by_table: dict[str, list[dict]]) -> str:
    """Write every table as Parquet and return the directory. Tables with no records are written empty."""
    for name, columns in TABLES.items():
        rows = (
            [record.get(column) for column in columns]
            for record in records_by_table.get(name, [])
        )
        pq.write_table(
            make_arrow_table(to_ddl(columns), rows), table_path(str(output_dir), name)
        )
    return str(output_dir)
