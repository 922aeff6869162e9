"""Input table schemas and readers, and the as-of timestamp used by the queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oreflow.functions.sql import to_ddl
from oreflow.runs import EXTRACTED_AT, RUN_ID, SOURCE_TABLE, Run
from oreflow.sources.source import Source
from oreflow.storage.run_log import RUN_LOG_COLUMNS
from oreflow.storage.uploads import LEDGER_COLUMNS, QUALITY_COLUMNS

# Cutoff time of the exported tables. Queries use it as the current time so that results are reproducible.
AS_OF = dt.datetime(2025, 6, 30, 20, tzinfo=dt.UTC)
REPORT_RUN = Run(AS_OF, f"report-{AS_OF:%Y%m%dT%H%M%SZ}", AS_OF.date())

ORDER_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "category": "string",
    "value": "decimal(12,2)",
    "quantity": "int",
    "order_date": "date",
    "region": "string",
    "status": "string",
    "customer_email": "string",
    "notes": "string",
    "created_at": "timestamp",
}
TABLES = {
    "source_orders": ORDER_COLUMNS,
    "sales_orders": {
        "id": "bigint",
        "product_name": "string",
        "category": "string",
        "unit_price": "decimal(14,2)",
        "quantity": "int",
        "order_date": "date",
        "region": "string",
        "status": "string",
        "customer": "string",
        "created_at": "timestamp",
    },
    "custom_orders": {
        "id": "bigint",
        "phone_number": "string",
        "order_amount": "string",
        "region_code": "string",
        "status": "string",
        "is_gift": "boolean",
        "tags": "array<string>",
        "shipping": "struct<carrier:string,weight_grams:int>",
        "created_at": "timestamp",
    },
    "staged_orders": dict.fromkeys(ORDER_COLUMNS, "string")
    | {"ingested_at": "timestamp"},
    "bronze_orders": ORDER_COLUMNS
    | {RUN_ID: "string", SOURCE_TABLE: "string", EXTRACTED_AT: "timestamp"},
    "upload_objects": {
        "source_key": "string",
        "etag": "string",
        "source_size": "bigint",
        "source_last_modified": "timestamp",
        "content": "binary",
    },
    "upload_events": LEDGER_COLUMNS,
    "upload_quality": QUALITY_COLUMNS,
    "job_runs": RUN_LOG_COLUMNS,
    "lake_objects": {
        "object_key": "string",
        "bucket_name": "string",
        "object_size_bytes": "bigint",
        "last_modified": "timestamp",
    },
    "region_codes": {"region_code": "string", "region_name": "string"},
}


def report_clock() -> dt.datetime:
    return AS_OF


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``TABLES`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLES[name])).parquet(table_path(data_dir, name))


def order_source(spark: SparkSession, data_dir: str, name: str) -> Source:
    """Return a ``Source`` for one of the three operational order tables, whose primary key is ``id``."""
    return Source.of(
        f"public.{name}", read_table(spark, data_dir, name), unique_rows=True
    )
