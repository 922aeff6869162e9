"""Queries that clean and enrich orders."""

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators import checks, enrichment
from oreflow.operators.lineage import add_lineage_columns
from oreflow.operators.silver import (
    INGESTED_AT,
    build_silver,
    clean_staged,
    build_cleaning_loss_report,
)
from oreflow.queries import sql_parts as sql
from oreflow.queries.tables import ORDER_COLUMNS, REPORT_RUN, order_source, read_table
from oreflow.session import new_scratch_path
from oreflow.storage.serving import SILVER_COLUMNS, Serving
from oreflow.storage.snapshots import Lake


def read_as_silver(
    spark: SparkSession, data_dir: str, table: str = "source_orders"
) -> DataFrame:
    """Read an order table and apply the table job's silver transformations without writing the result."""
    source = order_source(spark, data_dir, table)
    source_name, source_df = source.open()
    return build_silver(
        add_lineage_columns(source_df, source_name, REPORT_RUN),
        [REPORT_RUN],
        source.unique_rows,
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with normalized text and labels. Invalid emails and negative numbers become null."""
    return read_as_silver(spark, data_dir).selectExpr(*SILVER_COLUMNS)


SILVER_ORDERS_SQL = f"""
    SELECT * REPLACE (value::DOUBLE AS value), 'public.source_orders' AS _source_table,
        '{REPORT_RUN.run_id}' AS _pipeline_run_id, {sql.NOW} AS _silver_processed_at
    FROM {sql.SILVER}
"""


def silver_from_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, cast and clean the all-string staged orders. Unparseable values become null."""
    return clean_staged(read_table(spark, data_dir, "staged_orders"))


_CLOCK_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_STAGED_DATE = rf"\d{{4}}-\d\d?-\d\d?( {_CLOCK_TIME})?|\d\d?/\d\d?/\d{{4}}"
_STAGED_TIME = rf"\d{{4}}-\d\d-\d\d([T ]{_CLOCK_TIME}(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
_PARSED_STAGING = rf"""(
    SELECT * REPLACE (
        CASE WHEN id = trunc(id) THEN try_cast(id AS BIGINT) END AS id,
        CASE WHEN isfinite(value) THEN value END AS value,
        CASE WHEN quantity = trunc(quantity) THEN try_cast(quantity AS BIGINT) END AS quantity,
        try_strptime(order_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y'])::DATE AS order_date,
        CASE WHEN regexp_matches(created_at, '(Z|[+-]\d\d:\d\d)$') THEN try_cast(created_at AS TIMESTAMPTZ)
            ELSE timezone('UTC', try_cast(created_at AS TIMESTAMP)) END AS created_at
    ) FROM (
        SELECT * REPLACE (
            try_cast({sql.null_unless_matches("id", sql.DECIMAL_PATTERN)} AS DECIMAL(38, 18)) AS id,
            try_cast({sql.null_unless_matches("value", sql.DECIMAL_PATTERN)} AS DOUBLE) AS value,
            try_cast({sql.null_unless_matches("quantity", sql.DECIMAL_PATTERN)} AS DECIMAL(38, 18)) AS quantity,
            {sql.null_unless_matches("order_date", _STAGED_DATE)} AS order_date,
            {sql.null_unless_matches("created_at", _STAGED_TIME)} AS created_at
        ) FROM (SELECT DISTINCT {sql.ORDER_COLUMN_LIST} FROM staged_orders)
    )
)"""
SILVER_FROM_STAGING_SQL = f"SELECT * FROM {sql.build_silver_query(_PARSED_STAGING)}"


def cleaning_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning silently sets to null in each column of the staged orders."""
    return build_cleaning_loss_report(
        read_table(spark, data_dir, "staged_orders").drop(INGESTED_AT)
    )


CLEANING_LOSS_REPORT_SQL = f"""
    WITH before AS (SELECT DISTINCT {sql.ORDER_COLUMN_LIST} FROM staged_orders), after AS ({SILVER_FROM_STAGING_SQL})
""" + " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name,
        (SELECT count(*) FROM staged_orders) AS raw_rows,
        (SELECT count(*) FROM staged_orders) - count(*) AS duplicate_rows,
        count(*) - count({name}) AS null_before,
        count({name}) - (SELECT count({name}) FROM after) AS nulled,
        (SELECT count({name}) FROM after) AS kept
    FROM before""" for name in ORDER_COLUMNS
)


def load_serving_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales_orders into the silver serving table, which has a different, fixed schema, and return that table."""
    serving = Serving(Lake(spark, new_scratch_path(spark, "lake")), "sales_orders")
    serving.publish(
        [REPORT_RUN], {"silver": read_as_silver(spark, data_dir, "sales_orders")}
    )
    return serving.current("silver")


SERVED_SILVER_SQL = f"""
    SELECT id, NULL::VARCHAR AS name, {sql.title_case("category")} AS category, NULL::DOUBLE AS value,
        CASE WHEN quantity >= 0 THEN quantity END AS quantity, order_date, {sql.title_case("region")} AS region,
        lower({sql.clean_text("status")}) AS status, NULL::VARCHAR AS customer_email, NULL::VARCHAR AS notes,
        date_trunc('millisecond', created_at) AS created_at, 'public.sales_orders' AS _source_table,
        '{REPORT_RUN.run_id}' AS _pipeline_run_id, {sql.NOW} AS _silver_processed_at
    FROM sales_orders
"""


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip everything except digits and plus signs from the phone numbers in custom_orders."""
    return enrichment.with_plain_phones(
        read_table(spark, data_dir, "custom_orders").select("id", "phone_number")
    )


PLAIN_PHONES_SQL = r"SELECT id, regexp_replace(phone_number, '[^\p{Nd}+]', '', 'g') AS phone_number FROM custom_orders"


def enrich_region_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join region names onto custom_orders by region code. Unmatched codes get a null name."""
    orders_df = read_table(spark, data_dir, "custom_orders").select("id", "region_code")
    return enrichment.with_names(
        orders_df,
        read_table(spark, data_dir, "region_codes"),
        "region_code",
        "region_name",
    )


REGION_NAMES_SQL = "SELECT id, region_code, region_name FROM custom_orders LEFT JOIN region_codes USING (region_code)"


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required silver columns (id, name and value) for each stored run."""
    return checks.required_field_report(read_table(spark, data_dir, "bronze_orders"))


REQUIRED_FIELD_GAPS_SQL = " UNION ALL ".join(
    f"""SELECT _pipeline_run_id AS run_id, '{name}' AS field_name, count(*) AS row_count,
        count(*) FILTER ({is_null}) AS null_count, count(*) FILTER ({is_negative}) AS negative_count,
        count(*) FILTER ({is_null}) = 0 AS passed
    FROM (SELECT DISTINCT * FROM bronze_orders) GROUP BY _pipeline_run_id"""
    for name, is_null, is_negative in [
        ("id", "id IS NULL", "false"),
        ("name", f"{sql.clean_text('name')} IS NULL", "false"),
        ("value", "value IS NULL OR value < 0", "value < 0"),
    ]
)
