"""Shared DuckDB SQL fragments that implement the transformation rules independently of the Spark code."""

WHITESPACE_CHARS = r"\t-\r\x{85}\p{Z}"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NOW = "TIMESTAMPTZ '2025-06-30 20:00:00+00'"
ORDER_COLUMN_LIST = "id, name, category, value, quantity, order_date, region, status, customer_email, notes, created_at"


def trim_whitespace(column: str) -> str:
    return f"regexp_replace({column}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def clean_text(column: str) -> str:
    return f"nullif(nullif(nullif({trim_whitespace(column)}, ''), 'nan'), 'None')"


def title_case(column: str) -> str:
    tokens = rf"regexp_extract_all({clean_text(column)}, '\p{{L}}+|\P{{L}}+')"
    return f"array_to_string(list_transform({tokens}, lambda piece: upper(piece[1]) || lower(piece[2:])), '')"


def null_unless_matches(column: str, pattern: str) -> str:
    """Build an expression that returns the trimmed value if it fully matches ``pattern``, otherwise null."""
    return f"CASE WHEN regexp_full_match({trim_whitespace(column)}, '{pattern}') THEN {trim_whitespace(column)} END"


def epoch_seconds(timestamp: str) -> str:
    return f"floor(epoch({timestamp}))::BIGINT"


def build_silver_query(orders_relation: str) -> str:
    """Build a subquery that applies the silver cleaning rules to a typed order table."""
    email_pattern = (
        rf"[^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}]+\.[^@{WHITESPACE_CHARS}]+"
    )
    return f"""(
        SELECT * REPLACE (
            {clean_text("name")} AS name,
            {title_case("category")} AS category,
            CASE WHEN value >= 0 THEN value END AS value,
            CASE WHEN quantity >= 0 THEN quantity::BIGINT END AS quantity,
            {title_case("region")} AS region,
            lower({clean_text("status")}) AS status,
            {null_unless_matches("customer_email", email_pattern)} AS customer_email,
            {clean_text("notes")} AS notes
        ) FROM {orders_relation}
    )"""


SILVER = build_silver_query("source_orders")

REVENUE = "coalesce(sum(value), 0)::DOUBLE"
BASE_METRICS = f"""
    {REVENUE} AS total_revenue,
    {REVENUE} / count(*) AS avg_order_value,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity"""
DISTINCT_COUNT_METRICS = """
    count(DISTINCT customer_email) AS unique_customers,
    count(DISTINCT region) AS unique_regions,
    count(DISTINCT category) AS unique_categories"""
GROUP_KEYS = {
    "daily": "strftime(order_date, '%Y-%m-%d')",
    "weekly": "strftime(order_date, '%G-W%V')",
    "monthly": "strftime(order_date, '%Y-%m')",
    "yearly": "year(order_date)::VARCHAR",
    "by_region": "region",
    "by_category": "category",
}


def build_summaries_query(silver_query: str) -> str:
    """Build a query that aggregates silver rows into all six summaries and unions them in long format."""
    summary_queries = (
        f"""SELECT '{name}' AS summary, {key} AS group_key,
                count({"id" if name == "by_category" else "*"}) AS order_count, {BASE_METRICS},
                {"NULL, NULL, NULL" if name.startswith("by_") else DISTINCT_COUNT_METRICS}
            FROM clean_orders WHERE {key} IS NOT NULL GROUP BY ALL"""
        for name, key in GROUP_KEYS.items()
    )
    return f"WITH clean_orders AS {silver_query} {' UNION ALL '.join(summary_queries)}"


# One row per run in bronze_orders. "recency" ranks runs overall and "recency_on_date" within each date (1 = latest).
RUNS = """(
    SELECT *,
        row_number() OVER (ORDER BY run_time DESC, _pipeline_run_id DESC) AS recency,
        row_number() OVER (PARTITION BY dt ORDER BY run_time DESC, _pipeline_run_id DESC) AS recency_on_date
    FROM (
        SELECT _pipeline_run_id, max(_extracted_at) AS run_time, timezone('UTC', max(_extracted_at))::DATE AS dt,
            count(*) AS run_rows
        FROM bronze_orders GROUP BY ALL
    )
)"""


def build_silver_runs_query(condition: str = "true") -> str:
    """Build a subquery of deduplicated, cleaned rows for runs matching ``condition``, with the ``RUNS`` columns."""
    return build_silver_query(
        f"(SELECT DISTINCT * FROM bronze_orders JOIN {RUNS} USING (_pipeline_run_id) WHERE {condition})"
    )


def ranked(columns: str, relation: str, order_by: str, limit: int | None = None) -> str:
    """Build a query selecting ``columns`` and a ``row_rank`` by ``order_by``, optionally for the top ``limit`` rows."""
    query = f"SELECT (row_number() OVER (ORDER BY {order_by}))::INTEGER AS row_rank, {columns} FROM {relation}"
    return query if limit is None else f"{query} QUALIFY row_rank <= {limit}"
