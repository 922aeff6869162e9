"""Streaming jobs that update the silver table and the daily summary as orders arrive."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from oreflow.functions.numbers import money_subtotal, money_total
from oreflow.operators.frames import aggregate, union_all
from oreflow.operators.gold import DISTINCT_MEASURES, build_sales_facts
from oreflow.operators.silver import INGESTED_AT, apply_cleaning_rules
from oreflow.runs import Run
from oreflow.storage.tables import AppendTable, KeyedTable
from oreflow.streaming.batches import for_each_batch, make_idempotent_handler

DAILY_KEY = ["order_date"]


def maintain_silver(
    staged_df: DataFrame, table: AppendTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate and clean staged rows, then append them to a silver table.

    Duplicates are dropped however late they arrive. The state store holds only a SHA-256 digest of each raw row.
    """
    digest_expr = "unhex(sha2(to_json(struct(*)), 256)) AS _digest"
    hashed_df = _deduplicate_within_arrow_batches(
        staged_df.drop(INGESTED_AT).selectExpr("*", digest_expr), "_digest"
    )
    silver_df = apply_cleaning_rules(
        hashed_df.dropDuplicates(["_digest"]).drop("_digest")
    )
    return for_each_batch(
        silver_df, make_idempotent_handler(table, table.append), checkpoint, every
    )


def _deduplicate_within_arrow_batches(
    stream_df: DataFrame, key_column: str
) -> DataFrame:
    """Keep the first row per key within each Arrow batch.

    Unlike the batch version, streaming ``dropDuplicates`` does no partial aggregation before the shuffle. Without this
    step, all duplicates of a frequently redelivered row would go to one task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[key_column]), batch[key_column])
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema)


def maintain_daily_summary(
    orders: DataFrame, table: KeyedTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert summaries for the dates affected by each batch of raw orders into a table keyed by ``DAILY_KEY``.

    Structured Streaming doesn't support exact distinct counts. Instead, the state holds one totals entry per day and
    one entry per customer, region and category seen that day. Each batch increments the stored distinct counts by the
    number of entries it created. Entries are fixed-size and aggregated before the shuffle, so a high-volume day or
    customer doesn't cause skew.
    """
    facts_df = build_sales_facts(apply_cleaning_rules(orders), [Run.start()]).filter(
        "order_date IS NOT NULL"
    )
    entry_exprs = [
        "struct('totals' AS kind, '' AS member, orders, revenue, quantity)",
        *(
            f"struct('{measure}' AS kind, {column} AS member, 0 AS orders, NULL AS revenue, 0L AS quantity)"
            for measure, column in DISTINCT_MEASURES.items()
        ),
    ]
    # In a stream, current_timestamp() returns the batch timestamp, which is restored from the checkpoint on restart.
    # An entry with equal min and max batch times was therefore created by the current batch.
    exploded_df = facts_df.selectExpr(
        "order_date",
        "current_timestamp() AS batch_time",
        f"inline(array({', '.join(entry_exprs)}))",
    )
    state_updates_df = aggregate(
        exploded_df.filter("member IS NOT NULL"),
        ["order_date", "kind", "member"],
        *(f"sum({name}) AS {name}" for name in ("orders", "quantity")),
        f"{money_subtotal('revenue')} AS revenue",
        "min(batch_time) = max(batch_time) AS is_new",
    )

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        table.upsert(
            _compute_daily_updates(batch_df, table.read() if table.exists() else None),
            batch_key,
        )

    return for_each_batch(
        state_updates_df,
        make_idempotent_handler(table, upsert_batch),
        checkpoint,
        every,
        "update",
    )


def _compute_daily_updates(
    state_updates_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    increment_exprs = (
        f"bigint(is_new AND kind = '{measure}') AS {measure}"
        for measure in DISTINCT_MEASURES
    )
    input_dfs = [
        state_updates_df.selectExpr(
            "order_date", "orders", "revenue", "quantity", *increment_exprs
        )
    ]
    if existing_df is not None:
        input_dfs.append(existing_df.select("order_date", *DISTINCT_MEASURES))
    daily_df = aggregate(
        union_all(input_dfs),
        ["order_date"],
        "sum(orders) AS order_count",
        f"{money_total('revenue')} AS total_revenue",
        f"{money_total('revenue')} / sum(orders) AS avg_order_value",
        "sum(quantity) AS total_quantity",
        *(f"sum({measure}) AS {measure}" for measure in DISTINCT_MEASURES),
    )
    return daily_df.filter("order_count IS NOT NULL")
