"""Fixed-schema serving tables for one source, which retain every published run and track the current one."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oreflow.functions.dates import utc_date, year_month
from oreflow.functions.sql import to_ddl, literal
from oreflow.operators.conform import conform_to_schema
from oreflow.operators.frames import aggregate, union_all, with_columns
from oreflow.operators.gold import SUMMARIES
from oreflow.operators.lineage import filter_by_runs, value_by_run
from oreflow.runs import (
    GOLD_PROCESSED_AT,
    RUN_ID,
    SILVER_PROCESSED_AT,
    SOURCE_TABLE,
    Run,
)
from oreflow.session import run_in_parallel
from oreflow.storage.files import path_segment
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import TableGroup

SILVER_COLUMNS = {
    "id": "bigint",
    "name": "string",
    "category": "string",
    "value": "double",
    "quantity": "int",
    "order_date": "date",
    "region": "string",
    "status": "string",
    "customer_email": "string",
    "notes": "string",
    "created_at": "timestamp",
    SOURCE_TABLE: "string",
    RUN_ID: "string",
    SILVER_PROCESSED_AT: "timestamp",
}


@dataclass(frozen=True)
class ServingLayout:
    """A serving table's schema, partition column and expression, and sort order within files."""

    columns: Mapping[str, str]
    partition: str
    partition_value: str
    order: Sequence[str]
    processed_at: str = GOLD_PROCESSED_AT


def _yearly_layout(summary: str, year_expr: str) -> ServingLayout:
    """Partition a period summary by year. With at most 366 rows a year, finer partitions would create tiny files."""
    return ServingLayout(
        SUMMARIES[summary].columns,
        "period_year",
        f"string({year_expr})",
        [SUMMARIES[summary].key, RUN_ID],
    )


def _report_month_layout(summary: str) -> ServingLayout:
    sort_cols = [SUMMARIES[summary].key, "report_date", RUN_ID]
    return ServingLayout(
        SUMMARIES[summary].columns, "report_month", year_month("report_date"), sort_cols
    )


LAYOUTS = {
    "silver": ServingLayout(
        SILVER_COLUMNS,
        "processed_month",
        year_month(utc_date(SILVER_PROCESSED_AT)),
        [SILVER_PROCESSED_AT, RUN_ID],
        SILVER_PROCESSED_AT,
    ),
    "daily": _yearly_layout("daily", "year(order_date)"),
    "weekly": _yearly_layout("weekly", "extract(YEAROFWEEK FROM week_start)"),
    "monthly": _yearly_layout("monthly", "year(month_start)"),
    "yearly": ServingLayout(
        SUMMARIES["yearly"].columns,
        "processed_month",
        year_month(utc_date(GOLD_PROCESSED_AT)),
        ["year", RUN_ID],
    ),
    "by_region": _report_month_layout("by_region"),
    "by_category": _report_month_layout("by_category"),
}


@dataclass(frozen=True)
class Publication:
    """A published run, a load that wrote rows for it, and the tables that load populated."""

    run: Run
    load: str
    tables: Sequence[str]


class Serving:
    """The ``LAYOUTS`` tables, stored under ``serving/<dataset>`` in a lake. The latest published run is current."""

    def __init__(self, lake: Lake, dataset: str) -> None:
        self.spark = lake.spark
        self._path = f"serving/{path_segment(dataset)}"
        self._group = TableGroup(lake.spark, lake.files, f"{self._path}/_commits")

    def publish(
        self,
        runs: Sequence[Run],
        tables: Mapping[str, DataFrame],
        replace: bool = False,
    ) -> dict[str, int]:
        """Atomically append the rows for ``runs`` to the given tables, creating any that are missing.

        Runs already published to a table are skipped. With ``replace``, all existing content is superseded.
        Returns the number of rows written to each table.
        """
        publications = [] if replace else self._publications()
        published_keys = {
            (publication.run.run_id, table)
            for publication in publications
            for table in publication.tables
        }
        pending_runs = {
            name: sorted(
                run for run in runs if (run.run_id, name) not in published_keys
            )
            for name in tables
        }
        row_counts = dict.fromkeys(tables, 0)
        if not any(pending_runs.values()):
            return row_counts

        def write_table(name: str) -> int:
            df = (
                tables[name]
                if len(pending_runs[name]) == len(runs)
                else filter_by_runs(tables[name], pending_runs[name])
            )
            return self._write(load_id, name, df, pending_runs[name])

        load_id = self._group.begin(max(runs).run_id)
        row_counts |= run_in_parallel(
            self.spark, write_table, filter(pending_runs.get, tables)
        )
        publications += [
            Publication(
                run, load_id, [name for name in tables if run in pending_runs[name]]
            )
            for run in runs
        ]
        records = [
            {**pub.run.to_record(), "load": pub.load, "tables": pub.tables}
            for pub in publications
            if pub.tables
        ]
        self._group.commit(
            load_id, {"row_counts": row_counts, "runs": records}, replace
        )
        return row_counts

    def runs(self) -> list[Run]:
        """Return the published runs, oldest first."""
        return sorted(
            {
                publication.run.run_id: publication.run
                for publication in self._publications()
            }.values()
        )

    def current(self, table: str) -> DataFrame:
        """Read a table's rows for the current run. Use this in reports to avoid double counting across runs."""
        publications = self._publications()
        latest_publications = [
            pub for pub in publications if pub.run.run_id == publications[-1].run.run_id
        ]
        df = self._read(table, latest_publications).drop(LAYOUTS[table].partition)
        return filter_by_runs(
            df, [publication.run for publication in latest_publications[-1:]]
        )

    def history(self, table: str) -> DataFrame:
        """Read a table's rows for all published runs, including the partition column for filtering."""
        return self._read(table, self._publications())

    def audit(self, expected_tables: Iterable[str] = tuple(LAYOUTS)) -> DataFrame:
        """Report whether each table is fully present, its row and run counts, and its first and last processing time."""
        publications = self._publications()
        table_stats = []
        for table in expected_tables:
            load_ids = _get_table_load_ids(table, publications)
            is_present = bool(load_ids) and self._group.holds(
                f"{self._path}/{table}", load_ids
            )
            run_stats = aggregate(
                self._read(table, publications if is_present else []),
                [RUN_ID],
                "count(*) AS row_count",
                f"min({LAYOUTS[table].processed_at}) AS first_at",
                f"max({LAYOUTS[table].processed_at}) AS last_at",
            )
            table_stats.append(
                run_stats.selectExpr(
                    f"{literal(table)} AS serving_table",
                    f"{is_present} AS is_present",
                    "coalesce(sum(row_count), 0) AS row_count",
                    "count(*) AS run_count",
                    "min(first_at) AS first_processed_at",
                    "max(last_at) AS last_processed_at",
                )
            )
        return union_all(table_stats)

    def _publications(self) -> list[Publication]:
        records = self._group.latest_details().get("runs", [])
        publications = (
            Publication(Run.from_record(record), record["load"], record["tables"])
            for record in records
        )
        return sorted(publications, key=lambda publication: publication.run)

    def _read(self, table: str, publications: Sequence[Publication]) -> DataFrame:
        schema = to_ddl({**LAYOUTS[table].columns, LAYOUTS[table].partition: "string"})
        return self._group.read(
            f"{self._path}/{table}",
            schema,
            _get_table_load_ids(table, publications),
            partitioned=True,
        )

    def _write(
        self, load_id: str, table: str, df: DataFrame, runs: Sequence[Run]
    ) -> int:
        layout = LAYOUTS[table]
        path = f"{self._path}/{table}"
        lineage_columns = {
            RUN_ID: value_by_run(runs, (run.run_id for run in runs)),
            layout.processed_at: value_by_run(runs, (run.time for run in runs)),
        }
        df = conform_to_schema(
            with_columns(df, lineage_columns),
            layout.columns,
            defaults={SOURCE_TABLE: ""},
        )
        if table == "silver" and len(runs) == 1:
            # A run has a single processing time, so silver (the only large table) is already sorted and in one partition.
            return self._group.write(
                load_id, path, df, subfolder=f"{layout.partition}={runs[0].time:%Y-%m}"
            )
        output_df = with_columns(df, {layout.partition: layout.partition_value})
        return self._group.write(
            load_id, path, output_df, [layout.partition], layout.order
        )


def _get_table_load_ids(table: str, publications: Iterable[Publication]) -> list[str]:
    return sorted(
        {
            publication.load
            for publication in publications
            if table in publication.tables
        }
    )
