"""Reporting tables that each run appends to, partitioned by month and sorted within each file."""

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oreflow.functions.dates import utc_date, truncate_to_millis
from oreflow.functions.sql import to_ddl, literal
from oreflow.operators.frames import with_columns
from oreflow.storage.tables import TableGroup, number_of

MONTH_PARTITION_COLUMN = "partition_month"
# Each run adds a tiny folder to a log. This many loads are compacted into one pack, which readers use instead.
LOADS_PER_PACK = 20


def month_partition_expr(time: str) -> str:
    """Build a SQL expression for a timestamp's UTC month as a yyyyMM integer, e.g. 202506."""
    return f"(year({utc_date(time)}) * 100 + month({utc_date(time)}))"


@dataclass(frozen=True)
class MonthlyLayout:
    """A table's path in the lake, schema, timestamp column and sort order within files."""

    path: str
    columns: Mapping[str, str]
    time: str
    order: Sequence[str]


class MonthlyTable:
    """A month-partitioned table whose loads are committed by ``group``. Its time column is truncated to milliseconds.

    Reads combine packs (compacted loads) with the loads not yet compacted. The latest pack commit lists the active
    packs with their load counts, and records the loads they cover: all up to ``through``, plus those in ``also``.
    """

    def __init__(self, group: TableGroup, layout: MonthlyLayout) -> None:
        self.layout = layout
        self._group = group
        self._packs = TableGroup(
            group.spark,
            group.files,
            f"{layout.path}/_packs",
            shared=group.allowed_lag > 0,
        )

    def read(self, since: dt.datetime | None = None) -> DataFrame:
        """Read the table, including ``partition_month``. ``since`` filters by time and prunes earlier partitions."""
        packs, _, uncompacted_loads = self._state()
        df = self._read([*packs, *uncompacted_loads])
        if since is None:
            return df
        return df.filter(
            f"{MONTH_PARTITION_COLUMN} >= {month_partition_expr(literal(since))} AND {self.layout.time} >= {literal(since)}"
        )

    def write(self, load: str, rows: DataFrame, in_ranges: bool = False) -> int:
        """Write a load and return its row count. Set ``in_ranges`` to range-partition data that spans many months."""
        columns = self.layout.columns
        time_col = self.layout.time
        sort_cols = self.layout.order
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {sql_type}) AS {name}"
                for name, sql_type in columns.items()
            )
        )
        output_df = with_columns(
            typed_df,
            {
                time_col: truncate_to_millis(time_col),
                MONTH_PARTITION_COLUMN: month_partition_expr(time_col),
            },
        )
        if in_ranges:
            output_df = output_df.repartitionByRange(MONTH_PARTITION_COLUMN, *sort_cols)
        return self._group.write(
            load, self.layout.path, output_df, [MONTH_PARTITION_COLUMN], sort_cols
        )

    def pack_after(self, load: str) -> None:
        """Every ``LOADS_PER_PACK`` loads, compact pending loads into a pack, merging in packs of equal or smaller size.

        Packs double in size as they merge, so rewrites per row and packs opened per read are both about log2(loads).
        """
        if number_of(load) % LOADS_PER_PACK:
            return
        pack_id = self._packs.begin(f"through-{number_of(load)}")
        packs, recent_loads, uncompacted_loads = self._state()
        to_compact = dict.fromkeys(uncompacted_loads, 1)
        while packs and packs[next(reversed(packs))] <= sum(to_compact.values()):
            to_compact.update([packs.popitem()])
        if to_compact:
            self.write(pack_id, self._read(list(to_compact)), in_ranges=True)
            self._commit_pack(
                pack_id, packs | {pack_id: sum(to_compact.values())}, recent_loads
            )

    def replace(self, loads: Sequence[str], rows: DataFrame) -> int:
        """Replace all the group's existing ``loads`` with ``rows``. Their folders no longer need to be readable."""
        pack_id = self._packs.begin("replacement")
        row_count = self.write(pack_id, rows)
        self._commit_pack(pack_id, {pack_id: len(loads)}, loads)
        return row_count

    def _read(self, loads: Sequence[str]) -> DataFrame:
        return self._group.read(
            self.layout.path,
            to_ddl({**self.layout.columns, MONTH_PARTITION_COLUMN: "int"}),
            loads,
            partitioned=True,
        )

    def _state(self) -> tuple[dict[str, int], list[str], list[str]]:
        """Return the active packs, the loads after the ``through`` watermark, and the uncompacted subset of those."""
        state = self._packs.latest_details() or {"packs": {}, "through": 0, "also": []}
        recent_loads = self._group.loads(after=state["through"])
        return (
            state["packs"],
            recent_loads,
            sorted(set(recent_loads) - set(state["also"])),
        )

    def _commit_pack(
        self, pack_id: str, packs: Mapping[str, int], compacted_loads: Sequence[str]
    ) -> None:
        # A slow writer can still commit a load numbered within the allowed lag, so list loads in that range explicitly.
        watermark = (
            max(map(number_of, compacted_loads), default=0) - self._group.allowed_lag
        )
        loads_after_watermark = [
            load for load in compacted_loads if number_of(load) > watermark
        ]
        self._packs.commit(
            pack_id,
            {"packs": packs, "through": watermark, "also": loads_after_watermark},
        )
