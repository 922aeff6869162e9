"""User-defined steps that extend a job without modifying its code."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from oreflow.operators.checks import CheckFailed
from oreflow.runs import Run


@dataclass(frozen=True)
class Steps:
    """Custom transforms, data quality checks and sinks for a run's silver rows.

    ``transforms`` are applied in order to the cleaned rows before the write. ``checks`` each return the rows that fail
    validation; any such row fails the run before its silver is visible to readers. ``sinks`` receive the stored rows
    and the run. They are called again on retry, so they should key their writes by run id to be idempotent.
    """

    transforms: Sequence[Callable[[DataFrame], DataFrame]] = ()
    checks: Sequence[Callable[[DataFrame], DataFrame]] = ()
    sinks: Sequence[Callable[[DataFrame, Run], None]] = ()

    def transform(self, df: DataFrame) -> DataFrame:
        for step in self.transforms:
            df = df.transform(step)
        return df

    def check(self, df: DataFrame) -> None:
        for step in self.checks:
            if invalid_count := step(df).count():
                raise CheckFailed(
                    f"{invalid_count} rows fail the check {getattr(step, '__name__', repr(step))}"
                )

    def deliver(self, df: DataFrame, run: Run) -> None:
        for step in self.sinks:
            step(df, run)
