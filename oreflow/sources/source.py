"""Source table definitions for extraction jobs."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from oreflow.functions.names import sanitize_identifiers


class Table(NamedTuple):
    """A DataFrame and the name recorded in its lineage, usually schema.table."""

    name: str
    rows: DataFrame


@dataclass(frozen=True)
class Source:
    """A table to ingest into the lake as ``dataset``.

    ``open`` is called during the run so that its failures are logged. It is skipped if a restarted run already has a
    bronze snapshot. ``unique_rows`` declares that the table has a primary key, so deduplication can be skipped.
    """

    dataset: str
    open: Callable[[], Table]
    unique_rows: bool = False

    @classmethod
    def of(cls, name: str, df: DataFrame, unique_rows: bool = False) -> Self:
        """Create a source from a DataFrame. The dataset name is derived from the last component of ``name``."""
        (dataset,) = sanitize_identifiers([name.rpartition(".")[2]])
        return cls(dataset.lstrip("_"), lambda: Table(name, df), unique_rows)
