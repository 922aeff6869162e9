"""Select and order the file versions to load.

A version is identified by object key and etag, so new content under an existing key is a new version.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from oreflow.functions.sql import literal
from oreflow.operators.csv_reading import FILE_COLUMNS, VERSION_KEYS
from oreflow.operators.frames import aggregate
from oreflow.operators.ranking import add_row_numbers

LOADED_CONDITION = "status = 'success'"


@dataclass(frozen=True)
class Scope:
    """File discovery settings. Files under ``prefix`` take priority; others are included only if ``anywhere`` is set."""

    prefix: str = "csv_upload/"
    anywhere: bool = True


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Keep files whose key ends in .csv (case-insensitive)."""
    return files.filter(r"source_key RLIKE r'(?i)\.csv\z'")


def discover_files(files: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Return the CSV files in scope, with an ``in_prefix`` flag.

    Files without an etag are skipped because their version can't be tracked.
    """
    versioned_files = filter_csv_files(files).filter("etag != ''")
    discovered_files = versioned_files.selectExpr(
        *FILE_COLUMNS, f"startswith(source_key, {literal(scope.prefix)}) AS in_prefix"
    )
    return discovered_files if scope.anywhere else discovered_files.filter("in_prefix")


def find_pending_files(
    discovered_files: DataFrame,
    ledger: DataFrame,
    processed_condition: str = LOADED_CONDITION,
) -> DataFrame:
    """Return discovered versions with no ledger event matching ``processed_condition``, with an ``is_retry`` flag."""
    version_statuses = aggregate(
        ledger,
        VERSION_KEYS,
        f"bool_or({processed_condition}) AS settled",
        "bool_or(status = 'failed') AS failed",
    )
    pending_files = discovered_files.join(
        version_statuses, VERSION_KEYS, "left"
    ).filter("settled IS NOT TRUE")
    return pending_files.selectExpr(
        *FILE_COLUMNS, "in_prefix", "failed IS TRUE AS is_retry"
    )


def assign_queue_order(
    pending_files: DataFrame, retries_last: bool = False
) -> DataFrame:
    """Add ``queue_no``, ordering files under the prefix first, then by oldest modification time, then by key.

    ``retries_last`` queues all new versions before retries, so files that always fail can't exhaust a run's file limit.
    """
    sort_order = [desc("in_prefix"), "source_last_modified", *VERSION_KEYS]
    return add_row_numbers(
        pending_files,
        ["is_retry", *sort_order] if retries_last else sort_order,
        "queue_no",
    )
