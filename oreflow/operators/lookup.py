"""Join helpers that broadcast based on measured size rather than optimizer estimates.

Spark estimates a plan's size from its input. The estimate is far too low after a generator or a directory listing, so
Spark would broadcast that side of a join regardless of its actual size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from oreflow.functions.sql import quoted
from oreflow.operators.frames import checkpoint_and_measure

BROADCAST_THRESHOLD_BYTES = 32 * 2**20
SIZE_IN_BYTES_EXPR = "coalesce(sum(octet_length(to_json(struct(*)))), 0)"

_SALT = "_null_key_salt"


def sort_merge_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two DataFrames of any size using a sort-merge join."""
    return left.join(right.hint("merge"), list(join_keys), how)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join ``rows``, which may be heavily skewed, to a ``lookup`` that is unique on ``join_keys``.

    The lookup is checkpointed and measured first. A small lookup is broadcast to avoid shuffling ``rows``. A large one
    uses a shuffle join, where adaptive query execution (AQE) splits skewed partitions. AQE can only do this because
    the checkpointed lookup no longer carries the output partitioning of the upstream aggregation.
    """
    lookup, metrics = checkpoint_and_measure(lookup, {"bytes": SIZE_IN_BYTES_EXPR})
    return join_measured(
        rows, lookup, metrics["bytes"], join_keys, how, broadcast_bytes
    )


def join_measured(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_bytes: int,
    join_keys: Sequence[str],
    how: str = "left",
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Join like ``join_lookup``, using a lookup already checkpointed and measured with ``SIZE_IN_BYTES_EXPR``.

    Rows with a null join key never match, so the shuffle join salts them by input partition ID to avoid skew.
    """
    if lookup_bytes <= broadcast_bytes:
        return rows.join(broadcast(lookup), list(join_keys), how)
    has_null_key = " OR ".join(f"{quoted(key)} IS NULL" for key in join_keys)
    salted = rows.selectExpr(
        "*", f"IF({has_null_key}, spark_partition_id(), 0) AS {_SALT}"
    )
    # The optimizer would fold a literal 0 into a filter and remove the salt from the join keys.
    lookup = lookup.selectExpr("*", f"IF({has_null_key}, -1, 0) AS {_SALT}")
    return sort_merge_join(salted, lookup, [*join_keys, _SALT], how).drop(_SALT)
