"""Sanitize and deduplicate column names for archived tables and uploaded file headers."""

import re
import sys
from collections.abc import Iterable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, arrow_udf, coalesce, size, when

# Pickle ``deduplicate_names`` by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def deduplicate_names(
    base_names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Append the lowest available suffix (_2, _3, ...) to duplicate or ``reserved`` names, from left to right.

    Tracking the last suffix tried for each name keeps the runtime linear in the number of names.
    """
    last_suffixes = dict.fromkeys(reserved, 1)
    names = []
    for base_name in base_names:
        name = base_name
        while name in last_suffixes:
            last_suffixes[base_name] += 1
            name = f"{base_name}_{last_suffixes[base_name]}"
        last_suffixes[name] = 1
        names.append(name)
    return names


def sanitize_identifiers(
    names: Iterable[str], reserved: Iterable[str] = ()
) -> list[str]:
    """Return unique SQL identifiers that need no quoting: 'Tel - Home' becomes tel___home and '1st' becomes _1st."""
    base_names = (
        re.sub(r"\W", "_", name, flags=re.ASCII).strip("_").lower() or "column"
        for name in names
    )
    return deduplicate_names(
        (re.sub(r"^(?=\d)", "_", base_name) for base_name in base_names), reserved
    )


def normalize_header(header: str) -> str:
    """Normalize an array of header fields into column names, without deduplicating them.

    ' Order - ID' becomes order_id, '2024 Total' becomes col_2024_total, and fields with no ASCII letters or digits are
    named by position. This is a SQL expression because headers are stored as row data.
    """
    normalized = f"transform({header}, field -> btrim(regexp_replace(lower(field), '[^a-z0-9]+', '_'), '_'))"
    return f"""transform({normalized}, (word, i) -> CASE
        WHEN word = '' THEN concat('col_', string(i))
        WHEN word RLIKE '^[0-9]' THEN concat('col_', word)
        ELSE word
    END)"""


def deduplicate_name_array(names: Column) -> Column:
    """Apply ``deduplicate_names`` to arrays that contain duplicates, using a UDF as Spark has no hash table type."""

    @arrow_udf("array<string>")
    def add_suffixes(headers: pa.Array) -> pa.Array:
        return pa.array(
            [header and deduplicate_names(header) for header in headers.to_pylist()],
            pa.list_(pa.string()),
        )

    return coalesce(
        add_suffixes(when(size(array_distinct(names)) < size(names), names)), names
    )
