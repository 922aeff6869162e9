"""Partition, snapshot, audit and object catalog queries over a data lake's object listing.

A listing has the columns ``bucket_name``, ``object_key``, ``object_size_bytes`` and ``last_modified``. Each bucket
corresponds to a medallion layer.
"""

import datetime as dt

from pyspark.sql import DataFrame

from oreflow.functions.dates import ISO_DATE
from oreflow.functions.sql import literal, sql_literals
from oreflow.operators.frames import aggregate, compute_once, union_all
from oreflow.operators.gold import SUMMARIES
from oreflow.operators.lookup import join_lookup
from oreflow.runs import UPLOAD_JOB

LAYERS = ("bronze", "silver", "gold")
LOCATION_COLUMNS = ["bucket_name", "object_key"]

_PARTITION_KEY = rf"\A[^/]+/dt=({ISO_DATE})/"
_GOLD_DATASET = rf"(?s)\A(.+)_({'|'.join(SUMMARIES)})\z"
SNAPSHOT_COLUMNS = [
    "bucket_name",
    "dataset",
    "dt",
    "run_id",
    "object_key",
    "object_size_bytes",
    "last_modified",
]


def _parse_partitioned_objects(
    listing: DataFrame, suffix_pattern: str = ""
) -> DataFrame:
    """Keep objects whose key matches DATASET/dt=DATE/ followed by ``suffix_pattern``, and add ``dataset`` and ``dt``.

    Objects with an invalid date are dropped.
    """
    date_expr = (
        f"regexp_extract(object_key, {literal(_PARTITION_KEY + suffix_pattern)}, 1)"
    )
    partition_exprs = {
        "dataset": "substring_index(object_key, '/', 1)",
        "dt": f"try_cast({date_expr} AS DATE)",
    }
    return compute_once(listing, partition_exprs).filter("dt IS NOT NULL")


def partitions(listing: DataFrame) -> DataFrame:
    """List each dataset's date partitions with their object counts. ``recency`` is 1 for the latest partition."""
    counts = aggregate(
        _parse_partitioned_objects(listing),
        ["bucket_name", "dataset", "dt"],
        "count(*) AS object_count",
    )
    return counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY bucket_name, dataset ORDER BY dt DESC) AS recency",
    )


def list_snapshot_files(listing: DataFrame) -> DataFrame:
    """List single-file snapshots, whose keys match DATASET/dt=DATE/RUN.parquet."""
    run_id_expr = r"regexp_extract(object_key, r'/([^/]+)\.parquet\z', 1) AS run_id"
    return (
        _parse_partitioned_objects(listing, r"[^/]+\.parquet\z")
        .selectExpr("*", run_id_expr)
        .select(*SNAPSHOT_COLUMNS)
    )


def get_latest_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the most recently modified snapshot in each dataset's latest date partition.

    Modifying a file in an older partition doesn't make it the latest snapshot.
    """
    latest_expr = "max(struct(dt, last_modified, object_key, run_id, object_size_bytes)) AS latest"
    latest_snapshots = aggregate(snapshots, ["bucket_name", "dataset"], latest_expr)
    return latest_snapshots.select(
        "bucket_name", "dataset", *(f"latest.{name}" for name in SNAPSHOT_COLUMNS[2:])
    )


def get_latest_gold_bundles(snapshots: DataFrame) -> DataFrame:
    """Return the gold snapshots from each source's latest run that has all six, so readers never mix runs."""
    pattern = literal(_GOLD_DATASET)
    gold = snapshots.filter(f"bucket_name = 'gold' AND dataset RLIKE {pattern}")
    # Each (source, date, run) has at most one key per summary, so collect_set is bounded at six elements.
    bundles = aggregate(
        gold,
        [f"regexp_extract(dataset, {pattern}, 1) AS source", "dt", "run_id"],
        "max(last_modified) AS finished_at",
        f"collect_set(struct(regexp_extract(dataset, {pattern}, 2) AS summary, object_key)) AS members",
    )
    complete_bundles = bundles.filter(f"size(members) = {len(SUMMARIES)}")
    latest_bundles = aggregate(
        complete_bundles,
        ["source"],
        "max(struct(dt, finished_at, run_id, members)) AS bundle",
    )
    bundle_files = latest_bundles.selectExpr(
        "source", "bundle.dt", "bundle.run_id", "inline(bundle.members)"
    )
    return bundle_files.select("source", "summary", "dt", "run_id", "object_key")


def expired_snapshots(
    snapshots: DataFrame, today: dt.date, retention_days: int = 14
) -> DataFrame:
    """Return snapshots dated more than ``retention_days`` before ``today``, excluding those still in use.

    Each dataset's latest snapshot and each source's latest complete gold bundle count as in use. Nothing is deleted.
    """
    bundles = get_latest_gold_bundles(snapshots).selectExpr(
        "'gold' AS bucket_name", "object_key"
    )
    in_use = get_latest_snapshots(snapshots).select(*LOCATION_COLUMNS).union(bundles)
    past_retention = snapshots.filter(
        f"dt < {literal(today - dt.timedelta(days=retention_days))}"
    )
    return join_lookup(past_retention, in_use, LOCATION_COLUMNS, "left_anti")


def audit_layers(snapshots: DataFrame) -> DataFrame:
    """Report snapshot statistics for each dataset and classify it as present, missing or extra.

    Every bronze dataset is a source, which is expected to have one silver dataset and six gold datasets.
    """
    dataset_stats = aggregate(
        snapshots,
        ["bucket_name", "dataset"],
        "struct(count(*) AS snapshots, sum(object_size_bytes) AS bytes, max(dt) AS latest_dt) AS held",
    )
    suffixes = [
        ("bronze", ""),
        ("silver", ""),
        *(("gold", f"_{name}") for name in SUMMARIES),
    ]
    expected_sql = ", ".join(
        f"struct('{layer}' AS bucket_name, concat(dataset, '{suffix}') AS dataset, NULL AS held)"
        for layer, suffix in suffixes
    )
    # Emit one row with statistics per existing dataset, and one row with null statistics per expected dataset.
    actual_sql = "array(struct(bucket_name, dataset, held))"
    entries = dataset_stats.selectExpr(
        f"inline(IF(bucket_name = 'bronze', concat({actual_sql}, array({expected_sql})), {actual_sql}))"
    )
    return aggregate(
        entries,
        ["bucket_name", "dataset"],
        "CASE count(held) WHEN 0 THEN 'missing' WHEN count(*) THEN 'extra' ELSE 'present' END AS verdict",
        "coalesce(max(held.snapshots), 0) AS snapshot_count",
        "coalesce(max(held.bytes), 0) AS total_bytes",
        "max(held.latest_dt) AS latest_dt",
    )


def run_lineage_audit(
    snapshots: DataFrame, run_log: DataFrame, upload_job: str = UPLOAD_JOB
) -> DataFrame:
    """Return dataset counts per layer and an audit verdict for each run in the run log or the lake.

    A successful ``upload_job`` run is complete if it has a silver dataset. Any other successful run needs a bronze
    dataset, a silver dataset and six gold datasets.
    """
    run_datasets = snapshots.select("run_id", "bucket_name", "dataset").distinct()
    log_entries = run_log.select("run_id", "status", "pipeline_name")
    run_stats = aggregate(
        union_all([run_datasets, log_entries]),
        ["run_id"],
        *(f"count_if(bucket_name = '{layer}') AS {layer}_sets" for layer in LAYERS),
        "count(status) AS entries",
        "count_if(status = 'success') AS successes",
        f"count_if(status = 'success' AND pipeline_name = {literal(upload_job)}) AS upload_successes",
    )
    verdict_expr = f"""CASE
        WHEN entries = 0 THEN 'unlogged'
        WHEN successes = 0 THEN 'unsuccessful'
        WHEN silver_sets > 0 AND (successes = upload_successes OR (bronze_sets > 0 AND gold_sets >= {len(SUMMARIES)}))
            THEN 'complete'
        ELSE 'incomplete'
    END AS verdict"""
    return run_stats.selectExpr(
        "run_id", *(f"{layer}_sets" for layer in LAYERS), verdict_expr
    )


def build_catalog_entries(
    listing: DataFrame, uploads: DataFrame | None = None
) -> DataFrame:
    """Build one catalog entry per stored object, with its dataset, format, date partition, size and timestamp.

    ``uploads`` holds inbox files with their content. They are cataloged under bronze with a checksum, and take
    precedence over matching entries in the listing.
    """
    objects = listing.filter(f"bucket_name IN ({sql_literals(LAYERS)})").selectExpr(
        "*", "string(NULL) AS checksum_sha256"
    )
    if uploads is not None:
        uploaded_objects = uploads.selectExpr(
            "'bronze' AS bucket_name",
            "source_key AS object_key",
            "source_size AS object_size_bytes",
            "source_last_modified AS last_modified",
            "sha2(content, 256) AS checksum_sha256",
        )
        objects = objects.join(
            uploaded_objects, LOCATION_COLUMNS, "left_anti"
        ).unionByName(uploaded_objects)
    return objects.selectExpr(
        *LOCATION_COLUMNS,
        "CASE WHEN contains(object_key, '/') THEN substring_index(object_key, '/', 1) END AS dataset",
        r"coalesce(lower(get(regexp_extract_all(object_key, r'\.([^./]+)\z'), 0)), 'unknown') AS object_format",
        "get(regexp_extract_all(object_key, '/dt=([^/]*)/'), 0) AS partition_dt",
        "object_size_bytes",
        "last_modified AS event_time",
        "checksum_sha256",
    )
