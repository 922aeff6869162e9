"""Inventory queries over a lake's object listing."""

from pyspark.sql import DataFrame, SparkSession

from oreflow.operators import inventory
from oreflow.plans.incremental import update_catalog
from oreflow.queries.tables import AS_OF, read_table
from oreflow.session import new_scratch_path

_DATED_OBJECTS = r"""(
    SELECT * FROM (
        SELECT *, split_part(object_key, '/', 1) AS dataset, try_cast(split_part(object_key, '/', 2)[4:] AS DATE) AS dt
        FROM lake_objects WHERE regexp_matches(object_key, '^[^/]+/dt=\d{4}-\d\d-\d\d/')
    ) WHERE year(dt) > 0
)"""
_SNAPSHOTS = rf"""(
    SELECT *, split_part(object_key, '/', 3)[:-9] AS run_id
    FROM {_DATED_OBJECTS} WHERE regexp_full_match(object_key, '[^/]+/[^/]+/[^/]+\.parquet')
)"""
_SUMMARY_NAMES = "['daily', 'weekly', 'monthly', 'yearly', 'by_region', 'by_category']"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.list_snapshot_files(read_table(spark, data_dir, "lake_objects"))


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's processing-date partitions, newest first."""
    return inventory.partitions(read_table(spark, data_dir, "lake_objects"))


PARTITIONS_SQL = f"""
    SELECT bucket_name, dataset, dt, count(*) AS object_count,
        (row_number() OVER (PARTITION BY bucket_name, dataset ORDER BY dt DESC))::INTEGER AS recency
    FROM {_DATED_OBJECTS} GROUP BY bucket_name, dataset, dt
"""


def latest_snapshot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot file for each dataset."""
    return inventory.get_latest_snapshots(_snapshots(spark, data_dir))


LATEST_SNAPSHOT_OBJECTS_SQL = f"""
    SELECT bucket_name, dataset, dt, run_id, object_key, object_size_bytes, last_modified FROM {_SNAPSHOTS}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY bucket_name, dataset ORDER BY dt DESC, last_modified DESC, object_key DESC
    )
"""


def resolve_gold_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, return the files from the latest run that has all six gold datasets."""
    return inventory.get_latest_gold_bundles(_snapshots(spark, data_dir))


GOLD_BUNDLES_SQL = f"""
    WITH members AS (
        SELECT *, dataset[:-len(summary) - 2] AS source
        FROM (SELECT *, unnest({_SUMMARY_NAMES}) AS summary FROM {_SNAPSHOTS} WHERE bucket_name = 'gold')
        WHERE ends_with(dataset[2:], '_' || summary)
    ), latest AS (
        SELECT source, dt, run_id FROM members GROUP BY source, dt, run_id HAVING count(*) = 6
        QUALIFY 1 = row_number() OVER (PARTITION BY source ORDER BY dt DESC, max(last_modified) DESC, run_id DESC)
    )
    SELECT source, summary, dt, run_id, object_key FROM members JOIN latest USING (source, dt, run_id)
"""


def expired_snapshot_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots past a 14-day retention period, excluding each dataset's latest and the active gold bundles."""
    return inventory.expired_snapshots(
        _snapshots(spark, data_dir), AS_OF.date(), retention_days=14
    )


EXPIRED_SNAPSHOTS_SQL = f"""
    SELECT bucket_name, object_key, dataset, dt, run_id, object_size_bytes, last_modified FROM {_SNAPSHOTS}
    ANTI JOIN ({LATEST_SNAPSHOT_OBJECTS_SQL}) USING (bucket_name, object_key)
    ANTI JOIN (SELECT 'gold' AS bucket_name, object_key FROM ({GOLD_BUNDLES_SQL})) USING (bucket_name, object_key)
    WHERE dt < DATE '2025-06-16'
"""


def audit_lake_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every source has its bronze, silver and six gold datasets, and report per-dataset snapshot stats."""
    return inventory.audit_layers(_snapshots(spark, data_dir))


LAYER_AUDIT_SQL = f"""
    WITH found AS (
        SELECT bucket_name, dataset, count(*) AS snapshots, sum(object_size_bytes) AS bytes, max(dt) AS latest_dt
        FROM {_SNAPSHOTS} GROUP BY ALL
    ), expected AS (
        SELECT unnest(['bronze', 'silver']) AS bucket_name, dataset FROM found WHERE found.bucket_name = 'bronze'
        UNION SELECT 'gold', dataset || '_' || unnest({_SUMMARY_NAMES}) FROM found WHERE bucket_name = 'bronze'
    )
    SELECT bucket_name, dataset,
        CASE WHEN snapshots IS NULL THEN 'missing' WHEN expected.dataset IS NULL THEN 'extra' ELSE 'present' END
            AS verdict,
        coalesce(snapshots, 0) AS snapshot_count, coalesce(bytes, 0)::BIGINT AS total_bytes, latest_dt
    FROM found FULL JOIN expected USING (bucket_name, dataset)
"""


def audit_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace run lineage across layers to find orphaned snapshots and successful runs with missing snapshots."""
    return inventory.run_lineage_audit(
        _snapshots(spark, data_dir), read_table(spark, data_dir, "job_runs")
    )


RUN_LINEAGE_SQL = f"""
    WITH stored AS (
        SELECT run_id, count(DISTINCT dataset) FILTER (bucket_name = 'bronze') AS bronze,
            count(DISTINCT dataset) FILTER (bucket_name = 'silver') AS silver,
            count(DISTINCT dataset) FILTER (bucket_name = 'gold') AS gold
        FROM {_SNAPSHOTS} GROUP BY run_id
    ), logged AS (
        SELECT run_id, bool_and(pipeline_name = 'csv_intake') FILTER (status = 'success') AS is_upload
        FROM job_runs GROUP BY run_id
    )
    SELECT run_id, coalesce(bronze, 0) AS bronze_sets, coalesce(silver, 0) AS silver_sets,
        coalesce(gold, 0) AS gold_sets,
        CASE WHEN logged.run_id IS NULL THEN 'unlogged' WHEN is_upload IS NULL THEN 'unsuccessful'
            WHEN silver > 0 AND (is_upload OR bronze > 0 AND gold >= 6) THEN 'complete' ELSE 'incomplete' END AS verdict
    FROM stored FULL JOIN logged USING (run_id)
"""


def catalog_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the lake's files and the uploads in the object catalog, and return the stored catalog."""
    listing = read_table(spark, data_dir, "lake_objects")
    uploads = read_table(spark, data_dir, "upload_objects")
    return update_catalog(
        inventory.build_catalog_entries(listing, uploads),
        new_scratch_path(spark, "catalog"),
    )


OBJECT_CATALOG_SQL = r"""
    WITH objects AS (
        SELECT 1 AS priority, 'bronze' AS bucket_name, source_key AS object_key, source_size AS object_size_bytes,
            source_last_modified AS event_time, sha256(content) AS checksum_sha256
        FROM upload_objects
        UNION ALL SELECT 2, bucket_name, object_key, object_size_bytes, last_modified, NULL
        FROM lake_objects WHERE bucket_name IN ('bronze', 'silver', 'gold')
    )
    SELECT bucket_name, object_key, CASE WHEN object_key LIKE '%/%' THEN split_part(object_key, '/', 1) END AS dataset,
        coalesce(nullif(lower(regexp_extract(object_key, '\.([^./]*)$', 1)), ''), 'unknown') AS object_format,
        CASE WHEN object_key LIKE '%/dt=%/%' THEN regexp_extract(object_key, '/dt=([^/]*)', 1) END AS partition_dt,
        object_size_bytes, event_time, checksum_sha256
    FROM objects QUALIFY 1 = row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY priority)
"""
