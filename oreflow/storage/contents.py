"""Inventory of the physical files under a lake's root, listed on the executors for audits and maintenance."""

from functools import cached_property

from pyspark.sql import DataFrame

from oreflow.operators.frames import aggregate, union_all
from oreflow.operators.inventory import SNAPSHOT_COLUMNS
from oreflow.operators.lookup import join_lookup, sort_merge_join
from oreflow.sources.folders import list_folder, read_ranges
from oreflow.storage.snapshots import MANIFEST, Lake
from oreflow.storage.uploads import SILVER_PATH


def _to_bucket_and_key(path_col: str) -> list[str]:
    """Build SQL expressions that split a root-relative path into a bucket (its top-level folder) and an object key."""
    return [
        f"substring_index({path_col}, '/', 1) AS bucket_name",
        f"substr({path_col}, instr({path_col}, '/') + 1) AS object_key",
    ]


class LakeInventory:
    """A point-in-time listing of a lake's files, taken when the instance is created."""

    def __init__(self, lake: Lake) -> None:
        self._root = lake.files.root
        self._files = list_folder(lake.spark, self._root, spread_levels=3)

    def listing(self) -> DataFrame:
        """List all files in the schema expected by the ``inventory`` operators."""
        metadata_exprs = [
            "source_size AS object_size_bytes",
            "source_last_modified AS last_modified",
        ]
        return self._files.selectExpr(
            *_to_bucket_and_key("source_key"), *metadata_exprs
        )

    def snapshots(self) -> DataFrame:
        """List committed snapshots and upload runs' silver loads, in the ``inventory.list_snapshot_files`` schema."""
        is_upload = f"startswith(folder, '{SILVER_PATH}/dt=')"
        committed = self._data_folders.filter(
            f"is_visible AND (contains(folder, '/attempt=') OR {is_upload})"
        )
        with_metadata = committed.selectExpr(
            "*",
            *_to_bucket_and_key("folder"),
            "split_part(folder, '/', 2) AS dataset",
            "try_cast(regexp_extract(folder, '/dt=([^/]+)') AS DATE) AS dt",
            "regexp_extract(folder, '/(?:run_id=|load=[^_]+_[^_]+_)([^/]+)') AS run_id",
        )
        return with_metadata.select(*SNAPSHOT_COLUMNS)

    def unused_folders(self) -> DataFrame:
        """List unreferenced data folders: failed attempts, replaced loads and in-progress writes.

        Only ``last_modified`` distinguishes in-progress writes, so never delete a folder whose age is less than a
        job's run duration.
        """
        return self._data_folders.filter("NOT is_visible").drop("is_visible")

    @cached_property
    def _data_folders(self) -> DataFrame:
        folders = aggregate(
            self._files,
            ["regexp_extract(source_key, '^(.*?/(?:attempt|load)=[^/]+)/') AS folder"],
            "sum(source_size) AS object_size_bytes",
            "max(source_last_modified) AS last_modified",
        )
        # The join key is the full path for a snapshot, and the load ID for a load because it spans tables.
        keyed_folders = folders.filter("folder != ''").selectExpr(
            "*", "substring_index(folder, '/load=', -1) AS name"
        )
        visible_keys = union_all(
            [self._committed_attempts(), self._visible_loads()]
        ).selectExpr("name", "true AS found")
        joined = sort_merge_join(keyed_folders, visible_keys, ["name"])
        return joined.selectExpr(
            "* EXCEPT (name, found)", "found IS TRUE AS is_visible"
        )

    def _committed_attempts(self) -> DataFrame:
        manifests = self._files.filter(f"endswith(source_key, '/{MANIFEST}')")
        contents = read_ranges(
            manifests.selectExpr("*", "0L AS first_byte", "source_size AS end_byte"),
            self._root,
        )
        error_expr = "raise_error(concat('Unreadable manifest: ', source_key))"
        attempt_expr = (
            f"coalesce(get_json_object(string(content), '$.attempt'), {error_expr})"
        )
        return contents.selectExpr(
            f"replace(source_key, '/{MANIFEST}', concat('/attempt=', {attempt_expr})) AS name"
        )

    def _visible_loads(self) -> DataFrame:
        commits = self._files.filter(
            r"source_key RLIKE r'/_(commits|packs)/[0-9]+/[^/]+\.json$'"
        ).selectExpr(
            "regexp_extract(source_key, '^(.*)/[0-9]+/') AS commit_folder",
            r"regexp_extract(source_key, r'/([^/]+?)(\.append|\.replace)?\.json$') AS name",
            "endswith(source_key, '.replace.json') AS replaces",
        )
        latest_replacements = aggregate(
            commits.filter("replaces"), ["commit_folder"], "max(name) AS oldest_visible"
        )
        return join_lookup(commits, latest_replacements, ["commit_folder"]).filter(
            "(name < oldest_visible) IS NOT TRUE"
        )
