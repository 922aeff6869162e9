"""Seed a lake with weeks of synthetic upload job history without executing each run."""

from pathlib import Path

from oreflow.functions.sql import literal
from oreflow.operators.conform import conform_to_schema
from oreflow.queries.tables import AS_OF
from oreflow.storage.run_log import RunLog
from oreflow.storage.snapshots import Lake
from oreflow.storage.tables import COMMITS_PER_PAGE
from oreflow.storage.uploads import UploadStore


def seed_run_history(lake: Lake, runs: int) -> None:
    """Populate an empty local lake with commits and compacted logs for ``runs`` runs at five-minute intervals."""
    load_names = [
        f"{version:09d}_{version:012x}_run-{version}" for version in range(1, runs + 1)
    ]
    for commits_dir in ("uploads/_commits", "logs/pipeline_runs/_commits"):
        for version, load_name in enumerate(load_names, 1):
            page_dir = Path(
                lake.files.root.removeprefix("file:"),
                commits_dir,
                f"{version // COMMITS_PER_PAGE:07d}",
            )
            page_dir.mkdir(parents=True, exist_ok=True)
            (page_dir / f"{load_name}.append.json").write_text("{}")

    entries_df = lake.spark.range(1, runs + 1).selectExpr(
        *(
            f"concat('run-', string(id)) AS {name}"
            for name in ("run_id", "pipeline_run_id", "source_key", "etag")
        ),
        *(
            f"{literal(AS_OF)} - ({runs} - id) * INTERVAL 5 MINUTE AS {name}"
            for name in ("started_at", "processed_at")
        ),
        "'csv_intake' AS pipeline_name",
        "'success' AS status",
    )
    for table in (RunLog(lake).table, *UploadStore(lake).tables.values()):
        table.replace(
            load_names, conform_to_schema(entries_df.coalesce(1), table.layout.columns)
        )
