"""PySpark jobs that load order tables and CSV uploads into bronze, silver and gold layers."""

from oreflow.operators.checks import CheckFailed
from oreflow.plans.archive_job import run_archive_job
from oreflow.plans.steps import Steps
from oreflow.plans.table_job import run_table_job
from oreflow.plans.upload_job import UploadJob
from oreflow.runs import Run
from oreflow.session import build_session
from oreflow.sources.source import Source
from oreflow.storage.serving import Serving
from oreflow.storage.snapshots import Lake

__all__ = [
    "CheckFailed",
    "Lake",
    "Run",
    "Serving",
    "Source",
    "Steps",
    "UploadJob",
    "build_session",
    "run_archive_job",
    "run_table_job",
]
