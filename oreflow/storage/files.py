"""File system helpers for listing, reading and creating commit metadata files."""

import hashlib
import json
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def path_segment(name: str) -> str:
    """Return ``name`` if it is safe to use as a path segment, otherwise its hash."""
    if re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]{0,119}", name):
        return name
    return "~" + hashlib.sha256(name.encode()).hexdigest()


def new_attempt_id() -> str:
    """Generate a random ID for a write attempt."""
    return uuid.uuid4().hex[:12]


class FileStore:
    """File access through the session's Hadoop FileSystem API. All paths are relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._system = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def write_uri(self, path: str) -> str:
        return f"{self.root}/{path}"

    def read_uri(self, path: str) -> str:
        """Return the URI with glob characters in the root escaped, since readers treat paths as globs."""
        return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", self.root) + f"/{path}"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(self.write_uri(path)))

    def count(self, pattern: str) -> int:
        """Count the paths matching a glob."""
        statuses = self._system.globStatus(self._path(self.read_uri(pattern)))
        return 0 if statuses is None else len(statuses)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob. A missing folder has no matches; other storage errors propagate."""
        statuses = self._system.globStatus(self._path(self.read_uri(pattern)))
        if statuses is None:
            return []
        depth = pattern.count("/") + 1
        # Concatenate in the JVM to avoid one Py4J call per path.
        uris = self._as_sequence(self._paths_of(statuses)).mkString("\n").splitlines()
        return sorted("/".join(uri.split("/")[-depth:]) for uri in uris)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(self.write_uri(path)))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, path: str, record: Any) -> None:
        self.create(path, json.dumps(record, indent=1).encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, without overwriting an existing one."""
        if self.exists(path):
            raise FileExistsError(self.write_uri(path))
        temp_path = self._path(self.write_uri(f"{path}.{new_attempt_id()}.draft"))
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path(self.write_uri(path))):
            raise OSError(f"Could not create {self.write_uri(path)}")
