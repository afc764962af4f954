"""Directory helpers for any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from basketloom.session import get_checkpoint_dir

_GLOB_CHARACTER = re.compile(r"[*?\[\]{}\\]")
_VERSION_NAME = re.compile(r"/(v\d{8}[\w.-]*)(?=,\w+:/|}$)")


@dataclass(frozen=True)
class Folder:
    """A path with the file system operations used by tables, models and job journals. Never deletes data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def versions(self, suffix: str = "") -> Iterator[Folder]:
        """Iterate over version directories ending in ``suffix``, newest first, including incomplete writes."""
        escaped_folder = Folder(self.spark, _GLOB_CHARACTER.sub(r"\\\g<0>", self.path))
        fs, pattern = (escaped_folder / f"v{'[0-9]' * 8}*{suffix}")._resolve()
        # Fetch all names from the JVM as a single string to avoid two Py4J calls per path.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(pattern))
        names = _VERSION_NAME.findall(apache.commons.lang3.ArrayUtils.toString(paths))
        return (self / name for name in reversed(names))

    def next_version(self, suffix: str = "") -> Folder:
        """Return the directory for the next version number without creating it."""
        latest_version = next(self.versions(), None)
        version_number = int(latest_version.name[1:9]) + 1 if latest_version else 1
        return self / f"v{version_number:08d}{suffix}"

    def write_note(self, name: str, content: dict) -> None:
        """Atomically write a small JSON metadata file."""
        fs, temp_path = (self / f".{name}.{uuid.uuid4().hex}")._resolve()
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, indent=2, default=str).encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name)._resolve()[1]):
            raise OSError(f"could not write {name} in {self.path}")

    def read_note(self, name: str) -> dict | None:
        """Read a JSON file written by ``write_note``, or return None if it does not exist."""
        fs, hadoop_path = (self / name)._resolve()
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def _resolve(self):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def get_shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    return Folder(spark, get_checkpoint_dir(spark))


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for the output of a single run."""
    return (get_shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").path
