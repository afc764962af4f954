"""Versioned Parquet tables with atomic writes."""

import logging
import re
from collections.abc import Callable
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources.folders import Folder

log = logging.getLogger(__name__)

MergeFn = Callable[[DataFrame], DataFrame]

_PARTS_PER_TIER = 8


class _Part(NamedTuple):
    """A subdirectory containing the rows of versions ``first`` through ``last``."""

    path: str
    first: int
    last: int


class FolderTable:
    """A table that stores each write in a new version directory. Concurrent writers are not supported.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table
    unchanged. A label, such as a load ID, makes a write idempotent: it is skipped if that label is already committed.

    ``merge`` reconciles the rows of multiple appends on read and on compaction, e.g. by keeping the latest row per key.
    The cost of an upsert therefore scales with its own size rather than the table's. If ``sort_by`` is set, appended
    rows are sorted by that column so that filters on it can skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: MergeFn | None = None,
        sort_by: str | None = None,
    ):
        self.folder = Folder(spark, path)
        self._spark = spark
        self._merge = merge
        self._sort_by = sort_by

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self.current_paths())

    def has_applied(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(map(_finished, self.folder.versions(_label_suffix(label))))

    def current_paths(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, newest first."""
        return [part.path for part in self._parts()]

    def superseded_paths(self) -> list[str]:
        """Return directories whose Parquet files can be deleted once no reader uses them. ``_SUCCESS`` must be kept."""
        active_paths = self.current_paths()
        older_paths = (
            version.path
            for version in self.folder.versions()
            if active_paths and version.path < active_paths[0]
        )
        return [path for path in older_paths if path not in active_paths]

    def read(self) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later writes."""
        paths = self.current_paths()
        if not paths:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        rows = self._spark.read.parquet(*paths)
        return self._merge(rows) if self._merge and len(paths) > 1 else rows

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table's rows and schema, and return the table."""
        if label and self.has_applied(label):
            return self.read()
        return self._spark.read.schema(rows.schema).parquet(
            self._write(rows, "full", label)
        )

    def append(self, rows: DataFrame, label: str) -> None:
        """Append a batch of rows, which must already be merged within the batch.

        Uses tiered compaction: every eighth part in a tier is compacted with the previous seven. Both the number of
        parts and the write amplification therefore grow logarithmically with the number of appends.
        """
        if self.has_applied(label):
            return
        parts_to_compact = _select_parts_to_compact(self._parts())
        if parts_to_compact:
            rows = rows.unionByName(
                self._spark.read.parquet(*(part.path for part in parts_to_compact))
            )
            rows = self._merge(rows) if self._merge else rows.hint("rebalance")
        if self._sort_by:
            rows = (
                rows.repartitionByRange(self._sort_by) if parts_to_compact else rows
            ).sortWithinPartitions(self._sort_by)
        self._write(
            rows,
            f"since{parts_to_compact[-1].first}" if parts_to_compact else "part",
            label,
        )

    def _parts(self) -> list[_Part]:
        parts = []
        for version in self.folder.versions():
            version_number = int(version.name[1:9])
            kind = version.name.split(".")[1]
            if (not parts or version_number < parts[-1].first) and _finished(version):
                first_version = {"full": 0, "part": version_number}.get(
                    kind, kind.removeprefix("since")
                )
                parts.append(_Part(version.path, int(first_version), version_number))
        return parts

    def _write(self, rows: DataFrame, kind: str, label: str | None) -> str:
        path = self.folder.next_version(
            f".{kind}{_label_suffix(label) if label else ''}"
        ).path
        rows.write.parquet(path)
        log.info("wrote %s", path)
        return path


def _select_parts_to_compact(
    parts: list[_Part], size: int = _PARTS_PER_TIER
) -> list[_Part]:
    """Select the newest parts spanning under ``size`` writes if one more fills the tier, cascading to higher tiers."""
    tier = list(takewhile(lambda part: part.last - part.first + 1 < size, parts))
    return (
        tier + _select_parts_to_compact(parts[len(tier) :], size * _PARTS_PER_TIER)
        if len(tier) + 1 >= _PARTS_PER_TIER
        else []
    )


def _finished(version: Folder) -> bool:
    return (version / "_SUCCESS").exists()


def _label_suffix(label: str) -> str:
    if not re.fullmatch(r"[\w-]+", label, re.ASCII):
        raise ValueError(f"label '{label}' may hold only letters, digits, '-' and '_'")
    return f".from.{label}"
