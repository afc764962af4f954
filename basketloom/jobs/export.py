"""Export tables as plain files that downstream tools can read without this library."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from basketloom.concurrency import side_by_side
from basketloom.jobs.settings import Workspace
from basketloom.sources.folders import Folder

log = logging.getLogger(__name__)

EXPORTED_TABLES = "cleaned_orders", "user_item_ratings", "user_profiles", "mba_rules"
MANIFEST = "manifest.json"


def export_workspace(workspace: Workspace) -> dict:
    """Export the cleaned orders, ratings, profiles and rules as a new release of plain files."""
    settings = workspace.settings
    tables = workspace.tables
    export_dir = (
        Folder(workspace.spark, settings.export)
        if settings.export
        else tables.folder / "export"
    )
    return write_release(
        export_dir,
        {name: tables.read(name) for name in EXPORTED_TABLES},
        settings.export_format,
    )


def write_release(
    export_dir: Folder, tables: dict[str, DataFrame], file_format: str = "parquet"
) -> dict:
    """Write each table to ``<export_dir>/v<number>/<name>`` and return the release manifest.

    Each table directory contains only a snapshot of the current rows. The manifest records each table's path, schema
    and the row count read back from its files. It is written last, so readers should use the highest version that has
    a manifest. Earlier releases are not modified.
    """
    spark = export_dir.spark
    release = export_dir.next_version()

    def write_table(name: str) -> tuple[str, dict]:
        path = (release / name).path
        schema = tables[name].schema
        # Keep null fields, or the JSON writer would omit columns that are entirely null.
        tables[name].write.save(path, file_format, ignoreNullFields=False)
        row_count = spark.read.load(path, file_format, schema).count()
        return name, {
            "path": path,
            "columns": dict(tables[name].dtypes),
            "row_count": row_count,
        }

    table_metadata = dict(
        side_by_side(spark, [partial(write_table, name) for name in tables])
    )
    manifest = {
        "release": release.name,
        "format": file_format,
        "tables": table_metadata,
    }
    release.write_note(MANIFEST, manifest)
    log.info("exported %s to %s", ", ".join(tables), release.path)
    return manifest
