"""Tests for exporting tables as releases. Output files are read back without Spark."""

import json

import pyarrow.dataset as ds
import pytest
from pyspark.sql import functions as F

from basketloom.jobs.export import (
    EXPORTED_TABLES,
    MANIFEST,
    export_workspace,
    write_release,
)
from basketloom.jobs.settings import Settings, Workspace
from basketloom.sources.folders import Folder
from tests.helpers import assert_rows_equal

ORDER_ROWS = [
    ("a", ["tea", "café"], None),
    ("a", ["tea", "café"], None),
    (None, [], None),
    ("", ["jam", "bun"], None),
]


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json"])
def test_release_contains_only_its_rows_and_preserves_previous_release(
    spark, tmp_path, file_format
):
    export_dir = Folder(spark, str(tmp_path / "new"))
    orders_schema = "order_id string, basket array<string>, store string"
    first_manifest = write_release(
        export_dir, {"orders": spark.range(3).coalesce(1)}, file_format
    )
    second_manifest = write_release(
        export_dir,
        {"orders": spark.createDataFrame(ORDER_ROWS, orders_schema).coalesce(1)},
        file_format,
    )
    for manifest, rows in [
        (first_manifest, [(0,), (1,), (2,)]),
        (second_manifest, ORDER_ROWS),
    ]:
        assert_rows_equal(
            ds.dataset(
                manifest["tables"]["orders"]["path"], format=file_format
            ).to_table(),
            rows,
        )
        assert manifest["tables"]["orders"]["row_count"] == len(rows)
        assert (
            json.loads((tmp_path / "new" / manifest["release"] / MANIFEST).read_text())
            == manifest
        )


def test_failed_release_writes_no_manifest_and_does_not_block_next_release(
    spark, tmp_path
):
    export_dir = Folder(spark, str(tmp_path))
    failing_df = spark.range(1).select(F.raise_error("no such row").cast("int"))
    with pytest.raises(Exception, match="no such row"):
        write_release(
            export_dir, {"whole": spark.range(1), "broken": failing_df.toDF("id")}
        )
    assert (
        write_release(export_dir, {"empty": spark.range(0)})["tables"]["empty"][
            "row_count"
        ]
        == 0
    )
    assert [path.parent.name for path in tmp_path.glob(f"*/{MANIFEST}")] == [
        "v00000002"
    ]


def test_export_workspace_writes_current_version_of_each_table(spark, tmp_path):
    workspace = Workspace(
        spark,
        Settings(
            str(tmp_path / "work"), export=str(tmp_path / "out"), export_format="orc"
        ),
    )
    workspace.tables.replace("cleaned_orders", spark.range(5))
    for name in EXPORTED_TABLES:
        workspace.tables.replace(name, spark.range(2))
    export_workspace(workspace)
    for name in EXPORTED_TABLES:
        assert (
            ds.dataset(tmp_path / "out" / "v00000001" / name, format="orc").count_rows()
            == 2
        )
