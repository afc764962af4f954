import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from basketloom.jobs.settings import Settings, Workspace
from basketloom.sources import tables
from basketloom.sources.folders import make_scratch_path, get_shared_folder
from basketloom.sources.jdbc import JdbcStore
from basketloom.sources.model_folders import load_model, save_model
from basketloom.sources.stores import CatalogStore, open_store
from basketloom.sources.tables import FolderTable
from tests.helpers import assert_rows_equal
from tests.shops import make_df

PRICES_SCHEMA = "slug string, note string, price double, sold long"
OLD_ROWS = [
    ("tea", "é'\"", 1.5, 2**40),
    ("Tea", None, None, None),
    ("", "x" * 3000, 0.1, 0),
]
NEW_ROWS = [("tea", "new", 2.0, 1), ("jam", "", 3.0, 2)]


def with_failing_column(df):
    return df.withColumn("note", F.raise_error("the write stops here").cast("string"))


@pytest.fixture
def namespace(spark, tmp_path):
    name = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path}'")
    return name


@pytest.fixture
def database(spark, tmp_path):
    """Return a JDBC store backed by Spark's bundled Derby, embedded in the test process."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return JdbcStore(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        text_type="VARCHAR(32000)",
    )


@pytest.fixture(params=["tmp_path", "namespace", "database"])
def store(request, spark):
    backend = request.getfixturevalue(request.param)
    return backend if request.param == "database" else open_store(spark, str(backend))


def test_failed_write_preserves_existing_rows_and_can_be_retried(spark, store):
    store.replace("prices", make_df(spark, OLD_ROWS, PRICES_SCHEMA), "slug")
    with pytest.raises(Exception, match="the write stops here"):
        store.replace(
            "prices",
            with_failing_column(make_df(spark, NEW_ROWS, PRICES_SCHEMA).repartition(2)),
            "slug",
        )
    assert_rows_equal(store.read("prices"), OLD_ROWS)
    assert_rows_equal(
        store.replace("prices", make_df(spark, NEW_ROWS, PRICES_SCHEMA), "slug"),
        NEW_ROWS,
    )


def test_jdbc_store_rolls_back_on_primary_key_violation(spark, database):
    database.replace("prices", make_df(spark, OLD_ROWS, PRICES_SCHEMA), "slug")
    with pytest.raises(Exception, match="duplicate key"):
        database.replace(
            "prices", make_df(spark, OLD_ROWS + NEW_ROWS, PRICES_SCHEMA), "slug"
        )
    assert_rows_equal(database.read("prices"), OLD_ROWS)


def test_jdbc_store_deduplicates_rows_from_task_retries(spark, database):
    assert_rows_equal(
        database.replace("prices", make_df(spark, NEW_ROWS * 2, PRICES_SCHEMA), "slug"),
        NEW_ROWS,
    )


def test_catalog_store_exposes_latest_rows_and_schema_to_sql(spark, namespace):
    store = CatalogStore(spark, namespace)
    store.replace("prices", make_df(spark, OLD_ROWS, PRICES_SCHEMA))
    store.replace("prices", spark.range(2))
    assert_rows_equal(spark.table(f"{namespace}.prices"), [(0,), (1,)])


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    snapshot = table.read()
    table.replace(snapshot.select(F.col("id") + 5).toDF("id"))
    assert_rows_equal(snapshot, [(0,)])
    assert_rows_equal(table.read(), [(5,)])


def test_appends_are_merged_and_idempotent(spark, tmp_path):
    table = FolderTable(
        spark, str(tmp_path), merge=lambda df: df.agg(F.sum("id").alias("id"))
    )
    for batch_id in [*range(20), 1, 19]:
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"load-{batch_id}"
        )
    assert_rows_equal(table.read(), [(sum(range(20)),)])
    assert len(table.current_paths()) < 10


def test_plain_appends_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    table = FolderTable(spark, str(tmp_path / "v00000001, a table"))
    for batch_id in range(73):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1), f"load-{batch_id}"
        )
    assert [spark.read.parquet(path).count() for path in table.current_paths()] == [
        1,
        8,
        64,
    ]
    assert len(table.superseded_paths()) == 70 and table.has_applied("load-3")

    checked_versions = []
    monkeypatch.setattr(
        tables, "_finished", lambda version: checked_versions.append(version) or True
    )
    assert_rows_equal(table.read(), list(zip(range(73))))
    assert len(checked_versions) == 3


def test_jdbc_settings_propagate_to_store_and_sql_statements(spark, tmp_path):
    # Dummy URL and credentials; no connection is opened.
    (tmp_path / "shop.toml").write_text(f"""
        output = "{tmp_path}"
        serving = "jdbc:postgresql://db.example.org/shop"
        jdbc_properties = {{ user = "shop", password = "not-a-secret" }}
        jdbc_text_type = "VARCHAR(200)"
        jdbc_list_type = "JSONB"
    """)
    settings = Settings.from_file(str(tmp_path / "shop.toml"))
    store = Workspace(spark, settings).serving
    assert store._properties == {
        "user": "shop",
        "password": "not-a-secret",
    } and "not-a-secret" not in repr(settings)
    assert store.statements(
        "lists",
        "staged",
        [("user_id", "string"), ("recommendations", "string")],
        "user_id",
    ) == [
        'CREATE TABLE "lists" ("user_id" VARCHAR(200), "recommendations" JSONB, PRIMARY KEY ("user_id"))',
        'DELETE FROM "lists"',
        'INSERT INTO "lists" ("user_id", "recommendations") '
        'SELECT DISTINCT CAST("user_id" AS VARCHAR(200)), CAST("recommendations" AS JSONB) FROM "staged"',
    ]


def test_failed_save_preserves_previous_model(spark, tmp_path):
    df = make_df(spark, OLD_ROWS, PRICES_SCHEMA)
    save_model(str(tmp_path), "rule", {"first": df, "second": df}, {"version": 1})
    with pytest.raises(Exception, match="the write stops here"):
        save_model(
            str(tmp_path),
            "rule",
            {"first": df.limit(1), "second": with_failing_column(df)},
            {"version": 2},
        )
    model_tables, metadata = load_model(spark, str(tmp_path), "rule")
    assert metadata == {"version": 1}
    assert_rows_equal(model_tables["first"], OLD_ROWS)
    with pytest.raises(ValueError, match="not a factor model"):
        load_model(spark, str(tmp_path), "factor")


def test_scratch_paths_are_unique_and_under_shared_folder(spark):
    paths = {make_scratch_path(spark, "trial") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith(get_shared_folder(spark).path) for path in paths
    )


def test_shared_folder_defaults_to_temp_dir_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    assert [
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context)).path
    ] == checkpoint_dirs


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
