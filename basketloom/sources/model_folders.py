"""Save and load a model's tables as a single version, so tables from different versions are never mixed."""

from pyspark.sql import DataFrame, SparkSession

from basketloom.sources.folders import Folder

_MANIFEST = "model.json"


def save_model(
    path: str, model_type: str, tables: dict[str, DataFrame], metadata: dict
) -> None:
    """Save a new model version. The manifest is written last, so a failed save leaves the previous version current."""
    spark = next(iter(tables.values())).sparkSession
    version = Folder(spark, path).next_version()
    for name, df in tables.items():
        df.write.parquet((version / name).path)
    schemas = {name: df.schema.toDDL() for name, df in tables.items()}
    version.write_note(
        _MANIFEST, {"kind": model_type, "tables": schemas, "details": metadata}
    )


def load_model(
    spark: SparkSession, path: str, model_type: str
) -> tuple[dict[str, DataFrame], dict]:
    """Load the tables and metadata of the latest complete model version."""
    for version in Folder(spark, path).versions():
        manifest = version.read_note(_MANIFEST)
        if manifest is None:
            continue
        if manifest["kind"] != model_type:
            raise ValueError(
                f"{path} holds a {manifest['kind']} model, not a {model_type} model"
            )
        tables = {
            name: spark.read.schema(schema).parquet((version / name).path)
            for name, schema in manifest["tables"].items()
        }
        return tables, manifest["details"]
    raise FileNotFoundError(f"no model has been saved to {path}")
