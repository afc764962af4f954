"""SparkSession helpers for the CLI and local development. The library itself works with any session."""

import tempfile

from pyspark.sql import SparkSession


def create_session_builder() -> SparkSession.Builder:
    """Return a builder with common settings, leaving master, memory and partition counts to ``spark-submit``."""
    return (
        SparkSession.builder.appName("basketloom")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.compress", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def create_local_session(cores: int = 8, memory: str = "4g") -> SparkSession:
    """Create a local session tuned to use all cores even on small tables."""
    return (
        create_session_builder()
        .master(f"local[{cores}]")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cores)
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "128k")
        .config("spark.buffer.pageSize", "4m")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``. A cluster must name it; a local session without one gets a new one."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="basketloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path
