"""Shared components for streaming jobs: exactly-once micro-batch writes and upserts by key."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketloom.sources.stores import FolderStore
from basketloom.sources.tables import FolderTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ROCKSDB_CHANGELOG_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


def make_batch_label(batch_id: int) -> str:
    """Return the write label for a micro-batch, used to skip the batch if it is replayed after a restart."""
    return f"batch-{batch_id}"


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key over the lifetime of the stream.

    Unlike batch deduplication, streaming deduplication shuffles every duplicate to its key's task before dropping it.
    Deduplicating by key and input partition first prevents a burst of redeliveries from overloading a single task.
    """
    partially_deduped = stream.withColumn(
        "delivered_in", F.spark_partition_id()
    ).dropDuplicates([key, "delivered_in"])
    return partially_deduped.drop("delivered_in").dropDuplicates([key])


class UpsertTable:
    """A table that keeps the row from the latest micro-batch for each key."""

    def __init__(self, store: FolderStore, name: str, *keys: str):
        self._keys = keys
        self._table: FolderTable = store.table(name, self._latest)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert or replace one row per key without rewriting the whole table."""
        self._table.append(
            df.withColumn("batch_id", F.lit(batch_id).cast("long")),
            make_batch_label(batch_id),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._table.read().drop("batch_id")

    def _latest(self, df: DataFrame) -> DataFrame:
        values = F.struct(*df.drop(*self._keys).columns)
        return (
            df.groupBy(*self._keys)
            .agg(F.max_by(values, "batch_id").alias("row"))
            .select(*self._keys, "row.*")
        )


class StreamJob(ABC):
    """A resumable streaming query that stores its checkpoint, state and tables in one directory.

    Jobs do not set a watermark, so late data is always processed but state is never evicted. State is stored on
    disk in RocksDB unless the session configures its own state store provider.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, job_dir: str):
        self.tables = FolderStore(spark, job_dir)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. Must be idempotent for a given batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        conf = stream.sparkSession.conf
        if conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
            conf.set(_ROCKSDB_CHANGELOG_KEY, "true")
            conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
        )
        writer = writer.option(
            "checkpointLocation", (self.tables.folder / "progress").path
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        try:
            return self.result()
        except FileNotFoundError:
            # No data has arrived yet, so create the tables from an empty batch that precedes batch 0.
            self.store(
                stream.sparkSession.createDataFrame([], self.transform(stream).schema),
                -1,
            )
            return self.result()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # Spark only commits state for computed batches, so materialize even a replayed batch whose write is skipped.
        batch.persist().count()
        try:
            self.store(batch, batch_id)
        finally:
            batch.unpersist()
