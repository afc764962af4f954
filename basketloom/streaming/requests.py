"""Streaming jobs for recommendation requests. Each job deduplicates its input by request ID."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.operators.monitoring import HEALTH_KEY, serving_health
from basketloom.operators.rule_model import RuleModel
from basketloom.operators.serving import ServedLists, serve_requests
from basketloom.streaming.base import StreamJob, make_batch_label, deduplicate_stream


class ServeRequestsJob(StreamJob):
    """Serve requests from the stored lookup tables and append the results to a responses table."""

    def __init__(
        self, spark: SparkSession, job_dir: str, served_lists: ServedLists, k: int = 5
    ):
        super().__init__(spark, job_dir)
        self._lists, self._k = served_lists, k

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "request_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.tables.table("responses").append(
            serve_requests(batch, self._lists, self._k), make_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self.tables.read("responses")


class ServingHealthJob(StreamJob):
    """Count requests by hour, source and outcome."""

    def __init__(
        self, spark: SparkSession, job_dir: str, served_lists: ServedLists, k: int = 5
    ):
        super().__init__(spark, job_dir)
        self._lists, self._k = served_lists, k
        self._counts = self.tables.table("serving_health", self._add_up)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream, "request_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        responses = serve_requests(batch, self._lists, self._k, keep=("requested_at",))
        self._counts.append(
            serving_health(responses, self._k), make_batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self._counts.read()

    @staticmethod
    def _add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*HEALTH_KEY).agg(
            F.sum("request_count").alias("request_count")
        )


class PredictCartsJob(StreamJob):
    """Score the full cart of each request with a saved rule model."""

    def __init__(self, spark: SparkSession, job_dir: str, model_path: str):
        super().__init__(spark, job_dir)
        self._model = RuleModel.load(spark, model_path)

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.select("request_id", "cart"), "request_id")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        scores = self._model.index.recommend(batch, self._model.k)
        self.tables.table("cart_scores").append(scores, make_batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.tables.read("cart_scores")
