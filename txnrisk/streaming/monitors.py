"""Hourly monitoring metrics for the raw stream and the scoring endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk import schema
from txnrisk.functions import utc
from txnrisk.learning.forest import Models
from txnrisk.learning.scoring import OK, score_requests
from txnrisk.operators.quality import hourly_quality
from txnrisk.schema import DOUBLE, INT, LONG, STRING, TIMESTAMP, struct
from txnrisk.session import at_most_partitions
from txnrisk.sources.commits import DELETED_COLUMN, MergeTable
from txnrisk.streaming.job import StreamJob

_STATE_PARTITIONS = 8
_HOURLY_QUALITY = struct(
    window_start=TIMESTAMP,
    row_count=LONG,
    fraud_count=LONG,
    unlabelled_rows=LONG,
    invalid_rows=LONG,
    avg_amount=DOUBLE,
)
_SCORING_RESPONSE = struct(
    request_id=LONG,
    received_at=TIMESTAMP,
    model_id=LONG,
    status=STRING,
    probability=DOUBLE,
    prediction=INT,
)
_MODEL_HOUR_KEY = struct(window_start=TIMESTAMP, model_id=LONG)
_TRAFFIC_METRICS = struct(
    requests=LONG, rejected=LONG, flagged=LONG, probability_sum=DOUBLE
)


class HourlyQualityStream(StreamJob):
    """Aggregates volume, fraud and data quality metrics per event-time hour.

    State is only one row per hour, so it is never evicted.
    """

    source_columns = schema.BRONZE
    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.hours = MergeTable(
            spark, f"{root}/hourly_quality", _HOURLY_QUALITY, ["window_start"]
        )

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query with a cap on state partitions, regardless of cluster size.

        The state is tiny, and each partition writes a file per micro-batch.
        """
        with at_most_partitions(self.spark, _STATE_PARTITIONS):
            return super().start(landing_dir, every, max_files)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return hourly_quality(stream_df)

    def process(self, batch_df: DataFrame, label: str) -> None:
        if not self.hours.merge(batch_df, label):
            # Spark commits state only when a batch's rows are consumed, so a retried batch must still be evaluated.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.hours.read()


class EndpointStream(StreamJob):
    """Scores each request exactly once, and counts rejected and flagged requests per model and hour."""

    source_columns = schema.ENDPOINT_REQUESTS

    def __init__(self, spark: SparkSession, root: str, models: Models):
        super().__init__(spark, root)
        self.models = models
        self.replies = MergeTable(
            spark, f"{root}/replies", _SCORING_RESPONSE, ["request_id"]
        )
        self.traffic = MergeTable(
            spark,
            f"{root}/traffic",
            struct(_MODEL_HOUR_KEY, _TRAFFIC_METRICS),
            _MODEL_HOUR_KEY.names,
        )

    def process(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate requests against the `replies` table, score the new ones and update traffic metrics.

        Spark's streaming deduplication would send all duplicates of a request to one task; `distinct`
        drops them before the shuffle.
        """
        new_requests_df = batch_df.distinct().join(
            self.replies.lookup(batch_df), "request_id", "left_anti"
        )
        self.replies.merge(
            score_requests(new_requests_df, self.models.current()), label
        )
        increments_df = self.replies.changes(label).select(
            utc.hour_start("received_at").alias("window_start"),
            "model_id",
            F.lit(1).alias("requests"),
            (F.col("status") != OK).cast("int").alias("rejected"),
            F.coalesce("prediction", F.lit(0)).alias("flagged"),
            F.col("probability").alias("probability_sum"),
        )
        totals_df = (
            increments_df.unionByName(
                self.traffic.lookup(increments_df).drop(DELETED_COLUMN)
            )
            .groupBy(*_MODEL_HOUR_KEY.names)
            .agg(*(F.sum(name).alias(name) for name in _TRAFFIC_METRICS.names))
        )
        self.traffic.merge(totals_df, label)

    def result(self) -> DataFrame:
        mean_probability = F.try_divide(
            "probability_sum", F.col("requests") - F.col("rejected")
        )
        return (
            self.traffic.read()
            .withColumn("mean_probability", mean_probability)
            .drop("probability_sum")
        )
