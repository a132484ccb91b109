"""Base class and replay helpers for checkpointed streaming jobs that read a directory of Parquet files."""

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

REPLAY_BATCHES = 3


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `root`.

    After a failure, Spark retries the last micro-batch with the same batch ID. Jobs commit every
    write under that ID, so retries are idempotent and no rows are lost or duplicated.
    """

    source_columns: StructType
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Override in jobs that use Spark's state store."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, landing_dir: str, every: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval, such as '1 minute'. If omitted, process all available data and stop.
        """
        reader = self.spark.readStream.schema(self.source_columns)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return (
            self.prepare(reader.parquet(landing_dir))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.process(
                    batch_df, f"batch-{batch_id:010d}"
                )
            )
            .start()
        )

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill by writing each batch to the landing directory and restarting the query to process it."""
        landing_dir = f"{self.root}/landing"
        for batch_df in batches:
            batch_df.write.mode("append").parquet(landing_dir)
            self.start(landing_dir).awaitTermination()
        return self.result()


def split_into_arbitrary_batches(
    df: DataFrame, count: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a Parquet scan by a hash of the row index, spreading record versions and duplicates across batches."""
    batch_index = F.pmod(F.hash(df.metadataColumn("_metadata")["row_index"]), count)
    return [df.filter(batch_index == i) for i in range(count)]


def split_into_time_ordered_batches(
    df: DataFrame, time_col: Column | str, count: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split rows into similarly sized batches by ascending `time_col`. Null timestamps go in the first batch."""
    epoch_seconds = F.unix_seconds(time_col)
    boundaries = df.agg(
        F.percentile_approx(epoch_seconds, [i / count for i in range(1, count)], 100)
    ).first()[0]
    batch_index = sum(
        (
            F.when(epoch_seconds > boundary, 1).otherwise(0)
            for boundary in boundaries or ()
        ),
        F.lit(0),
    )
    return [df.filter(batch_index == i) for i in range(count)]


def in_stored_order(df: DataFrame, count: int = REPLAY_BATCHES) -> list[DataFrame]:
    """Split a Parquet scan into equally sized batches in arrival order (file path, then row index)."""
    metadata = df.metadataColumn("_metadata")
    row_counts = dict(sorted(df.groupBy(metadata["file_path"]).count().collect()))
    offsets_json = json.dumps(
        dict(zip(row_counts, accumulate(row_counts.values(), initial=0)))
    )
    global_index = (
        F.from_json(F.lit(offsets_json), "map<string, long>")[metadata["file_path"]]
        + metadata["row_index"]
    )
    return [
        df.filter(F.floor(global_index * count / max(sum(row_counts.values()), 1)) == i)
        for i in range(count)
    ]
