"""Base class with the start, resume and catch-up logic shared by all feed jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronage.session import default_settings, is_local
from patronage.sinks.run_table import sequence_label

_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class FeedJob(ABC):
    """A streaming job that keeps its checkpoint and its tables in one folder on shared storage.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Writes are keyed
    by that ID and are idempotent: a replay overwrites them, so no lines are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self) -> None:
        """Write the job's static inputs, unless a previous run has already written them."""

    @abstractmethod
    def transform(self, feed_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the feed."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        """Write one micro-batch. Implementations must consume the entire batch, even on a replay."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query.

        Set ``every`` to a trigger interval, such as "5 minutes", to keep it running for new data.
        """
        self.prepare()
        writer = (
            self.transform(feed_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(
                lambda batch_df, batch_id: self.store(
                    batch_df, sequence_label(batch_id)
                )
            )
        )
        settings = dict(_STATE_STORE_CONFIG)
        if is_local(self.spark):
            # State partitions are never coalesced, and Spark's default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                self.spark.sparkContext.defaultParallelism
            )
        with default_settings(self.spark, settings):
            return writer.start()

    def catch_up(self, feed_df: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the output table."""
        self.start(feed_df).awaitTermination()
        return self.result()
