"""Base classes and helpers for streaming jobs: startup, exactly-once updates and deduplication.

No job sets a watermark. Files can arrive weeks late and must be fully processed, so neither rows
nor state may be dropped based on event time. State is therefore kept in RocksDB, off the JVM heap,
and grows throughout the analysis year. Start each year in a new folder.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfspark import runtime
from shelfspark.settings import DEFAULTS, Settings
from shelfspark.sources.filesystem import Location
from shelfspark.sources.live_tables import LiveFolder

_STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


# Aggregate over one key's rows in a batch: true if all its occurrences so far are in this batch.
IS_NEW_KEY = "count_if(n_seen IS NULL) = max(n_seen)"


def with_seen_counts(stream_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Union ``stream_df`` with one row per key in each batch, holding its running count ``n_seen``.

    ``IS_NEW_KEY`` then identifies keys seen for the first time. ``dropDuplicates`` does too, but
    shuffles every duplicate of a key to one task, whereas counting pre-aggregates before the shuffle.
    """
    counts_df = stream_df.groupBy(*key_cols).agg(F.count("*").alias("n_seen"))
    return stream_df.unionByName(counts_df, allowMissingColumns=True)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store options. A query copies them at startup."""
    options = {**_STATE_STORE_OPTIONS, **runtime.local_options(spark)}
    unset_options = [name for name in options if spark.conf.get(name, None) is None]
    for name in unset_options:
        spark.conf.set(name, options[name])
    try:
        yield
    finally:
        for name in unset_options:
            spark.conf.unset(name)


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``.

    A job with the same ``root`` resumes from the checkpoint. Without a ``root``, it starts
    in a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        settings: Settings = DEFAULTS,
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root or runtime.new_scratch_path(spark))
        self.settings = settings

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, polling for new files every ``trigger_interval``, such as ``5 minutes``.

        Without an interval, the query processes the available files and stops.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.writer(stream_df).option(
            "checkpointLocation", (self.root / "progress").path
        )
        with _use_state_store_defaults(self.spark):
            return writer.trigger(**trigger).start()

    def drain(self, stream_df: DataFrame) -> Self:
        """Process all available data and wait for the query to stop."""
        self.start(stream_df).awaitTermination()
        return self


class LiveTableJob(StreamingJob):
    """Base class for jobs that update live tables with one commit per micro-batch.

    The batch ID is the commit version. A batch that Spark replays after a restart is skipped if it
    was already committed, and is otherwise applied on top of the previous commit.
    """

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply stateful transformations. By default, return the stream unchanged."""
        return stream_df

    @abstractmethod
    def update(self, folder: LiveFolder, batch_df: DataFrame) -> None:
        """Apply one prepared batch to the tables. ``batch_df`` must be evaluated only once."""

    def published(self) -> LiveFolder:
        """Return the tables as of the latest commit."""
        return LiveFolder(self.spark, self.root.path)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that applies each batch through ``update`` exactly once."""
        folder = self.published()

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id < folder.version:
                raise RuntimeError(
                    f"The tables in {self.root.path} are ahead of the stream."
                )
            if batch_id == folder.version:
                # Already committed, but the state stores only advance when the batch is consumed.
                batch_df.write.format("noop").mode("overwrite").save()
                return
            with folder.commit(batch_id):
                self.update(folder, batch_df)

        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
