"""File stream source for the feed and the base class for jobs that consume it.

Duplicates and corrections may arrive arbitrarily late, so no watermark could safely evict state,
and Spark's state store would have to retain every key indefinitely. The jobs keep their state in
Parquet tables instead, where a micro-batch reads only the key ranges that it touches.

Micro-batch n is step n + 1 of the job's journal. Spark replays an unfinished micro-batch with
the same files, and each step commits atomically, which gives exactly-once semantics.
"""

from __future__ import annotations

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.schemas import LINE_FEED
from tillroll.sources import folders
from tillroll.sources.journal import Journal, Step

MAX_BYTES_PER_BATCH = 16 * 2**30
# Results are retained for this many micro-batches so that in-flight reads stay valid.
MAX_RETAINED_RESULTS = 10


def read_feed(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream."""
    if folders.is_file(spark, path):
        # The file source requires a directory or a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(LINE_FEED).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH).parquet(path)


class FeedJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint in one directory."""

    # Tables that are fully rewritten by every micro-batch rather than appended to.
    replaced_tables: tuple[str, ...] = ()

    def __init__(self, spark: SparkSession, job_dir: str):
        self.journal = Journal(spark, job_dir)

    def start(self, feed: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job with trigger interval `every`, or `availableNow` if unset."""
        if self.journal.next_number() == 0:
            with self.journal.step() as step:
                self.initialize(step)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            feed.writeStream.foreachBatch(self._take_step)
            .option("checkpointLocation", f"{self.journal.folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(feed).awaitTermination()
        return self.result()

    def initialize(self, step: Step) -> None:
        """Write the job's initial state. Does nothing by default."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: Step) -> None:
        """Process one micro-batch and write its output to `step`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of its last committed micro-batch."""

    def _take_step(self, batch_df: DataFrame, batch_id: int) -> None:
        step_number = batch_id + 1
        expected_number = self.journal.next_number()
        if step_number == expected_number - 1:
            # Skip the replay: the job committed this step but stopped before Spark checkpointed it.
            return
        if step_number != expected_number:
            raise RuntimeError(
                f"The checkpoint does not match the tables in {self.journal.folder}"
            )
        with self.journal.step() as step:
            self.apply(batch_df, step)
        for table in self.replaced_tables:
            self.journal.expire(table, MAX_RETAINED_RESULTS)
