"""Landing folder readers and query lifecycle shared by all streaming jobs.

If a run stops before a batch is committed, Spark replays it with the same batch ID. Jobs write
each batch to folders keyed by that ID, which makes the writes idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from vidalens.files import Files
from vidalens.sources.schemas import to_ddl

# Number of snapshots a running job retains, so slow readers can finish the one they started on.
RETAINED_SNAPSHOTS = 10


def landing_reader(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a recursive stream reader for a landing folder that complete files are moved into.

    By default Spark skips files over a week older than the newest; this effectively disables that.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        recursiveFileLookup=True,
        maxFileAge="36500d",
    )


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema."""
    return (
        landing_reader(spark, files_per_batch).schema(to_ddl(columns)).parquet(folder)
    )


class StreamJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under ``root``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current stored result."""

    def _progress_folder(self) -> str:
        """Return the checkpoint location; raise if it was lost, as batch IDs would be reused."""
        files = Files(self.spark, self.root)
        checkpoint_path = f"{self.root}/progress"
        marker_path = f"{self.root}/_started"
        if files.exists(marker_path) and not files.exists(checkpoint_path):
            raise FileNotFoundError(
                f"{checkpoint_path} is gone; restore it, or start in a new folder"
            )
        for folder in (checkpoint_path, marker_path):
            files.make_folder(folder)
        return checkpoint_path

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start or resume the query, at an interval such as ``1 minute`` or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._progress_folder())
            .foreachBatch(self.store)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()
