"""Exactly-once streaming writes to snapshot tables.

Sightings can arrive days late and must still be counted, so Spark could never evict state using a watermark. State
is therefore stored in the output tables, and only the partitions that a batch touches are read. Each table records
its last committed batch ID, which makes replaying a batch after a restart idempotent.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from areajoin.dataset import Dataset
from areajoin.sources import files
from areajoin.sources.schemas import declared_schema
from areajoin.sources.snapshots import SnapshotTable


def read_file_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, using the declared schema of an input table."""
    reader = spark.readStream.schema(declared_schema(table))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def is_batch_committed(table: SnapshotTable, batch_id: int) -> bool:
    return table.progress.get("batch", -1) >= batch_id


class TableStream(ABC):
    """A streaming job that stores its output table and checkpoint in ``folder``. Pass the same folder to resume.

    Catalogs are read from ``data`` and indexed once, and are not refreshed for the lifetime of the instance.
    """

    input_table = "visitor_map"
    day_column: str | None = None
    bucket_column: str | None = None

    def __init__(self, data: Dataset, folder: str):
        self.data, self.folder = data, folder.rstrip("/")
        self.table = SnapshotTable(
            data.spark, f"{self.folder}/table", self.day_column, self.bucket_column
        )

    @abstractmethod
    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table, committing ``batch=batch_id`` as the table's progress."""

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with the given trigger interval. Without one, process all available data and stop."""
        checkpoint = f"{self.folder}/checkpoint"
        if self.table.exists and not files.exists(self.data.spark, checkpoint):
            raise FileNotFoundError(
                f"{checkpoint} is missing, so new batches cannot be told from stored ones"
            )
        writer = stream.writeStream.foreachBatch(self._absorb_once).option(
            "checkpointLocation", checkpoint
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, input_dir: str, files_per_batch: int | None = None) -> None:
        """Process the files that have arrived in ``input_dir`` since the last run, then stop."""
        self.start(
            read_file_stream(
                self.data.spark, input_dir, self.input_table, files_per_batch
            )
        ).awaitTermination()

    def _absorb_once(self, batch: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.table, batch_id):
            self.absorb(batch, batch_id)
