"""Read tables as streams and start queries that can resume from a checkpoint."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from botsift import schemas, storage
from botsift.sources.files import relativize_paths
from botsift.sources.tables import table_path


def resolve_output_dir(spark: SparkSession, out: str | None) -> str:
    """Return ``out``, or a new scratch directory if it is not set."""
    return out or storage.new_scratch_path(spark, "stream")


def get_checkpoint_dir(out: str, name: str) -> str:
    """Return the checkpoint directory that stores a stream's progress and state."""
    return f"{out}/checkpoints/{name}"


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and batch size options for a stream.

    By default the stream processes all available data and stops. With an ``interval``, such as
    '10 seconds', it keeps running. ``files_per_batch`` limits the size of each micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, data: str, name: str) -> DataFrame:
        """Read an input table as a stream that picks up new Parquet files in its directory."""
        # The file source rejects a path to a single file but accepts a glob that matches one.
        return self._reader(spark, schemas.TABLES[name]).parquet(
            table_path(data, f"{{{name}}}")
        )

    def read_bundles(self, spark: SparkSession, data: str) -> DataFrame:
        """Stream the ``dataset_files`` table, falling back to the files in ``data/bundles``."""
        if storage.exists(spark, table_path(data, "dataset_files")):
            return self.read(spark, data, "dataset_files")
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return relativize_paths(
            data, self._reader(spark, schema).load(f"{data}/bundles", "binaryFile")
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.schema(schema).options(**read_options)

    def start_batches(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, str], None],
        out: str,
        name: str,
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch of new or updated rows and a label for its writes.

        The query resumes from its checkpoint under ``out``. A batch replayed after a restart has
        the same label, which makes writes idempotent: versioned tables skip those that succeeded.
        """

        def process_with_label(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with storage.scratch_scope(batch_df.sparkSession):
                process_batch(batch_df, f"{name}-{query_id}-{batch_id}")

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            process_with_label
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=get_checkpoint_dir(out, name)
        )
