"""Look up a stream's previous output for a key without scanning its full history.

A streaming aggregation tracks, per key, the times of the ``batches`` that updated it. Each batch
labels its writes with its own batch time, so the latest of those times locates the key's value.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_remove,
    col,
    current_timestamp,
    isnotnull,
    lit,
    struct,
    unix_millis,
)

from botsift.session import union_all
from botsift.sources.versioned import VersionedTable
from botsift.storage import glob_paths, new_scratch_path, touch


def batch_time() -> Column:
    """Return the batch's planning time in epoch milliseconds, which is stable across replays."""
    return unix_millis(current_timestamp())


def previous_batch_time() -> Column:
    """Return the latest time in a key's ``batches`` before ``now``, or null if there is none."""
    return array_max(array_remove("batches", col("now")))


def create_seed_stream(
    df: DataFrame, checkpoint_dir: str, version: object
) -> DataFrame:
    """Expose a static table as a stream that seeds a state store, avoiding a scan per batch.

    On restart, the table is emitted again as the next ``edition`` only if ``version`` has changed.
    """
    spark = df.sparkSession
    seeds_dir = f"{checkpoint_dir}/seeds"
    latest_edition = len(glob_paths(spark, f"{seeds_dir}/*/_SEEDED"))
    df = df.withColumn("edition", lit(latest_edition + 1))
    if not glob_paths(spark, f"{seeds_dir}/{latest_edition}_{version}_*/_SEEDED"):
        path = f"{seeds_dir}/{latest_edition + 1}_{version}_{uuid.uuid4().hex}"
        df.write.parquet(path)
        touch(spark, f"{path}/_SEEDED")
    return spark.readStream.schema(df.schema).parquet(f"{seeds_dir}/*")


def union_with_state(df: DataFrame, state: DataFrame) -> DataFrame:
    """Union a stream with an aggregation over it. The input rows bypass the state store."""
    row_struct = struct("*")
    return union_all(
        [df.select(row_struct.alias("row")), state.select(row_struct.alias("state"))]
    )


def split_batch(
    spark: SparkSession, batch_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a ``union_with_state`` batch into its input rows and the state of their keys.

    Both are read through ``spark``, because a stateful stream's own session disables adaptive query
    execution (AQE), so downstream shuffles of a small batch would use the full partition count.
    """
    path = new_scratch_path(spark, "batch")
    # Input partitions precede state partitions, so coalescing would send all input to one task.
    batch_df.write.parquet(path)
    batch_df = spark.read.schema(batch_df.schema).parquet(path)
    is_input = isnotnull("row")
    return batch_df.filter(is_input).select("row.*"), batch_df.filter(~is_input).select(
        "state.*"
    )


def write_batch(table: VersionedTable, df: DataFrame, batch_time_ms: int) -> None:
    """Write rows idempotently, storing the batch time in the ``batch`` column."""
    table.write(
        df.withColumn("batch", lit(batch_time_ms).cast("bigint")), f"at-{batch_time_ms}"
    )


def read_batches(table: VersionedTable, batch_times: DataFrame) -> DataFrame:
    """Read the output of ``write_batch`` for the times in the single-column ``batch_times``."""
    return table.read(
        only={f"at-{time}" for (time,) in batch_times.dropna().distinct().collect()}
    )
