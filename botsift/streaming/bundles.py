"""Ingest dataset bundles as they arrive, atomically and exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import StreamingQuery

from botsift.schemas import ROW_COUNTS
from botsift.session import map_concurrently, union_all
from botsift.sources import datasets
from botsift.sources.versioned import VersionedTable
from botsift.streaming.running import StreamOptions, resolve_output_dir


def _get_status_table(spark: SparkSession, out: str) -> VersionedTable:
    return VersionedTable(spark, f"{out}/bundles", "path string, status string")


def _table(spark: SparkSession, out: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{out}/{name}", "path string", extra_columns=True)


def start_bundle_ingest(
    files: DataFrame, out: str, options: StreamOptions = StreamOptions()
) -> StreamingQuery:
    """Append valid bundles to the five dataset tables and record the status of every bundle.

    Fields are stored as strings, because later bundles may contain values of any type.
    """
    spark = files.sparkSession

    def process_batch(batch_df: DataFrame, label: str) -> None:
        zip_files = datasets.files_matching(batch_df, datasets.BUNDLE_PATH_PATTERN)
        records = datasets.read_bundles(zip_files).records
        tables = datasets.to_tables(records, typed=False)
        map_concurrently(
            spark,
            lambda name: _table(spark, out, name).write(tables[name], label),
            tables,
        )
        _get_status_table(spark, out).write(datasets.status_records(records), label)

    return options.start_batches(files, process_batch, out, "bundles")


def read_ingested(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Read a dataset table. A batch is visible only once its statuses, written last, commit."""
    return _table(spark, out, name).read(only=_get_status_table(spark, out).labels())


def read_ingest_report(spark: SparkSession, out: str) -> DataFrame:
    """Return one row per bundle with its status and its row count in each table."""
    indicator_dfs = [
        read_ingested(spark, out, name).select("path", lit(1).alias(column))
        for name, column in ROW_COUNTS.items()
    ]
    count_exprs = [count(column).alias(column) for column in ROW_COUNTS.values()]
    counts = union_all(indicator_dfs).groupBy("path").agg(*count_exprs)
    return _get_status_table(spark, out).read().join(counts, "path", "left").fillna(0)


def stream_bundle_ingest(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Stream the dataset files, ingest their bundles and report on every bundle seen so far."""
    out = resolve_output_dir(spark, out)
    start_bundle_ingest(
        options.read_bundles(spark, data), out, options
    ).awaitTermination()
    return read_ingest_report(spark, out)
