"""Plans for reading and importing file-based run stores and reporting on logged runs."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from botsift.operators import runs
from botsift.session import map_concurrently, create_local_dataframe
from botsift.sources import run_store
from botsift.sources.files import read_files
from botsift.sources.tables import get_results_store
from botsift.sources.tracking import TrackingStore
from botsift.sources.versioned import VersionedTable

LEADERBOARD_SIZE = 20


def _read_tracking_files(spark: SparkSession, data: str) -> DataFrame:
    return read_files(spark, data, table="tracking_files")


def run_store_scan(spark: SparkSession, data: str) -> DataFrame:
    """Return one row per run in a file-based run store."""
    return run_store.run_overview(_read_tracking_files(spark, data))


def run_store_params(spark: SparkSession, data: str) -> DataFrame:
    """Return the params and tags of all runs in a file-based run store."""
    return run_store.run_entries(_read_tracking_files(spark, data))


def run_store_metrics(
    spark: SparkSession, data: str, out: str | None = None
) -> DataFrame:
    """Return the deduplicated metric points in a file-based run store.

    Malformed lines are written to ``malformed_metric_lines`` under ``out``.
    """
    files_df = _read_tracking_files(spark, data)
    get_results_store(spark, out).write(
        "malformed_metric_lines", run_store.malformed_metric_lines(files_df)
    )
    return run_store.metric_points(files_df)


def run_store_registry(spark: SparkSession, data: str) -> DataFrame:
    """Return the registered model versions in a file-based run store, with their aliases."""
    return run_store.versions_with_aliases(_read_tracking_files(spark, data))


def _merge(table: VersionedTable, source_df: DataFrame) -> tuple[int, int, int, int]:
    """Upsert into a keyed table, or append only new rows to a table without keys.

    Returns the row counts ``(rows_before, inserted, matched, rows_after)``.
    """
    target_df = table.read()
    join_keys = list(table.keys or target_df.columns)
    existing_keys_df = (
        target_df.select(join_keys).distinct().withColumn("_known", lit(True))
    )
    merge_stats = Observation()
    is_matched = col("_known").isNotNull()
    joined_df = source_df.join(existing_keys_df, join_keys, "left").observe(
        merge_stats,
        count_if(~is_matched).alias("inserted"),
        count_if(is_matched).alias("matched"),
    )
    table.write(
        (joined_df if table.keys else joined_df.filter(~is_matched)).select(
            target_df.columns
        )
    )
    return (
        target_df.count(),
        merge_stats.get["inserted"],
        merge_stats.get["matched"],
        table.read().count(),
    )


def run_store_import(
    spark: SparkSession, data: str, store: str | None = None
) -> DataFrame:
    """Merge a file-based run store into the four tracking tables and return per-table row counts.

    Each table is updated atomically, and repeating the import inserts no new rows.
    """
    tracking = TrackingStore(spark, data, store)
    files_df = _read_tracking_files(spark, data)
    imports = {
        "experiment_runs": (tracking.runs, run_store.runs(files_df)),
        "run_metrics": (tracking.metrics, run_store.metric_points(files_df)),
        "model_versions": (tracking.versions, run_store.versions(files_df)),
        "model_aliases": (tracking.aliases, run_store.aliases(files_df)),
    }
    rows = map_concurrently(
        spark, lambda table_name: (table_name, *_merge(*imports[table_name])), imports
    )
    schema = "table_name string, rows_before long, inserted long, matched long, rows_after long"
    return create_local_dataframe(spark, rows, schema)


def latest_run_metrics(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Return the latest value of each metric for each run."""
    return runs.latest_metrics(TrackingStore(spark, data, store).metrics.read())


def run_leaderboard(
    spark: SparkSession,
    data: str | None,
    store: str | None = None,
    limit: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the runs with the lowest validation loss per experiment and model class."""
    tracking = TrackingStore(spark, data, store)
    candidates_df = runs.candidate_runs_with_losses(
        tracking.runs.read(), tracking.metrics.read()
    )
    return runs.best_runs(candidates_df, limit).select(
        "experiment_id",
        "model_class",
        "place",
        "run_id",
        "run_name",
        "start_time",
        runs.LOSS_METRIC,
    )


def sweep_results(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Aggregate completion counts, loss and duration per sweep setting across all logged runs."""
    tracking = TrackingStore(spark, data, store)
    return runs.settings_report(tracking.runs.read(), tracking.metrics.read())
