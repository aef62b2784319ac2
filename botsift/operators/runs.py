"""Reports on training runs and their metric histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    isnan,
    lit,
    row_number,
    struct,
    unix_micros,
    when,
)

FINISHED = 3
ACTIVE = "active"
LOSS_METRIC = "val_logloss"

# Sort order for metric points. The last point is the current value; NaN sorts above all numbers.
POINT_ORDER = ("step", "logged_at", "value")


def param(name: str) -> Column:
    """Return the named run parameter, or null if it is not set."""
    return col("params")[name].alias(name)


def latest_point() -> Column:
    """Return an aggregate expression that selects a metric's latest point."""
    return F.max(struct(*POINT_ORDER))


def latest_metrics(metric_points: DataFrame) -> DataFrame:
    """Return the latest point and the distinct point count for each run and metric."""
    deduplicated = metric_points.select("run_id", "metric", *POINT_ORDER).distinct()
    latest = deduplicated.groupBy("run_id", "metric").agg(
        latest_point().alias("point"), count("*").alias("num_points")
    )
    return latest.select(
        "run_id", "metric", "point.value", "point.step", "point.logged_at", "num_points"
    )


def latest_losses(metric_points: DataFrame) -> DataFrame:
    """Return each run's latest validation loss. On a stream this is a stateful aggregation."""
    losses = metric_points.filter(col("metric") == LOSS_METRIC)
    return losses.groupBy("run_id").agg(latest_point()["value"].alias(LOSS_METRIC))


def candidate_runs(runs: DataFrame) -> DataFrame:
    """Return active runs that have a ``model_class``, regardless of run status."""
    active_runs = runs.filter(col("lifecycle_stage") == ACTIVE).select(
        "*", param("model_class")
    )
    return active_runs.filter(col("model_class").isNotNull())


def candidate_runs_with_losses(runs: DataFrame, metric_points: DataFrame) -> DataFrame:
    """Return candidate runs with their latest loss, which is null if none was logged."""
    return candidate_runs(runs).join(latest_losses(metric_points), "run_id", "left")


def best_runs(
    runs: DataFrame,
    limit: int,
    group_cols: Sequence[str] = ("experiment_id", "model_class"),
) -> DataFrame:
    """Return the top runs per group, ranked in ``place``: lowest loss first, then NaN, then null.

    Ties go to the newer run. Each task keeps only its local top runs before the shuffle, so skewed
    groups are safe.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        asc_nulls_last(LOSS_METRIC), desc("start_time"), "run_id"
    )
    return runs.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= limit
    )


def settings_report(runs: DataFrame, metric_points: DataFrame) -> DataFrame:
    """Aggregate run counts, loss and duration per experiment, model class and sweep setting."""
    sweep_params = ["num_estimates", "consent_threshold"]
    sweep_runs = candidate_runs_with_losses(runs, metric_points).select(
        "*", *map(param, sweep_params)
    )
    is_finished = col("status") == FINISHED
    loss = when(~isnan(LOSS_METRIC), col(LOSS_METRIC))
    duration_seconds = (unix_micros("end_time") - unix_micros("start_time")) / 1e6
    return (
        sweep_runs.dropna(subset=sweep_params)
        .groupBy("experiment_id", "model_class", *sweep_params)
        .agg(
            count("*").alias("num_runs"),
            count_if(is_finished).alias("num_finished"),
            F.min(loss).alias("best_val_logloss"),
            avg(loss).alias("mean_val_logloss"),
            avg(when(is_finished, duration_seconds)).alias("mean_seconds"),
        )
    )


def run_entries(runs: DataFrame, metric_points: DataFrame) -> DataFrame:
    """Return one row for each parameter and each metric point of the given runs."""
    params = runs.select(
        "run_name",
        lit("param").alias("kind"),
        explode("params").alias("entry", "param_value"),
    )
    metrics = runs.join(metric_points, "run_id").select(
        "run_name",
        lit("metric").alias("kind"),
        col("metric").alias("entry"),
        col("value").alias("metric_value"),
    )
    return params.unionByName(metrics, allowMissingColumns=True)
