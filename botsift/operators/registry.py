"""Model registry operations: versioning, alias resolution and promotion, for all models at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bitwise_not,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    lit,
    struct,
    when,
)

from botsift.operators.ordering import number_rows_in_groups, number_rows
from botsift.operators.runs import (
    ACTIVE,
    FINISHED,
    best_runs,
    candidate_runs_with_losses,
    param,
)
from botsift.operators.skew import split_groups

CHAMPION = "champion"
CHALLENGER = "challenger"
PRODUCTION_STAGE = "Production"
NO_STAGE = "None"

TOO_FEW_RUNS = "too_few_runs"
NO_VERSION = "no_version"
SKIP_REASONS = (TOO_FEW_RUNS, NO_VERSION)

# The aliases that can select the served version, in order of precedence.
SERVING_ALIASES = (CHAMPION, "production", CHALLENGER)
_RESOLUTION_REASONS = (*SERVING_ALIASES, "stage", "latest")


def model_name(model_class: Column) -> Column:
    """Return the registered model name for a model class, or 'model' if the class is null."""
    return concat_ws("-", lit("model"), model_class)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each model's version count, latest version and latest production version."""
    production_version = when(col("current_stage") == PRODUCTION_STAGE, col("version"))
    return versions.groupBy("name").agg(
        count("*").alias("num_versions"),
        F.max("version").alias("latest_version"),
        F.max(production_version).alias("production_version"),
    )


def with_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Add each run's ``model_name``, and its latest ``version`` and ``num_versions`` under it."""
    run_versions = versions.groupBy(col("name").alias("model_name"), "run_id").agg(
        F.max("version").alias("version"), count("*").alias("num_versions")
    )
    named_runs = runs.withColumn("model_name", model_name(param("model_class")))
    return named_runs.join(run_versions, ["model_name", "run_id"], "left").fillna(
        {"num_versions": 0}
    )


def next_versions(
    models: DataFrame, versions: DataFrame, num_models: int | None = None
) -> DataFrame:
    """Build version rows for new models (``name``, ``run_id``, ``source``) in ``turn`` order."""
    base_versions = versions.select("name", "version").union(
        models.select("name", lit(0))
    )
    latest = base_versions.groupBy("name").agg(F.max("version").alias("latest"))
    numbered = number_rows_in_groups(
        split_groups(models, ["name"], latest, num_models), ["turn", "run_id"], "place"
    )
    return numbered.select(
        "name",
        (col("latest") + col("place")).alias("version"),
        "run_id",
        lit(NO_STAGE).alias("current_stage"),
        "source",
        current_timestamp().alias("created_at"),
    )


def unregistered_models(
    runs: DataFrame, versions: DataFrame, sort_key: Column | None = None
) -> DataFrame:
    """Return unregistered models of finished, active runs. ``sort_key`` defaults to end time."""
    if sort_key is None:
        sort_key = struct(col("end_time").isNull().alias("open"), "end_time")
    finished_runs = runs.filter(
        (col("status") == FINISHED) & (col("lifecycle_stage") == ACTIVE)
    )
    artifact_uri = coalesce("artifact_uri", concat(lit("runs:/"), "run_id"))
    models = finished_runs.select(
        model_name(param("model_class")).alias("name"),
        "run_id",
        concat(artifact_uri, lit("/model")).alias("source"),
        sort_key.alias("turn"),
    )
    return models.join(versions, ["name", "run_id"], "left_anti")


def resolve_versions(versions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Resolve the version to serve for each model, recording the matching rule in ``chosen_by``.

    Aliases that point to missing versions are ignored. Serving aliases take precedence, then the
    latest production version, then the latest version overall. ``priority`` is a sort key across
    models: those with a champion first, then by descending version number, not by quality.
    """
    serving_aliases = aliases.filter(col("alias").isin(*SERVING_ALIASES))
    fallback = when(col("current_stage") == PRODUCTION_STAGE, "stage").otherwise(
        "latest"
    )
    chosen_by = coalesce("alias", fallback).alias("chosen_by")
    precedence = -array_position(lit(list(_RESOLUTION_REASONS)), chosen_by)
    resolved = (
        versions.join(serving_aliases, ["name", "version"], "left")
        .groupBy("name")
        .agg(
            F.max(struct(precedence, "version", chosen_by, "source")).alias("best"),
            F.max("version").alias("latest"),
        )
    )
    lacks_champion = col("best.chosen_by") != CHAMPION
    ranking_version = when(lacks_champion, col("latest")).otherwise(col("best.version"))
    return resolved.select(
        "name",
        "best.version",
        "best.chosen_by",
        concat(lit("models:/"), "name", lit("/"), "best.version").alias("model_uri"),
        "best.source",
        struct(
            lacks_champion.alias("lacks_champion"),
            bitwise_not(ranking_version).alias("descending"),
        ).alias("priority"),
    )


def rank_for_serving(resolved: DataFrame) -> DataFrame:
    """Add ``serving_rank``, the order in which models are considered when no name is configured."""
    return number_rows(resolved, [], ["priority", "name"], "serving_rank")


def missing_champions(resolved: DataFrame) -> DataFrame:
    """Build champion alias rows pointing to the served version, for models without a champion."""
    without_champion = resolved.filter(col("chosen_by") != CHAMPION)
    return without_champion.select("name", lit(CHAMPION).alias("alias"), "version")


def decide_promotions(
    runs: DataFrame, metric_points: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return the top two runs per model class, their versions and the promotion ``outcome``.

    A class is 'promoted' only if it has two runs and both are registered.
    """
    top_runs = best_runs(
        candidate_runs_with_losses(runs, metric_points), 2, ["model_class"]
    )

    def value_at_rank(rank: int, column: str) -> Column:
        return F.max(when(col("place") == rank, col(column)))

    run_pairs = (
        with_versions(top_runs, versions)
        .groupBy("model_name")
        .agg(
            value_at_rank(1, "run_id").alias("best_run_id"),
            value_at_rank(2, "run_id").alias("second_run_id"),
            value_at_rank(1, "version").alias(CHAMPION),
            value_at_rank(2, "version").alias(CHALLENGER),
        )
    )
    outcome = (
        when(col("second_run_id").isNull(), TOO_FEW_RUNS)
        .when(col(CHAMPION).isNull() | col(CHALLENGER).isNull(), NO_VERSION)
        .otherwise("promoted")
    )
    return run_pairs.withColumn("outcome", outcome)


def promoted_aliases(decisions: DataFrame) -> DataFrame:
    """Build champion and challenger alias rows for models promoted by ``decide_promotions``."""
    promoted = decisions.filter(col("outcome") == "promoted")
    renamed = promoted.withColumnRenamed("model_name", "name")
    return renamed.unpivot("name", [CHAMPION, CHALLENGER], "alias", "version")


def promotion_report(decisions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Join the output of ``decide_promotions`` to the current champion and challenger versions."""
    alias_versions = aliases.groupBy(col("name").alias("model_name")).agg(
        *[
            F.max(when(col("alias") == alias, col("version"))).alias(f"{alias}_version")
            for alias in (CHAMPION, CHALLENGER)
        ]
    )
    return decisions.drop(CHAMPION, CHALLENGER).join(
        alias_versions, "model_name", "left"
    )
