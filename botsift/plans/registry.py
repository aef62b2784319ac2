"""Model registry management: versioning, promotion and serving model selection."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from botsift.errors import ModelUnavailableError, UnknownExperimentError
from botsift.models.serving import start_serving
from botsift.operators import registry
from botsift.session import create_local_dataframe
from botsift.settings import EXPERIMENT
from botsift.sources.tracking import TrackingStore
from botsift.storage import materialize

logger = logging.getLogger(__name__)


def run_versions(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Return the registered model version for each run, if any."""
    tracking = TrackingStore(spark, data, store)
    runs_with_versions = registry.with_versions(
        tracking.runs.read(), tracking.versions.read()
    )
    return runs_with_versions.select("run_id", "model_name", "version", "num_versions")


def latest_versions(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Return each model's latest version and latest production version."""
    return registry.latest_versions(TrackingStore(spark, data, store).versions.read())


def register_versions(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Register the models of finished runs that lack a version, and return the new versions."""
    tracking = TrackingStore(spark, data, store)
    existing_versions = tracking.versions.read()
    models = registry.unregistered_models(tracking.runs.read(), existing_versions)
    tracking.versions.write(registry.next_versions(models, existing_versions))
    new_versions = tracking.versions.read().join(
        existing_versions, ["name", "version"], "left_anti"
    )
    return new_versions.drop("created_at")


def resolve_model_versions(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Resolve each model's serving version and rank the models by serving priority."""
    tracking = TrackingStore(spark, data, store)
    resolved_versions = registry.resolve_versions(
        tracking.versions.read(), tracking.aliases.read()
    )
    return registry.rank_for_serving(resolved_versions.drop("source")).drop("priority")


def ensure_champion(
    spark: SparkSession, data: str | None, store: str | None = None
) -> DataFrame:
    """Ensure each model has a valid champion and return all aliases with a ``changed`` flag."""
    tracking = TrackingStore(spark, data, store)
    existing_aliases = tracking.aliases.read()
    resolved_versions = registry.resolve_versions(
        tracking.versions.read(), existing_aliases
    )
    tracking.aliases.write(registry.missing_champions(resolved_versions))
    unchanged = existing_aliases.withColumn("changed", lit(False))
    return (
        tracking.aliases.read()
        .join(unchanged, existing_aliases.columns, "left")
        .fillna({"changed": True})
    )


def promote_models(
    spark: SparkSession,
    data: str | None,
    store: str | None = None,
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Promote the experiment's top two runs per model class to champion and challenger.

    All aliases are updated in one write. The result has each class's outcome and any skip reason.
    """
    tracking = TrackingStore(spark, data, store)
    runs = tracking.runs.read().filter(col("experiment_name") == experiment)
    if runs.isEmpty():
        raise UnknownExperimentError(f"no run belongs to the experiment {experiment!r}")
    decisions = registry.decide_promotions(
        runs, tracking.metrics.read(), tracking.versions.read()
    )
    observation = Observation()
    skip_counts = [
        count_if(col("outcome") == reason).alias(reason)
        for reason in registry.SKIP_REASONS
    ]
    decisions = materialize(decisions.observe(observation, *skip_counts), "promotions")
    tracking.aliases.write(registry.promoted_aliases(decisions))
    for outcome, num_classes in observation.get.items():
        if num_classes:
            logger.warning(
                "%d model classes were not promoted: %s", num_classes, outcome
            )
    return registry.promotion_report(decisions, tracking.aliases.read())


def load_serving_model(
    spark: SparkSession,
    data: str | None,
    store: str | None = None,
    name: str | None = None,
    set_champion: bool = True,
) -> DataFrame:
    """Run the service startup steps: select a version, set it as champion if needed, and load it.

    Returns one row describing the selected version. ``num_terms`` and ``intercept`` are null if
    loading failed.
    """
    serving = start_serving(
        TrackingStore(spark, data, store), name, set_champion=set_champion
    )
    if serving.version is None:
        raise ModelUnavailableError(serving.failure)
    champion_set = set_champion and serving.chosen_by != registry.CHAMPION
    model_summary = (
        (serving.model.num_terms, serving.model.intercept)
        if serving.model
        else (None, None)
    )
    uri = f"models:/{serving.name}/{serving.version}"
    row = (
        serving.name,
        serving.version,
        serving.chosen_by,
        uri,
        champion_set,
        *model_summary,
    )
    schema = (
        "name string, version bigint, chosen_by string, model_uri string, champion_set boolean, "
        "num_terms bigint, intercept double"
    )
    return create_local_dataframe(spark, [row], schema)
