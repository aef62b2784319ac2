"""Select a stream's model at startup and record the selection in the startup log."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from botsift.models.serving import ServedModel, start_serving
from botsift.session import create_local_dataframe
from botsift.sources.tracking import TrackingStore, now
from botsift.sources.versioned import VersionedTable


def get_registry(
    spark: SparkSession, data: str, store: str | None, out: str
) -> TrackingStore:
    """Return the model registry, under ``out`` by default so the champion survives restarts."""
    return TrackingStore(spark, data, store or f"{out}/store")


def get_startup_log_table(spark: SparkSession, out: str) -> VersionedTable:
    """Return the startup log: one row per start, with the selected version and any load error."""
    schema = "started_at timestamp, model_name string, version bigint, chosen_by string, failure string"
    return VersionedTable(spark, f"{out}/starts", schema)


@dataclass(frozen=True)
class ServingConfig:
    """Model selection for a stream. By default the registry's selection is promoted to champion."""

    name: str | None = None
    alias: str | None = None
    set_champion: bool = True

    def start(self, tracking: TrackingStore, out: str, fallback: bool) -> ServedModel:
        """Select and load the model. A load failure raises unless ``fallback`` is enabled."""
        served = start_serving(
            tracking, self.name, self.alias, self.set_champion, fallback
        )
        startup_log = get_startup_log_table(tracking.spark, out)
        row = (now(), served.name, served.version, served.chosen_by, served.failure)
        startup_log.write(
            create_local_dataframe(tracking.spark, [row], startup_log.schema)
        )
        return served
