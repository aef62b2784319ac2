"""The tracking store: run tables, the model registry and run artifacts in one directory."""

import hashlib
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from botsift import schemas, storage
from botsift.operators.runs import ACTIVE, FINISHED
from botsift.session import create_local_dataframe
from botsift.sources.tables import read_optional_table
from botsift.sources.versioned import VersionedTable


def now() -> datetime:
    """Return the current UTC time."""
    return datetime.now(UTC)


@dataclass
class Run:
    """An in-progress run. It is persisted when passed to ``TrackingStore.log``."""

    run_id: str
    experiment_id: str
    experiment_name: str
    name: str
    artifact_uri: str
    params: Mapping[str, str]
    tags: dict[str, str] = field(default_factory=dict)
    metrics: dict[str, float] = field(default_factory=dict)
    start_time: datetime = field(default_factory=now)

    @property
    def model_folder(self) -> str:
        """The directory where the run's model is saved."""
        return f"{self.artifact_uri}/model"


class TrackingStore:
    """The four tracking tables, stored under ``folder`` or a scratch directory if none is given.

    Until its first write, a table falls back to the table of the same name in the read-only ``data``
    directory, if one exists. The first write copies those rows. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, data: str | None = None, folder: str | None = None
    ):
        self.spark, self.data = spark, data
        self.folder = storage.qualify_path(
            spark, folder or storage.new_scratch_path(spark, "store")
        )
        self._experiment_ids: dict[str, str] = {}

    def _table(self, name: str, *keys: str) -> VersionedTable:
        table_dir = f"{self.folder}/{name}"
        initial_df = read_optional_table(self.spark, self.data, name)
        return VersionedTable(
            self.spark, table_dir, schemas.TABLES[name], keys, initial_df
        )

    @cached_property
    def runs(self) -> VersionedTable:
        """The run table, with one row per training run."""
        return self._table("experiment_runs", "run_id")

    @cached_property
    def metrics(self) -> VersionedTable:
        """The append-only table of run metric points."""
        return self._table("run_metrics")

    @cached_property
    def versions(self) -> VersionedTable:
        """The table of registered model versions."""
        return self._table("model_versions", "name", "version")

    @cached_property
    def aliases(self) -> VersionedTable:
        """The table that maps aliases to model versions."""
        return self._table("model_aliases", "name", "alias")

    @cached_property
    def imported_weights(self) -> DataFrame | None:
        """The weights of externally trained models, if the data directory has any."""
        return read_optional_table(self.spark, self.data, "model_weights")

    def _experiment_id(self, name: str) -> str:
        if name not in self._experiment_ids:
            experiment_runs = self.runs.read().filter(col("experiment_name") == name)
            existing_row = (
                experiment_runs.select("experiment_id").orderBy("experiment_id").first()
            )
            new_id = str(int(hashlib.sha256(name.encode()).hexdigest()[:15], 16))
            self._experiment_ids[name] = (
                existing_row.experiment_id if existing_row else new_id
            )
        return self._experiment_ids[name]

    def start_run(
        self, experiment_name: str, run_name: str, params: Mapping[str, str]
    ) -> Run:
        """Start a run with its own ID and artifact directory. A new experiment is assigned an ID."""
        run_id = uuid.uuid4().hex
        experiment_id = self._experiment_id(experiment_name)
        artifact_uri = f"{self.folder}/artifacts/{experiment_id}/{run_id}"
        return Run(
            run_id, experiment_id, experiment_name, run_name, artifact_uri, params
        )

    def log(self, runs: Sequence[Run]) -> None:
        """Log runs as finished. Metrics are committed first, so any visible run is complete."""
        end_time = now()
        metric_rows = [
            (run.run_id, metric, float(value), end_time, 0)
            for run in runs
            for metric, value in run.metrics.items()
        ]
        run_rows = [
            (
                run.run_id,
                run.experiment_id,
                run.experiment_name,
                run.name,
                FINISHED,
                ACTIVE,
            )
            + (run.start_time, end_time, run.artifact_uri, dict(run.params), run.tags)
            for run in runs
        ]
        for table, new_rows in ((self.metrics, metric_rows), (self.runs, run_rows)):
            table.write(
                create_local_dataframe(self.spark, new_rows, table.schema).coalesce(1)
            )
