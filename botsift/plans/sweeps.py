"""Grid search over label consensus settings and model classes, plus a sweep-to-serving pipeline."""

import hashlib
import logging
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from botsift.models.matrix import TrainingData, prepare_training_data
from botsift.models.store import save_model
from botsift.models.training import fit_model
from botsift.operators import registry, runs
from botsift.operators.labels import has_consensus
from botsift.operators.metrics import METRICS
from botsift.operators.splits import stratified_splits, subset_sizes
from botsift.plans.ingest import open_corpus
from botsift.plans.registry import promote_models
from botsift.plans.training import evaluate_splits
from botsift.session import map_concurrently, create_local_dataframe
from botsift.settings import EXPERIMENT, Cell, Consensus, Features, Grid
from botsift.sources.corpus import Corpus, TableCorpus
from botsift.sources.tables import ParquetTableStore
from botsift.sources.tracking import TrackingStore
from botsift.storage import materialize
from botsift.streaming.answers import read_versioned_predictions, start_predictions
from botsift.streaming.running import StreamOptions, resolve_output_dir

logger = logging.getLogger(__name__)

_CELL_TAG = "sweep.cell"
_KEY_TAG = "sweep.cell_key"


def _least_strict_consensus(cells: Sequence[Cell]) -> Consensus:
    return Consensus(
        min(cell.consensus.min_votes for cell in cells),
        min(cell.consensus.min_agreement for cell in cells),
        cells[0].consensus.missing_votes,
    )


def _distinct_consensus_settings(cells: Sequence[Cell]) -> list[Consensus]:
    return list(dict.fromkeys(cell.consensus for cell in cells))


def sweep_grid(spark: SparkSession, data: str, grid: Grid = Grid()) -> DataFrame:
    """Return every grid cell with its training row count after consensus filtering."""
    cells = grid.cells()
    settings = _distinct_consensus_settings(cells)
    examples = TableCorpus(spark, data).examples(_least_strict_consensus(cells))
    sizes = subset_sizes(examples, [has_consensus(setting) for setting in settings])
    cells_df = create_local_dataframe(
        spark,
        [
            (settings.index(cell.consensus), cell.number, cell.consensus.min_votes)
            + (cell.consensus.min_agreement, cell.learner.model_class, cell.run_name)
            for cell in cells
        ],
        "place int, cell int, num_estimates int, consent_threshold double, "
        "model_class string, run_name string",
    )
    flagged_df = cells_df.withColumn("selected", col("cell") <= grid.limit)
    return flagged_df.join(sizes, "place").drop("place", "val_fraction")


def log_planned_runs(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    grid: Grid = Grid(),
    experiment: str = EXPERIMENT,
) -> DataFrame:
    """Dry-run the sweep: log each selected cell's params and split sizes without training.

    Return the entries of the new runs, read back from the run tables.
    """
    tracking = TrackingStore(spark, data, store)
    sizes = {
        row.cell: row
        for row in sweep_grid(spark, data, grid).filter("selected").collect()
    }
    planned_runs = []
    for cell in grid.selected():
        run = tracking.start_run(experiment, cell.run_name, cell.as_params())
        size = sizes[cell.number]
        run.metrics = {
            "train_num_dialogs": size.train_rows,
            "val_num_dialogs": size.val_rows,
        }
        planned_runs.append(run)
    tracking.log(planned_runs)
    is_new = col("run_id").isin([run.run_id for run in planned_runs])
    return runs.run_entries(
        tracking.runs.read().filter(is_new), tracking.metrics.read()
    )


class _Sweep:
    """A named, resumable sweep over grid cells, with progress recorded in a tracking store."""

    def __init__(
        self,
        corpus: Corpus,
        tracking: TrackingStore,
        cells: Sequence[Cell],
        experiment: str,
        name: str,
    ):
        self.tracking = tracking
        self.experiment = experiment
        self.name = name
        self.cells = cells
        self.corpus = corpus
        self._input = corpus.fingerprint()
        self._logging = threading.Lock()

    def _key(self, cell: Cell) -> str:
        key_parts = (
            self.experiment,
            self.name,
            self._input,
            sorted(cell.as_params().items()),
        )
        return hashlib.sha256(repr(key_parts).encode()).hexdigest()

    def _finished_runs(self) -> DataFrame:
        in_sweep = col("tags")[_KEY_TAG].isin([self._key(cell) for cell in self.cells])
        return self.tracking.runs.read().filter(
            in_sweep & (col("lifecycle_stage") == runs.ACTIVE)
        )

    def _run_cell(self, cell: Cell, training: TrainingData, split: str) -> None:
        run = self.tracking.start_run(self.experiment, cell.run_name, cell.as_params())
        model = fit_model(training, cell.learner)
        run.metrics = evaluate_splits(training, model, split)
        run.tags = {
            "sweep.name": self.name,
            _CELL_TAG: str(cell.number),
            _KEY_TAG: self._key(cell),
        }
        save_model(self.tracking.spark, model, run.model_folder)
        with self._logging:
            self.tracking.log([run])

    def fit_pending(self) -> None:
        """Fit, evaluate, save and log cells with no finished run, using a shared term matrix."""
        done = {
            key
            for (key,) in self._finished_runs().select(col("tags")[_KEY_TAG]).collect()
        }
        pending = [cell for cell in self.cells if self._key(cell) not in done]
        logger.info(
            "sweep %s: %d cells done earlier, %d to fit",
            self.name,
            len(done),
            len(pending),
        )
        if not pending:
            return
        split_cols = {
            setting: f"split_{i}"
            for i, setting in enumerate(_distinct_consensus_settings(pending))
        }
        subsets = {
            split: has_consensus(setting) for setting, split in split_cols.items()
        }
        examples = materialize(
            self.corpus.examples(_least_strict_consensus(self.cells)), "examples"
        )
        examples = stratified_splits(examples, subsets, self.corpus.keys)
        examples = materialize(
            examples.select(*self.corpus.keys, "is_bot", *subsets), "splits"
        )
        selections = [(col(split) == "train", pending[0].features) for split in subsets]
        datasets = prepare_training_data(self.corpus, examples, selections)
        data_by_consensus = dict(zip(split_cols, datasets, strict=True))

        def run_cell(cell: Cell) -> None:
            self._run_cell(
                cell, data_by_consensus[cell.consensus], split_cols[cell.consensus]
            )

        map_concurrently(self.tracking.spark, run_cell, pending)

    def register(self) -> None:
        """Register a model version for each finished run that lacks one, in cell order."""
        versions = self.tracking.versions.read()
        cell_number = col("tags")[_CELL_TAG].cast("int")
        models = registry.unregistered_models(
            self._finished_runs(), versions, cell_number
        )
        self.tracking.versions.write(
            registry.next_versions(models, versions, len(self.cells))
        )

    def report(self) -> DataFrame:
        """Return one row per cell with its model version and ten logged metrics."""
        size_metrics = [f"{split}_{METRICS[0]}" for split in ("train", "val")]
        quality_metrics = [
            f"{split}_{m}" for split in ("train", "val") for m in METRICS[1:]
        ]
        registered = registry.with_versions(
            self._finished_runs(), self.tracking.versions.read()
        )
        return (
            registered.join(self.tracking.metrics.read(), "run_id")
            .groupBy("run_name", "model_name", "version")
            .pivot("metric", size_metrics + quality_metrics)
            .max("value")
            .withColumns(
                {metric: col(metric).cast("bigint") for metric in size_metrics}
            )
        )


def run_sweep(
    corpus: Corpus,
    tracking: TrackingStore,
    cells: Sequence[Cell],
    experiment: str,
    name: str,
) -> DataFrame:
    """Fit, log and register a model for each cell, and return a metrics report.

    Each cell is logged as soon as it finishes, so rerunning with the same ``name`` and store skips
    completed cells. Changing the name, messages or labels restarts the sweep from scratch.
    """
    sweep = _Sweep(corpus, tracking, cells, experiment, name)
    sweep.fit_pending()
    sweep.register()
    return sweep.report()


def sweep_run(
    spark: SparkSession,
    data: str,
    store: str | None = None,
    grid: Grid = Grid(),
    features: Features = Features(),
    experiment: str = EXPERIMENT,
    name: str = "sweep",
    source: str = "tables",
) -> DataFrame:
    """Filter labels, split, fit, evaluate, log and register for each selected grid cell.

    Rerunning with the same ``store``, ``name`` and input resumes the sweep. ``source`` is 'tables',
    'bundles' or 'snapshot'.
    """
    tracking = TrackingStore(spark, data, store)
    corpus = open_corpus(
        source, data, ParquetTableStore(spark, f"{tracking.folder}/sweeps/{name}")
    )
    return run_sweep(corpus, tracking, grid.selected(features), experiment, name)


def sweep_promote_serve(
    spark: SparkSession,
    data: str,
    out: str | None = None,
    grid: Grid = Grid(),
    options: StreamOptions = StreamOptions(),
) -> DataFrame:
    """Sweep, promote, resolve and serve models using a dedicated registry in ``out/store``.

    Return a prediction for every valid request, with the model version that produced it.
    """
    out = resolve_output_dir(spark, out)
    tracking = TrackingStore(spark, folder=f"{out}/store")
    run_sweep(TableCorpus(spark, data), tracking, grid.selected(), EXPERIMENT, "cycle")
    promote_models(spark, None, tracking.folder)
    requests = options.read(spark, data, "incoming_messages")
    start_predictions(requests, tracking, out, options=options).awaitTermination()
    return read_versioned_predictions(spark, out)
