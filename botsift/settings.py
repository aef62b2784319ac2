"""Training job configuration and shared defaults."""

import itertools
from dataclasses import dataclass

EXPERIMENT = "bot-watch"
DEFAULT_MODEL = "model-logreg"
SEED = 42
BOT_THRESHOLD = 0.5
MODEL_CLASSES = ("logreg", "svc")

NgramRange = tuple[int, int]
UNIGRAMS_AND_BIGRAMS: NgramRange = (1, 2)

# Maximum vocabulary size for broadcasting a stored linear model to executors.
MAX_BROADCAST_TERMS = 2_000_000


def _require_one_of(setting: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise ValueError(f"{setting} must be one of {choices}, not {value!r}")


@dataclass(frozen=True)
class Consensus:
    """Annotator vote and agreement thresholds for accepting a label. Both are inclusive.

    ``missing_votes`` controls how a label source without a vote column is handled: ``"pass"``
    meets any minimum, while ``"one"`` counts as a single vote.
    """

    min_votes: int = 1
    min_agreement: float = 0.8
    missing_votes: str = "pass"

    def __post_init__(self) -> None:
        _require_one_of("missing_votes", self.missing_votes, ("pass", "one"))

    def as_params(self) -> dict[str, str]:
        """Return the settings as run parameters for experiment tracking."""
        return {
            "num_estimates": str(self.min_votes),
            "consent_threshold": str(float(self.min_agreement)),
        }


@dataclass(frozen=True)
class Features:
    """TF-IDF vocabulary settings. Each training task holds all ``max_features`` terms in memory."""

    max_features: int = 40_000
    min_df: int = 2
    ngram_range: NgramRange = UNIGRAMS_AND_BIGRAMS

    def __post_init__(self) -> None:
        if not 1 <= self.ngram_range[0] <= self.ngram_range[1]:
            raise ValueError(
                f"ngram_range must rise from 1 or more, not {self.ngram_range}"
            )
        if self.max_features < 1:
            raise ValueError(
                f"max_features must be at least 1, not {self.max_features}"
            )

    @property
    def ngram_label(self) -> str:
        """The n-gram range as a string, such as ``1-2``."""
        min_n, max_n = self.ngram_range
        return f"{min_n}-{max_n}"

    def as_params(self) -> dict[str, str]:
        """Return the settings as run parameters for experiment tracking."""
        return {
            "data_processing_params.tfidf_max_features": str(self.max_features),
            "data_processing_params.tfidf_min_df": str(self.min_df),
            "data_processing_params.tfidf_ngram": self.ngram_label,
        }


@dataclass(frozen=True)
class Learner:
    """Classifier type and hyperparameters.

    The last three settings apply to ``svc`` only. ``landmarks`` is the maximum number of training
    texts sampled to approximate the RBF kernel (see ``models.kernel``).
    """

    model_class: str = "logreg"
    c: float = 1.0
    max_iter: int = 1000
    class_weight: str = "balanced"
    solver: str = "lbfgs"
    kernel: str = "rbf"
    landmarks: int = 1024
    calibration_folds: int = 5

    def __post_init__(self) -> None:
        _require_one_of("model_class", self.model_class, MODEL_CLASSES)
        _require_one_of("class_weight", self.class_weight, ("balanced", "none"))
        _require_one_of("solver", self.solver, ("lbfgs",))
        _require_one_of("kernel", self.kernel, ("rbf", "linear"))
        if self.c <= 0 or self.landmarks < 1:
            raise ValueError("c and landmarks must be positive")
        if self.calibration_folds < 2:
            raise ValueError("calibration needs at least two folds")

    def as_params(self) -> dict[str, str]:
        """Return the settings as run parameters for experiment tracking."""
        model_params = {"C": float(self.c), "class_weight": self.class_weight}
        if self.model_class == "logreg":
            model_params.update(max_iter=self.max_iter, solver=self.solver)
        else:
            model_params.update(kernel=self.kernel)
        prefixed_params = {
            f"model_params.{name}": str(value) for name, value in model_params.items()
        }
        return {"model_type": self.model_class, **prefixed_params}


@dataclass(frozen=True)
class Cell:
    """One parameter combination in a grid search, numbered from 1."""

    number: int
    consensus: Consensus
    learner: Learner
    features: Features

    @property
    def run_name(self) -> str:
        """The tracking run name, such as ``svc-ne1-ct0.7``."""
        votes = self.consensus.min_votes
        agreement = float(self.consensus.min_agreement)
        return f"{self.learner.model_class}-ne{votes}-ct{agreement}"

    def as_params(self) -> dict[str, str]:
        """Return all run parameters for this combination."""
        return {
            **self.consensus.as_params(),
            **self.learner.as_params(),
            **self.features.as_params(),
            "model_class": self.learner.model_class,
        }


@dataclass(frozen=True)
class Grid:
    """A parameter grid, expanded in field order. Only the first ``limit`` combinations are run."""

    votes: tuple[int, ...] = (1, 2, 3, 4, 5)
    agreements: tuple[float, ...] = (0.5, 0.6, 0.7, 0.8, 0.9)
    model_classes: tuple[str, ...] = MODEL_CLASSES
    limit: int = 10

    def __post_init__(self) -> None:
        for model_class in self.model_classes:
            _require_one_of("model_class", model_class, MODEL_CLASSES)
        if not (
            self.votes and self.agreements and self.model_classes and self.limit > 0
        ):
            raise ValueError("a grid needs at least one cell to run")

    def cells(self, features: Features = Features()) -> list[Cell]:
        """Return every parameter combination, ignoring ``limit``."""
        combinations = itertools.product(
            self.votes, self.agreements, self.model_classes
        )
        return [
            Cell(
                number,
                Consensus(votes, agreement, "one"),
                Learner(model_class),
                features,
            )
            for number, (votes, agreement, model_class) in enumerate(
                combinations, start=1
            )
        ]

    def selected(self, features: Features = Features()) -> list[Cell]:
        """Return the first ``limit`` combinations, which are the ones to run."""
        return self.cells(features)[: self.limit]
