"""Save models as plain Parquet, and load them from folders or from a weights table."""

import numpy as np
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, when

from botsift import settings, storage
from botsift.errors import ModelUnavailableError
from botsift.functions.numeric import total
from botsift.functions.sparse import SparseRows
from botsift.functions.text import TOKEN_PATTERN
from botsift.models.classifier import Classifier, Model, OversizedModel
from botsift.models.kernel import RadialKernel
from botsift.schemas import INTERCEPT
from botsift.session import create_local_dataframe

_MAX_MODELS_IN_MEMORY = 32

WEIGHTS_SCHEMA = "term string, idf double, coef double"
_SETTINGS_SCHEMA = (
    "token_pattern string, ngram_range array<int>, kernel struct<gamma: double, "
    "rows: array<int>, columns: array<int>, values: array<double>, coef: array<double>>"
)


def _kernel_record(model: Model) -> dict | None:
    if model.kernel is None:
        return None
    return {
        "gamma": model.kernel.gamma,
        "rows": model.kernel.landmarks.rows,
        "columns": model.kernel.landmarks.columns,
        "values": model.kernel.landmarks.values,
        "coef": model.kernel_coef,
    }


def _kernel_fields(record: Row | None) -> dict:
    if record is None:
        return {}
    coo_arrays = (
        np.int64(record.rows),
        np.int32(record.columns),
        np.float64(record.values),
    )
    kernel = RadialKernel(record.gamma, SparseRows(len(record.coef) - 1, *coo_arrays))
    return {"kernel": kernel, "kernel_coef": np.array(record.coef)}


def save_model(spark: SparkSession, model: Model, folder: str) -> None:
    """Write a model to a new folder as a ``weights`` table and a single-row ``settings`` table."""
    if isinstance(model, Classifier):
        weights = spark.createDataFrame(model.to_weights()).coalesce(1)
    else:
        weights = model.weights
    weights.write.parquet(f"{folder}/weights")
    row = (TOKEN_PATTERN, model.ngram_range, _kernel_record(model))
    create_local_dataframe(spark, [row], _SETTINGS_SCHEMA).write.parquet(
        f"{folder}/settings"
    )


def model_from_weights(
    weights: DataFrame,
    ngram_range: settings.NgramRange = settings.UNIGRAMS_AND_BIGRAMS,
    **kernel_fields,
) -> Model | None:
    """Build a model from its weight rows, or return None if there are none.

    A model within ``MAX_BROADCAST_TERMS`` is collected to the driver. A larger one stays
    distributed unless it has a kernel, which needs all terms in memory, as it did during training.
    """
    max_rows = settings.MAX_BROADCAST_TERMS + 1
    weights = weights.select("term", "idf", "coef")
    collected = (weights if kernel_fields else weights.limit(max_rows + 1)).toArrow()
    if collected.num_rows == 0:
        return None
    if any(column.null_count for column in collected.columns):
        raise ModelUnavailableError("the weights lack terms or numbers")
    if kernel_fields or collected.num_rows <= max_rows:
        return Classifier.from_weights(
            collected, ngram_range=ngram_range, **kernel_fields
        )
    is_intercept = col("term") == INTERCEPT
    summary = weights.agg(
        count_if(~is_intercept), total(when(is_intercept, col("coef")))
    )
    return OversizedModel(weights, *summary.first(), ngram_range)


def all_models_if_small(weights: DataFrame) -> dict[str, Classifier] | None:
    """Return one model per ``source``, or None if the table exceeds the term or model limit."""
    collected = weights.limit(settings.MAX_BROADCAST_TERMS + 1).toArrow()
    sources = pc.unique(collected["source"]).to_pylist()
    if (
        collected.num_rows > settings.MAX_BROADCAST_TERMS
        or len(sources) > _MAX_MODELS_IN_MEMORY
    ):
        return None
    return {
        source: Classifier.from_weights(collected.filter(pc.field("source") == source))
        for source in sources
    }


def _read_model(spark: SparkSession, folder: str) -> Model | None:
    if not all(
        storage.exists(spark, f"{folder}/{table}") for table in ("settings", "weights")
    ):
        return None
    config = spark.read.schema(_SETTINGS_SCHEMA).parquet(f"{folder}/settings").first()
    if (
        config is None
        or config.token_pattern != TOKEN_PATTERN
        or None in tuple(config.kernel or ())
    ):
        raise ModelUnavailableError(
            f"the settings in {folder} are incomplete or of another kind"
        )
    weights = spark.read.schema(WEIGHTS_SCHEMA).parquet(f"{folder}/weights")
    return model_from_weights(
        weights, tuple(config.ngram_range), **_kernel_fields(config.kernel)
    )


def load_model(
    spark: SparkSession, source: str, imported: DataFrame | None = None
) -> Model:
    """Load a model from the ``imported`` weights table, falling back to its ``save_model`` folder.

    Raises ``ModelUnavailableError`` if the weights are missing, empty or unreadable.
    """
    try:
        source_weights = (
            None if imported is None else imported.filter(col("source") == source)
        )
        model = None if source_weights is None else model_from_weights(source_weights)
        model = model or _read_model(spark, source)
    except (Py4JJavaError, PySparkException) as error:
        raise ModelUnavailableError(
            f"the weights of {source} cannot be read"
        ) from error
    if model is None:
        raise ModelUnavailableError(f"no weights can be found for {source}")
    return model
