"""Resolve, load and register model versions in the model registry."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from botsift.errors import ModelUnavailableError
from botsift.models.classifier import Model
from botsift.models.store import load_model
from botsift.operators import registry
from botsift.session import create_local_dataframe
from botsift.settings import DEFAULT_MODEL
from botsift.sources.tracking import TrackingStore

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ServedModel:
    """A registry version, how it was selected, and either its model or a ``failure`` message."""

    name: str | None
    version: int | None
    model: Model | None
    chosen_by: str | None = None
    failure: str | None = None


def _require_row(candidates: DataFrame, description: str) -> Row:
    row = candidates.first()
    if row is None:
        raise ModelUnavailableError(f"the registry has no {description}")
    return row


def load_source(store: TrackingStore, source: str) -> Model:
    """Load the model for ``source`` from the imported weights, falling back to its folder."""
    return load_model(store.spark, source, store.imported_weights)


def _load_served_model(
    store: TrackingStore, version: Row, chosen_by: str | None = None
) -> ServedModel:
    return ServedModel(
        version.name, version.version, load_source(store, version.source), chosen_by
    )


def load_version(store: TrackingStore, name: str, version: int) -> ServedModel:
    """Load a model by name and version number."""
    matching = store.versions.read().filter(
        (col("name") == name) & (col("version") == version)
    )
    return _load_served_model(
        store, _require_row(matching, f"version {version} of {name}")
    )


def _aliased_version(store: TrackingStore, name: str, alias: str) -> Row:
    alias_df = store.aliases.read().filter(
        (col("name") == name) & (col("alias") == alias)
    )
    matching = store.versions.read().join(alias_df, ["name", "version"])
    return _require_row(matching, f"live alias {alias} of {name}")


def load_alias(
    store: TrackingStore, name: str = DEFAULT_MODEL, alias: str = registry.CHAMPION
) -> ServedModel:
    """Load the model version that an alias points to."""
    return _load_served_model(store, _aliased_version(store, name, alias), alias)


def choose_serving_version(store: TrackingStore, name: str | None = None) -> Row:
    """Return the top-priority row of ``registry.resolve_versions``, optionally filtered by name."""
    resolved = registry.resolve_versions(store.versions.read(), store.aliases.read())
    if name:
        resolved = resolved.filter(col("name") == name)
    return _require_row(
        resolved.orderBy("priority", "name"), f"version of {name or 'any model'}"
    )


def load_serving(store: TrackingStore, name: str | None = None) -> ServedModel:
    """Load the version that a service would use at startup, without modifying the registry."""
    selected = choose_serving_version(store, name)
    return _load_served_model(store, selected, selected.chosen_by)


def start_serving(
    store: TrackingStore,
    name: str | None = None,
    alias: str | None = None,
    set_champion: bool = True,
    fallback: bool = True,
) -> ServedModel:
    """Select a version at service startup, promote it to champion if needed, and load it.

    The champion alias is written first, so a restart serves the same version even if loading
    failed. With ``fallback``, a failure is reported in the result instead of being raised. An
    explicit ``alias`` is served without promotion.
    """
    served = ServedModel(None, None, None)
    try:
        if alias:
            selected = _aliased_version(store, name or DEFAULT_MODEL, alias)
        else:
            selected = choose_serving_version(store, name)
            if set_champion and selected.chosen_by != registry.CHAMPION:
                set_alias(store, selected.name, registry.CHAMPION, selected.version)
        served = ServedModel(
            selected.name, selected.version, None, alias or selected.chosen_by
        )
        served = _load_served_model(store, selected, served.chosen_by)
    except ModelUnavailableError as error:
        if not fallback:
            raise
        logger.warning("serving without a model: %s", error)
        return replace(served, failure=str(error))
    logger.info("serving version %d of %s", served.version, served.name)
    return served


def set_alias(store: TrackingStore, name: str, alias: str, version: int) -> None:
    """Point an alias at a version."""
    store.aliases.write(
        create_local_dataframe(
            store.spark, [(name, alias, version)], store.aliases.schema
        )
    )


def register_model(
    store: TrackingStore, name: str, source: str, run_id: str | None = None
) -> int:
    """Register a saved model as the next version of ``name``, and return that version."""
    schema = "name string, run_id string, source string, turn int"
    model_df = create_local_dataframe(store.spark, [(name, run_id, source, 1)], schema)
    new_version = registry.next_versions(
        model_df, store.versions.read(), num_models=1
    ).toArrow()
    store.versions.write(store.spark.createDataFrame(new_version))
    return new_version["version"][0].as_py()
