"""Tests for run ranking and model promotion, registration and resolution on synthetic data."""

import math

import pytest

from botsift.errors import ModelUnavailableError, UnknownExperimentError
from botsift.models.serving import load_alias, load_source
from botsift.plans import registry, tracking
from botsift.sources.tracking import TrackingStore
from tests.support import (
    assert_same_rows,
    make_timestamp,
    append_input_files,
    collect_sorted_rows,
)


def make_run_row(run_id, model_class="a", start=0, end=1, status=3, stage="active"):
    params = {"model_class": model_class} if model_class else {}
    times = make_timestamp(start), None if end is None else make_timestamp(end)
    return run_id, "1", "bot-watch", None, status, stage, *times, None, params, {}


def loss(run_id, value, step=0, minute=0):
    return run_id, "val_logloss", value, make_timestamp(minute), step


def version(name, number, run_id=None, stage="None"):
    return name, number, run_id, stage, f"models:/{name}-{number}", make_timestamp(0)


def test_latest_metric_is_selected_by_step_then_time_then_value(spark, tmp_path):
    points = [loss("r", 0.1, 0, 9), loss("r", 0.9, 1, 1), *[loss("r", 0.5, 1, 2)] * 2]
    points += [loss("nan", 7.0), loss("nan", math.nan), loss("nan", math.nan)]
    latest = tracking.latest_run_metrics(
        spark, append_input_files(tmp_path, run_metrics=points)
    )
    assert_same_rows(
        latest.select("run_id", "value", "num_points"),
        [("r", 0.5, 3), ("nan", math.nan, 2)],
    )


def test_leaderboard_ranks_numbers_before_nan_before_null(spark, tmp_path):
    runs = [
        make_run_row("none"),
        make_run_row("nan"),
        make_run_row("old"),
        make_run_row("new", start=5),
        make_run_row("gone", stage="deleted"),
    ]
    points = [
        loss("nan", math.nan),
        loss("old", 0.4),
        loss("new", 0.4),
        loss("gone", 0.1),
    ]
    ranked = tracking.run_leaderboard(
        spark, append_input_files(tmp_path, experiment_runs=runs, run_metrics=points)
    )
    assert [row.run_id for row in ranked.orderBy("place").collect()] == [
        "new",
        "old",
        "nan",
        "none",
    ]


@pytest.fixture
def contest(tmp_path):
    tied_runs = [make_run_row(f"a{n}", start=n) for n in range(1, 11)]
    return append_input_files(
        tmp_path,
        experiment_runs=[
            *tied_runs,
            make_run_row("alone", "b"),
            make_run_row("c1", "c"),
            make_run_row("c2", "c"),
        ],
        run_metrics=[loss(f"a{n}", 0.5) for n in range(1, 11)],
        model_versions=[version("model-a", n, f"a{n}") for n in range(1, 11)]
        + [version("model-c", 1, "c1")],
        model_aliases=[
            ("model-a", "champion", 1),
            ("model-a", "mine", 2),
            ("model-c", "champion", 9),
        ],
    )


def test_promotion_changes_both_aliases_or_neither(spark, contest, tmp_path):
    store = f"{tmp_path}/store"
    for _ in range(2):
        assert_same_rows(
            registry.promote_models(spark, contest, store),
            [
                ("model-a", "a10", "a9", "promoted", 10, 9),
                ("model-b", "alone", None, "too_few_runs", None, None),
                ("model-c", "c1", "c2", "no_version", 9, None),
            ],
        )
    aliases = collect_sorted_rows(TrackingStore(spark, folder=store).aliases.read())
    assert len(aliases) == 4 and ("model-a", "mine", 2) in aliases


def test_unknown_experiment_raises(spark, contest):
    with pytest.raises(UnknownExperimentError):
        registry.promote_models(spark, contest, experiment="typo")


def test_registration_increments_max_version_and_is_idempotent(spark, tmp_path):
    runs = [
        make_run_row("open", end=None),
        make_run_row("late", end=9),
        make_run_row("early"),
        make_run_row("has"),
        make_run_row("bad", status=4),
    ]
    data = append_input_files(
        tmp_path,
        experiment_runs=[*runs, make_run_row("single", None)],
        model_versions=[version("model-a", 9, "has"), version("other", 1, "early")],
    )
    new_versions = registry.register_versions(spark, data, f"{tmp_path}/store")
    assert_same_rows(
        new_versions.select("name", "version", "run_id"),
        [("model-a", 10, "early"), ("model-a", 11, "late"), ("model-a", 12, "open")]
        + [("model", 1, "single")],
    )
    assert registry.register_versions(spark, data, f"{tmp_path}/store").isEmpty()


@pytest.fixture
def five_ways(tmp_path):
    """Create a registry with one model for each version resolution rule."""
    names = ["champion", "production", "challenger", "stage", "latest"]
    versions = [version(name, number) for name in names for number in (1, 2, 3, 10)]
    versions += [version(name, 4, stage="Production") for name in names[:4]] + [
        version("stage", 11)
    ]
    aliases = [
        (name, alias, 1 + n)
        for n, alias in enumerate(names[:3])
        for name in names[: n + 1]
    ]
    aliases += [
        ("production", "champion", 99),
        ("latest", "Champion", 1),
        ("gone", "champion", 50),
    ]
    weights = [("models:/champion-1", "hi", 1.0, 1.0)]
    return append_input_files(
        tmp_path, model_versions=versions, model_aliases=aliases, model_weights=weights
    )


def test_version_resolution_follows_rule_precedence(spark, five_ways):
    resolved = registry.resolve_model_versions(spark, five_ways).filter(
        "name = chosen_by"
    )
    assert_same_rows(
        resolved.select("name", "version", "serving_rank"),
        [("champion", 1, 1), ("stage", 4, 2), ("challenger", 3, 3), ("latest", 10, 4)]
        + [("production", 2, 5)],
    )


def test_ensure_champion_is_idempotent(spark, five_ways, tmp_path):
    first = registry.ensure_champion(spark, five_ways, f"{tmp_path}/store")
    assert_same_rows(
        first.filter("changed").select("name", "version"),
        [("production", 2), ("challenger", 3), ("stage", 4), ("latest", 10)],
    )
    second = registry.ensure_champion(spark, five_ways, f"{tmp_path}/store")
    assert_same_rows(
        second.filter("NOT changed").drop("changed"), first.drop("changed")
    )


def test_service_startup_resolves_model_and_sets_champion(spark, five_ways, tmp_path):
    def start(**options):
        return registry.load_serving_model(
            spark, five_ways, f"{tmp_path}/store", **options
        ).first()

    assert start() == ("champion", 1, "champion", "models:/champion/1", False, 1, 0.0)
    assert not start(name="stage", set_champion=False).champion_set
    assert start(name="stage") == (
        "stage",
        4,
        "stage",
        "models:/stage/4",
        True,
        None,
        None,
    )
    assert start(name="stage").chosen_by == "champion"
    with pytest.raises(ModelUnavailableError):
        start(name="gone")


@pytest.mark.parametrize(
    ("name", "alias"), [("production", "champion"), ("champion", "challenger")]
)
def test_dangling_alias_or_missing_weights_raises(spark, five_ways, name, alias):
    with pytest.raises(ModelUnavailableError):
        load_alias(TrackingStore(spark, five_ways), name, alias)


@pytest.mark.parametrize(
    "source", ["models:/m-1", "elsewhere://bucket/model", "a:b", "no/folder"]
)
def test_unreadable_source_raises_model_unavailable(spark, source):
    with pytest.raises(ModelUnavailableError):
        load_source(TrackingStore(spark), source)
