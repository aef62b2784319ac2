"""Tests for the CLI, including an end-to-end workflow."""

import pytest

from botsift import cli
from botsift.sources.tracking import TrackingStore


def test_every_job_has_a_command_with_help(capsys):
    parser = cli.build_parser()
    for name in cli.jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: botsift {name}" in capsys.readouterr().out


def test_settings_are_exposed_as_cli_options():
    options = cli.build_parser().parse_args(
        "sweep-run --data d --votes 2 3 --ngram-range 1-3 --model-classes svc".split()
    )
    assert (options.votes, options.ngram_range, options.limit) == ([2, 3], (1, 3), 10)


def test_load_snapshot_analyze_train_and_serve(spark, small_data, tmp_path):
    lake, snapshot, store = (tmp_path / name for name in ("lake", "snapshot", "store"))
    for command in (
        f"dataset-load --data {small_data} --out {lake} --target objects",
        f"snapshot-from-objects --data {lake} --out {snapshot}",
        f"analyze --messages-path {snapshot}/train.parquet --labels-path {snapshot}/ytrain.parquet"
        f" --result-path {tmp_path}/summary",
        f"fit-predict --data {snapshot} --source snapshot --store {store} --c 2 --max-features 50",
        f"load-serving-model --store {store} --save {tmp_path}/served",
    ):
        cli.main(command.split())
    assert spark.read.parquet(f"{tmp_path}/summary").first().num_dialogs > 0
    serving_model = spark.read.parquet(f"{tmp_path}/served").first()
    assert (
        serving_model.model_uri,
        serving_model.champion_set,
        serving_model.num_terms,
    ) == (
        "models:/model/1",
        True,
        50,
    )
    (run,) = TrackingStore(spark, folder=str(store)).runs.read().collect()
    assert run.params["model_params.C"] == "2.0"


def test_expected_error_exits_with_short_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="promote-models: no run belongs"):
        cli.main(["promote-models", "--store", str(tmp_path)])
