"""Test reading a synthetic on-disk run store that contains deliberately malformed lines."""

import math

import pytest

from botsift.plans import tracking
from botsift.sources.tables import ParquetTableStore
from botsift.sources.tracking import TrackingStore
from tests.support import assert_same_rows, make_timestamp, append_input_files

DONE, OPEN, ORPHAN = "a" * 32, "b" * 32, "c" * 32
NOW = int(make_timestamp(0).timestamp() * 1000)

FILES = {
    "7/meta.yaml": "experiment_id: '7'\nname: 'it''s: new'\n",
    f"7/{DONE}/meta.yaml": (
        f"run_name: 'null'\nstatus: 3\nstart_time: {NOW}\nend_time: {NOW + 60_000}\n"
    ),
    f"7/{DONE}/params/model_params.C": "1.0",
    f"7/{DONE}/tags/notes/long": " two\nlines\n",
    f"7/{DONE}/metrics/val/loss": (
        f"{NOW} 5e-1 0\n{NOW} 0.5 0\n\n{NOW} nan 1\n{NOW} 0.4\n{NOW}  1 2"
    ),
    f"7/{DONE}/outputs/m-1/meta.yaml": "status: 1\n",
    f"8/{OPEN}/meta.yaml": (
        f"status: soon\nstart_time: {10**18}\nend_time: null\n  run_name: inner\n"
    ),
    f"7/{ORPHAN}/params/lost": "1",
    f"7/{ORPHAN}/metrics/lost": f"{NOW} 1 0",
    f".trash/7/{ORPHAN}/meta.yaml": "status: 3\n",
    "7/models/m-1/meta.yaml": "status: 2\n",
    "models/m/version-10/meta.yaml": (
        f"current_stage: None\nrun_id: null\ncreation_timestamp: {NOW}\n"
    ),
    "models/m/version-02/meta.yaml": "current_stage: None\n",
    "models/m/aliases/champion": "10\n",
    "models/m/aliases/Best": " 10",
    "models/m/aliases/dead": "3",
    "models/m/aliases/broken": "ten",
}


@pytest.fixture
def folder(tmp_path):
    for path, content in FILES.items():
        (tmp_path / "runs" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "runs" / path).write_text(content)
    return f"{tmp_path}/runs"


def test_run_store_scan(spark, folder):
    assert_same_rows(
        tracking.run_store_scan(spark, folder),
        [
            (
                "7",
                DONE,
                "it's: new",
                "null",
                3,
                None,
                None,
                make_timestamp(0),
                make_timestamp(1),
                1,
                1,
            ),
            ("8", OPEN, *[None] * 7, 0, 0),
        ],
    )


def test_params_and_tags_are_read_verbatim(spark, folder):
    assert_same_rows(
        tracking.run_store_params(spark, folder).select("kind", "entry", "value"),
        [("param", "model_params.C", "1.0"), ("tag", "notes/long", " two\nlines\n")],
    )


def test_malformed_metric_lines_are_quarantined(spark, folder, tmp_path):
    assert_same_rows(
        tracking.run_store_metrics(spark, folder, f"{tmp_path}/out"),
        [
            (DONE, "val/loss", 0.5, make_timestamp(0), 0),
            (DONE, "val/loss", math.nan, make_timestamp(0), 1),
        ],
    )
    malformed_df = ParquetTableStore(spark, f"{tmp_path}/out").read(
        "malformed_metric_lines"
    )
    assert_same_rows(malformed_df.select("line"), [(f"{NOW} 0.4",), (f"{NOW}  1 2",)])


def test_registry_lists_versions_with_aliases(spark, folder):
    assert_same_rows(
        tracking.run_store_registry(spark, folder),
        [("m", 10, None, "None", None, make_timestamp(0), "Best,champion")],
    )


def test_import_upserts_rows_and_is_idempotent(spark, tmp_path):
    data_dir = append_input_files(
        tmp_path,
        tracking_files=FILES.items(),
        experiment_runs=[
            (
                DONE,
                "7",
                None,
                "stale",
                1,
                "active",
                make_timestamp(0),
                None,
                None,
                {},
                {},
            )
        ],
        run_metrics=[(DONE, "val/loss", math.nan, make_timestamp(0), 1)] * 2,
        model_aliases=[("m", "champion", 1)],
    )
    store_dir = f"{tmp_path}/store"
    assert_same_rows(
        tracking.run_store_import(spark, data_dir, store_dir),
        [
            ("experiment_runs", 1, 1, 1, 2),
            ("run_metrics", 2, 1, 1, 3),
            ("model_versions", 0, 1, 0, 1),
            ("model_aliases", 1, 2, 1, 3),
        ],
    )
    reimport_df = tracking.run_store_import(spark, data_dir, store_dir)
    assert reimport_df.filter("inserted > 0 OR rows_after <> rows_before").isEmpty()
    store = TrackingStore(spark, folder=store_dir)
    finished_run = store.runs.read().filter(f"run_id = '{DONE}'").first()
    assert (finished_run.status, finished_run.params, list(finished_run.tags)) == (
        3,
        {"model_params.C": "1.0"},
        ["notes/long"],
    )
    assert store.aliases.read().filter("alias = 'champion'").first().version == 10
