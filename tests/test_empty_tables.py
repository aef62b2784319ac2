"""Tests that jobs return a result or raise an expected error on empty inputs."""

import pytest

from botsift import cli
from botsift.errors import UnknownExperimentError, UntrainableError
from botsift.schemas import TABLES
from tests.support import append_input_files, read_sample_table

MODEL_TABLES = ("model_versions", "model_aliases", "model_weights")
JOBS_REQUIRING_EXTRA_ARGS = (
    "analyze",
    "dataset-roundtrip",
    "dataset-load-sql",
    "dataset-load-documents",
    "snapshot-from-sql",
    "snapshot-from-documents",
)
JOBS_REQUIRING_VOCABULARY = (
    "vocabulary",
    "tfidf",
    "tfidf-requests",
    "sweep-run",
    "sweep-promote-serve",
)
MODEL_TABLE_ONLY_JOBS = ("latest-versions", "resolve-model-versions", "ensure-champion")

EXPECTED_ERRORS = {"promote-models": UnknownExperimentError} | {
    name: UntrainableError
    for name, job in cli.jobs().items()
    if job.__module__.endswith(".training") or name in JOBS_REQUIRING_VOCABULARY
}

EMPTY_INPUT_ROW_COUNTS = {
    "dataset-load": 15,
    "snapshot-from-objects": 5,
    "snapshot-from-collections": 5,
    "corpus-summary": 1,
    "corpus-summary-by-length": 6,
    "bundle-corpus-summary": 1,
    "split-plan": 1,
    "sweep-grid": 50,
    "log-planned-runs": 125,
    "threshold-metrics": 101,
    "roc-auc-approx": 4,
    "run-store-import": 4,
    "load-serving-model": 1,
}


@pytest.fixture(scope="module")
def empty(small_data, tmp_path_factory):
    tables = {
        name: read_sample_table(small_data, name) if name in MODEL_TABLES else []
        for name in TABLES
    }
    return append_input_files(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in cli.jobs()
        if name not in JOBS_REQUIRING_EXTRA_ARGS + MODEL_TABLE_ONLY_JOBS
    ],
)
def test_job_on_empty_tables(spark, empty, name):
    job = cli.jobs()[name]
    if name in EXPECTED_ERRORS:
        with pytest.raises(EXPECTED_ERRORS[name]):
            job(spark, empty)
    else:
        assert job(spark, empty).toArrow().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
