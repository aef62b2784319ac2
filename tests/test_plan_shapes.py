"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from botsift.plans import (
    analysis,
    evaluation,
    ingest,
    preparation,
    scoring,
    tracking,
    traffic,
)

PYTHON_OPERATOR_PATTERN = "(?:ArrowEvalPython|BatchEvalPython|MapInArrow)"


@pytest.fixture
def plan_of(spark, small_data, capsys):
    """Yield a function that returns a job's physical plan with auto broadcast joins disabled."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    yield explain
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def count_plan_operators(plan: str, operator_pattern: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_pattern}\b", plan, re.MULTILINE))


def test_dialog_stats_avoids_joins_pushes_down_filter_and_prunes_columns(plan_of):
    plan = plan_of(analysis.dialog_stats)
    assert "Join" not in plan and count_plan_operators(plan, "Exchange") == 2
    assert "EqualTo(dataset,train)" in plan
    assert (
        "struct<dialog_id:string,dataset:string,participant_index:string,text:string>"
        in plan
    )


def test_documents_are_scored_with_one_shuffle_and_one_python_operator(plan_of):
    plan = plan_of(scoring.predict_proba)
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, PYTHON_OPERATOR_PATTERN),
    ) == (1, 1)


@pytest.mark.parametrize("job", [traffic.prediction_records, ingest.dialog_json_scan])
def test_map_only_jobs_parse_once_and_do_not_shuffle(plan_of, job):
    plan = plan_of(job)
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, PYTHON_OPERATOR_PATTERN),
    ) == (0, 1)
    assert plan.count("from_json(") == 1


def test_csv_scan_has_no_python_operator_or_shuffle(plan_of):
    plan = plan_of(ingest.csv_scan)
    assert (
        count_plan_operators(plan, "Exchange"),
        count_plan_operators(plan, PYTHON_OPERATOR_PATTERN),
    ) == (0, 0)


@pytest.mark.parametrize("job", [preparation.training_set, preparation.scoring_set])
def test_participants_are_filtered_before_text_aggregation(plan_of, job):
    details = plan_of(job).partition("\n\n")[2]
    assert details.index("Join") < details.index("collect_list")


def test_leaderboard_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 20, Partial" in plan_of(tracking.run_leaderboard)


@pytest.mark.parametrize(
    "job",
    [
        evaluation.evaluation_report,
        analysis.corpus_summary_by_length,
        traffic.context_scores,
    ],
)
def test_no_cross_join_single_partition_or_row_at_a_time_udf(plan_of, job):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython", plan_of(job)
    )
