"""Test classification metrics and calibration against their mathematical definitions."""

import math
import random

import numpy as np
import pytest

from botsift.operators import calibration, metrics
from botsift.plans import evaluation, evaluation_sql
from botsift.session import create_local_dataframe
from tests.exact_models import roc_auc
from tests.support import assert_same_rows, run_sql


def make_scores_df(spark, labeled_scores, score_col="is_bot_probability"):
    rows = [("m", score, is_bot, 1 - is_bot) for score, is_bot in labeled_scores]
    return create_local_dataframe(
        spark, rows, f"source string, {score_col} double, bots bigint, humans bigint"
    )


def test_metrics_match_hand_computed_values(spark):
    scores_df = make_scores_df(spark, [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)])
    expected_loss = -(math.log(0.9) + math.log(0.5)) / 2
    assert_same_rows(
        metrics.classification_report(scores_df, []),
        [(4, expected_loss, 0.75, 0.875, 0.8)],
    )


def test_single_class_has_finite_loss_and_zero_auc_and_f1(spark):
    report_df = metrics.classification_report(
        make_scores_df(spark, [(1.0, 1), (0.0, 1)]), ["source"]
    )
    assert_same_rows(report_df, [("m", 2, 26 * math.log(2), 0.5, 0.0, 0.0)])


def test_auc_is_exact_within_and_across_score_ranges(spark):
    rng = random.Random(3)
    scores = [rng.choice([0, 3, 7]) / 10 + rng.randrange(40) / 1e8 for _ in range(600)]
    labeled_scores = [(p, int(rng.random() < p + 0.1)) for p in scores + [1.0] * 9]
    report = metrics.classification_report(
        make_scores_df(spark, labeled_scores), ["source"]
    ).first()
    assert report.roc_auc == pytest.approx(
        roc_auc(*zip(*labeled_scores, strict=True)), abs=1e-12
    )


def test_approximate_auc_refines_when_scores_fall_in_one_bin(spark):
    labeled_scores = [(0.5 + n / 1e8, int(n > 30)) for n in range(100)]
    assert (
        metrics.approximate_roc_auc(make_scores_df(spark, labeled_scores), ["source"])
        .first()
        .approx_roc_auc
        == 1
    )


def test_approximate_auc_job_is_within_tolerance(spark, data):
    exact_metrics = run_sql(data, evaluation_sql.MESSAGE_LEVEL_METRICS).to_pylist()
    estimates = {
        row.source: row for row in evaluation.roc_auc_approx(spark, data).collect()
    }
    assert len(estimates) == len(exact_metrics)
    for expected in exact_metrics:
        estimate = estimates[expected["source"]]
        assert (
            estimate.num_bot_messages + estimate.num_human_messages
            == expected["num_messages"]
        )
        assert estimate.approx_roc_auc == pytest.approx(expected["roc_auc"], abs=0.002)


def test_thresholds_are_inclusive(spark):
    at_thresholds = [(pct / 100, 1) for pct in range(101)]
    below_thresholds = [(math.nextafter(pct / 100, 0), 0) for pct in range(1, 101)]
    metrics_df = metrics.threshold_metrics(
        make_scores_df(spark, at_thresholds + below_thresholds)
    )
    assert_same_rows(
        metrics_df.select("threshold_pct", "tp", "fp"),
        [(n, 101 - n, 100 - n) for n in range(101)],
    )


def assert_stationary(margins, labels, slope, offset):
    num_bots = labels.sum()
    num_humans = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_bots + 1) / (num_bots + 2), 1 / (num_humans + 2)
    )
    residuals = 1 / (1 + np.exp(-slope * margins - offset)) - targets
    assert abs(residuals.mean()) < 1e-9 and abs(
        (residuals * margins).mean()
    ) < 1e-9 * np.ptp(margins)


@pytest.mark.parametrize("scale", [1e-3, 1, 200])
def test_calibration_curve_is_optimal_for_separable_margins(spark, scale):
    margins = np.append(np.linspace(-1, 1, 60), 30) * scale
    labels = (margins > 0.5 * scale).astype(int)
    margins_df = make_scores_df(
        spark, zip(margins.tolist(), labels.tolist(), strict=True), "margin"
    )
    curve = calibration.fit_curves(margins_df, "source")["m"]
    assert_stationary(margins, labels, curve.slope, curve.offset)


def test_constant_margins_give_flat_curve_at_mean_target(spark):
    margins_df = make_scores_df(spark, [(0.3, 1), (0.3, 0), (0.3, 0)], "margin")
    report = calibration.calibration_report(margins_df, "source").first()
    assert (report.slope, report.base_probability) == pytest.approx(
        (0, (2 / 3 + 2 / 4) / 3)
    )


def test_stored_models_are_recalibrated(spark, data):
    scored_pdf = run_sql(data, evaluation_sql.SCORED_TRAINING_SET).to_pandas()
    report = evaluation.sigmoid_calibration(spark, data).collect()
    assert {row.source for row in report} == set(scored_pdf.source)
    for row in report:
        source_pdf = scored_pdf[scored_pdf.source == row.source]
        margins, labels = source_pdf.margin.to_numpy(), source_pdf.is_bot.to_numpy()
        offset = math.log(row.base_probability / (1 - row.base_probability))
        assert_stationary(margins, labels, row.slope, offset)
        losses = [
            np.logaddexp(0, z * (1 - 2 * labels))
            for z in (margins, row.slope * margins + offset)
        ]
        assert [row.logloss_before, row.logloss_after] == pytest.approx(
            np.mean(losses, axis=1)
        )
