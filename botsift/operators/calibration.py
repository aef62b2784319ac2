"""Sigmoid calibration: map a classifier's margin to a probability (Platt, 1999)."""

import math
from dataclasses import dataclass
from itertools import groupby, islice

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    greatest,
    lit,
    log1p,
    map_from_arrays,
    rint,
    try_divide,
)

from botsift.errors import BotsiftError
from botsift.functions.numeric import sigmoid
from botsift.operators.metrics import log_loss_sum
from botsift.session import create_local_dataframe

# Number of curves whose parameters are inlined in one query, so they share each pass over the rows.
_CURVES_PER_BATCH = 200
_NUM_BINS = 2_048
_MAX_PASSES = 100
_MARGIN_TOLERANCE = 1e-12
_STEP_TOLERANCE = 1e-5


@dataclass(frozen=True)
class CalibrationCurve:
    """Maps a margin to log-odds as ``slope * margin + offset``."""

    slope: float
    offset: float


def _newton_terms(loss, error, curvature, x) -> dict:
    """Return each row's contribution to the loss, gradient and Hessian, as columns or arrays."""
    gradient = {"g0": error, "g1": error * x}
    return {
        "loss": loss,
        **gradient,
        "h0": curvature,
        "h1": curvature * x,
        "h2": curvature * x * x,
    }


class _NewtonSolver:
    """Newton's method for one curve, halving any step that increases the loss."""

    def __init__(self, summary: Row):
        self.bot_target = (summary.bots + 1) / (summary.bots + 2)
        self.human_target = 1 / (summary.humans + 2)
        expected_bots = (
            summary.bots * self.bot_target + summary.humans * self.human_target
        )
        base_rate = expected_bots / (summary.bots + summary.humans)
        # The solver works on margins that are mean-centred and scaled to a unit range.
        self.centre = summary.centre
        self.width = max(summary.width, _MARGIN_TOLERANCE)
        self.done = summary.width <= _MARGIN_TOLERANCE
        self.point = self.best_point = np.array(
            [0.0, math.log(base_rate / (1 - base_rate))]
        )
        self.best_loss = math.inf

    def parameters(self) -> list[float]:
        """Return the parameters that ``_derivatives`` needs to evaluate the current point."""
        slope, offset = self.point.tolist()
        return [
            slope,
            offset,
            self.centre,
            self.width,
            self.bot_target,
            self.human_target,
        ]

    def advance(self, sums: Row) -> None:
        """Take a Newton step or backtrack, given the current loss, gradient and Hessian."""
        if sums.loss > self.best_loss * (1 + 1e-12):
            self.point = (self.point + self.best_point) / 2
            return
        self.best_point, self.best_loss = self.point, sums.loss
        hessian = np.array([[sums.h2, sums.h1], [sums.h1, sums.h0]]) + 1e-12 * np.eye(2)
        step = np.linalg.solve(hessian, [sums.g1, sums.g0])
        self.point = self.point - step
        self.done = np.abs(step).max() < _STEP_TOLERANCE

    def start_from(self, bins: list[Row]) -> None:
        """Warm-start the solver near the optimum by fitting a histogram of the margins."""
        margins, bots, humans = np.array(
            [(row.margin, row.bots, row.humans) for row in bins]
        ).T
        x = (margins - self.centre) / self.width
        count = bots + humans
        target = bots * self.bot_target + humans * self.human_target
        for _ in range(_MAX_PASSES):
            z = self.point[0] * x + self.point[1]
            softplus = np.logaddexp(0, z)
            error = count * np.exp(z - softplus) - target
            curvature = count * np.exp(z - 2 * softplus)
            terms = _newton_terms(count * softplus - target * z, error, curvature, x)
            self.advance(Row(**{name: term.sum() for name, term in terms.items()}))
            if self.done:
                break
        self.best_loss, self.done = math.inf, False

    def curve(self) -> CalibrationCurve:
        """Return the current solution as a curve over the unscaled margins."""
        slope = float(self.point[0] / self.width)
        return CalibrationCurve(slope, float(self.point[1] - slope * self.centre))


def _lookup(group_col: str, values: dict) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[
        col(group_col)
    ]


def _derivatives(scores: DataFrame, group_col: str, solvers: dict) -> list[Row]:
    parameters = _lookup(
        group_col, {key: solver.parameters() for key, solver in solvers.items()}
    )
    active = scores.withColumn("_search", parameters).filter(col("_search").isNotNull())
    slope, offset, centre, width, bot_target, human_target = (
        col("_search")[i] for i in range(6)
    )
    x = (col("margin") - centre) / width
    z = slope * x + offset
    count = col("bots") + col("humans")
    target = col("bots") * bot_target + col("humans") * human_target
    softplus = greatest(z, lit(0.0)) + log1p(exp(-F.abs(z)))
    error = count * sigmoid(z) - target
    curvature = count * sigmoid(z) * sigmoid(-z)
    terms = _newton_terms(count * softplus - target * z, error, curvature, x)
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    return active.groupBy(group_col).agg(*sums).collect()


def _histograms(scores: DataFrame, group_col: str, solvers: dict) -> list[Row]:
    width = _lookup(
        group_col, {key: solver.width / _NUM_BINS for key, solver in solvers.items()}
    )
    count = col("bots") + col("humans")
    bots = F.sum("bots")
    humans = F.sum("humans")
    margin = try_divide(F.sum(count * col("margin")), bots + humans)
    bins = scores.filter(width.isNotNull()).groupBy(
        group_col, rint(col("margin") / width).alias("bin")
    )
    bins = bins.agg(margin.alias("margin"), bots.alias("bots"), humans.alias("humans"))
    return bins.dropna().collect()


def _solve(
    scores: DataFrame, group_col: str, summaries: list[Row]
) -> dict[object, CalibrationCurve]:
    solvers = {summary[group_col]: _NewtonSolver(summary) for summary in summaries}
    for key, bins in groupby(
        sorted(_histograms(scores, group_col, solvers)), lambda row: row[group_col]
    ):
        if not solvers[key].done:
            solvers[key].start_from(list(bins))
    for _ in range(_MAX_PASSES):
        unconverged = {
            key: solver for key, solver in solvers.items() if not solver.done
        }
        if not unconverged:
            return {key: solver.curve() for key, solver in solvers.items()}
        for sums in _derivatives(scores, group_col, unconverged):
            unconverged[sums[group_col]].advance(sums)
    raise BotsiftError(f"calibration did not converge in {_MAX_PASSES} passes")


def fit_curves(scores: DataFrame, group_col: str) -> dict[object, CalibrationCurve]:
    """Fit a curve for each value of ``group_col`` to rows of ``margin``, ``bots`` and ``humans``.

    Targets are smoothed away from 0 and 1, so the optimum is always finite. Curves share each
    pass over ``scores``, which should be cached or materialized. About three passes are needed.
    """
    summaries = scores.groupBy(group_col).agg(
        F.sum("bots").alias("bots"),
        F.sum("humans").alias("humans"),
        avg("margin").alias("centre"),
        (F.max("margin") - F.min("margin")).alias("width"),
    )
    curves, pending = {}, iter(summaries.collect())
    while batch := list(islice(pending, _CURVES_PER_BATCH)):
        curves |= _solve(scores, group_col, batch)
    return curves


def calibration_report(scores: DataFrame, group_col: str) -> DataFrame:
    """Return each group's curve, with the log loss before and after calibration."""
    curves = [
        (key, curve.slope, curve.offset)
        for key, curve in fit_curves(scores, group_col).items()
    ]
    schema = f"{group_col} {scores.schema[group_col].dataType.simpleString()}, slope double, offset double"
    joined = scores.join(
        create_local_dataframe(scores.sparkSession, curves, schema), group_col
    )
    margin = col("margin")
    count = F.sum(col("bots") + col("humans"))
    calibrated = sigmoid(col("slope") * margin + col("offset"))
    return joined.groupBy(
        group_col, "slope", sigmoid(col("offset")).alias("base_probability")
    ).agg(
        (F.sum(log_loss_sum(sigmoid(margin))) / count).alias("logloss_before"),
        (F.sum(log_loss_sum(calibrated)) / count).alias("logloss_after"),
    )
