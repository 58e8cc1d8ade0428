"""Probability calibration: compare predicted probabilities with observed fraud rates and correct them.

Upweighting the fraud class makes a model overestimate every probability. The correction is Platt scaling: a
logistic regression of the label on the score's log-odds.
"""

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, lit, when

from txrisk.functions.risk import is_probability, log_loss, logistic, logit, score_bin
from txrisk.operators.curves import score_counts
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.sources.tables import literal_table
from txrisk.sources.workspace import materialize

CORRECTION_SCHEMA = "model_version bigint, row_count bigint, slope double, intercept double, loss_before double, loss_after double"

_CLIP_EPSILON = 1e-6
_MAX_VERSIONS = 10_000
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-10


def calibration_table(scored: DataFrame) -> DataFrame:
    """Return the mean score, fraud rate and Brier score per model version and score bin of width 0.1."""
    return scored.groupBy("model_version", score_bin().alias("score_bin")).agg(
        count("*").alias("row_count"),
        F.sum(LABEL).alias("positives"),
        avg(PROBABILITY).alias("mean_probability"),
        avg(LABEL).alias("fraud_rate"),
        avg(F.pow(col(PROBABILITY) - col(LABEL), 2)).alias("brier"),
    )


@dataclass
class _NewtonFit:
    """Newton solver state for one version's ``(slope, intercept)``. A step that raises the loss is halved and retried."""

    best: np.ndarray
    step: np.ndarray = field(default_factory=lambda: np.zeros(2))
    loss: float = math.inf

    @property
    def trial(self) -> list[float]:
        return (self.best + self.step).tolist()

    @property
    def done(self) -> bool:
        return self.loss < math.inf and bool(
            np.all(np.abs(self.step) <= _TOLERANCE * (1 + np.abs(self.best)))
        )

    def advance(self, sums: Row) -> None:
        if sums.loss > self.loss * (1 + 1e-12):
            self.step /= 2
            return
        self.best, self.loss = self.best + self.step, sums.loss
        hessian = [
            [sums.curvature_xx, sums.curvature_x],
            [sums.curvature_x, sums.curvature],
        ]
        self.step = -np.linalg.lstsq(
            hessian, [sums.gradient_x, sums.gradient], rcond=None
        )[0]


def fit_corrections(scored: DataFrame) -> DataFrame:
    """Fit the ``slope`` and ``intercept`` that minimise log loss per model version, and report the loss before and after.

    The fitted values are null unless the two classes' scores overlap, because there is no unique finite minimum
    otherwise. All versions are fitted together: each Newton step is one aggregation over their distinct scores.
    """
    counts = score_counts(
        scored, ["model_version"], logit(PROBABILITY, _CLIP_EPSILON)
    ).withColumnRenamed("threshold", "x")
    counts = materialize(counts, "calibration")
    overlap_sql = " AND ".join(
        f"min(x) FILTER (WHERE {class_col} > 0) < max(x) FILTER (WHERE {other_class_col} > 0)"
        for class_col, other_class_col in [
            ("positives", "negatives"),
            ("negatives", "positives"),
        ]
    )
    version_stats = (
        counts.groupBy("model_version")
        .agg(
            F.sum("positives").alias("positives"),
            F.sum("negatives").alias("negatives"),
            _total_loss("x").alias("loss"),
            expr(overlap_sql).alias("overlap"),
        )
        .take(_MAX_VERSIONS + 1)
    )
    if len(version_stats) > _MAX_VERSIONS:
        raise ValueError(f"The scores name more than {_MAX_VERSIONS} model versions.")

    # Initialise at the base fraud rate so that no row starts in the saturated tails of the logistic function.
    fits = {
        stats.model_version: _NewtonFit(
            np.array([0.0, math.log(stats.positives / stats.negatives)])
        )
        for stats in version_stats
        if stats.overlap
    }
    _run_newton_iterations(counts, fits)

    def build_correction_row(stats: Row) -> tuple:
        row_count = stats.positives + stats.negatives
        fit = fits.get(stats.model_version)
        slope, intercept, loss_after = (
            (*fit.trial, fit.loss / row_count) if fit else (None, None, None)
        )
        return (
            stats.model_version,
            row_count,
            slope,
            intercept,
            stats.loss / row_count,
            loss_after,
        )

    return literal_table(
        scored.sparkSession, map(build_correction_row, version_stats), CORRECTION_SCHEMA
    )


def apply_corrections(scored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add ``calibrated_probability``, which is null for invalid scores and for versions without a correction."""
    calibrated = logistic(
        col("slope") * logit(PROBABILITY, _CLIP_EPSILON) + col("intercept")
    )
    joined = scored.join(
        corrections.select("model_version", "slope", "intercept"),
        "model_version",
        "left",
    )
    return joined.select(
        *scored.columns,
        when(is_probability(), calibrated).alias("calibrated_probability"),
    )


def _total_loss(margin_col: str) -> Column:
    return F.sum(
        col("positives") * log_loss(margin_col, lit(1))
        + col("negatives") * log_loss(margin_col, lit(0))
    )


def _run_newton_iterations(counts: DataFrame, fits: dict[int, _NewtonFit]) -> None:
    residual = "(negatives * fitted - positives * (1 - fitted))"
    curvature = "((positives + negatives) * fitted * (1 - fitted))"
    terms = {
        "gradient": residual,
        "gradient_x": f"{residual} * x",
        "curvature": curvature,
        "curvature_x": f"{curvature} * x",
        "curvature_xx": f"{curvature} * x * x",
    }
    sums = [
        _total_loss("margin").alias("loss"),
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    ]
    for _ in range(_MAX_ITERATIONS):
        trials = [
            (version, *fit.trial) for version, fit in fits.items() if not fit.done
        ]
        if not trials:
            return
        trials = literal_table(
            counts.sparkSession,
            trials,
            "model_version bigint, slope double, intercept double",
        )
        margins = counts.join(broadcast(trials), "model_version").selectExpr(
            "*", "slope * x + intercept AS margin"
        )
        for row in (
            margins.withColumn("fitted", logistic("margin"))
            .groupBy("model_version")
            .agg(*sums)
            .collect()
        ):
            fits[row.model_version].advance(row)
    raise ArithmeticError(
        f"The probability corrections did not converge in {_MAX_ITERATIONS} passes."
    )
