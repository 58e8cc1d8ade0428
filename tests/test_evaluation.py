"""Tests for model metrics on hand-computed examples, and for approximations and fits with no SQL reference."""

import numpy as np
import pytest

from tests.builders import pairwise_roc_auc, pointwise_pr_auc
from tests.compare import assert_same_rows
from txrisk.operators import calibration, curves, scores, sketches
from txrisk.plans import evaluation as plans
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.sources.tables import literal_table, read_table, table_path

SCORED_SCHEMA = f"model_version bigint, {PROBABILITY} double, {LABEL} int"


@pytest.fixture
def example(spark):
    return literal_table(
        spark,
        [(1, 0.9, 1), (1, 0.9, 0), (1, 0.7, 1), (1, 0.5, 0), (1, 0.3, 1), (1, 0.1, 0)],
        SCORED_SCHEMA,
    )


def test_pr_curve_starts_at_precision_one_and_groups_ties(example):
    points_df = curves.pr_curve(example, ["model_version"]).select(
        "point_no", "recall", "precision"
    )
    expected = [
        (0.0, 1.0),
        (1 / 3, 1 / 2),
        (2 / 3, 2 / 3),
        (2 / 3, 1 / 2),
        (1.0, 3 / 5),
        (1.0, 1 / 2),
    ]
    assert_same_rows(points_df, [(i, *point) for i, point in enumerate(expected)])


def test_auc_and_threshold_metrics(example):
    metrics = curves.evaluate(example).first()
    assert (metrics.pr_auc, metrics.roc_auc) == pytest.approx(
        (0.6278, 0.6111), abs=5e-5
    )
    assert (
        metrics.accuracy,
        metrics.precision,
        metrics.recall,
        metrics.fraud_f1,
    ) == pytest.approx([2 / 3] * 4)


def test_classification_report(example):
    report_df = scores.classification_report(
        example.selectExpr("*", f"int({PROBABILITY} > 0.2) AS is_fraud")
    )
    expected = [
        ("0", 1.0, 1 / 3, 0.5, 3),
        ("1", 0.6, 1.0, 0.75, 3),
        ("accuracy", 2 / 3, 2 / 3, 2 / 3, 6),
        ("macro avg", 0.8, 2 / 3, 0.625, 6),
        ("weighted avg", 0.8, 2 / 3, 0.625, 6),
    ]
    assert_same_rows(report_df, expected)


def test_review_queue_at_capacity_keeps_highest_scores(example):
    single_day_df = example.selectExpr(
        "*", f"{LABEL} AS tx_id", "timestamp_seconds(0) AS arrival_ts", "2.5D AS amount"
    )
    quality_df = scores.review_queue_quality(single_day_df, capacity=4).drop(
        "model_version", "arrival_day"
    )
    assert_same_rows(quality_df, [(6, 3, 4, 2, 5.0, 0.5, 1 / 2, 2 / 3)])


@pytest.mark.parametrize("folder", ["awkward_dir", "larger_sample_dir"])
def test_approx_auc_is_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_pdf = (
        read_table(spark, data_dir, "score_log")
        .where(scores.is_usable())
        .toArrow()
        .to_pandas()
    )
    estimates = {
        row.model_version: row
        for row in plans.approx_curve_areas(spark, data_dir).collect()
    }
    assert set(estimates) == set(valid_pdf.model_version)
    for version, version_pdf in valid_pdf.groupby("model_version"):
        _, positives, negatives, *approx_aucs = estimates[version]
        assert (positives, negatives) == (
            version_pdf[LABEL].sum(),
            (1 - version_pdf[LABEL]).sum(),
        )
        if positives and negatives:
            exact_aucs = [
                auc_fn(version_pdf[PROBABILITY], version_pdf[LABEL])
                for auc_fn in (pairwise_roc_auc, pointwise_pr_auc)
            ]
            assert approx_aucs == pytest.approx(exact_aucs, abs=0.002)
        else:
            assert approx_aucs == [None, None]


def test_approx_auc_handles_tightly_clustered_scores(spark, tmp_path):
    score_log_df = spark.range(60_000).selectExpr(
        "id AS tx_id",
        "id % 2 AS model_version",
        "timestamp_seconds(pmod(hash(id), 1000)) AS arrival_ts",
        f"0.5D + id * 1e-13 AS {PROBABILITY}",
        f"int(if(id % 2 = 0, id > 54000, pmod(hash(id, 1), 4000) < id - 58000)) AS {LABEL}",
    )
    score_log_df.write.parquet(table_path(str(tmp_path), "score_log"))
    exact_df = curves.evaluate(score_log_df, ["model_version"])
    estimates_df = plans.approx_curve_areas(spark, str(tmp_path)).join(
        exact_df, "model_version"
    )
    separable, overlapping = estimates_df.orderBy("model_version").collect()
    assert (separable.approx_roc_auc, separable.approx_pr_auc) == pytest.approx((1, 1))
    assert (overlapping.approx_roc_auc, overlapping.approx_pr_auc) == pytest.approx(
        (overlapping.roc_auc, overlapping.pr_auc), abs=0.001
    )
    assert (
        sketches.compress_score_counts(
            curves.score_counts(score_log_df, []), [], steps=64
        ).count()
        < 640
    )


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_calibration_minimizes_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    valid_pdf = (
        scores.usable_scores(read_table(spark, data_dir, "score_log"))
        .toArrow()
        .to_pandas()
    )
    calibrations = {
        row.model_version: row
        for row in plans.calibrate_probabilities(spark, data_dir).collect()
    }
    for version, version_pdf in valid_pdf.groupby("model_version"):
        fit = calibrations.pop(version)
        labels = version_pdf[LABEL]
        clipped = version_pdf[PROBABILITY].clip(1e-6, 0.999999)
        log_odds = np.log(clipped / (1 - clipped))
        assert fit.row_count == len(version_pdf)
        assert fit.loss_before == pytest.approx(
            np.logaddexp(0, (1 - 2 * labels) * log_odds).mean()
        )
        if labels.nunique() == 1:
            assert (fit.slope, fit.intercept, fit.loss_after) == (None, None, None)
            continue
        margin = fit.slope * log_odds + fit.intercept
        residuals = 1 / (1 + np.exp(-margin)) - labels
        assert (residuals.mean(), (residuals * log_odds).mean()) == pytest.approx(
            (0, 0), abs=1e-9
        )
        assert fit.loss_after == pytest.approx(
            np.logaddexp(0, (1 - 2 * labels) * margin).mean()
        )
    assert not calibrations


def test_calibrated_scores_match_fraud_rates_unless_classes_are_separable(spark):
    inflated_rows = [(1, 0.6, 1), *[(1, 0.6, 0)] * 9, (1, 0.95, 1), (1, 0.95, 0)]
    quasi_separated_rows = [(2, 0.1, 0), (2, 0.5, 0), (2, 0.5, 1), (2, 0.9, 1)]
    scored_df = literal_table(
        spark, inflated_rows + quasi_separated_rows, SCORED_SCHEMA
    )
    calibrated_df = calibration.apply_corrections(
        scored_df, calibration.fit_corrections(scored_df)
    )
    actual = dict(calibrated_df.select(PROBABILITY, "calibrated_probability").collect())
    assert actual == pytest.approx(
        {0.6: 0.1, 0.95: 0.5, 0.1: None, 0.5: None, 0.9: None}
    )
