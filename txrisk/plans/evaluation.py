"""Queries that evaluate model versions on their logged scores and monitor drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from txrisk.functions.formats import round_metric
from txrisk.functions.risk import is_probability
from txrisk.functions.times import utc_week
from txrisk.jobs.scoring import (
    HEADLINE_METRICS,
    RECORDED_SETTINGS,
    backtest_models,
    record_logged_runs,
)
from txrisk.models.registry import ModelRegistry
from txrisk.models.runs import METRIC_DIGITS, RunTable
from txrisk.operators import calibration, curves, drift, scores
from txrisk.operators.features import trailing_features
from txrisk.plans.features import read_valid_payments
from txrisk.plans.scoring import read_logged_scores
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.sources.replay import Replay
from txrisk.sources.tables import read_table, overwrite_table
from txrisk.sources.topics import await_all
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming.monitors import curve_area_table, monitor_curve_areas

_VERSION_KEYS = ["model_version"]


def _read_usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.usable_scores(read_table(spark, data_dir, "score_log"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and averages, for each model version."""
    return scores.classification_report(
        read_logged_scores(spark, data_dir), _VERSION_KEYS
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision-recall curve, with a point at every distinct score."""
    return curves.pr_curve(_read_usable_scores(spark, data_dir), _VERSION_KEYS)


def pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact trapezoidal PR AUC for each model version, rounded to four decimals."""
    pr_auc_col = round_metric("pr_auc", METRIC_DIGITS).alias("pr_auc")
    return curves.evaluate(_read_usable_scores(spark, data_dir), _VERSION_KEYS).select(
        *_VERSION_KEYS, "positives", "negatives", pr_auc_col
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model version."""
    metrics = curves.evaluate(_read_usable_scores(spark, data_dir), _VERSION_KEYS)
    return metrics.select(*_VERSION_KEYS, "positives", "negatives", "roc_auc")


def approx_curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally estimate PR AUC and ROC AUC per model version from the streamed score log."""
    score_log = read_table(spark, data_dir, "score_log").select(
        "tx_id", "arrival_ts", "model_version", PROBABILITY, LABEL
    )
    path = new_scratch_path(spark, "curve-areas")
    await_all(
        monitor_curve_areas(spark, Replay(score_log).release().subscription(), path)
    )
    return curve_area_table(spark, path).latest()


def record_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each logged version's hyperparameters and four headline metrics in a new run table and read them back."""
    runs = RunTable(spark, new_scratch_path(spark, "runs"))
    record_logged_runs(
        read_table(spark, data_dir, "score_log"),
        read_table(spark, data_dir, "model_versions"),
        runs,
    )
    return runs.read().select("model_version", *_run_summary_columns())


def compare_experiment_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest every registered model on each labelled month, using a new run table, and rank runs per month."""
    runs = RunTable(spark, new_scratch_path(spark, "runs"))
    backtest_models(
        read_table(spark, data_dir, "training_rows"),
        ModelRegistry(spark, data_dir),
        runs,
    )
    return runs.ranked().select(
        "experiment_name",
        "run_name",
        "model_version",
        *_run_summary_columns(),
        "run_rank"
    )


def _run_summary_columns() -> list[Column]:
    return [
        *(
            col("params")[name].cast(data_type).alias(name)
            for name, data_type in RECORDED_SETTINGS.items()
        ),
        col("metrics")["row_count"].cast("bigint").alias("row_count"),
        *(col("metrics")[name].alias(name) for name in HEADLINE_METRICS),
    ]


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume and detected fraud count and amount at each threshold, per model version."""
    return scores.threshold_sweep(_read_usable_scores(spark, data_dir), _VERSION_KEYS)


def review_queue_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraud captured by a review queue of the top 100 scores, per model version and day."""
    return scores.review_queue_quality(_read_usable_scores(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with observed fraud rates in ten equal-width bins, per model version."""
    return calibration.calibration_table(_read_usable_scores(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a per-version correction that maps class-weighted scores to calibrated probabilities."""
    return overwrite_table(
        calibration.fit_corrections(_read_usable_scores(spark, data_dir)),
        new_scratch_path(spark, "corrections"),
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pairs of model versions on the transactions both scored, to evaluate the newer version."""
    return scores.compare_versions(read_table(spark, data_dir, "score_log"))


def weekly_segment_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall by model version, week and location to identify degrading segments."""
    segments = ["model_version", utc_week("arrival_ts").alias("week_start"), "location"]
    return scores.segment_quality(read_logged_scores(spark, data_dir), segments)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model version's score drift (PSI) against its first week. Labels are not required."""
    return drift.score_drift(
        read_logged_scores(spark, data_dir).filter(is_probability())
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between the archive and the training table to signal when to retrain."""
    live_features = trailing_features(
        read_valid_payments(spark, data_dir, "arrival_ts")
    )
    return drift.feature_drift(
        live_features, read_table(spark, data_dir, "training_rows")
    )
