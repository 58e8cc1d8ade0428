"""Exact precision-recall and ROC curves and their AUCs for each group of scored rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from txrisk.functions.columns import ColumnOrName, as_column, ratio_or_zero
from txrisk.functions.risk import ALERT_THRESHOLD
from txrisk.operators.ordered import with_running_aggregates
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.sources.workspace import materialize


def score_counts(
    scored_df: DataFrame, keys: Sequence[str], score: ColumnOrName = PROBABILITY
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct score (``threshold``). Supports streaming input."""
    label = col(LABEL)
    return scored_df.groupBy(*keys, as_column(score).alias("threshold")).agg(
        count_if(label == 1).alias("positives"), count_if(label == 0).alias("negatives")
    )


def curve_points(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add cumulative true and false positive counts for scores at or above each threshold.

    ``counts_df`` must be materialized or cached.
    """
    sums = {
        "point_no": lit(1),
        "true_positives": "positives",
        "false_positives": "negatives",
    }
    sort_key_df = counts_df.withColumn("_falling", -col("threshold"))
    totals = {"all_positives": "true_positives", "all_negatives": "false_positives"}
    return with_running_aggregates(
        sort_key_df, keys, ["_falling"], sums, totals=totals
    ).drop("_falling")


def pr_curve(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute precision and recall at each distinct score, starting with point 0 (recall 0, precision 1)."""
    counts_df = materialize(score_counts(scored_df, keys), "score-counts")
    points_df = curve_points(counts_df, keys).selectExpr(
        *keys,
        "point_no",
        "threshold",
        "true_positives",
        "false_positives",
        "true_positives / (true_positives + false_positives) AS precision",
        "coalesce(try_divide(true_positives, all_positives), 1D) AS recall",
    )
    start_points_df = counts_df.selectExpr(
        *keys,
        "0L AS point_no",
        "0L AS true_positives",
        "0L AS false_positives",
        "1D AS precision",
        "0D AS recall",
    )
    return points_df.unionByName(start_points_df.distinct(), allowMissingColumns=True)


def curve_areas(
    points_df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute class counts, trapezoidal ``pr_auc`` and ``roc_auc``, and any ``extra_aggs`` per group.

    Each point's predecessor can be derived from the point's own counts, so the areas are plain sums. ``pr_auc`` is
    null if there are no positives, and ``roc_auc`` is null if either class is missing.
    """
    precision = "true_positives / (true_positives + false_positives)"
    prev_flagged = "true_positives + false_positives - positives - negatives"
    prev_precision = (
        f"coalesce(try_divide(true_positives - positives, {prev_flagged}), 1D)"
    )
    pr_auc = f"try_divide(sum(positives * ({precision} + {prev_precision}) / 2), sum(positives))"
    roc_auc = "try_divide(sum(negatives * (true_positives - positives / 2)), double(sum(positives)) * sum(negatives))"
    return points_df.groupBy(*keys).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        expr(pr_auc).alias("pr_auc"),
        expr(roc_auc).alias("roc_auc"),
        *extra_aggs,
    )


def evaluate(
    scored_df: DataFrame, keys: Sequence[str] = (), threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return one row of unrounded metrics per group: both AUCs and classification metrics at the alert threshold."""
    counts_df = materialize(score_counts(scored_df, keys), "score-counts")
    is_alert = col("threshold") > threshold
    confusion_aggs = [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, condition, count_col in [
            ("tp", is_alert, "positives"),
            ("fp", is_alert, "negatives"),
            ("fn", ~is_alert, "positives"),
            ("tn", ~is_alert, "negatives"),
        ]
    ]
    ratios = {
        "accuracy": ("tp + tn", "positives + negatives"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "positives"),
        "legit_f1": ("2 * tn", "2 * tn + fp + fn"),
        "fraud_f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return (
        curve_areas(curve_points(counts_df, keys), keys, *confusion_aggs)
        .withColumns(
            {
                name: ratio_or_zero(expr(num), expr(denom))
                for name, (num, denom) in ratios.items()
            }
        )
        .drop("tp", "fp", "fn", "tn")
    )
