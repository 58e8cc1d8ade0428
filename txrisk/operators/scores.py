"""Reports on scored transactions: classification metrics, threshold analysis and model version comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    posexplode,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from txrisk.functions.columns import ColumnOrName, ratio_or_zero
from txrisk.functions.money import exact_total, money_sums, total_dollars
from txrisk.functions.risk import ALERT_THRESHOLD, is_probability
from txrisk.functions.times import utc_date
from txrisk.schemas import LABEL, PROBABILITY


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Keep one row per transaction and model version, dropping the exact duplicates left by replayed batches."""
    return score_log.dropDuplicates(["tx_id", "model_version"])


def is_usable() -> Column:
    """Check whether a row can be evaluated: its label is 0 or 1 and its score is a valid probability."""
    return col(LABEL).isin(0, 1) & is_probability()


def usable_scores(score_log: DataFrame) -> DataFrame:
    return deduplicate_scores(score_log.filter(is_usable()))


def confusion_counts(scored: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return each group's total row count and its confusion matrix over rows with a binary label and ``is_fraud``."""
    outcomes = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_negatives": (0, 0),
    }
    counts = (
        expr(f"count_if({LABEL} = {label} AND is_fraud = {predicted}) AS {name}")
        for name, (label, predicted) in outcomes.items()
    )
    return scored.groupBy(*keys).agg(count("*").alias("row_count"), *counts)


def segment_quality(scored: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return confusion counts, the number of unevaluated rows, and fraud precision and recall per segment."""
    counts = confusion_counts(scored, keys)
    leading_cols = counts.columns[:-4]
    outcome_cols = counts.columns[-4:]
    tp, fp, fn, _ = map(col, outcome_cols)
    return counts.select(
        *leading_cols,
        expr(" - ".join(["row_count", *outcome_cols])).alias("unjudged"),
        *outcome_cols,
        ratio_or_zero(tp, tp + fp).alias("precision"),
        ratio_or_zero(tp, tp + fn).alias("recall"),
    )


def classification_report(scored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return five metric rows per group: one per class, ``accuracy``, ``macro avg`` and ``weighted avg``."""
    metrics = ("precision", "recall", "f1")

    def build_class_metrics(tp: str, fp: str, fn: str) -> Column:
        tp, fp, fn = map(col, (tp, fp, fn))
        return struct(
            ratio_or_zero(tp, tp + fp).alias("precision"),
            ratio_or_zero(tp, tp + fn).alias("recall"),
            ratio_or_zero(tp * 2, tp * 2 + fp + fn).alias("f1"),
            (tp + fn).alias("support"),
        )

    def build_row_sql(name: str, formula: str, support: str) -> str:
        values = ", ".join(
            f"{formula.format(metric)} AS {metric}" for metric in metrics
        )
        return f"struct('{name}' AS report_row, {values}, {support} AS support)"

    report_rows = [
        build_row_sql("0", "legit.{0}", "legit.support"),
        build_row_sql("1", "fraud.{0}", "fraud.support"),
        build_row_sql(
            "accuracy", "(true_positives + true_negatives) / judged", "judged"
        ),
        build_row_sql("macro avg", "(legit.{0} + fraud.{0}) / 2", "judged"),
        build_row_sql(
            "weighted avg",
            "(legit.{0} * legit.support + fraud.{0} * fraud.support) / judged",
            "judged",
        ),
    ]
    return (
        confusion_counts(scored, keys)
        .withColumn(
            "legit",
            build_class_metrics("true_negatives", "false_negatives", "false_positives"),
        )
        .withColumn(
            "fraud",
            build_class_metrics("true_positives", "false_positives", "false_negatives"),
        )
        .withColumn("judged", expr("legit.support + fraud.support"))
        .filter("judged > 0")
        .selectExpr(*keys, f"inline(array({', '.join(report_rows)}))")
    )


def threshold_sweep(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute alert metrics and caught, missed and blocked amounts at each integer threshold from 0% to 99%.

    A row alerts if its score is strictly above the threshold. Rows are pre-aggregated by label and number of
    thresholds exceeded, so at most 202 rows per group are exploded across the thresholds.
    """
    probability = col(PROBABILITY)
    nearest_pct = rint(probability * 100)
    thresholds_exceeded = (
        nearest_pct.cast("int") + (probability > nearest_pct / 100).cast("int")
    ).alias("exceeded")
    buckets = scored.groupBy(*keys, LABEL, thresholds_exceeded).agg(
        count("*").alias("rows"), *money_sums("amount")
    )

    is_alert = col("threshold_pct") < col("exceeded")
    is_fraud = col(LABEL) == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    def sum_dollars_where(condition: Column) -> Column:
        return total_dollars(
            when(condition, col("cents")), when(condition, col("excess"))
        )

    alert_count = count_where(is_alert)
    true_alert_count = count_where(is_alert & is_fraud)
    return (
        buckets.withColumn("threshold_pct", expr("explode(sequence(0, 99))"))
        .groupBy(*keys, "threshold_pct")
        .agg(
            alert_count.alias("alert_count"),
            true_alert_count.alias("true_alerts"),
            ratio_or_zero(true_alert_count, alert_count).alias("precision"),
            ratio_or_zero(true_alert_count, count_where(is_fraud)).alias("recall"),
            sum_dollars_where(is_alert & is_fraud).alias("caught_amount"),
            sum_dollars_where(~is_alert & is_fraud).alias("missed_amount"),
            sum_dollars_where(is_alert & ~is_fraud).alias("blocked_legit_amount"),
        )
    )


def review_queue_quality(scored: DataFrame, capacity: int = 100) -> DataFrame:
    """Evaluate a manual review queue of the top ``capacity`` scores per model version and arrival day.

    Ties are broken by ``tx_id``. Spark applies a rank limit of up to 1,000 in each task before the shuffle, so
    only each task's top rows reach the window, even on high-volume days.
    """
    keys = ["model_version", "arrival_day"]
    is_fraud = col(LABEL) == 1
    daily_scores = scored.withColumn("arrival_day", utc_date("arrival_ts"))
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy(desc(PROBABILITY), "tx_id")
    )
    queue_stats = (
        daily_scores.withColumn("place", rank)
        .filter(col("place") <= capacity)
        .groupBy(*keys)
        .agg(
            count("*").alias("queued"),
            count_if(is_fraud).alias("frauds_queued"),
            exact_total(when(is_fraud, col("amount"))).alias("caught_amount"),
            F.min(PROBABILITY).alias("lowest_queued_score"),
        )
    )
    totals = daily_scores.groupBy(*keys).agg(
        count("*").alias("row_count"), count_if(is_fraud).alias("frauds")
    )
    return totals.join(queue_stats, keys).withColumns(
        {
            "precision": ratio_or_zero("frauds_queued", "queued"),
            "recall": ratio_or_zero("frauds_queued", "frauds"),
        }
    )


def compare_versions(
    score_log: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Compare the alert decisions of each (older, newer) model version pair on transactions scored by both.

    A transaction has at most one prediction per version, so the collected set is bounded by the model registry size.
    """
    prediction = struct(
        "model_version", col(PROBABILITY).alias("score"), col(LABEL).alias("label")
    )
    pairs = (
        score_log.filter(is_probability())
        .groupBy("tx_id")
        .agg(sort_array(collect_set(prediction)).alias("verdicts"))
        .filter(size("verdicts") > 1)
        .select("verdicts", posexplode("verdicts").alias("index", "old"))
        .selectExpr("old", "explode(slice(verdicts, index + 2, size(verdicts))) AS new")
    )
    old_alert = col("old.score") > threshold
    new_alert = col("new.score") > threshold
    only_old = old_alert & ~new_alert
    only_new = new_alert & ~old_alert
    is_fraud = col("new.label") == 1
    return pairs.groupBy(
        col("old.model_version").alias("old_version"),
        col("new.model_version").alias("new_version"),
    ).agg(
        count("*").alias("shared_count"),
        count_if(old_alert & new_alert).alias("both_alert"),
        count_if(only_old).alias("only_old"),
        count_if(only_new).alias("only_new"),
        count_if(only_new & is_fraud).alias("frauds_gained"),
        count_if(only_old & is_fraud).alias("frauds_lost"),
        expr("avg(abs(new.score - old.score))").alias("mean_probability_gap"),
    )
