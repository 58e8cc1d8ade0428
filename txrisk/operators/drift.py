"""Score and feature drift relative to a model's baseline distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    expr,
    first,
    lit,
    log,
    zip_with,
)

from txrisk.functions.columns import is_finite
from txrisk.functions.risk import SCORE_BINS, predicted_class, score_bin
from txrisk.functions.times import utc_month, utc_week
from txrisk.operators.ordered import with_running_aggregates
from txrisk.schemas import MODEL_INPUTS
from txrisk.sources.workspace import materialize


def score_drift(scored_df: DataFrame) -> DataFrame:
    """Compute each model version's weekly alert rate and population stability index (PSI) against its first week.

    Bin counts use add-one smoothing so that an empty bin does not make the PSI infinite.
    """
    shares_sql = ", ".join(
        f"(count_if(bin = {index}) + 1) / (count(*) + {SCORE_BINS})"
        for index in range(SCORE_BINS)
    )
    weekly_df = (
        scored_df.withColumn("bin", score_bin())
        .groupBy("model_version", utc_week("arrival_ts").alias("week_start"))
        .agg(
            count("*").alias("row_count"),
            avg(predicted_class()).alias("alert_rate"),
            expr(f"array({shares_sql})").alias("shares"),
        )
    )
    baseline = first("shares").over(
        Window.partitionBy("model_version").orderBy("week_start")
    )
    psi_terms = zip_with(
        "shares",
        "baseline",
        lambda actual, expected: (actual - expected) * log(actual / expected),
    )
    psi = aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)
    return (
        weekly_df.withColumn("baseline", baseline)
        .withColumn("psi", psi)
        .drop("shares", "baseline")
    )


def feature_drift(
    live_df: DataFrame, training_df: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the training data per feature and arrival month.

    A month's empirical CDF only steps at its own values, so the maximum difference occurs at or just below one of
    them. The training CDF is therefore computed once rather than once per month.
    """

    def unpivot_features(df: DataFrame) -> DataFrame:
        numeric_df = df.select(
            "month_start", *(col(name).cast("double") for name in features)
        )
        return numeric_df.unpivot(
            "month_start", list(features), "feature", "value"
        ).filter(is_finite("value"))

    # A null month_start identifies training rows.
    combined_df = unpivot_features(
        live_df.withColumn("month_start", utc_month("arrival_ts"))
    ).unionByName(
        unpivot_features(training_df.withColumn("month_start", lit(None).cast("date")))
    )
    counts_df = materialize(
        combined_df.groupBy("feature", "month_start", "value").agg(
            count("*").alias("rows")
        ),
        "drift",
    )

    # Evaluate the CDFs twice per live value: just before and just after the training rows with that value.
    eval_points_df = counts_df.selectExpr(
        "*", "explode(if(month_start IS NULL, array(0), array(-1, 1))) AS side"
    )
    training_cumulative_df = with_running_aggregates(
        eval_points_df,
        ["feature"],
        ["value", "side"],
        sums={"training_below": expr("if(side = 0, rows, 0)")},
        totals={"training_count": "training_below"},
    )
    cumulative_df = with_running_aggregates(
        training_cumulative_df.filter("side <> 0"),
        ["feature", "month_start"],
        ["value", "side"],
        sums={"live_below": expr("if(side = 1, rows, 0)")},
        totals={"live_count": "live_below"},
        basis=eval_points_df.filter("side <> 0"),
    )
    cdf_diff = expr(
        "abs(live_below / live_count - try_divide(training_below, training_count))"
    )
    return cumulative_df.groupBy(
        "feature", "month_start", "live_count", "training_count"
    ).agg(F.max(cdf_diff).alias("ks_distance"))
