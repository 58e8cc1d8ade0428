"""Approximate aggregations using sketches whose size is bounded regardless of input size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    log1p,
    percentile_approx,
    row_number,
    substring_index,
    xxhash64,
)

from txrisk.functions.columns import is_finite, ratio_or_zero
from txrisk.functions.times import utc_date
from txrisk.operators.curves import curve_points

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

FREQUENT_VALUES_SCHEMA = (
    "dimension string, dimension_value string, approx_count bigint, stream_count bigint"
)


def amount_quantiles(transactions: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper quantiles of finite amounts, per merchant and overall."""
    estimates = percentile_approx(
        "amount", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        transactions.filter(is_finite("amount"))
        .rollup("merchant")
        .agg(
            grouping("merchant").alias("_overall"),
            count("*").alias("row_count"),
            estimates.alias("_estimates"),
        )
        .filter("_overall = 1 OR merchant IS NOT NULL")
        .selectExpr(
            "if(_overall = 1, 'all', 'merchant') AS scope",
            "merchant",
            "row_count",
            *(f"_estimates[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def daily_user_sketches(transactions: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of paying users per merchant and arrival day.

    At the default precision a sketch takes at most 8 KB and has a standard error of 1.2%. User IDs are hashed
    first because the sketch ignores the empty string, which is a valid user ID.
    """
    return (
        transactions.dropna(subset=["merchant", "user_id"])
        .groupBy("merchant", utc_date("arrival_ts").alias("arrival_day"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64("user_id"), precision).alias("users"),
        )
    )


def distinct_users_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate each merchant's distinct users per month and overall (period ``all``)."""
    month = substring_index(col("arrival_day").cast("string"), "-", 2)
    approx_users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("merchant", "period")
        .agg(F.sum("row_count").alias("row_count"), approx_users.alias("approx_users"))
    )


def compress_score_counts(
    counts: DataFrame, keys: Sequence[str], steps: int = 2048
) -> DataFrame:
    """Bin adjacent scores in stored or cached ``counts``, leaving at most about ``10 * steps`` rows per group.

    Scores are merged only if, for each class, they total less than ``1 / steps`` of its rows and ``16 / steps`` of its
    higher-scoring rows. The first limit bounds the ROC AUC error, the second the precision error where fraud is
    rare. Binning is rank-based, so the distance between scores does not matter.
    """

    def get_bin_index(positives: Column, negatives: Column) -> Column:
        cumulative = {"all_positives": positives, "all_negatives": negatives}
        return sum(
            floor(ratio_or_zero(n, total) * steps) + floor(log1p(n) * (steps / 16))
            for total, n in cumulative.items()
        )

    start_bin = get_bin_index(
        expr("true_positives - positives"), expr("false_positives - negatives")
    )
    end_bin = get_bin_index(col("true_positives"), col("false_positives"))
    centroid = expr(
        "sum(threshold * (positives + negatives)) / sum(positives + negatives)"
    )
    return (
        curve_points(counts, keys)
        .groupBy(*keys, start_bin.alias("_before"), end_bin.alias("_after"))
        .agg(
            least(greatest(centroid, F.min("threshold")), F.max("threshold")).alias(
                "threshold"
            ),
            *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        )
        .drop("_before", "_after")
    )


def merge_frequent_values(
    summary: DataFrame, batch: DataFrame, dimensions: Sequence[str], num_counters: int
) -> DataFrame:
    """Merge a batch into a Misra-Gries summary (Agarwal et al., "Mergeable Summaries", 2012).

    Per dimension, keep the top ``num_counters + 1`` counts and subtract the count at that rank, if any, from each.
    Every value, retained or not, is then undercounted by at most ``stream_count / (num_counters + 1)``.
    """
    values = batch.unpivot(
        [], list(dimensions), "dimension", "dimension_value"
    ).dropna()
    totals = (
        values.selectExpr("dimension", "1L AS stream_count")
        .unionByName(summary.select("dimension", "stream_count").distinct())
        .groupBy("dimension")
        .agg(F.sum("stream_count").alias("stream_count"))
    )
    counts = (
        values.withColumn("approx_count", lit(1))
        .unionByName(summary.drop("stream_count"))
        .groupBy("dimension", "dimension_value")
        .agg(F.sum("approx_count").alias("approx_count"))
    )
    # Spark also applies the row_number limit before the shuffle, so only each task's top rows are shuffled.
    by_dimension = Window.partitionBy("dimension")
    rank = row_number().over(
        by_dimension.orderBy(desc("approx_count"), "dimension_value")
    )
    top_k = counts.withColumn("_rank", rank).filter(col("_rank") <= num_counters + 1)
    decrement = F.max(expr(f"if(_rank > {num_counters}, approx_count, 0)")).over(
        by_dimension
    )
    return (
        top_k.withColumn("approx_count", col("approx_count") - decrement)
        .drop("_rank")
        .join(totals, "dimension")
    )
