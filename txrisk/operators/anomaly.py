"""Unsupervised anomaly scoring for transactions.

An empirical distribution is fitted to each behavioural signal. A value's *surprisal* is the negative log of the
fraction of rows that are at least as extreme, and a row's score is the sum of its surprisals (based on Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions", 2022). Using ranks makes
the score robust to heavy tails, fitting takes one aggregation, and the largest surprisal explains the score.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_position, col, element_at, expr, lit

# Log-scaled signals derived from the five behavioural features. Larger values are more suspicious.
SIGNALS = {
    "large_amount": "ln(1 + greatest(amount, 0))",
    "tiny_amount": "ln(1 + 1000 / (abs(amount) + 0.01))",
    "large_refund": "ln(1 + greatest(-amount, 0))",
    "above_own_average": "ln(1 + abs(amount) / (abs(user_avg_amount_30d) + 1))",
    "busy_hour": "ln(user_tx_count_1h)",
    "fast_spending": "ln(1 + abs(user_spend_1h) / (abs(user_avg_amount_30d) + 1))",
    "many_merchants": "ln(1 + distinct_merchants_24h)",
    "many_locations": "ln(1 + distinct_locations_24h)",
}

# Bins are about 6% wide. The last one is open-ended, which bounds the profile size for any input.
_BINS_PER_UNIT = 16
_NUM_BINS = 512

AnomalyProfile = Mapping[str, list[float]]


def _bin_sql(signal: str) -> str:
    return f"int(least({SIGNALS[signal]} * {_BINS_PER_UNIT}, {_NUM_BINS - 1}))"


def fit_anomaly_profile(features: DataFrame) -> AnomalyProfile:
    """Compute the surprisal of each bin of each signal from valid rows with behavioural features."""
    bins = features.selectExpr(
        f"posexplode(array({', '.join(map(_bin_sql, SIGNALS))})) AS (signal, bin)"
    )
    counts = np.zeros((len(SIGNALS), _NUM_BINS))
    for signal_index, bin_index, row_count in (
        bins.groupBy("signal", "bin").count().collect()
    ):
        counts[signal_index, bin_index] = row_count
    # A pseudocount of one in the upper tail keeps the surprisal of unseen values finite.
    tail_counts = counts[:, ::-1].cumsum(axis=1)[:, ::-1] + 1
    return dict(
        zip(SIGNALS, np.log(tail_counts[:, :1] / tail_counts).tolist(), strict=True)
    )


def with_anomaly_scores(features: DataFrame, profile: AnomalyProfile) -> DataFrame:
    """Add ``anomaly_score`` (0 is least anomalous) and ``main_signal``. Also supports streaming DataFrames."""
    lookups = (
        f"from_json('{profile[signal]}', 'array<double>')[{_bin_sql(signal)}]"
        for signal in SIGNALS
    )
    surprisals = col("_surprises")
    main_signal_position = array_position(surprisals, array_max(surprisals)).cast("int")
    return features.withColumn(
        "_surprises", expr(f"array({', '.join(lookups)})")
    ).select(
        *features.columns,
        expr(" + ".join(f"_surprises[{index}]" for index in range(len(SIGNALS)))).alias(
            "anomaly_score"
        ),
        element_at(lit(list(SIGNALS)), main_signal_position).alias("main_signal"),
    )
