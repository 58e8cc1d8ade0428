"""Behavioural features computed from a user's history up to and including each transaction.

Each transform takes a DataFrame with ``tx_id``, ``user_id``, ``amount`` and ``tx_timestamp`` and adds feature
columns. Window frames use event time and include both bounds, so a user's rows in the same second get equal
values. Invalid rows need not be filtered first: non-finite amounts are treated as missing, null users form one
group, and a user's rows with null timestamps share a frame containing only those rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, unix_micros

from txrisk.functions.columns import (
    ColumnOrName,
    with_pushdown_barrier,
    finite_or_null,
    is_true,
    is_finite,
)
from txrisk.functions.formats import round_metric
from txrisk.functions.money import (
    ExcessDigits,
    rounded_mean,
    to_cents,
    to_dollars,
    to_excess,
)
from txrisk.functions.times import DAY, HOUR, THIRTY_DAYS, WEEK, epoch_seconds
from txrisk.operators.ordered import with_row_number, with_previous_row
from txrisk.operators.slicing import Slicing
from txrisk.operators.trailing import (
    DistinctCount,
    Sum,
    plan_slices,
    with_trailing_aggregates,
)

HORIZONS = {"1h": HOUR, "24h": DAY, "7d": WEEK, "30d": THIRTY_DAYS}

# Fraction of the amount used as a proxy for the 30-day mean when a scorer has no history.
PROXY_AVERAGE_FACTOR = 0.95

# Null timestamps map to a single epoch second outside the window frame of any real timestamp.
_NULL_TIME_SENTINEL = -(2**50)


def _count_measure(window_seconds: int) -> Sum:
    return Sum("_counted", window_seconds)


def _spend_measure(window_seconds: int) -> Sum:
    return Sum("_cents", window_seconds)


def _mean_amount(output_col: str) -> Column:
    """Return the mean amount from ``_total`` and ``_payments``.

    The pushdown barrier stops it from being inlined into a rule's filter, where it would be too large to JIT-compile.
    """
    return with_pushdown_barrier(
        rounded_mean("_total", "_total_excess", "_payments")
    ).alias(output_col)


def _with_epoch_seconds(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_second", coalesce(epoch_seconds("tx_timestamp"), lit(_NULL_TIME_SENTINEL))
    )


def _with_trailing_measures(
    df: DataFrame,
    measures: Mapping[str, Sum | DistinctCount],
    *features: ColumnOrName,
    per: str = "user_id",
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add ``features``, which are expressions over the trailing ``measures`` partitioned by ``per``.

    A spend measure exposes its cents as ``<name>`` and its excess as ``<name>_excess``.
    """
    spend_spans = {
        name: measure.span
        for name, measure in measures.items()
        if measure.column == "_cents"
    }
    digits = ExcessDigits.of_amounts(df) if spend_spans else ExcessDigits(())
    digit_cols = digits.split(to_excess("amount"))
    input_cols = {
        "_cents": to_cents("amount"),
        "_counted": is_finite("amount").cast("int"),
        **digit_cols,
    }
    measures = {
        **measures,
        **{
            name + digit: Sum(digit, span)
            for name, span in spend_spans.items()
            for digit in digit_cols
        },
    }
    aggregated_df = with_trailing_aggregates(
        _with_epoch_seconds(df).withColumns(input_cols),
        [per],
        "_second",
        measures,
        "tx_id",
        slicing,
    )
    excess_cols = {f"{name}_excess": digits.join(name) for name in spend_spans}
    return aggregated_df.withColumns(excess_cols).select(*df.columns, *features)


def _with_trailing_measures_and_previous(
    df: DataFrame,
    measures: Mapping[str, Sum | DistinctCount],
    feature: ColumnOrName,
    lag_col: str,
) -> DataFrame:
    """Apply :func:`_with_trailing_measures` and add ``previous`` with ``lag_col`` from the user's prior transaction.

    Both steps share one slicing plan, so the input is sampled only once.
    """
    keys = ["user_id"]
    order_cols = ["_second", "tx_id"]
    timed_df = _with_epoch_seconds(df)
    slicing = plan_slices(timed_df, keys, order_cols, "tx_id")
    features_df = _with_trailing_measures(
        df, measures, feature, slicing=slicing.without_tie_breakers()
    )
    return with_previous_row(
        _with_epoch_seconds(features_df), keys, order_cols, [lag_col], timed_df, slicing
    )


def trailing_count(
    df: DataFrame, window_seconds: int = HOUR, output_col: str = "user_tx_count_1h"
) -> DataFrame:
    """Add the count of the user's transactions with a finite amount in the trailing window."""
    return _with_trailing_measures(
        df, {output_col: _count_measure(window_seconds)}, output_col
    )


def trailing_average(
    df: DataFrame,
    window_seconds: int = THIRTY_DAYS,
    output_col: str = "user_avg_amount_30d",
) -> DataFrame:
    """Add the user's mean amount in the trailing window, rounded to the cent, or null if there are no amounts."""
    measures = {
        "_total": _spend_measure(window_seconds),
        "_payments": _count_measure(window_seconds),
    }
    return _with_trailing_measures(df, measures, _mean_amount(output_col))


def trailing_features(df: DataFrame) -> DataFrame:
    """Add the two features used by rules and models: ``user_tx_count_1h`` and ``user_avg_amount_30d``."""
    measures = {
        "user_tx_count_1h": _count_measure(HOUR),
        "_total": _spend_measure(THIRTY_DAYS),
        "_payments": _count_measure(THIRTY_DAYS),
    }
    return _with_trailing_measures(
        df, measures, "user_tx_count_1h", _mean_amount("user_avg_amount_30d")
    )


def trailing_horizons(
    df: DataFrame, horizons: Mapping[str, int] = HORIZONS
) -> DataFrame:
    """Add ``count_<label>`` and ``avg_<label>`` for each horizon, given in seconds."""
    counts = {
        f"count_{label}": _count_measure(span) for label, span in horizons.items()
    }
    totals = {
        f"_total_{label}": _spend_measure(span) for label, span in horizons.items()
    }
    means = (
        rounded_mean(
            f"_total_{label}", f"_total_{label}_excess", f"count_{label}"
        ).alias(f"avg_{label}")
        for label in horizons
    )
    return _with_trailing_measures(df, counts | totals, *counts, *means)


def user_velocity(
    df: DataFrame, window_seconds: int = HOUR, output_col: str = "user_spend_1h"
) -> DataFrame:
    """Add the user's trailing spend and ``seconds_since_previous``, ordering by event time and then ``tx_id``."""
    spend = to_dollars("_total", "_total_excess").alias(output_col)
    features_df = _with_trailing_measures_and_previous(
        df, {"_total": _spend_measure(window_seconds)}, spend, "_second"
    )
    elapsed_seconds = col("_second") - col("previous._second")
    return features_df.select(
        *df.columns, output_col, elapsed_seconds.alias("seconds_since_previous")
    )


def merchant_diversity(
    df: DataFrame, window_seconds: int = DAY, output_col: str = "distinct_merchants_24h"
) -> DataFrame:
    """Add the exact distinct merchant count in the trailing window without collecting a set of merchants."""
    return _with_trailing_measures(
        df, {output_col: DistinctCount("merchant", window_seconds)}, output_col
    )


def geographic_variance(
    df: DataFrame, window_seconds: int = DAY, output_col: str = "distinct_locations_24h"
) -> DataFrame:
    """Add the distinct location count in the trailing window, ``previous_location`` and ``location_changed``.

    Locations are names without coordinates, so variance is measured by distinct count and change, not distance.
    """
    prev_location = col("previous.location")
    return _with_trailing_measures_and_previous(
        df,
        {output_col: DistinctCount("location", window_seconds)},
        output_col,
        "location",
    ).select(
        *df.columns,
        output_col,
        prev_location.alias("previous_location"),
        is_true(col("location") != prev_location).alias("location_changed"),
    )


def behaviour_features(df: DataFrame) -> DataFrame:
    """Add frequency, rolling average, velocity, merchant diversity and geographic variance in one pass."""
    measures = {
        "user_tx_count_1h": _count_measure(HOUR),
        "_hour_total": _spend_measure(HOUR),
        "_total": _spend_measure(THIRTY_DAYS),
        "_payments": _count_measure(THIRTY_DAYS),
        "distinct_merchants_24h": DistinctCount("merchant", DAY),
        "distinct_locations_24h": DistinctCount("location", DAY),
    }
    return _with_trailing_measures(
        df,
        measures,
        "user_tx_count_1h",
        _mean_amount("user_avg_amount_30d"),
        to_dollars("_hour_total", "_hour_total_excess").alias("user_spend_1h"),
        "distinct_merchants_24h",
        "distinct_locations_24h",
    )


def model_features(df: DataFrame, include_behaviour: bool) -> DataFrame:
    """Add the model's input features: the two trailing features, or all five if ``include_behaviour`` is set."""
    return behaviour_features(df) if include_behaviour else trailing_features(df)


def merchant_activity(df: DataFrame) -> DataFrame:
    """Add the merchant's trailing one-hour transaction count and total amount, and 24-hour distinct user count.

    Card testing often happens at a single merchant and is not visible in any one user's history.
    """
    measures = {
        "merchant_tx_count_1h": _count_measure(HOUR),
        "_total": _spend_measure(HOUR),
        "merchant_users_24h": DistinctCount("user_id", DAY),
    }
    total_amount = to_dollars("_total", "_total_excess").alias("merchant_amount_1h")
    return _with_trailing_measures(
        df,
        measures,
        "merchant_tx_count_1h",
        total_amount,
        "merchant_users_24h",
        per="merchant",
    )


def proxy_average(amount: ColumnOrName, factor: float = PROXY_AVERAGE_FACTOR) -> Column:
    """Return a proxy for the 30-day mean: a fixed fraction of the amount, rounded to two decimals."""
    return round_metric(finite_or_null(amount) * factor, 2)


def with_batch_row_number(
    df: DataFrame,
    output_col: str,
    batch_key: Column | None = None,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add the row number in arrival order across all users, as a placeholder for the one-hour count.

    Numbering restarts for each value of ``batch_key``. If it is omitted, all rows form one batch.
    """
    temp_cols = {
        "_batch": lit(0) if batch_key is None else batch_key,
        "_arrival": unix_micros("arrival_ts"),
    }
    basis = (df if basis is None else basis).withColumns(temp_cols)
    return with_row_number(
        df.withColumns(temp_cols), ["_batch"], ["_arrival", "tx_id"], output_col, basis
    ).drop(*temp_cols)


def stateless_features() -> dict[str, Column]:
    """Return placeholder expressions for all features except the count, using only the current transaction."""
    return {
        "user_avg_amount_30d": proxy_average("amount"),
        "user_spend_1h": finite_or_null("amount"),
        "distinct_merchants_24h": isnotnull("merchant").cast("bigint"),
        "distinct_locations_24h": isnotnull("location").cast("bigint"),
    }


def placeholder_features(batch_df: DataFrame) -> DataFrame:
    """Add placeholder values for the behavioural features without using any history."""
    return with_batch_row_number(batch_df, "user_tx_count_1h").withColumns(
        stateless_features()
    )
