"""Prune a large stored table to the rows relevant to an incoming batch."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
    xxhash64,
)

from txrisk.functions.columns import is_true
from txrisk.functions.times import DAY, epoch_seconds, period_number
from txrisk.operators.slicing import broadcast_if_small, look_up
from txrisk.settings import MAX_BROADCAST_ROWS

_MAX_RANGES = 48


class BatchPeriods:
    """The periods of ``length`` seconds that occur in a timestamp column of a cached or materialized batch."""

    def __init__(self, batch_df: DataFrame, time_col: str, length: int):
        self._column, self._length = time_col, length
        self._rows = dict(
            batch_df.groupBy(period_number(epoch_seconds(time_col), length) * length)
            .count()
            .collect()
        )

    @property
    def is_empty(self) -> bool:
        return not self._rows

    def is_near(self, lookback: int = 0, lookahead: int = 0) -> Column:
        """Return a predicate covering at least each period extended by ``lookback`` and ``lookahead`` seconds."""
        return self.is_within((-lookback, lookahead))

    def is_within(self, *offsets: tuple[int, int]) -> Column:
        """Return a predicate covering at least each period shifted by each ``(start, end)`` pair in ``offsets``.

        The predicate is a small set of time ranges that Parquet can use to skip pages. An outlier timestamp therefore
        adds its own range instead of extending the scan over decades. If there are too many ranges, they are merged
        across the gaps that are smallest relative to their distance from the batch's busiest period, because little
        data is stored far from that period.
        """
        ranges = sorted(
            (start + lower, start + self._length + upper)
            for start in self._rows
            for lower, upper in offsets
        )
        if not ranges:
            return lit(False)
        gaps, max_end = [], ranges[0][1]
        for start, end in ranges:
            if start > max_end:
                gaps.append((max_end, start))
            max_end = max(max_end, end)

        peak_start = max(self._rows, key=lambda start: (self._rows[start], start))
        gaps.sort(
            key=lambda gap: (gap[1] - gap[0])
            / max(abs(bound - peak_start) for bound in gap),
            reverse=True,
        )
        bounds = [
            ranges[0][0],
            *sorted(bound for gap in gaps[: _MAX_RANGES - 1] for bound in gap),
            max_end,
        ]
        predicates = (
            f"{self._column} >= timestamp_seconds({start}) AND {self._column} < timestamp_seconds({end})"
            for start, end in zip(bounds[::2], bounds[1::2])
        )
        return expr(" OR ".join(predicates))


class BatchFootprint(BatchPeriods):
    """The event days and users in a cached or materialized batch of valid transactions.

    Users are identified by hash. A collision only makes the affected users' time ranges wider than necessary.
    """

    def __init__(self, batch_df: DataFrame):
        super().__init__(batch_df, "tx_timestamp", DAY)
        event_second = epoch_seconds("tx_timestamp")
        self._moments = batch_df.select(
            *self._user_and_day(event_second), event_second.alias("second")
        )

    def with_user_span(self, df: DataFrame) -> DataFrame:
        """Filter to the batch's users and add each user's ``first_second`` and ``last_second`` in the batch."""
        spans_df = self._moments.groupBy("_user").agg(
            *self._span("first_second", "last_second")
        )
        return self._attach(
            df.withColumn("_user", xxhash64("user_id")),
            spans_df,
            self._most_users,
            ["_user"],
        )

    def with_day_span(self, df: DataFrame, event_second: Column) -> DataFrame:
        """Add ``day_first`` and ``day_last``: the user's batch time range, if any, on the day of ``event_second``."""
        spans_df = self._moments.groupBy("_user", "_day").agg(
            *self._span("day_first", "day_last")
        )
        keyed_df = df.select("*", *self._user_and_day(event_second))
        return self._attach(
            keyed_df, spans_df, self._most_spans, ["_user", "_day"], "left"
        )

    def around(self, df: DataFrame, window_seconds: int) -> DataFrame:
        """Return rows within ``window_seconds`` of a batch row for the same user.

        ``in_reach`` flags rows at or after such a batch row. Time is bucketed into periods of ``window_seconds``, so
        only two timestamps are needed per user and period: the last batch row before the period and the first at or
        after its start. An outlier timestamp therefore selects only the rows near it.
        """
        join_keys = ["_user", "_period"]
        batch_second = col("second")
        event_second = epoch_seconds("tx_timestamp")
        batch_period = period_number(batch_second, window_seconds)
        is_before = batch_second < col("_period") * window_seconds
        nearest_df = (
            self._moments.withColumn(
                "_period", explode(sequence(batch_period - 1, batch_period + 1))
            )
            .groupBy(*join_keys)
            .agg(
                F.max(when(is_before, batch_second)).alias("_before"),
                F.min(when(~is_before, batch_second)).alias("_since"),
            )
        )
        key_cols = {
            "_user": xxhash64("user_id"),
            "_period": period_number(event_second, window_seconds),
        }
        candidates_df = df.filter(
            self.is_near(window_seconds, window_seconds)
        ).withColumns(key_cols)
        return (
            look_up(
                candidates_df,
                nearest_df,
                3 * self._most_spans,
                join_keys,
                monotonically_increasing_id(),
            )
            .withColumn(
                "in_reach",
                is_true(
                    (col("_before") >= event_second - window_seconds)
                    | (col("_since") <= event_second)
                ),
            )
            .filter(col("in_reach") | (col("_since") <= event_second + window_seconds))
            .drop(*join_keys, "_before", "_since")
        )

    @cached_property
    def _most_spans(self) -> int:
        """Upper bound on (user, day) pairs: the row count, or a distinct count if that exceeds the broadcast limit."""
        row_count = sum(self._rows.values())
        if row_count <= MAX_BROADCAST_ROWS.get(self._moments.sparkSession):
            return row_count
        return self._moments.select("_user", "_day").distinct().count()

    @cached_property
    def _most_users(self) -> int:
        """Upper bound on distinct users.

        A multi-day batch has far fewer users than (user, day) pairs, so its users may still fit the broadcast limit.
        """
        if self._most_spans <= MAX_BROADCAST_ROWS.get(self._moments.sparkSession):
            return self._most_spans
        return self._moments.select("_user").distinct().count()

    @staticmethod
    def _attach(
        df: DataFrame,
        spans_df: DataFrame,
        max_spans: int,
        join_keys: list[str],
        how: str = "inner",
    ) -> DataFrame:
        return look_up(
            df, spans_df, max_spans, join_keys, monotonically_increasing_id(), how
        ).drop(*join_keys)

    @staticmethod
    def _user_and_day(event_second: Column) -> list[Column]:
        return [
            xxhash64("user_id").alias("_user"),
            period_number(event_second, DAY).alias("_day"),
        ]

    @staticmethod
    def _span(start_col: str, end_col: str) -> list[Column]:
        return [F.min("second").alias(start_col), F.max("second").alias(end_col)]


def filter_by_id_range(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Filter ``tx_id`` to the min/max range of the single-column ``ids_df`` so Parquet can skip other rows."""
    min_id, max_id = ids_df.agg(F.min(ids_df[0]), F.max(ids_df[0])).first()
    return df.filter(col("tx_id").between(min_id, max_id))


def filter_new_transactions(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of a cached batch whose ``tx_id`` is not in ``existing_df``."""
    return batch_df.join(
        filter_by_id_range(existing_df, batch_df.select("tx_id")), "tx_id", "left_anti"
    )


def filter_by_key_hashes(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to ``lookup_df`` on the hash of ``keys``, broadcasting the hashes if there are few enough."""
    hashes_df = lookup_df.select(xxhash64(*keys).alias("_wanted")).distinct()
    row_count = lookup_df.count()
    if row_count > MAX_BROADCAST_ROWS.get(df.sparkSession):
        row_count = hashes_df.count()
    return df.join(
        broadcast_if_small(hashes_df, row_count),
        xxhash64(*keys) == col("_wanted"),
        "left_semi",
    )
