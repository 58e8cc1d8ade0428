"""Streaming jobs that sessionize alerts and match them to their source transactions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.columns import is_true, integer_divide
from txrisk.functions.money import MONEY_SCHEMA, money_parts, money_sums, to_dollars
from txrisk.functions.times import ALLOWED_LATENESS, HOUR, MICROS_PER_SECOND, MINUTE
from txrisk.operators.arrival_sums import MIN_TIME
from txrisk.operators.footprint import filter_by_key_hashes
from txrisk.operators.investigation import MATCH_FIELDS, match_alerts
from txrisk.schemas import ALERT_ROW_SCHEMA, PROBABILITY
from txrisk.session import persisted
from txrisk.sources.commits import CommittedTable
from txrisk.sources.tables import literal_table
from txrisk.sources.topics import Subscription
from txrisk.streaming.ingestion import read_alerts

# Sentinel commit ID for the final flush after a stream ends. Larger than any real batch ID.
_END_OF_STREAM = 2**62

_BURST_SCHEMA = (
    "user_id string, burst_start timestamp, burst_end timestamp, alert_count bigint"
)


class AlertBursts:
    """Sessionizes each user's alerts into incidents: bursts of alerts that arrive at most ``gap_seconds`` apart.

    Each burst is written to ``table`` once. Alerts behind the watermark could change bursts that have already been
    written, so they are routed to the ``late`` table instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Subscription,
        path: str,
        gap_seconds: int = 30 * MINUTE,
    ):
        self._spark = spark
        self._source = source
        self._gap = gap_seconds * MICROS_PER_SECOND
        self.table = CommittedTable(
            spark, path, f"{_BURST_SCHEMA}, total_amount double, max_probability double"
        )
        self.late = CommittedTable(spark, f"{path}/_late", ALERT_ROW_SCHEMA)
        self._open = CommittedTable(
            spark,
            f"{source.checkpoint}/open",
            f"{_BURST_SCHEMA}, {MONEY_SCHEMA}, max_probability double",
        )

    def start(self, watermark_delay: int = ALLOWED_LATENESS) -> StreamingQuery:
        """Append each burst once the watermark (broker time minus ``watermark_delay`` seconds) closes it."""

        def get_watermark(bursts: DataFrame) -> int:
            """Derive the watermark from the open bursts, which always include the latest alert."""
            max_arrival = bursts.agg(F.max(unix_micros("burst_end"))).first()[0]
            return (
                MIN_TIME
                if max_arrival is None
                else max_arrival - watermark_delay * MICROS_PER_SECOND
            )

        def sessionize(batch_df: DataFrame, batch_id: int) -> None:
            open_bursts = self._open.latest(before=batch_id)
            is_late = unix_micros("arrival_ts") < get_watermark(open_bursts)
            with persisted(batch_df), persisted(
                self._extended(open_bursts, batch_df.filter(~is_late))
            ) as bursts:
                self.late.commit(batch_df.filter(is_late), batch_id)
                is_closed = unix_micros("burst_end") + self._gap < get_watermark(bursts)
                self.table.commit(
                    _with_total_amount(bursts.filter(is_closed)), batch_id
                )
                self._open.snapshot(bursts.filter(~is_closed), batch_id)

        return self._source.for_each_batch(
            read_alerts(self._spark, self._source).filter("user_id IS NOT NULL"),
            sessionize,
        )

    def still_open(self) -> DataFrame:
        """Return the open bursts, which new alerts can still extend."""
        return _with_total_amount(self._open.latest()).select(self.table.schema.names)

    def finish(self) -> None:
        """Flush the open bursts. Call only when the topic will receive no more messages."""
        self.table.commit(self.still_open(), _END_OF_STREAM)

    def _extended(self, bursts: DataFrame, alerts: DataFrame) -> DataFrame:
        """Merge new alerts into the existing bursts.

        A user's alerts in one gap-sized time bucket always share a burst, so hot keys are pre-aggregated before
        the shuffle.
        """
        single_alert_bursts = alerts.withColumns(money_parts("amount")).selectExpr(
            "*",
            "arrival_ts AS burst_start",
            "arrival_ts AS burst_end",
            "1 AS alert_count",
            f"{PROBABILITY} AS max_probability",
        )
        buckets = _merge_bursts(
            single_alert_bursts.withColumn(
                "part",
                integer_divide(unix_micros("arrival_ts") - MIN_TIME, self._gap + 1),
            )
        )
        user_window = Window.partitionBy("user_id").orderBy("burst_start", "burst_end")
        prev_max_end = F.max(unix_micros("burst_end")).over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_burst = ~is_true(unix_micros("burst_start") - prev_max_end <= self._gap)
        flagged_df = buckets.unionByName(bursts).withColumn("opens", is_new_burst)
        return _merge_bursts(
            flagged_df.withColumn("part", count_if("opens").over(user_window))
        )


def _merge_bursts(bursts: DataFrame) -> DataFrame:
    """Aggregate to one burst per user and ``part``."""
    merged_df = bursts.groupBy("user_id", "part").agg(
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("alert_count").alias("alert_count"),
        *money_sums(),
        F.max("max_probability").alias("max_probability"),
    )
    return merged_df.drop("part")


def _with_total_amount(bursts: DataFrame) -> DataFrame:
    return bursts.withColumn("total_amount", coalesce(to_dollars(), lit(0.0)))


class AlertMatcher:
    """Matches an alert stream to a stream of archived transactions by content to measure alert latency.

    A stream-stream join would emit every pair of duplicate alerts and duplicate transactions. Instead, both streams
    are buffered in a table in arrival order, and each batch reads only the time range that their combined watermark
    has just passed. Either stream may lag the other by any amount, and buffered rows are not rescanned meanwhile.

    Expired transactions are evicted periodically. An alert whose ``lookback_seconds`` window reaches the latest
    evicted transaction could miss a candidate, so it is routed to the ``late`` table instead of ``table``.
    """

    def __init__(
        self,
        spark: SparkSession,
        alerts: Subscription,
        path: str,
        lookback_seconds: int = HOUR,
    ):
        self._spark = spark
        self._alerts = alerts
        self._span = lookback_seconds
        self.table = CommittedTable(
            spark,
            path,
            "alert_id bigint, candidate_count bigint, tx_id bigint, latency_ms bigint",
        )
        self.late = CommittedTable(spark, f"{path}/_late", ALERT_ROW_SCHEMA)
        buffer_schema = (
            "moment bigint, alert_id bigint, tx_id bigint, arrival_ts timestamp, "
            "user_id string, timestamp string, amount double"
        )
        self._waiting = CommittedTable(
            spark, f"{alerts.checkpoint}/waiting", buffer_schema, order=["moment"]
        )
        progress_schema = "alerts bigint, transactions bigint, settled bigint"
        self._progress = CommittedTable(
            spark, f"{alerts.checkpoint}/progress", progress_schema
        )
        self._discarded = CommittedTable(
            spark, f"{alerts.checkpoint}/discarded", "moment bigint"
        )

    def start(
        self, transactions: DataFrame, watermark_delay: int = ALLOWED_LATENESS
    ) -> StreamingQuery:
        """Append one row per alert, allowing broker timestamps to be ``watermark_delay`` seconds out of order.

        Older alerts are matched immediately, or routed to ``late`` if a candidate may have been evicted.
        """
        arrival = col("moment")
        is_alert = col("alert_id").isNotNull()
        max_aggs = [F.max(when(side, arrival)) for side in (is_alert, ~is_alert)]

        def match_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_df = self._waiting.commit(batch_df, batch_id)
            *max_times, prev_watermark = self._reached(before=batch_id)
            is_late = is_alert & is_true(
                arrival
                <= self._discarded_until(batch_id) + self._span * MICROS_PER_SECOND
            )
            min_agg = F.min(when(is_alert & ~is_late, arrival))
            late_count, min_alert_time, *batch_max_times = new_df.agg(
                count_if(is_late), min_agg, *max_aggs
            ).first()
            if late_count:
                self.late.commit(batch_df.filter(is_late), batch_id)
            max_times = [
                old if new is None else max(old, new)
                for old, new in zip(max_times, batch_max_times)
            ]
            watermark = max(
                prev_watermark, min(max_times) - watermark_delay * MICROS_PER_SECOND
            )
            match_start = (
                prev_watermark
                if min_alert_time is None
                else min(prev_watermark, min_alert_time)
            )
            if match_start < watermark:
                cutoff = match_start - self._span * MICROS_PER_SECOND
                self._waiting.fold_if_due(
                    batch_id, lambda df: self._discard(df, cutoff, batch_id)
                )
                buffered_df = self._waiting.read(before=batch_id).filter(
                    ~is_alert | (arrival >= prev_watermark)
                )
                ready_df = buffered_df.unionByName(new_df.filter(~is_late)).filter(
                    arrival.between(cutoff, watermark - 1)
                )
                self.table.commit(self._matches(ready_df), batch_id)
            self._progress.snapshot(
                literal_table(
                    self._spark, [(*max_times, watermark)], self._progress.schema
                ),
                batch_id,
            )

        combined_df = read_alerts(self._spark, self._alerts).unionByName(
            transactions, allowMissingColumns=True
        )
        events = combined_df.withColumn("moment", unix_micros("arrival_ts"))
        return self._alerts.for_each_batch(
            events.select("moment", "tx_id", *self.late.schema.names), match_batch
        )

    def finish(self) -> None:
        """Match the remaining buffered alerts. Call only when both streams have permanently ended."""
        watermark = self._reached()[-1]
        cutoff = when(
            isnull("alert_id"), watermark - self._span * MICROS_PER_SECOND
        ).otherwise(watermark)
        self.table.commit(
            self._matches(self._waiting.read().filter(col("moment") >= cutoff)),
            _END_OF_STREAM,
        )

    def _reached(self, before: int | None = None) -> tuple[int, int, int]:
        """Return each stream's latest arrival time and the watermark before which all alerts have been matched."""
        return self._progress.latest(before).first() or (MIN_TIME,) * 3

    def _discarded_until(self, before: int) -> int:
        """Return the arrival time of the latest transaction evicted by an earlier batch."""
        return (self._discarded.latest(before).first() or (MIN_TIME,))[0]

    def _discard(self, df: DataFrame, cutoff: int, batch_id: int) -> DataFrame:
        """Return the rows to retain. The eviction is recorded first because a retried batch skips compaction."""
        evicted_df = df.filter(isnull("alert_id") & (col("moment") < cutoff))
        max_evicted_time = greatest(
            F.max("moment"), lit(self._discarded_until(batch_id))
        )
        self._discarded.snapshot(
            evicted_df.agg(max_evicted_time.alias("moment")), batch_id
        )
        return df.filter(col("moment") >= cutoff)

    def _matches(self, df: DataFrame) -> DataFrame:
        alerts = df.filter("alert_id IS NOT NULL")
        transactions = df.filter("alert_id IS NULL")
        return match_alerts(
            alerts, filter_by_key_hashes(transactions, alerts, MATCH_FIELDS), self._span
        )
