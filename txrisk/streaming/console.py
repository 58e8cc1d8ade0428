"""Streaming jobs that update the analyst console. Dashboards only need to read their small output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.money import MONEY_SCHEMA, money_sums, total_dollars
from txrisk.functions.times import utc_hour
from txrisk.operators.alerts import (
    CONSOLE_LENGTH,
    alert_feed,
    alert_kpis,
    alert_totals,
    high_risk_count,
    latest_alerts,
)
from txrisk.schemas import ALERT_ROW_SCHEMA, PROBABILITY
from txrisk.sources.commits import CommittedTable, UpsertTable
from txrisk.sources.tables import literal_table
from txrisk.sources.topics import Subscription
from txrisk.streaming.ingestion import read_alerts


class AlertConsole:
    """Tracks the latest alerts and publishes a feed and three KPIs from them after each batch."""

    def __init__(self, spark: SparkSession, path: str, length: int = CONSOLE_LENGTH):
        self._spark, self._length = spark, length
        self._no_alerts = literal_table(spark, [], ALERT_ROW_SCHEMA)
        self._recent = CommittedTable(spark, f"{path}/recent", ALERT_ROW_SCHEMA)
        self._feed = CommittedTable(
            spark, f"{path}/feed", alert_feed(self._no_alerts).schema
        )
        self._summary = CommittedTable(
            spark, f"{path}/summary", alert_kpis(self._no_alerts).schema
        )

    def follow(
        self, source: Subscription, feed: bool = True, summary: bool = True
    ) -> StreamingQuery:
        """Start a query that refreshes the selected views. Only the latest alerts are retained between batches."""

        def publish_views(batch_df: DataFrame, batch_id: int) -> None:
            candidates = batch_df.unionByName(self._recent.latest(before=batch_id))
            recent_alerts = self._recent.snapshot(
                latest_alerts(candidates, self._length), batch_id
            )
            if feed:
                self._feed.snapshot(alert_feed(recent_alerts, self._length), batch_id)
            if summary:
                self._summary.snapshot(
                    alert_kpis(recent_alerts, self._length), batch_id
                )

        return source.for_each_batch(read_alerts(self._spark, source), publish_views)

    def feed(self) -> DataFrame:
        return self._feed.latest()

    def summary(self) -> DataFrame:
        """Return the KPIs as a single row. All values are zero before the first batch."""
        return (
            self._summary.latest()
            if self._summary.next_number()
            else alert_kpis(self._no_alerts)
        )


def totals_table(spark: SparkSession, path: str) -> CommittedTable:
    return CommittedTable(
        spark,
        path,
        "alert_count bigint, total_amount double, max_probability_pct double",
    )


def running_alert_totals(
    spark: SparkSession, source: Subscription, path: str
) -> StreamingQuery:
    """Publish cumulative console KPIs over all alerts after each batch. The state is a single row."""
    totals = alert_totals(read_alerts(spark, source))
    return source.for_each_update(
        totals, totals_table(spark, path).snapshot, "complete"
    )


def trend_table(spark: SparkSession, path: str) -> UpsertTable:
    schema = (
        "hour_start timestamp, alert_count bigint, high_count bigint, user_count bigint, "
        "total_amount double, mean_probability double, max_probability double"
    )
    return UpsertTable(spark, path, schema, ["hour_start"])


def alert_trend_hourly(
    spark: SparkSession, source: Subscription, path: str
) -> StreamingQuery:
    """Maintain a table of alert metrics per UTC arrival hour.

    An exact streaming distinct count would hold all of an hour's users in one state value. Instead, each batch
    stores subtotals by hour and user, and only the hours in the batch's time range are re-aggregated.
    """
    sink = trend_table(spark, path)
    subtotals_table = CommittedTable(
        spark,
        f"{source.checkpoint}/subtotals",
        f"hour bigint, user_id string, alerts bigint, high_count bigint, {MONEY_SCHEMA}, "
        "scores bigint, score_sum double, score_max double",
        order=["hour"],
    )
    user_aggs = [
        count("*").alias("alerts"),
        high_risk_count(),
        *money_sums("amount"),
        count(PROBABILITY).alias("scores"),
        F.sum(PROBABILITY).alias("score_sum"),
        F.max(PROBABILITY).alias("score_max"),
    ]
    hourly_aggs = [
        F.sum("alerts").alias("alert_count"),
        F.sum("high_count").alias("high_count"),
        count_distinct("user_id").alias("user_count"),
        total_dollars().alias("total_amount"),
        try_divide(F.sum("score_sum"), F.sum("scores")).alias("mean_probability"),
        F.max("score_max").alias("max_probability"),
    ]

    def update_trend(batch_df: DataFrame, batch_id: int) -> None:
        subtotals_table.fold_if_due(batch_id)
        batch_subtotals = subtotals_table.commit(
            batch_df.groupBy("hour", "user_id").agg(*user_aggs), batch_id
        )
        min_hour, max_hour = batch_subtotals.agg(F.min("hour"), F.max("hour")).first()
        affected_df = subtotals_table.read(before=batch_id + 1).filter(
            col("hour").between(min_hour, max_hour)
        )
        sink.upsert(
            affected_df.groupBy(timestamp_seconds("hour").alias("hour_start")).agg(
                *hourly_aggs
            ),
            batch_id,
        )

    alerts = read_alerts(spark, source).withColumn(
        "hour", unix_seconds(utc_hour("arrival_ts"))
    )
    return source.for_each_batch(alerts, update_trend)
