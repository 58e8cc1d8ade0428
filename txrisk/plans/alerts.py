"""Analyst-facing queries on the alert topic: console views, incidents, reports and investigation leads."""

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.risk import HIGH_RISK_THRESHOLD
from txrisk.operators import alerts, investigation
from txrisk.operators.association import propagate_risk
from txrisk.operators.messages import decode_alerts
from txrisk.plans.features import read_valid_payments
from txrisk.sources.replay import Replay, captured_messages, replay_all, replay_topic
from txrisk.sources.tables import read_table
from txrisk.sources.topics import await_all
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming import console
from txrisk.streaming.incidents import AlertBursts, AlertMatcher
from txrisk.streaming.ingestion import alert_table, store_alerts


def captured_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_alerts(captured_messages(spark, data_dir, "alert_messages"))


def read_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the alert topic into a typed table and return it, stopping and restarting the stream once midway."""
    replay = replay_topic(spark, data_dir, "alert_messages")
    output_dir = new_scratch_path(spark, "alerts")
    for fraction in (0.5, 1.0):
        source = replay.release(fraction).subscription()
        await_all(
            store_alerts(
                spark, source, f"{output_dir}/table", f"{output_dir}/quarantine"
            )
        )
    return alert_table(spark, f"{output_dir}/table").read()


def live_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console's alert count, intercepted amount and maximum probability over the latest 50 alerts."""
    alert_console = console.AlertConsole(spark, new_scratch_path(spark, "console"))
    await_all(
        alert_console.follow(replay_all(spark, data_dir, "alert_messages"), feed=False)
    )
    return alert_console.summary()


def live_alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the console's feed of the latest 50 alerts, newest first."""
    alert_console = console.AlertConsole(spark, new_scratch_path(spark, "console"))
    await_all(
        alert_console.follow(
            replay_all(spark, data_dir, "alert_messages"), summary=False
        )
    )
    return alert_console.feed()


def running_alert_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running alert count, intercepted amount and maximum probability over all alerts."""
    path = new_scratch_path(spark, "totals")
    await_all(
        console.running_alert_totals(
            spark, replay_all(spark, data_dir, "alert_messages"), path
        )
    )
    return console.totals_table(spark, path).latest()


def alert_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert, high-risk alert and user counts, total amount and probability statistics per arrival hour."""
    path = new_scratch_path(spark, "trend")
    await_all(
        console.alert_trend_hourly(
            spark, replay_all(spark, data_dir, "alert_messages"), path
        )
    )
    return console.trend_table(spark, path).read()


def alert_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's alerts into incidents, so that an analyst reviews each burst only once."""
    bursts = AlertBursts(
        spark,
        replay_all(spark, data_dir, "alert_messages"),
        new_scratch_path(spark, "bursts"),
    )
    await_all(bursts.start())
    bursts.finish()
    return bursts.table.read()


def alert_latency_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each alert to its source transaction, if any, and compute the transaction-to-alert latency."""
    archive = read_table(spark, data_dir, "tx_archive").select(
        "tx_id", "arrival_ts", *investigation.MATCH_FIELDS
    )
    matcher = AlertMatcher(
        spark,
        replay_all(spark, data_dir, "alert_messages"),
        new_scratch_path(spark, "matches"),
    )
    await_all(matcher.start(Replay(archive).release().subscription().messages(spark)))
    matcher.finish()
    return matcher.table.read()


def alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated alerts and intercepted amounts by day, by merchant, by location and overall."""
    return alerts.alert_rollup(alerts.first_copies(captured_alerts(spark, data_dir)))


def top_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 users by intercepted amount, after deduplicating re-sent alerts."""
    return alerts.top_risk_users(alerts.first_copies(captured_alerts(spark, data_dir)))


def alert_history_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with the user's archived transaction history from the preceding 30 days."""
    valid_payments = read_valid_payments(spark, data_dir, "merchant", "location")
    return investigation.alert_history_context(
        captured_alerts(spark, data_dir), valid_payments
    )


def linked_alert_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential fraud rings: users linked by alerts at the same merchant and location within minutes."""
    return investigation.linked_alert_groups(captured_alerts(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants for possible card compromise by how often customers get a first alert in the following week."""
    valid_payments = read_valid_payments(spark, data_dir, "merchant")
    return investigation.common_purchase_points(
        captured_alerts(spark, data_dir), valid_payments
    )


def propagate_alert_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user and merchant by propagating risk from users with high-risk alerts."""
    high_risk_alerts = captured_alerts(spark, data_dir).filter(
        f"fraud_probability > {HIGH_RISK_THRESHOLD}D"
    )
    return propagate_risk(read_table(spark, data_dir, "tx_archive"), high_risk_alerts)
