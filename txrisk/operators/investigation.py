"""Alert investigation: user history, alert-to-transaction matching, and groups of users linked by alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, expr, lit, try_divide

from txrisk.functions.money import money_parts, rounded_mean
from txrisk.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    THIRTY_DAYS,
    epoch_seconds,
    period_number,
    utc_date,
)
from txrisk.operators.cleaning import with_event_time
from txrisk.operators.components import connected_components
from txrisk.operators.ordered import with_running_aggregates
from txrisk.operators.slicing import Slicing
from txrisk.sources.workspace import materialize

# Fields used to match an alert to a transaction.
MATCH_FIELDS = ("user_id", "timestamp", "amount")


def alert_history_context(
    alerts_df: DataFrame, valid_df: DataFrame, window_seconds: int = THIRTY_DAYS
) -> DataFrame:
    """Summarize the user's transactions in ``[t - window_seconds, t)`` for each alert with a user and parseable time.

    A maximum cannot be derived by subtracting running totals, so the window is built from two parts. Time is
    bucketed into blocks of ``window_seconds``; each window is a prefix of the alert's block plus a suffix of the
    previous block. Prefixes use forward running aggregates and suffixes use backward ones, so alerts are never
    joined to individual transactions.
    """
    time_cols = {
        "second": epoch_seconds("tx_timestamp"),
        "block": period_number(epoch_seconds("tx_timestamp"), window_seconds),
    }
    timed_df = (
        with_event_time(alerts_df)
        .dropna(subset=["user_id", "tx_timestamp"])
        .withColumns(time_cols)
    )
    timed_df = materialize(
        timed_df.select("alert_id", "user_id", "merchant", "location", *time_cols),
        "alerts",
    )

    # In both directions, a payment is in the window if its position is at most the alert's.
    stack_aliases = "AS (side, part, position)"
    probes_df = timed_df.selectExpr(
        "*",
        f"stack(2, 1, block, second - 1, -1, block - 1, {window_seconds} - second) {stack_aliases}",
    )
    payments_df = valid_df.withColumns(time_cols).selectExpr(
        "*", f"stack(2, 1, block, second, -1, block, -second) {stack_aliases}"
    )
    group_keys = ["user_id", "side", "part"]

    events_df = payments_df.select(
        *group_keys,
        "position",
        "amount",
        col("tx_id").alias("id"),
        lit(0).alias("is_probe"),
    )
    events_df = events_df.unionByName(
        probes_df.select(
            *group_keys,
            "position",
            col("alert_id").alias("id"),
            lit(1).alias("is_probe"),
        ),
        allowMissingColumns=True,
    )
    sums = {"payments": 1 - col("is_probe"), **money_parts("amount")}
    partial_aggs_df = with_running_aggregates(
        events_df,
        group_keys,
        ["position", "is_probe", "id"],
        sums,
        {"largest": "amount"},
    ).filter("is_probe = 1")
    partial_aggs_df = partial_aggs_df.select(
        col("id").alias("alert_id"), "user_id", *sums, "largest"
    )

    def unpivot_attributes(df: DataFrame, *id_cols: str) -> DataFrame:
        return df.unpivot(
            [*id_cols, *group_keys], ["merchant", "location"], "field", "value"
        ).dropna(subset="value")

    join_keys = [*group_keys, "field", "value"]
    alert_attrs_df = unpivot_attributes(probes_df, "alert_id", "position")
    min_positions_df = (
        unpivot_attributes(payments_df, "position")
        .groupBy(*join_keys)
        .agg(F.min("position").alias("nearest"))
    )
    known_attrs_df = (
        Slicing.plan(alert_attrs_df, join_keys, row_id="alert_id")
        .look_up(alert_attrs_df, min_positions_df)
        .filter("nearest <= position")
    )

    return (
        partial_aggs_df.unionByName(
            known_attrs_df.select("alert_id", "user_id", "field"),
            allowMissingColumns=True,
        )
        .groupBy("alert_id", "user_id")
        .agg(
            F.sum("payments").alias("prior_count"),
            rounded_mean(F.sum("cents"), F.sum("excess"), F.sum("payments")).alias(
                "prior_avg_amount"
            ),
            F.max("largest").alias("prior_max_amount"),
            expr("bool_or(field <=> 'merchant') AS known_merchant"),
            expr("bool_or(field <=> 'location') AS known_location"),
        )
    )


def match_alerts(
    alerts_df: DataFrame, transactions_df: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Match each alert on ``MATCH_FIELDS`` to transactions that arrived up to ``window_seconds`` before it.

    Return the candidate count, the latest candidate and the alert's latency relative to it. Candidates are counted
    with a running sum rather than joined to alerts, so the cost stays linear even with many duplicates.
    """
    match_keys = list(MATCH_FIELDS)
    candidates_df = transactions_df.dropna(subset=match_keys).selectExpr(
        *match_keys,
        "tx_id AS id",
        "0 AS is_alert",
        f"stack(2, unix_micros(arrival_ts), 1, unix_micros(arrival_ts) + {window_seconds * MICROS_PER_SECOND + 1}, -1) AS (at, step)",
    )
    probes_df = alerts_df.selectExpr(
        *match_keys,
        "alert_id AS id",
        "1 AS is_alert",
        "unix_micros(arrival_ts) AS at",
        "0 AS step",
    )
    matched_df = with_running_aggregates(
        candidates_df.unionByName(probes_df),
        match_keys,
        ["at", "is_alert", "id"],
        sums={"candidate_count": "step"},
        maxima={"last": expr("if(step = 1, struct(at, id), NULL)")},
    )
    return matched_df.filter("is_alert = 1").selectExpr(
        "id AS alert_id",
        "candidate_count",
        "if(candidate_count > 0, last.id, NULL) AS tx_id",
        "if(candidate_count > 0, (at - last.at) div 1000, NULL) AS latency_ms",
    )


def linked_alert_groups(
    alerts_df: DataFrame, window_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Group users transitively linked by alerts at the same merchant and location within ``window_seconds``.

    All alerts in a time slot of that length are connected, so each user needs only one edge, to the slot's minimum
    user ID. Adjacent slots are linked if their nearest alerts fall within the window. This gives the same connected
    components as linking every pair, with fewer than twice as many edges as alerts.
    """
    slot_keys = ["merchant", "location", "slot"]
    event_second = epoch_seconds("tx_timestamp")
    visits_df = materialize(
        with_event_time(alerts_df)
        .withColumns(
            {
                "second": event_second,
                "slot": period_number(event_second, window_seconds),
            }
        )
        .select("alert_id", "user_id", "second", *slot_keys)
        .dropna(),
        "visits",
    )
    slots_df = visits_df.groupBy(*slot_keys).agg(
        F.min("user_id").alias("hub"),
        F.min("second").alias("first"),
        F.max("second").alias("last"),
    )
    intra_slot_edges_df = Slicing.plan(visits_df, slot_keys, row_id="alert_id").look_up(
        visits_df, slots_df
    )
    prev_slots_df = slots_df.selectExpr(
        "merchant", "location", "slot + 1 AS slot", "struct(hub, last) AS previous"
    )
    cross_slot_edges_df = slots_df.join(prev_slots_df, slot_keys).filter(
        f"first - previous.last <= {window_seconds}"
    )

    members_df = connected_components(
        intra_slot_edges_df.select("hub", "user_id").union(
            cross_slot_edges_df.select("hub", "previous.hub")
        )
    )
    sizes_df = members_df.groupBy("component").agg(count("*").alias("group_size"))
    result_df = Slicing.plan(members_df, ["component"], row_id="node").look_up(
        members_df, sizes_df
    )
    return result_df.selectExpr(
        "node AS user_id", "component AS group_id", "group_size"
    )


def common_purchase_points(
    alerts_df: DataFrame, valid_df: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Count each merchant's customers and those first alerted 1 to ``lookback_days`` days after a payment there.

    Cards skimmed at a merchant tend to be misused soon afterwards. ``z_score`` is the number of standard errors
    by which the merchant's alerted-customer rate exceeds the rate across all merchants.
    """
    first_alerts_df = alerts_df.groupBy("user_id").agg(
        utc_date(F.min("arrival_ts")).alias("alerted")
    )
    offsets_df = first_alerts_df.selectExpr(
        "*", f"explode(sequence(1, {lookback_days})) AS gap"
    )
    lookback_df = offsets_df.withColumn("day", date_sub("alerted", "gap"))
    visits_df = valid_df.dropna(subset="merchant").select(
        "merchant", "user_id", utc_date("tx_timestamp").alias("day")
    )
    merchants_df = materialize(
        visits_df.distinct()
        .join(lookback_df, ["user_id", "day"], "left")
        .groupBy("merchant", "user_id")
        .agg(F.max("alerted").alias("alerted"))
        .groupBy("merchant")
        .agg(
            count("*").alias("customers"), count("alerted").alias("alerted_customers")
        ),
        "purchase-points",
    )
    baseline_rate = merchants_df.select(
        try_divide(F.sum("alerted_customers"), F.sum("customers"))
    ).scalar()
    return merchants_df.withColumn(
        "expected_customers", col("customers") * baseline_rate
    ).selectExpr(
        "*",
        "try_divide(alerted_customers - expected_customers, "
        "sqrt(expected_customers * (1 - expected_customers / customers))) AS z_score",
    )
