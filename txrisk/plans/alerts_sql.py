"""DuckDB reference queries that define the expected results of :mod:`txrisk.plans.alerts`."""

from txrisk.plans.shared_sql import (
    ALERTS,
    ARCHIVE,
    THIRTY_DAYS,
    TRANSACTION_FIELDS,
    cents,
    dollars,
    mean_cents,
    format_decimal,
    with_event_time,
    valid,
)

_TOTAL_AMOUNT = dollars(f"sum({cents('amount')})")
_LATEST_ALERTS = (
    f"(SELECT * FROM {ALERTS} ORDER BY arrival_ts DESC, alert_id DESC LIMIT 50)"
)
_DEDUPLICATED_ALERTS = f"""(
    SELECT {TRANSACTION_FIELDS}, fraud_probability, is_fraud, min(arrival_ts) AS arrival_ts
    FROM {ALERTS} GROUP BY ALL)"""
_SUMMARY_METRICS = f"""
    count(*) AS alert_count, {_TOTAL_AMOUNT} AS total_amount,
    coalesce(max(fraud_probability) * 100, 0) AS max_probability_pct"""

READ_ALERTS = f"SELECT * FROM {ALERTS}"

LIVE_ALERT_SUMMARY = f"""
    SELECT *, '$' || format('{{:,.2f}}', total_amount) AS total_amount_text,
           if(alert_count = 0, '0.0%', printf('%.2f%%', max_probability_pct)) AS max_probability_text
    FROM (SELECT {_SUMMARY_METRICS} FROM {_LATEST_ALERTS})"""

LIVE_ALERT_FEED = f"""
    SELECT CAST(row_number() OVER (ORDER BY arrival_ts DESC, alert_id DESC) AS INTEGER) AS feed_position, alert_id,
           {TRANSACTION_FIELDS}, {format_decimal("fraud_probability * 100")} || '%' AS fraud_probability
    FROM {_LATEST_ALERTS}"""

RUNNING_ALERT_TOTALS = f"SELECT {_SUMMARY_METRICS} FROM {ALERTS}"

ALERT_TREND_HOURLY = f"""
    SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS alert_count,
           count(*) FILTER (fraud_probability > 0.9) AS high_count, count(DISTINCT user_id) AS user_count,
           {_TOTAL_AMOUNT} AS total_amount, avg(fraud_probability) AS mean_probability,
           max(fraud_probability) AS max_probability
    FROM {ALERTS}
    GROUP BY ALL"""

ALERT_BURSTS = f"""
    WITH marked AS (
        SELECT *, coalesce(lag(arrival_ts) OVER (PARTITION BY user_id ORDER BY arrival_ts)
                           < arrival_ts - INTERVAL 1800 SECONDS, true) AS opens
        FROM {ALERTS} WHERE user_id IS NOT NULL)
    SELECT user_id, min(arrival_ts) AS burst_start, max(arrival_ts) AS burst_end, count(*) AS alert_count,
           {_TOTAL_AMOUNT} AS total_amount, max(fraud_probability) AS max_probability
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY arrival_ts) AS burst FROM marked)
    GROUP BY user_id, burst"""

ALERT_LATENCY_MATCH = f"""
    SELECT alert_id, count(x.tx_id) AS candidate_count,
           first(x.tx_id ORDER BY x.arrival_ts DESC, x.tx_id DESC) AS tx_id,
           min(epoch_us(a.arrival_ts) - epoch_us(x.arrival_ts)) // 1000 AS latency_ms
    FROM {ALERTS} a LEFT JOIN {ARCHIVE} x
      ON x.user_id = a.user_id AND x."timestamp" = a."timestamp" AND x.amount = a.amount
     AND x.arrival_ts BETWEEN a.arrival_ts - INTERVAL 3600 SECONDS AND a.arrival_ts
    GROUP BY alert_id"""

ALERT_ROLLUP = f"""
    SELECT dimension, dimension_value, count(*) AS alert_count, count(DISTINCT user_id) AS user_count,
           {_TOTAL_AMOUNT} AS total_amount, max(fraud_probability) AS max_probability
    FROM (SELECT *, unnest(['day', 'merchant', 'location', 'all']) AS dimension,
                 unnest([strftime(arrival_ts, '%Y-%m-%d'), merchant, location, 'all']) AS dimension_value
          FROM {_DEDUPLICATED_ALERTS})
    GROUP BY ALL"""

TOP_RISK_USERS = f"""
    SELECT CAST(row_number() OVER (ORDER BY total_amount DESC, user_id) AS INTEGER) AS risk_rank, *
    FROM (SELECT user_id, {_TOTAL_AMOUNT} AS total_amount, count(*) AS alert_count,
                 count(*) FILTER (fraud_probability > 0.9) AS high_count, max(fraud_probability) AS max_probability,
                 max(arrival_ts) AS last_alert_at
          FROM {_DEDUPLICATED_ALERTS} WHERE user_id IS NOT NULL GROUP BY user_id)
    QUALIFY risk_rank <= 100"""

ALERT_HISTORY_CONTEXT = f"""
    SELECT alert_id, a.user_id, count(h.tx_id) AS prior_count,
           CAST({mean_cents("sum(h.cents)", "count(h.tx_id)")} AS DOUBLE) / 100 AS prior_avg_amount,
           max(h.amount) AS prior_max_amount, coalesce(bool_or(h.merchant = a.merchant), false) AS known_merchant,
           coalesce(bool_or(h.location = a.location), false) AS known_location
    FROM {with_event_time(ALERTS)} a LEFT JOIN {valid(ARCHIVE)} h
        ON h.user_id = a.user_id AND h.t >= a.t - {THIRTY_DAYS} AND h.t < a.t
    WHERE a.user_id IS NOT NULL AND a.t IS NOT NULL
    GROUP BY ALL"""

LINKED_ALERT_GROUPS = f"""
    WITH RECURSIVE
        visits AS MATERIALIZED (SELECT * FROM {with_event_time(ALERTS)}),
        links AS MATERIALIZED (
            SELECT DISTINCT a.user_id, b.user_id AS partner
            FROM visits a JOIN visits b USING (merchant, location)
            WHERE a.user_id <> b.user_id AND abs(a.t - b.t) <= 600),
        reached AS (
            SELECT user_id, user_id AS origin FROM links
            UNION
            SELECT partner, origin FROM reached JOIN links USING (user_id) WHERE origin < partner)
    SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM (SELECT user_id, min(origin) AS group_id FROM reached GROUP BY user_id)"""

COMMON_PURCHASE_POINTS = f"""
    WITH first_alerts AS (SELECT user_id, CAST(min(arrival_ts) AS DATE) AS alerted FROM {ALERTS} GROUP BY ALL),
    merchants AS (
        SELECT merchant, count(DISTINCT user_id) AS customers,
               count(DISTINCT user_id) FILTER (alerted - CAST(tx_timestamp AS DATE) BETWEEN 1 AND 7)
                   AS alerted_customers
        FROM {valid(ARCHIVE)} LEFT JOIN first_alerts USING (user_id)
        WHERE merchant IS NOT NULL
        GROUP BY ALL)
    SELECT merchant, customers, alerted_customers, customers * p AS expected_customers,
           (alerted_customers - customers * p) / nullif(sqrt(customers * p * (1 - p)), 0) AS z_score
    FROM (SELECT *, sum(alerted_customers) OVER () / sum(customers) OVER () AS p FROM merchants)"""
