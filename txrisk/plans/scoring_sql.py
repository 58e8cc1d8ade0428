"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.scoring`."""

from txrisk.plans.shared_sql import (
    ARCHIVE,
    IS_PROBABILITY,
    MESSAGES,
    LATEST_VERSION,
    SCORES,
    TRANSACTION_FIELDS,
    dollars,
    with_trailing_features,
    with_point_in_time_features,
    finite_or_null,
    flagged,
    round_half_even,
    scored,
    format_decimal,
    with_event_time,
    valid,
)

_LIVE_INPUTS = f"""(
    SELECT m.* REPLACE ({finite_or_null("m.amount")} AS amount), user_tx_count_1h, user_avg_amount_30d
    FROM {MESSAGES} m LEFT JOIN {with_point_in_time_features(valid(MESSAGES))} f ON f.tx_id = m.tx_id)"""

SCORE_STREAM = f"""
    SELECT tx_id, user_id, amount, user_tx_count_1h, user_avg_amount_30d, fraud_probability, is_fraud
    FROM {scored(_LIVE_INPUTS)}"""

RESUME_ALERTING = f"""
    SELECT tx_id, {TRANSACTION_FIELDS}, fraud_probability, is_fraud FROM {scored(_LIVE_INPUTS)} WHERE is_fraud = 1"""

_VERSION_ON_ARRIVAL = """(
    SELECT model_version FROM model_versions WHERE epoch_us(registered_at) <= epoch_us(arrival_ts)
    ORDER BY registered_at DESC, model_version DESC LIMIT 1)"""

SCORE_STREAM_MODEL_ROLLOVER = f"""
    SELECT tx_id, user_tx_count_1h, user_avg_amount_30d, model_version, fraud_probability, is_fraud
    FROM {scored(_LIVE_INPUTS, _VERSION_ON_ARRIVAL)}
    WHERE user_tx_count_1h IS NOT NULL"""

_PREVIOUS_VERSION = f"(SELECT max(model_version) FROM model_versions WHERE model_version < {LATEST_VERSION})"
_VERSION_WITH_ROLLBACK = f"coalesce(if(arrival_ts >= '2025-04-10', {_PREVIOUS_VERSION}, NULL), {_VERSION_ON_ARRIVAL})"

ROLLBACK_MODEL = f"""
    SELECT *, CASE WHEN revised_probability > 0.5 AND fraud_probability <= 0.5 THEN 'raise'
                   WHEN revised_probability <= 0.5 AND fraud_probability > 0.5 THEN 'retract' END AS correction
    FROM (SELECT tx_id, a.model_version, a.fraud_probability,
                 if(a.model_version = {LATEST_VERSION}, b.fraud_probability, NULL) AS revised_probability
          FROM {scored(_LIVE_INPUTS, _VERSION_WITH_ROLLBACK)} a
          JOIN {scored(_LIVE_INPUTS, _PREVIOUS_VERSION)} b USING (tx_id)
          WHERE a.user_tx_count_1h IS NOT NULL)"""

SCORE_ARCHIVE = f"""
    SELECT tx_id, user_tx_count_1h, user_avg_amount_30d, fraud_probability, is_fraud
    FROM {scored(with_trailing_features(with_event_time(ARCHIVE)))}"""

_PLACEHOLDER_INPUTS = f"""(
    SELECT tx_id, amount, {round_half_even("amount * CAST(0.95 AS DOUBLE)", 2)} AS user_avg_amount_30d,
           row_number() OVER (PARTITION BY date_trunc('minute', arrival_ts) ORDER BY arrival_ts, tx_id)
               AS user_tx_count_1h
    FROM {valid(ARCHIVE)})"""

SERVING_SKEW_REPORT = f"""
    SELECT CAST(arrival_ts AS DATE) AS arrival_day, count(*) AS row_count,
           count(*) FILTER (a.is_fraud = 1) AS true_alerts,
           count(*) FILTER (a.is_fraud > b.is_fraud) AS missed_alerts,
           count(*) FILTER (a.is_fraud < b.is_fraud) AS extra_alerts,
           avg(abs(a.fraud_probability - b.fraud_probability)) AS mean_probability_gap
    FROM {scored(with_trailing_features(valid(ARCHIVE)))} a JOIN {scored(_PLACEHOLDER_INPUTS)} b USING (tx_id)
    GROUP BY ALL"""

RULES_VERSUS_MODEL = f"""
    SELECT velocity_spike, high_value, is_fraud = 1 AS model_alert, count(*) AS row_count,
           count(DISTINCT user_id) AS user_count, {dollars("sum(cents)")} AS total_amount,
           avg(fraud_probability) AS mean_probability
    FROM {scored(flagged(with_trailing_features(valid(ARCHIVE))))}
    GROUP BY ALL"""

RISK_LEVEL = f"""
    SELECT tx_id, model_version, user_id, amount, fraud_probability,
           CASE WHEN NOT ({IS_PROBABILITY}) THEN NULL WHEN fraud_probability > 0.9 THEN 'HIGH'
                WHEN fraud_probability > 0.5 THEN 'MEDIUM' WHEN fraud_probability >= 0 THEN 'LOW' END AS risk_level
    FROM {SCORES}"""


def _format_number_or_nan(expr: str) -> str:
    return f"if(coalesce(isnan({expr}), true), 'nan', {format_decimal(expr)})"


VERDICT_MESSAGES = f"""
    SELECT tx_id, model_version,
           if(is_fraud = 1 OR (fraud_probability > 0.5 AND NOT isnan(fraud_probability)),
              '🚨 ALERT: HIGH FRAUD RISK FOR ', '✅ Clean Transaction: ')
           || coalesce(user_id, 'None') || ' | Amount: $' || {_format_number_or_nan("amount")}
           || ' | Risk Prob: ' || {_format_number_or_nan("fraud_probability * 100")} || '%' AS verdict
    FROM {SCORES}"""
