"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.features`."""

from txrisk.plans.shared_sql import (
    ARCHIVE,
    MESSAGES,
    THIRTY_DAYS,
    TRANSACTION_FIELDS,
    dollars,
    with_trailing_features,
    with_point_in_time_features,
    flagged,
    trailing_window,
    mean_cents,
    with_event_time,
    valid,
)

_VALID_TRANSACTIONS = valid(ARCHIVE)
_USER_WINDOW = "OVER (PARTITION BY user_id ORDER BY t, tx_id)"
_HORIZONS = {"1h": 3600, "24h": 86_400, "7d": 604_800, "30d": THIRTY_DAYS}


def _draw(salt: str) -> str:
    return f"CAST('0x' || md5('42:{salt}:' || tx_id)[1:8] AS BIGINT) / 4294967296"


def _trailing_mean(window_seconds: int) -> str:
    return dollars(
        mean_cents(
            f"sum(cents) {trailing_window(window_seconds)}",
            f"count(*) {trailing_window(window_seconds)}",
        )
    )


SUSPICIOUS_TRANSACTIONS = f"""
    SELECT tx_id, user_id, tx_timestamp, amount, merchant, location, user_tx_count_1h, user_avg_amount_30d,
           velocity_spike, high_value
    FROM {flagged(with_trailing_features(with_event_time(ARCHIVE)))}
    WHERE velocity_spike OR high_value"""

BUILD_FEATURE_TABLE = f"""
    SELECT tx_id, {TRANSACTION_FIELDS}, tx_timestamp, user_tx_count_1h, user_avg_amount_30d, velocity_spike, high_value,
           CAST((velocity_spike AND {_draw("velocity")} > 0.15) OR (high_value AND {_draw("high")} > 0.4) AS INTEGER)
               AS is_fraudulent_claim
    FROM {flagged(with_trailing_features(with_event_time(ARCHIVE)))}"""

TRAILING_HORIZONS = f"""
    SELECT tx_id, user_id, tx_timestamp,
           {", ".join(f"count(*) {trailing_window(seconds)} AS count_{label}" for label, seconds in _HORIZONS.items())},
           {", ".join(f"{_trailing_mean(seconds)} AS avg_{label}" for label, seconds in _HORIZONS.items())}
    FROM {_VALID_TRANSACTIONS}"""

USER_VELOCITY = f"""
    SELECT tx_id, user_id, tx_timestamp, {dollars(f"sum(cents) {trailing_window(3600)}")} AS user_spend_1h,
           t - lag(t) {_USER_WINDOW} AS seconds_since_previous
    FROM {_VALID_TRANSACTIONS}"""

MERCHANT_DIVERSITY = f"""
    SELECT tx_id, user_id, tx_timestamp, merchant, count(DISTINCT merchant) {trailing_window(86_400)} AS distinct_merchants_24h
    FROM {_VALID_TRANSACTIONS}"""

APPROX_MERCHANT_DIVERSITY = f"""
    SELECT tx_id, user_id, tx_timestamp, count(DISTINCT merchant) {trailing_window(THIRTY_DAYS)} AS approx_merchants_30d
    FROM {_VALID_TRANSACTIONS}"""

GEOGRAPHIC_VARIANCE = f"""
    SELECT tx_id, user_id, tx_timestamp, location, count(DISTINCT location) {trailing_window(86_400)} AS distinct_locations_24h,
           lag(location) {_USER_WINDOW} AS previous_location,
           coalesce(location <> lag(location) {_USER_WINDOW}, false) AS location_changed
    FROM {_VALID_TRANSACTIONS}"""

MERCHANT_ACTIVITY = f"""
    SELECT tx_id, user_id, tx_timestamp, amount, merchant, count(*) {trailing_window(3600, "merchant")} AS merchant_tx_count_1h,
           {dollars(f"sum(cents) {trailing_window(3600, 'merchant')}")} AS merchant_amount_1h,
           count(DISTINCT user_id) {trailing_window(86_400, "merchant")} AS merchant_users_24h
    FROM {_VALID_TRANSACTIONS}
    WHERE merchant IS NOT NULL"""

POINT_IN_TIME_FEATURES = f"""
    SELECT tx_id, user_id, tx_timestamp, amount, user_tx_count_1h, user_avg_amount_30d
    FROM {with_point_in_time_features(_VALID_TRANSACTIONS)}"""

BEHAVIOUR_FEATURE_TABLE = f"""
    SELECT tx_id, user_id, tx_timestamp, amount, user_tx_count_1h, user_avg_amount_30d,
           {dollars(f"sum(cents) {trailing_window(3600)}")} AS user_spend_1h,
           count(DISTINCT merchant) {trailing_window(86_400)} AS distinct_merchants_24h,
           count(DISTINCT location) {trailing_window(86_400)} AS distinct_locations_24h
    FROM {with_trailing_features(_VALID_TRANSACTIONS)}"""

_ARCHIVE_AND_NEW_MESSAGES = f"""(
    SELECT tx_id, {TRANSACTION_FIELDS} FROM tx_archive
    UNION ALL
    SELECT tx_id, {TRANSACTION_FIELDS} FROM {MESSAGES} WHERE tx_id NOT IN (SELECT tx_id FROM tx_archive))"""

REFRESH_FEATURE_TABLE = f"""
    SELECT tx_id, n.user_id, n.tx_timestamp, n.amount, n.user_tx_count_1h, n.user_avg_amount_30d,
           CASE WHEN o.user_id IS NULL THEN 'inserted'
                WHEN o.user_tx_count_1h = n.user_tx_count_1h AND o.mean_cents = n.mean_cents THEN 'unchanged'
                ELSE 'updated' END AS row_change
    FROM {with_trailing_features(valid(_ARCHIVE_AND_NEW_MESSAGES))} n LEFT JOIN {with_trailing_features(_VALID_TRANSACTIONS)} o USING (tx_id)"""

_IN_BACKFILL_RANGE = (
    "CAST(tx_timestamp AS DATE) BETWEEN DATE '2025-02-01' AND DATE '2025-02-21'"
)
_INITIAL_LOAD = f"(SELECT * FROM {ARCHIVE} WHERE arrival_ts < TIMESTAMP '2025-02-15')"

BACKFILL_FEATURE_DAYS = f"""
    SELECT tx_id, user_id, tx_timestamp, user_tx_count_1h, user_avg_amount_30d, true AS backfilled
    FROM {with_trailing_features(_VALID_TRANSACTIONS)} WHERE {_IN_BACKFILL_RANGE}
    UNION ALL
    SELECT tx_id, user_id, tx_timestamp, user_tx_count_1h, user_avg_amount_30d, false
    FROM {with_trailing_features(valid(_INITIAL_LOAD))} WHERE NOT {_IN_BACKFILL_RANGE}"""

RULE_THRESHOLD_SWEEP = f"""
    SELECT min_count, CAST(ratio AS DECIMAL(4, 2)) AS ratio, amount_limit, count(tx_id) AS flagged_rows,
           count(DISTINCT user_id) AS flagged_users, {dollars("sum(cents)")} AS flagged_amount
    FROM (SELECT *, unnest([1000, 3000, 5000]) AS amount_limit
          FROM (SELECT *, unnest([1.25, 1.5, 2, 3]) AS ratio FROM (SELECT unnest([1, 3, 5]) AS min_count)))
    LEFT JOIN {with_trailing_features(_VALID_TRANSACTIONS)}
           ON (user_tx_count_1h > min_count AND 100 * cents > CAST(100 * ratio AS INTEGER) * mean_cents)
           OR cents > 100 * amount_limit
    GROUP BY ALL"""
