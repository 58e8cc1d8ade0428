"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.live_features`."""

from txrisk.plans.shared_sql import (
    MESSAGES,
    TRANSACTION_FIELDS,
    dollars,
    with_trailing_features,
    with_point_in_time_features,
    valid,
)

_FEATURE_COLUMNS = (
    "tx_id, user_id, tx_timestamp, amount, user_tx_count_1h, user_avg_amount_30d"
)
_ON_TIME_MESSAGES = f"(SELECT * FROM {valid(MESSAGES)} WHERE abs(epoch_us(arrival_ts) - t * 1000000) <= 600000000)"

STREAM_FEATURES = (
    f"SELECT {_FEATURE_COLUMNS} FROM {with_point_in_time_features(valid(MESSAGES))}"
)

_ARCHIVE_THEN_NEW_MESSAGES = f"""(
    SELECT tx_id, {TRANSACTION_FIELDS}, TIMESTAMP '-infinity' AS arrival_ts FROM tx_archive
    UNION ALL
    SELECT tx_id, {TRANSACTION_FIELDS}, arrival_ts FROM {MESSAGES} WHERE tx_id NOT IN (SELECT tx_id FROM tx_archive))"""

WARM_STARTED_VECTORS = f"""(
    SELECT * FROM {with_point_in_time_features(valid(_ARCHIVE_THEN_NEW_MESSAGES))}
    WHERE tx_id NOT IN (SELECT tx_id FROM tx_archive))"""

STREAM_FEATURES_WARM_START = f"SELECT {_FEATURE_COLUMNS} FROM {WARM_STARTED_VECTORS}"

STREAM_FEATURE_CORRECTIONS = (
    f"SELECT {_FEATURE_COLUMNS} FROM {with_trailing_features(valid(MESSAGES))}"
)

STREAM_BEHAVIOUR_VECTORS = (
    f"SELECT * FROM {with_point_in_time_features(_ON_TIME_MESSAGES)}"
)

SLIDING_ACTIVITY = f"""
    SELECT user_id, make_timestamp(opens * 1000000) AS window_start,
           make_timestamp((opens + 3600) * 1000000) AS window_end,
           count(*) AS tx_count, {dollars("sum(cents)")} AS total_amount,
           {dollars("sum(cents)")} / count(*) AS mean_amount
    FROM (SELECT *, (t // 900 - unnest([0, 1, 2, 3])) * 900 AS opens FROM {_ON_TIME_MESSAGES})
    GROUP BY ALL"""

USER_PROFILE_UPSERT = f"""
    SELECT user_id, count(*) OVER own AS tx_count, {dollars("sum(cents) OVER own")} AS total_amount,
           min(tx_timestamp) OVER own AS first_seen, tx_timestamp AS last_seen, merchant AS last_merchant,
           location AS last_location, user_tx_count_1h, user_avg_amount_30d
    FROM {with_trailing_features(valid(MESSAGES))}
    WINDOW own AS (PARTITION BY user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY t DESC, tx_id DESC) = 1"""
