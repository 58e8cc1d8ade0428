"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.ingestion`."""

from txrisk.plans.shared_sql import (
    ARRIVAL_TS,
    MESSAGES,
    TRANSACTION_FIELDS,
    with_event_time,
    valid,
)

EVENTS_TO_WIRE_FORMAT = """
    SELECT event_id AS tx_id, strftime(ts, '%Y-%m-%d %H:%M:%S') AS "timestamp",
           printf('USR_%04d', user_id) AS user_id, value AS amount
    FROM events"""

ARCHIVE_STREAM = f"SELECT tx_id, {TRANSACTION_FIELDS}, arrival_ts FROM {MESSAGES}"

CLEAN_TRANSACTIONS = f"""
    SELECT tx_id, {TRANSACTION_FIELDS},
           CASE WHEN body IS NULL AND payload IS NOT NULL AND coalesce(regexp_matches(text, '\\S'), true)
               THEN 'corrupt_json'
                WHEN amount IS NULL AND json_type(body, '$.amount') <> 'NULL' THEN 'corrupt_json'
                WHEN t IS NULL THEN 'bad_time'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN cents IS NULL THEN 'bad_amount' END AS reject_reason
    FROM {with_event_time(MESSAGES)}"""

STREAM_DROP_RESENDS = f"""
    SELECT tx_id, {TRANSACTION_FIELDS}, arrival_ts
    FROM {valid(MESSAGES)}
    QUALIFY coalesce(lag(arrival_ts) OVER (PARTITION BY {TRANSACTION_FIELDS} ORDER BY arrival_ts, tx_id)
                     < arrival_ts - INTERVAL 24 HOURS, true)"""

OFFSET_GAP_AUDIT = f"""
    SELECT msg_partition, lag(msg_offset) OVER w + 1 AS first_missing, msg_offset - 1 AS last_missing,
           msg_offset - lag(msg_offset) OVER w - 1 AS missing_count,
           lag({ARRIVAL_TS}) OVER w AS arrival_before, {ARRIVAL_TS} AS arrival_after
    FROM tx_messages
    WINDOW w AS (PARTITION BY msg_partition ORDER BY msg_offset)
    QUALIFY missing_count > 0"""

INGESTION_LAG_MONITOR = f"""
    SELECT date_trunc('hour', arrival_ts) AS hour_start, count(*) AS message_count,
           CAST(coalesce(sum(octet_length(payload)), 0) AS BIGINT) AS payload_bytes, count(delay) AS timed_count,
           count(*) FILTER (delay > 600) AS late_count, avg(delay) AS mean_lag_seconds, max(delay) AS max_lag_seconds
    FROM (SELECT *, epoch_us(arrival_ts) // 1000000 - t AS delay FROM {with_event_time(MESSAGES)})
    GROUP BY ALL"""
