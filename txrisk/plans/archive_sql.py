"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.archive`."""

from txrisk.plans.shared_sql import (
    ARCHIVE,
    MESSAGES,
    TRANSACTION_FIELDS,
    dollars,
    dollars,
    with_event_time,
)

MERGE_TOPIC_INTO_ARCHIVE = f"""
    SELECT tx_id, {TRANSACTION_FIELDS}, arrival_ts, 'kept' AS merge_action
    FROM {ARCHIVE} WHERE tx_id NOT IN (SELECT tx_id FROM tx_messages)
    UNION ALL
    SELECT tx_id, {TRANSACTION_FIELDS}, arrival_ts, if(tx_id IN (SELECT tx_id FROM tx_archive), 'replaced', 'inserted')
    FROM {MESSAGES}"""

# The compacted archive's manifest, excluding file counts, which depend on the cluster.
DAY_TOTALS = f"""
    SELECT if(t IS NULL, 'unknown', strftime(tx_timestamp, '%Y-%m-%d')) AS event_day, count(*) AS row_count,
           count(DISTINCT user_id) AS user_count, {dollars("sum(cents)")} AS total_amount,
           min(tx_id) AS min_tx_id, max(tx_id) AS max_tx_id
    FROM {with_event_time(ARCHIVE)}
    GROUP BY ALL"""

# The compaction manifest, excluding file counts, which depend on how the rows were written.
DAY_MANIFEST = f"""
    SELECT coalesce(strftime(tx_timestamp, '%Y-%m-%d'), 'unknown') AS event_day, count(*) AS row_count,
           count(DISTINCT user_id) AS user_count, {dollars("sum(cents)")} AS total_amount,
           min(tx_id) AS min_tx_id, max(tx_id) AS max_tx_id
    FROM {with_event_time(ARCHIVE)}
    GROUP BY ALL"""

ARCHIVE_QUALITY_REPORT = f"""
    SELECT CAST(arrival_ts AS DATE) AS arrival_day, count(*) AS row_count, count(*) FILTER (blank) AS blank_rows,
           count(*) FILTER (t IS NULL) AS bad_time, count(*) FILTER (user_id IS NULL) AS no_user,
           count(*) FILTER (merchant IS NULL) AS no_merchant, count(*) FILTER (location IS NULL) AS no_location,
           count(*) FILTER (cents IS NULL) AS bad_amount,
           count(*) FILTER (arrival_ts > tx_timestamp + INTERVAL 600 SECONDS) AS late_rows,
           count(*) FILTER (arrival_ts < tx_timestamp - INTERVAL 600 SECONDS) AS future_rows,
           count(*) FILTER (copy_no > 1 AND NOT blank) AS resent_rows
    FROM (SELECT *, coalesce("timestamp", user_id, merchant, location) IS NULL AND amount IS NULL AS blank,
                 row_number() OVER (PARTITION BY {TRANSACTION_FIELDS} ORDER BY arrival_ts, tx_id) AS copy_no
          FROM {with_event_time(ARCHIVE)})
    GROUP BY ALL"""
