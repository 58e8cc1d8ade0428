"""Shared SQL fragments for the DuckDB queries. They favour clarity over scalability."""

THIRTY_DAYS = 2_592_000


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def cents(amount: str) -> str:
    return f"CAST(round({finite_or_null(amount)} * 100) AS HUGEINT)"


def dollars(total_cents: str) -> str:
    return f"CAST(coalesce({total_cents}, 0) AS DOUBLE) / 100"


def mean_cents(total: str, count: str) -> str:
    """Compute the mean in cents, rounded half away from zero."""
    return f"sign({total}) * ((2 * abs({total}) + {count}) // nullif(2 * {count}, 0))"


def round_half_even(expr: str, scale: int) -> str:
    """Round the exact binary value to ``scale`` decimal places, with ties to even."""
    return f"CAST(printf('%.{scale}f', {expr}) AS DOUBLE)"


def format_decimal(expr: str) -> str:
    return f"regexp_replace(printf('%.2f', {expr}), '0$', '')"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(CAST({numerator} AS DOUBLE) / nullif({denominator}, 0), 0)"


def trailing_window(seconds: int, key: str = "user_id") -> str:
    """Build an ``OVER`` clause for a trailing range frame partitioned by ``key``."""
    return f"OVER (PARTITION BY {key} ORDER BY t RANGE BETWEEN {seconds} PRECEDING AND CURRENT ROW)"


ARRIVAL_TS = "make_timestamp(epoch_us(arrival_ts))"

TRANSACTION_FIELDS = '"timestamp", user_id, amount, merchant, location'

ARCHIVE = f"(SELECT * REPLACE ({ARRIVAL_TS} AS arrival_ts) FROM tx_archive)"


def _extract_json_number(field: str) -> str:
    text = f"json_extract_string(body, '$.{field}')"
    return f"""CASE WHEN json_type(body, '$.{field}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                      OR {text} IN ('NaN', 'Infinity', '-Infinity') THEN TRY_CAST({text} AS DOUBLE) END"""


def _decode_messages(table: str) -> str:
    """Parse a captured topic, adding the transaction fields and ``body`` (the payload, if it is a JSON object)."""
    string_cols = ", ".join(
        f"json_extract_string(body, '$.{field}') AS \"{field}\""
        for field in ("timestamp", "user_id", "merchant", "location")
    )
    return f"""(
        SELECT * REPLACE ({ARRIVAL_TS} AS arrival_ts), {string_cols}, {_extract_json_number("amount")} AS amount
        FROM (SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\\s*[{{]') THEN text END AS body
              FROM (SELECT *, try(decode(payload)) AS text FROM {table})))"""


MESSAGES = _decode_messages("tx_messages")

ALERTS = f"""(
    SELECT alert_id, arrival_ts, nullif("timestamp", 'None') AS "timestamp", nullif(user_id, 'None') AS user_id,
           {finite_or_null("amount")} AS amount, nullif(merchant, 'None') AS merchant, nullif(location, 'None') AS location,
           {finite_or_null("probability")} AS fraud_probability,
           CASE WHEN json_type(body, '$.is_fraud') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(body, '$.is_fraud') AS INTEGER) END AS is_fraud
    FROM (SELECT *, {_extract_json_number("fraud_probability")} AS probability FROM {_decode_messages("alert_messages")})
    WHERE body IS NOT NULL)"""

SCORES = f"(SELECT DISTINCT * REPLACE ({ARRIVAL_TS} AS arrival_ts) FROM score_log)"

# Check NaN explicitly: Parquet statistics exclude it, and DuckDB drops range filters that the statistics satisfy.
IS_PROBABILITY = "fraud_probability BETWEEN 0 AND 1 AND NOT isnan(fraud_probability)"

USABLE_SCORES = (
    f"(SELECT * FROM {SCORES} WHERE is_fraudulent_claim IN (0, 1) AND {IS_PROBABILITY})"
)


def with_event_time(relation: str) -> str:
    """Add ``tx_timestamp``, ``t`` (the timestamp in epoch seconds) and ``cents``."""
    return f"""(
        SELECT *, CAST(epoch(tx_timestamp) AS BIGINT) AS t, {cents("amount")} AS cents
        FROM (SELECT *, CASE WHEN regexp_full_match("timestamp", '\\d{{4}}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d')
                             THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS tx_timestamp
              FROM {relation}))"""


def valid(rows: str) -> str:
    return f"(SELECT * FROM {with_event_time(rows)} WHERE user_id IS NOT NULL AND cents IS NOT NULL AND t IS NOT NULL)"


def with_trailing_features(timestamped_rows: str) -> str:
    """Add both trailing features to timestamped rows, plus the 30-day mean as ``mean_cents``."""
    window_30d = trailing_window(THIRTY_DAYS)
    return f"""(
        SELECT *, CAST(mean_cents AS DOUBLE) / 100 AS user_avg_amount_30d
        FROM (SELECT *, count(cents) {trailing_window(3600)} AS user_tx_count_1h,
                     {mean_cents(f"sum(cents) {window_30d}", f"count(cents) {window_30d}")} AS mean_cents
              FROM {timestamped_rows}))"""


def flagged(feature_rows: str) -> str:
    return f"""(
        SELECT *, coalesce(user_tx_count_1h > 3 AND 2 * cents > 3 * mean_cents, false) AS velocity_spike,
               coalesce(cents > 300000, false) AS high_value
        FROM {feature_rows})"""


def with_point_in_time_features(valid_rows: str) -> str:
    """Compute all five features for each valid row, using only that row and earlier arrivals."""
    return f"""(
        WITH payments AS MATERIALIZED (
            SELECT tx_id, user_id, tx_timestamp, amount, merchant, location, arrival_ts, t, cents
            FROM {valid_rows})
        SELECT q.tx_id, q.user_id, q.tx_timestamp, q.amount,
               count(*) FILTER (h.t >= q.t - 3600) AS user_tx_count_1h,
               CAST({mean_cents("sum(h.cents)", "count(*)")} AS DOUBLE) / 100 AS user_avg_amount_30d,
               {dollars("sum(h.cents) FILTER (h.t >= q.t - 3600)")} AS user_spend_1h,
               count(DISTINCT h.merchant) FILTER (h.t >= q.t - 86400) AS distinct_merchants_24h,
               count(DISTINCT h.location) FILTER (h.t >= q.t - 86400) AS distinct_locations_24h
        FROM payments q JOIN payments h
          ON h.user_id = q.user_id AND h.t BETWEEN q.t - {THIRTY_DAYS} AND q.t
         AND (h.arrival_ts, h.tx_id) <= (q.arrival_ts, q.tx_id)
        GROUP BY ALL)"""


LATEST_VERSION = "(SELECT max(model_version) FROM model_versions)"


def tree_leaf_values(inputs: str) -> str:
    """Traverse each tree of a row's ``model_version`` and return one leaf value per row and tree."""
    feature_value = """CASE n.feature WHEN 'amount' THEN amount WHEN 'user_tx_count_1h' THEN user_tx_count_1h
                              ELSE user_avg_amount_30d END"""
    passthrough_cols = (
        "tx_id, amount, user_tx_count_1h, user_avg_amount_30d, model_version, tree_no"
    )
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT {passthrough_cols}, node_no FROM {inputs} JOIN model_nodes USING (model_version) WHERE node_no = 0
            UNION ALL
            SELECT {passthrough_cols}, CASE WHEN NOT coalesce(isfinite({feature_value}), false) THEN missing_node
                                WHEN {feature_value} < threshold THEN yes_node ELSE no_node END
            FROM walk JOIN model_nodes n USING (model_version, tree_no, node_no) WHERE n.feature <> 'leaf')
        SELECT tx_id, model_version, tree_no, leaf_value, base_margin
        FROM walk JOIN model_nodes USING (model_version, tree_no, node_no) JOIN model_versions USING (model_version)
        WHERE feature = 'leaf')"""


def scored(relation: str, version: str = LATEST_VERSION) -> str:
    """Score the rows, adding ``model_version``, ``fraud_probability`` and ``is_fraud``."""
    return f"""(
        WITH inputs AS MATERIALIZED (SELECT *, {version} AS model_version FROM {relation})
        SELECT *, CAST(fraud_probability > 0.5 AS INTEGER) AS is_fraud
        FROM inputs LEFT JOIN (SELECT tx_id, 1 / (1 + exp(-(base_margin + sum(leaf_value)))) AS fraud_probability
                               FROM {tree_leaf_values("inputs")} GROUP BY tx_id, base_margin) USING (tx_id))"""
