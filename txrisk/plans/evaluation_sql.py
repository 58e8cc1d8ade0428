"""DuckDB reference SQL for the queries in :mod:`txrisk.plans.evaluation`."""

from txrisk.plans.shared_sql import (
    ARCHIVE,
    IS_PROBABILITY,
    SCORES,
    USABLE_SCORES,
    cents,
    dollars,
    with_trailing_features,
    round_half_even,
    safe_divide,
    valid,
)

_VALID_PROBABILITY_SCORES = f"(SELECT * FROM {SCORES} WHERE {IS_PROBABILITY})"
_WEEK_START = "CAST(date_trunc('week', arrival_ts) AS DATE)"
_SCORE_BIN = "CAST(least(floor(fraud_probability * 10), 9) AS INTEGER)"


def _confusion_counts(prediction_expr: str) -> str:
    return f"""count(*) FILTER (is_fraudulent_claim = 1 AND {prediction_expr} = 1) AS tp,
               count(*) FILTER (is_fraudulent_claim = 0 AND {prediction_expr} = 1) AS fp,
               count(*) FILTER (is_fraudulent_claim = 1 AND {prediction_expr} = 0) AS fn,
               count(*) FILTER (is_fraudulent_claim = 0 AND {prediction_expr} = 0) AS tn"""


CLASSIFICATION_REPORT = f"""
    WITH judged AS (SELECT * FROM {SCORES} WHERE is_fraudulent_claim IN (0, 1) AND is_fraud IN (0, 1)),
    counts AS (
        SELECT model_version, class, count(*) FILTER (is_fraudulent_claim = class) AS support,
               count(*) FILTER (is_fraud = class) AS predicted,
               count(*) FILTER (is_fraud = class AND is_fraudulent_claim = class) AS hits
        FROM (SELECT *, unnest([0, 1]) AS class FROM judged) GROUP BY ALL),
    classes AS (
        SELECT *, {safe_divide("hits", "predicted")} AS p, {safe_divide("hits", "support")} AS r, {safe_divide("2 * p * r", "p + r")} AS f
        FROM counts)
    SELECT model_version, CAST(class AS VARCHAR) AS report_row, p AS "precision", r AS recall, f AS f1, support
    FROM classes
    UNION ALL
    SELECT model_version, 'macro avg', avg(p), avg(r), avg(f), CAST(sum(support) AS BIGINT) FROM classes GROUP BY 1
    UNION ALL
    SELECT model_version, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
           sum(f * support) / sum(support), CAST(sum(support) AS BIGINT) FROM classes GROUP BY 1
    UNION ALL
    SELECT model_version, 'accuracy', sum(hits) / sum(support), sum(hits) / sum(support), sum(hits) / sum(support),
           CAST(sum(support) AS BIGINT) FROM classes GROUP BY 1"""

PR_CURVE = f"""
    WITH points AS (
        SELECT DISTINCT model_version, dense_rank() OVER falling AS point_no, fraud_probability AS threshold,
               count(*) FILTER (is_fraudulent_claim = 1) OVER falling AS true_positives,
               count(*) FILTER (is_fraudulent_claim = 0) OVER falling AS false_positives
        FROM {USABLE_SCORES}
        WINDOW falling AS (PARTITION BY model_version ORDER BY fraud_probability DESC))
    SELECT *, true_positives / (true_positives + false_positives) AS "precision",
           coalesce(true_positives / nullif(max(true_positives) OVER (PARTITION BY model_version), 0), 1) AS recall
    FROM points
    UNION ALL
    SELECT DISTINCT model_version, 0, NULL, 0, 0, 1, 0 FROM points"""

PR_AUC = f"""
    SELECT model_version, max(true_positives) AS positives, max(false_positives) AS negatives,
           if(positives = 0, NULL, {round_half_even("sum(trapezoid)", 4)}) AS pr_auc
    FROM (SELECT *, (recall - lag(recall) OVER along) * ("precision" + lag("precision") OVER along) / 2 AS trapezoid
          FROM ({PR_CURVE}) WINDOW along AS (PARTITION BY model_version ORDER BY point_no))
    GROUP BY model_version"""

# Compute ROC AUC from the Mann-Whitney U statistic, using mid-ranks for ties.
ROC_AUC = f"""
    SELECT model_version, count(*) FILTER (is_fraudulent_claim = 1) AS positives,
           count(*) FILTER (is_fraudulent_claim = 0) AS negatives,
           (sum(mid_rank * is_fraudulent_claim) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
               AS roc_auc
    FROM (SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank
          FROM {USABLE_SCORES} WINDOW rising AS (PARTITION BY model_version ORDER BY fraud_probability))
    GROUP BY model_version"""

RECORD_RUN = f"""
    SELECT model_version, n_estimators, max_depth, learning_rate, row_count, pr_auc,
           {round_half_even(safe_divide("2 * tn", "2 * tn + fp + fn"), 4)} AS legit_f1,
           {round_half_even(safe_divide("2 * tp", "2 * tp + fp + fn"), 4)} AS fraud_f1,
           {round_half_even("(tp + tn) / row_count", 4)} AS accuracy
    FROM (SELECT model_version, count(*) AS row_count, {_confusion_counts("CAST(fraud_probability > 0.5 AS INTEGER)")}
          FROM {USABLE_SCORES} GROUP BY model_version)
    JOIN ({PR_AUC}) USING (model_version) LEFT JOIN model_versions USING (model_version)"""

ALERT_THRESHOLD_SWEEP = f"""
    SELECT model_version, CAST(pct AS INTEGER) AS threshold_pct, count(*) FILTER (alerts) AS alert_count,
           count(*) FILTER (alerts AND fraud) AS true_alerts, {safe_divide("true_alerts", "alert_count")} AS "precision",
           {safe_divide("true_alerts", "count(*) FILTER (fraud)")} AS recall,
           {dollars("sum(cents) FILTER (alerts AND fraud)")} AS caught_amount,
           {dollars("sum(cents) FILTER (fraud AND NOT alerts)")} AS missed_amount,
           {dollars("sum(cents) FILTER (alerts AND NOT fraud)")} AS blocked_legit_amount
    FROM (SELECT *, fraud_probability > pct / 100 AS alerts, is_fraudulent_claim = 1 AS fraud,
                 {cents("amount")} AS cents
          FROM (SELECT *, unnest(range(100)) AS pct FROM {USABLE_SCORES}))
    GROUP BY model_version, pct"""

REVIEW_QUEUE_QUALITY = f"""
    SELECT model_version, arrival_day, count(*) AS row_count, count(*) FILTER (fraud) AS frauds,
           count(*) FILTER (in_queue) AS queued, count(*) FILTER (in_queue AND fraud) AS frauds_queued,
           {dollars(f"sum({cents('amount')}) FILTER (in_queue AND fraud)")} AS caught_amount,
           min(fraud_probability) FILTER (in_queue) AS lowest_queued_score,
           {safe_divide("frauds_queued", "queued")} AS "precision", {safe_divide("frauds_queued", "frauds")} AS recall
    FROM (SELECT *, CAST(arrival_ts AS DATE) AS arrival_day, is_fraudulent_claim = 1 AS fraud,
                 row_number() OVER (PARTITION BY model_version, arrival_day ORDER BY fraud_probability DESC, tx_id)
                     <= 100 AS in_queue
          FROM {USABLE_SCORES})
    GROUP BY model_version, arrival_day"""

CALIBRATION_TABLE = f"""
    SELECT model_version, {_SCORE_BIN} AS score_bin, count(*) AS row_count,
           count(*) FILTER (is_fraudulent_claim = 1) AS positives,
           avg(fraud_probability) AS mean_probability, avg(is_fraudulent_claim) AS fraud_rate,
           avg((fraud_probability - is_fraudulent_claim) ** 2) AS brier
    FROM {USABLE_SCORES}
    GROUP BY ALL"""

MODEL_VERSION_COMPARISON = f"""
    WITH decided AS (SELECT *, fraud_probability > 0.5 AS alerts FROM {_VALID_PROBABILITY_SCORES})
    SELECT o.model_version AS old_version, n.model_version AS new_version, count(*) AS shared_count,
           count(*) FILTER (o.alerts AND n.alerts) AS both_alert, count(*) FILTER (o.alerts > n.alerts) AS only_old,
           count(*) FILTER (o.alerts < n.alerts) AS only_new,
           count(*) FILTER (o.alerts < n.alerts AND n.is_fraudulent_claim = 1) AS frauds_gained,
           count(*) FILTER (o.alerts > n.alerts AND n.is_fraudulent_claim = 1) AS frauds_lost,
           avg(abs(o.fraud_probability - n.fraud_probability)) AS mean_probability_gap
    FROM decided o JOIN decided n ON o.tx_id = n.tx_id AND o.model_version < n.model_version
    GROUP BY ALL"""

WEEKLY_SEGMENT_QUALITY = f"""
    SELECT model_version, week_start, location, row_count, row_count - tp - fp - fn - tn AS unjudged,
           tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
           {safe_divide("tp", "tp + fp")} AS "precision", {safe_divide("tp", "tp + fn")} AS recall
    FROM (SELECT model_version, {_WEEK_START} AS week_start, location, count(*) AS row_count, {_confusion_counts("is_fraud")}
          FROM {SCORES} GROUP BY ALL)"""

SCORE_DRIFT = f"""
    WITH shares AS (
        SELECT model_version, {_WEEK_START} AS week_start, bin, count(*) AS row_count,
               avg(CAST(fraud_probability > 0.5 AS INTEGER)) AS alert_rate,
               (count(*) FILTER ({_SCORE_BIN} = bin) + 1) / (count(*) + 10) AS a
        FROM (SELECT *, unnest(range(10)) AS bin FROM {_VALID_PROBABILITY_SCORES}) GROUP BY ALL)
    SELECT model_version, week_start, row_count, alert_rate, sum((a - b) * ln(a / b)) AS psi
    FROM (SELECT *, first(a) OVER (PARTITION BY model_version, bin ORDER BY week_start) AS b FROM shares)
    GROUP BY ALL"""

_UNPIVOTED = """unnest(['amount', 'user_tx_count_1h', 'user_avg_amount_30d']) AS feature,
                unnest([amount, user_tx_count_1h, user_avg_amount_30d]) AS x"""

FEATURE_DRIFT = f"""
    WITH live AS (
        SELECT CAST(date_trunc('month', arrival_ts) AS DATE) AS month_start, {_UNPIVOTED}
        FROM {with_trailing_features(valid(ARCHIVE))}),
    pooled AS (
        SELECT month_start, feature, x, 1 AS is_live FROM live
        UNION ALL
        SELECT month_start, feature, x, 0
        FROM (SELECT {_UNPIVOTED} FROM training_rows)
        JOIN (SELECT DISTINCT month_start, feature FROM live) USING (feature)
        WHERE isfinite(x)),
    gaps AS (
        SELECT *, abs(sum(is_live) OVER up_to / sum(is_live) OVER whole
                      - sum(1 - is_live) OVER up_to / nullif(sum(1 - is_live) OVER whole, 0)) AS gap
        FROM pooled
        WINDOW whole AS (PARTITION BY feature, month_start), up_to AS (PARTITION BY feature, month_start ORDER BY x))
    SELECT feature, month_start, count(*) FILTER (is_live = 1) AS live_count,
           count(*) FILTER (is_live = 0) AS training_count, max(gap) AS ks_distance
    FROM gaps
    GROUP BY ALL"""
