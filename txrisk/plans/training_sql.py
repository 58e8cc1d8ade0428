"""DuckDB SQL equivalents of the queries in :mod:`txrisk.plans.training` that do not fit a model."""

from txrisk.plans.shared_sql import LATEST_VERSION, tree_leaf_values, round_half_even

CLASS_BALANCE_WEIGHT = f"""
    SELECT *, if(fraud_count = 0, 1, {round_half_even("legit_count / fraud_count", 2)}) AS scale_pos_weight
    FROM (SELECT count(*) AS row_count, count(*) FILTER (is_fraudulent_claim = 0) AS legit_count,
                 count(*) FILTER (is_fraudulent_claim = 1) AS fraud_count
          FROM training_rows)"""

BOOSTING_LOSS_CURVE = f"""
    WITH staged AS (
        SELECT tx_id, model_version, CAST(row_number() OVER trees AS INTEGER) AS tree_count,
               1 / (1 + exp(-(base_margin + sum(leaf_value) OVER trees))) AS p
        FROM {tree_leaf_values(f"(SELECT *, {LATEST_VERSION} AS model_version FROM training_rows)")}
        WINDOW trees AS (PARTITION BY tx_id ORDER BY tree_no))
    SELECT model_version, tree_count, avg(-ln(if(is_fraudulent_claim = 1, p, 1 - p))) AS log_loss,
           count(*) FILTER ((p > 0.5) <> (is_fraudulent_claim = 1)) AS error_count
    FROM staged JOIN training_rows USING (tx_id)
    RIGHT JOIN (SELECT model_version, CAST(row_number() OVER (ORDER BY tree_no) AS INTEGER) AS tree_count
                FROM model_nodes WHERE model_version = {LATEST_VERSION} AND node_no = 0)
                    USING (model_version, tree_count)
    GROUP BY ALL"""
