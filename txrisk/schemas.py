"""Explicit schemas for messages and tables. The library never uses schema inference."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The JSON fields of a message on the transaction topic, in wire order.
TRANSACTION_SCHEMA = StructType(
    [
        StructField("timestamp", StringType()),
        StructField("user_id", StringType()),
        StructField("amount", DoubleType()),
        StructField("merchant", StringType()),
        StructField("location", StringType()),
    ]
)

# The JSON fields of a message on the alert topic, in wire order.
ALERT_SCHEMA = StructType(
    [
        *TRANSACTION_SCHEMA,
        StructField("fraud_probability", DoubleType()),
        StructField("is_fraud", IntegerType()),
    ]
)

TRANSACTION_FIELDS = tuple(TRANSACTION_SCHEMA.names)
ALERT_FIELDS = tuple(ALERT_SCHEMA.names)

LABEL = "is_fraudulent_claim"
PROBABILITY = "fraud_probability"

TRAILING_FEATURES = ("user_tx_count_1h", "user_avg_amount_30d")
BEHAVIOUR_FEATURES = (
    *TRAILING_FEATURES,
    "user_spend_1h",
    "distinct_merchants_24h",
    "distinct_locations_24h",
)
MODEL_INPUTS = ("amount", *TRAILING_FEATURES)
BEHAVIOUR_INPUTS = ("amount", *BEHAVIOUR_FEATURES)

# The transport-independent message schema used by all jobs.
MESSAGE_SCHEMA = (
    "message_id bigint, arrival_ts timestamp, message_key binary, payload binary"
)

_TRANSACTION_COLUMNS = (
    "timestamp string, user_id string, amount double, merchant string, location string"
)
_CAPTURE_COLUMNS = (
    "msg_partition int, msg_offset bigint, arrival_ts timestamp, payload binary"
)

ALERT_ROW_SCHEMA = f"alert_id bigint, arrival_ts timestamp, {_TRANSACTION_COLUMNS}, fraud_probability double, is_fraud int"

# Transaction columns retained in feature tables, followed by the two-feature and five-feature row schemas.
PAYMENT_FIELDS = ("tx_id", "user_id", "tx_timestamp", "amount")
FEATURE_ROW_SCHEMA = (
    "tx_id bigint, user_id string, tx_timestamp timestamp, amount double, "
    "user_tx_count_1h bigint, user_avg_amount_30d double"
)
EXTRA_BEHAVIOUR_SCHEMA = (
    "user_spend_1h double, distinct_merchants_24h bigint, distinct_locations_24h bigint"
)
BEHAVIOUR_ROW_SCHEMA = f"{FEATURE_ROW_SCHEMA}, {EXTRA_BEHAVIOUR_SCHEMA}"

# Schemas of the standard tables in a data directory.
TABLE_SCHEMAS = {
    "tx_archive": f"tx_id bigint, {_TRANSACTION_COLUMNS}, arrival_ts timestamp",
    "tx_messages": f"tx_id bigint, {_CAPTURE_COLUMNS}",
    "alert_messages": f"alert_id bigint, {_CAPTURE_COLUMNS}",
    "training_rows": (
        "tx_id bigint, tx_timestamp timestamp, amount double, user_tx_count_1h bigint, "
        "user_avg_amount_30d double, is_fraudulent_claim int"
    ),
    "score_log": (
        f"tx_id bigint, model_version bigint, arrival_ts timestamp, {_TRANSACTION_COLUMNS}, "
        "fraud_probability double, is_fraud int, is_fraudulent_claim int"
    ),
    # The last four columns are optional and read as null for models written by other tools.
    "model_versions": (
        "model_version bigint, registered_at timestamp, n_estimators int, max_depth int, "
        "learning_rate double, base_margin double, "
        "inputs array<string>, node_count bigint, entry_no bigint, blending string"
    ),
    "model_nodes": (
        "model_version bigint, tree_no int, node_no int, feature string, threshold double, "
        "yes_node int, no_node int, missing_node int, leaf_value double"
    ),
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, value double",
}
