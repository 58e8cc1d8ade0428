"""Helpers for building small test inputs, and naive reference implementations for computing expected values."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.awkward import at, format_timestamp
from txrisk.models.ensemble import LEAF, TreeEnsemble
from txrisk.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from txrisk.sources.commits import CommittedTable
from txrisk.sources.tables import literal_table
from txrisk.sources.topics import FolderTopic, Subscription


def evaluate_expression(
    spark: SparkSession, expression: Column, data_type: str, inputs: Iterable
) -> list:
    """Evaluate the expression for each input value, exposed as the column ``x``."""
    df = literal_table(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(expression).collect()]


def make_table(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with a standard table's schema. Columns missing from a row are null."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    return literal_table(
        spark, ([row.get(column) for column in schema.names] for row in rows), schema
    )


def make_transaction(
    tx_id: int,
    second: int,
    amount: float | None = 10.0,
    arrives: float | None = None,
    **fields,
) -> dict:
    """Build an archive row. By default, the user is ``A`` and the arrival time equals the event time."""
    timestamps = {
        "timestamp": format_timestamp(second),
        "arrival_ts": at(second if arrives is None else arrives),
    }
    return {"tx_id": tx_id, "user_id": "A", "amount": amount} | timestamps | fields


class TopicFeeder:
    """A test producer for a folder-backed topic. Each :meth:`send` becomes one micro-batch."""

    def __init__(self, spark: SparkSession, folder: object):
        self._messages = CommittedTable(spark, f"{folder}/topic", MESSAGE_SCHEMA)
        self.topic = FolderTopic(self._messages.path, files_per_batch=1)
        self.source = Subscription(
            self.topic, f"{folder}/checkpoint", "earliest", until_caught_up=True
        )
        self.endless_source = replace(self.source, until_caught_up=False)
        self.second_source = replace(
            self.source, checkpoint=f"{folder}/second-checkpoint"
        )

    def send(self, *rows: Mapping) -> None:
        """Publish each transaction's ``payload`` if it has one, otherwise its fields as JSON."""

        def make_message(
            tx_id: int,
            arrival_ts: datetime,
            payload: bytes | None = None,
            **fields: object,
        ) -> tuple:
            return tx_id, arrival_ts, None, payload or json.dumps(fields).encode()

        messages_df = literal_table(
            self._messages.spark, (make_message(**row) for row in rows), MESSAGE_SCHEMA
        )
        self._messages.commit(messages_df.coalesce(1))


def cents(amount: float) -> int:
    return int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def mean_dollars(total_cents: int, count: int) -> float:
    """Return the mean in dollars, rounded half away from zero to the nearest cent."""
    return math.copysign(
        (2 * abs(total_cents) + count) // (2 * count) / 100,
        -1 if total_cents < 0 else 1,
    )


def reference_margin(
    model: TreeEnsemble, features: Mapping[str, float | None]
) -> float:
    """Compute a row's log-odds by traversing each tree from its root."""
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes.itertuples()}
    margin = model.base_margin
    for node in (node for node in nodes.values() if node.node_no == 0):
        while node.feature != LEAF:
            value = features[node.feature]
            if value is None or not math.isfinite(value):
                node = nodes[node.tree_no, node.missing_node]
            else:
                node = nodes[
                    node.tree_no,
                    node.yes_node if value < node.threshold else node.no_node,
                ]
        margin += node.leaf_value
    return margin


def pairwise_roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    is_fraud = np.asarray(labels) == 1
    return float(
        (np.sign(np.subtract.outer(scores[is_fraud], scores[~is_fraud])).mean() + 1) / 2
    )


def pointwise_pr_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores, labels = np.asarray(scores), np.asarray(labels)
    flagged_labels = [
        labels[scores >= threshold] for threshold in np.unique(scores)[::-1]
    ]
    precision = [1, *(subset.mean() for subset in flagged_labels)]
    recall = [0, *(subset.sum() / labels.sum() for subset in flagged_labels)]
    return float(np.trapezoid(precision, recall))
