"""Tests for online learning, model ensembles and graph-based risk propagation."""

import numpy as np
import pytest

from tests import awkward
from tests.awkward import at
from txrisk.plans import alerts
from txrisk.schemas import PROBABILITY
from txrisk.session import configured
from txrisk.settings import MAX_BROADCAST_ROWS
from txrisk.sources.topics import FolderTopic, Subscription, await_all


def test_propagated_risk_matches_closed_form_solution(spark, awkward_dir, tiny_slices):
    valid_rows = (
        row
        for row in awkward.generate_tables()["tx_archive"]
        if None not in (row["user_id"], row["merchant"])
    )
    edges = {
        (("user", row["user_id"]), ("merchant", row["merchant"])) for row in valid_rows
    }
    nodes = sorted({node for edge in edges for node in edge})
    adjacency = np.array(
        [[(src, dst) in edges or (dst, src) in edges for dst in nodes] for src in nodes]
    )
    high_risk_alerts = (
        alerts.captured_alerts(spark, awkward_dir)
        .filter(f"{PROBABILITY} > 0.9")
        .collect()
    )
    flagged = np.array(
        [node in {("user", row.user_id) for row in high_risk_alerts} for node in nodes]
    )
    expected_risks = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=1, keepdims=True),
        0.15 * flagged,
    )

    # This threshold allows merchants to be broadcast, but not users.
    with configured(spark, {MAX_BROADCAST_ROWS.key: 8}):
        actual = sorted(alerts.propagate_alert_risk(spark, awkward_dir).collect())
    assert [row[:4] for row in actual] == [
        (*node, *attrs) for node, *attrs in zip(nodes, adjacency.sum(axis=1), flagged)
    ]
    assert [row.risk for row in actual] == pytest.approx(expected_risks, abs=1e-6)
