"""Test the built-in queries on small edge-case datasets against hand-computed results."""

import json
import math
from datetime import UTC, date, datetime

import pytest

from tests import awkward
from tests.awkward import at
from tests.builders import make_transaction
from tests.compare import assert_same_rows
from txrisk.functions.times import DAY, HOUR, THIRTY_DAYS
from txrisk.models.ensemble import NODE_COLUMNS
from txrisk.plans import alerts, archive, evaluation, features, ingestion, scoring
from txrisk.schemas import LABEL, PROBABILITY, TRAILING_FEATURES

# Times are offsets in seconds from Wednesday, 1 January 2025.
FIRST_MONDAY = 5 * DAY


def make_stump(
    tree_no: int, feature: str, threshold: float, left_odds: float, right_odds: float
) -> list[dict]:
    """Build a decision stump that multiplies the odds by ``left_odds`` or ``right_odds``.

    Missing values and values below the threshold take the left branch.
    """
    leaves = [
        ("leaf", 0.0, -1, -1, -1, math.log(odds)) for odds in (left_odds, right_odds)
    ]
    nodes = enumerate([(feature, threshold, 1, 2, 1, 0.0), *leaves])
    return [
        dict(zip(NODE_COLUMNS, (tree_no, node_no, *node)), model_version=1)
        for node_no, node in nodes
    ]


# Fraud odds are 1:9 below $100 and 2:3 otherwise, multiplied by 6 for two or more transactions in the trailing hour.
MODEL = {
    "model_versions": [
        {
            "model_version": 1,
            "registered_at": at(0),
            "n_estimators": 2,
            "max_depth": 1,
            "learning_rate": 0.1,
            "base_margin": 0.0,
        }
    ],
    "model_nodes": make_stump(0, "amount", 100, 1 / 9, 2 / 3)
    + make_stump(1, "user_tx_count_1h", 2, 1, 6),
}


def in_utc(value: object) -> object:
    return value.astimezone(UTC) if isinstance(value, datetime) else value


@pytest.fixture
def result_of(spark, tmp_path):
    """Return a helper that runs a query on only the given tables and collects the selected columns (default: all)."""

    def run_query(query, *columns: str, **tables: list[dict]) -> list[tuple]:
        rows = (
            query(spark, awkward.write_tables(tmp_path, tables))
            .select(*columns or "*")
            .toArrow()
            .to_pylist()
        )
        return [tuple(map(in_utc, row.values())) for row in rows]

    return run_query


def make_message(id_column: str, row: dict) -> dict:
    return {
        id_column: row.pop("tx_id"),
        "arrival_ts": row.pop("arrival_ts"),
        "payload": json.dumps(row).encode(),
    }


def alert(*args, score: float | None = None, **fields) -> dict:
    return make_message(
        "alert_id", make_transaction(*args, fraud_probability=score, **fields)
    )


def make_score_log_row(
    tx_id: int,
    score: float | None,
    label: int | None = None,
    second=0,
    version=1,
    **fields,
) -> dict:
    return make_transaction(tx_id, second, **fields) | {
        "model_version": version,
        PROBABILITY: score,
        LABEL: label,
    }


def test_events_to_wire_format(result_of):
    events = [
        {
            "event_id": 1,
            "ts": datetime(2024, 3, 10, 23, 59, 59, 999_999),
            "user_id": 7,
            "value": 1.5,
        },
        {"event_id": 1, "user_id": 123_456, "value": math.nan},
        {"event_id": 2, "user_id": -5},
    ]
    expected = [
        (1, "2024-03-10 23:59:59", "USR_0007", 1.5),
        (1, None, "USR_123456", math.nan),
    ]
    expected.append((2, None, "USR_-005", None))
    assert_same_rows(
        result_of(ingestion.events_to_wire_format, events=events), expected
    )


def test_offset_gap_audit(result_of):
    partition_offsets = [(0, 5), (0, 6), (0, 8), (0, 12), (1, 7)]
    messages = [
        {
            "tx_id": offset,
            "msg_partition": partition,
            "msg_offset": offset,
            "arrival_ts": at(offset),
        }
        for partition, offset in partition_offsets
    ]
    expected = [(0, 7, 7, 1, at(6), at(8)), (0, 9, 11, 3, at(8), at(12))]
    assert_same_rows(
        result_of(ingestion.offset_gap_audit, tx_messages=messages), expected
    )


def test_ingestion_lag_monitor(result_of):
    rows = [
        make_transaction(1, 0, arrives=600.9),
        make_transaction(2, 0, arrives=601),
        make_transaction(3, HOUR, arrives=HOUR - 0.5),
    ]
    messages = [
        *(make_message("tx_id", row) for row in rows),
        {"tx_id": 4, "arrival_ts": at(HOUR)},
    ]
    total_bytes = sum(len(message["payload"]) for message in messages[:3])
    expected = [
        (at(0), 3, total_bytes, 3, 1, (600 + 601 - 1) / 3, 601),
        (at(HOUR), 1, 0, 0, 0, None, None),
    ]
    assert_same_rows(
        result_of(ingestion.ingestion_lag_monitor, tx_messages=messages), expected
    )


def test_archive_quality_report(result_of):
    null_fields = {"timestamp": None, "user_id": None}
    rows = [
        make_transaction(1, 0, math.nan, 600),
        make_transaction(2, 601, arrives=0, user_id="", merchant=""),
    ]
    rows += [
        make_transaction(3, 0, None, **null_fields),
        make_transaction(4, 0, math.nan, DAY),
        make_transaction(5, DAY, None, **null_fields),
    ]
    expected = [
        (date(2025, 1, 1), 3, 1, 1, 1, 2, 3, 2, 0, 1, 0),
        (date(2025, 1, 2), 2, 1, 1, 1, 2, 2, 2, 1, 0, 1),
    ]
    assert_same_rows(
        result_of(archive.archive_quality_report, tx_archive=rows), expected
    )


def test_rule_threshold_sweep(result_of):
    # The second amount is exactly 1.5 times the mean of the first two.
    rows = [
        make_transaction(1, 0, 0.15),
        make_transaction(2, HOUR, 0.45),
        make_transaction(3, 0, 3000.0, user_id="B"),
    ]
    sweep_rows = result_of(features.rule_threshold_sweep, tx_archive=rows)
    actual = {(row[0], float(row[1]), row[2]): row[3:] for row in sweep_rows}
    assert len(actual) == 36
    assert actual[1, 1.25, 1000] == (2, 2, 3000.45) and actual[1, 1.25, 3000] == (
        1,
        1,
        0.45,
    )
    assert actual[1, 1.5, 3000] == actual[3, 1.25, 3000] == (0, 0, 0.0)


def test_merchant_activity(result_of):
    purchases = [(0, "A"), (HOUR, "B"), (HOUR + 1, "B"), (DAY + 1, "C")]
    rows = [
        make_transaction(i, second, 1.5, user_id=user, merchant="M")
        for i, (second, user) in enumerate(purchases)
    ]
    columns = [
        "tx_id",
        "merchant_tx_count_1h",
        "merchant_amount_1h",
        "merchant_users_24h",
    ]
    actual = result_of(
        features.merchant_activity, *columns, tx_archive=[*rows, make_transaction(9, 0)]
    )
    assert_same_rows(
        actual, [(0, 1, 1.5, 1), (1, 2, 3.0, 2), (2, 2, 3.0, 2), (3, 1, 1.5, 2)]
    )


def test_point_in_time_features(result_of):
    rows = [make_transaction(1, 10, 10.0), make_transaction(3, 20, 30.0)]
    rows += [
        make_transaction(2, 5, 20.0, arrives=50),
        make_transaction(4, 20, 60.0, arrives=50),
    ]
    actual = result_of(
        features.point_in_time_features, "tx_id", *TRAILING_FEATURES, tx_archive=rows
    )
    assert_same_rows(actual, [(1, 1, 10.0), (2, 1, 20.0), (3, 2, 20.0), (4, 4, 30.0)])


def test_serving_skew_report(result_of):
    # B's only transaction is the second in its minute; A's second transaction is the first in the next minute.
    rows = [
        make_transaction(1, 0, 100.0),
        make_transaction(2, 59, 100.0, user_id="B"),
        make_transaction(3, 60, 100.0),
        make_transaction(0, 60, None),
    ]
    expected = [(date(2025, 1, 1), 3, 1, 1, 1, (0 + 0.4 + 0.4) / 3)]
    assert_same_rows(
        result_of(scoring.serving_skew_report, tx_archive=rows, **MODEL), expected
    )


def test_rules_versus_model(result_of):
    rows = [
        *(make_transaction(i, i) for i in range(3)),
        make_transaction(3, 3, 100.0),
        make_transaction(4, 0, 3000.01, user_id="B"),
    ]
    expected = [
        (False, False, False, 3, 1, 30.0, 0.3),
        (True, False, True, 1, 1, 100.0, 0.8),
    ]
    expected.append((False, True, False, 1, 1, 3000.01, 0.4))
    assert_same_rows(
        result_of(scoring.rules_versus_model, tx_archive=rows, **MODEL), expected
    )


def test_verdict_messages(result_of):
    log = [
        make_score_log_row(1, 0.5, amount=1234.5),
        make_score_log_row(1, 0.5, amount=1234.5),
        make_score_log_row(2, None, is_fraud=1, user_id=None),
    ]
    expected = [
        (1, 1, "✅ Clean Transaction: A | Amount: $1234.5 | Risk Prob: 50.0%"),
        (2, 1, "🚨 ALERT: HIGH FRAUD RISK FOR None | Amount: $10.0 | Risk Prob: nan%"),
    ]
    assert_same_rows(result_of(scoring.verdict_messages, score_log=log), expected)


def test_record_run(result_of):
    log = [
        make_score_log_row(1, 0.9, 1),
        make_score_log_row(2, 0.7, 0),
        make_score_log_row(3, 0.5, 1),
        make_score_log_row(3, 0.5, 1),
        make_score_log_row(4, 1.5, 1),
    ]
    log.append(make_score_log_row(1, 0.1, 0, version=2))
    # The precision-recall curve passes through (0, 1), (1/2, 1), (1/2, 1/2) and (1, 2/3).
    expected = [
        (1, 2, 1, 0.1, 3, 0.7917, 0.0, 0.5, 0.3333),
        (2, None, None, None, 1, None, 1.0, 0.0, 1.0),
    ]
    assert_same_rows(result_of(evaluation.record_run, score_log=log, **MODEL), expected)


def test_alert_threshold_sweep(result_of):
    log = [
        make_score_log_row(1, 0.29, 1, amount=5.0),
        make_score_log_row(2, 0.3, 0, amount=7.0),
        make_score_log_row(3, 0.0, 1, amount=math.nan),
    ]
    actual = {
        row[1]: row[2:]
        for row in result_of(evaluation.alert_threshold_sweep, score_log=log)
    }
    assert list(map(actual.get, (0, 28))) == [(2, 1, 0.5, 0.5, 5.0, 0.0, 7.0)] * 2
    assert actual[29] == (1, 0, 0.0, 0.0, 0.0, 5.0, 7.0) and actual[30] == actual[
        99
    ] == (0, 0, 0.0, 0.0, 0.0, 5.0, 0.0)


def test_calibration_table(result_of):
    log = [
        make_score_log_row(1, 1.0, 1),
        make_score_log_row(2, 0.9, 0),
        make_score_log_row(3, 0.1, 0),
        make_score_log_row(4, 0.1, None),
    ]
    expected = [(1, 9, 2, 1, 0.95, 0.5, 0.405), (1, 1, 1, 0, 0.1, 0.0, 0.01)]
    assert_same_rows(result_of(evaluation.calibration_table, score_log=log), expected)


def test_model_version_comparison(result_of):
    cases = [(0.6, 0.9, 1), (0.5, 0.6, 1), (0.7, 0.5, None), (0.9, math.nan, 1)]
    log = [
        make_score_log_row(i, old_score, label, version=1)
        for i, (old_score, _, label) in enumerate(cases)
    ]
    log += [
        make_score_log_row(i, new_score, label, version=2)
        for i, (_, new_score, label) in enumerate(cases)
    ]
    assert_same_rows(
        result_of(evaluation.model_version_comparison, score_log=log * 2),
        [(1, 2, 3, 1, 1, 1, 1, 0, 0.2)],
    )


def test_weekly_segment_quality(result_of):
    outcomes = enumerate([(1, 1), (0, 1), (None, 1)])
    log = [
        make_score_log_row(i, None, label, FIRST_MONDAY - 1, is_fraud=prediction)
        for i, (label, prediction) in outcomes
    ]
    log.append(make_score_log_row(9, None, 0, FIRST_MONDAY, is_fraud=0, location="Web"))
    expected = [(1, date(2024, 12, 30), None, 3, 1, 1, 1, 0, 0, 0.5, 1.0)]
    expected.append((1, date(2025, 1, 6), "Web", 1, 0, 0, 0, 0, 1, 0.0, 0.0))
    assert_same_rows(
        result_of(evaluation.weekly_segment_quality, score_log=log), expected
    )


def test_score_drift(result_of):
    log = [
        make_score_log_row(1, 0.5),
        make_score_log_row(2, 1.0, second=FIRST_MONDAY),
        make_score_log_row(3, -0.1, second=-7 * DAY),
    ]
    # The population stability index (PSI) comes from two bins swapping the proportions 1/11 and 2/11.
    expected = [
        (1, date(2024, 12, 30), 1, 0.0, 0.0),
        (1, date(2025, 1, 6), 1, 1.0, 2 / 11 * math.log(2)),
    ]
    assert_same_rows(result_of(evaluation.score_drift, score_log=log), expected)


def test_feature_drift(result_of):
    live_rows = [make_transaction(1, 0, 1.0), make_transaction(2, 1, 3.0)]
    january = date(2025, 1, 1)
    training_rows = [
        {"amount": amount, "user_tx_count_1h": 1}
        for amount in (1.0, 2.0, 2.0, 2.0, 3.0, math.inf)
    ]
    expected = [
        ("amount", january, 2, 5, 0.8 - 0.5),
        ("user_tx_count_1h", january, 2, 6, 0.5),
    ]
    expected.append(("user_avg_amount_30d", january, 2, 0, None))
    assert_same_rows(
        result_of(
            evaluation.feature_drift, tx_archive=live_rows, training_rows=training_rows
        ),
        expected,
    )


def test_alert_trend_hourly(result_of):
    messages = [
        alert(1, 0, 0.1, score=0.9),
        alert(2, 1, 0.2, score=1),
        alert(3, HOUR - 1, math.nan, user_id="None"),
    ]
    expected = [(at(0), 3, 1, 1, 0.3, 0.95, 1.0), (at(HOUR), 1, 0, 1, 0.0, None, None)]
    assert_same_rows(
        result_of(
            alerts.alert_trend_hourly, alert_messages=[*messages, alert(4, HOUR, None)]
        ),
        expected,
    )


def test_alert_rollup(result_of):
    messages = [
        alert(1, 0, score=0.7, merchant="M"),
        alert(2, 0, arrives=DAY, score=0.7, merchant="M"),
        alert(3, 5, -4.0),
    ]
    totals = [
        (*group, 2, 1, 6.0, 0.7)
        for group in [("day", "2025-01-01"), ("location", None), ("all", "all")]
    ]
    expected = [
        *totals,
        ("merchant", "M", 1, 1, 10.0, 0.7),
        ("merchant", None, 1, 1, -4.0, None),
    ]
    assert_same_rows(result_of(alerts.alert_rollup, alert_messages=messages), expected)


def test_top_risk_users(result_of):
    messages = [
        alert(1, 0, 0.1, user_id="a", score=0.95),
        alert(2, 9, 0.2, user_id="a"),
        alert(3, 0, 0.3, user_id="Z"),
    ]
    messages += [alert(4, 0, 0.3, DAY, user_id="Z"), alert(5, 0, 99.0, user_id="None")]
    messages += [alert(10 + i, 0, -1.0, user_id=f"refund {i}") for i in range(120)]
    ranking = sorted(result_of(alerts.top_risk_users, alert_messages=messages))
    assert (
        ranking[:2]
        == [(1, "Z", 0.3, 1, 0, None, at(0)), (2, "a", 0.3, 2, 1, 0.95, at(9))]
        and len(ranking) == 100
    )


def test_alert_history_context(result_of):
    rows = [
        make_transaction(1, -1, 900.0, location="Oslo"),
        make_transaction(2, 0, 0.01, merchant="M"),
    ]
    rows += [
        make_transaction(3, THIRTY_DAYS - 1, 0.02),
        make_transaction(4, THIRTY_DAYS, 900.0, location="Oslo"),
    ]
    messages = [
        alert(1, THIRTY_DAYS, merchant="M", location="Oslo"),
        alert(2, 0, user_id="B"),
        alert(3, 0, timestamp="?"),
    ]
    expected = [
        (1, "A", 2, 0.02, 0.02, True, False),
        (2, "B", 0, None, None, False, False),
    ]
    assert_same_rows(
        result_of(
            alerts.alert_history_context, alert_messages=messages, tx_archive=rows
        ),
        expected,
    )


def test_linked_alert_groups(result_of):
    purchases = [
        ("C", 0, "M"),
        ("B", 600, "M"),
        ("D", 1201, "M"),
        ("B", DAY, "N"),
        ("A", DAY, "N"),
        ("E", 0, "m"),
    ]
    messages = [
        alert(i, t, user_id=user, merchant=merchant, location="Web")
        for i, (user, t, merchant) in enumerate(purchases)
    ]
    assert_same_rows(
        result_of(alerts.linked_alert_groups, alert_messages=messages),
        [(user, "A", 3) for user in "ABC"],
    )


def test_common_purchase_points(result_of):
    purchases = [
        ("A", 0, "M"),
        ("A", 1, "M"),
        ("B", 6, "M"),
        ("A", 7, "N"),
        ("B", -1, "N"),
    ]
    rows = [
        make_transaction(i, day * DAY, user_id=user, merchant=merchant)
        for i, (user, day, merchant) in enumerate(purchases)
    ]
    messages = [alert(1, 7 * DAY), alert(2, 7 * DAY, user_id="B"), alert(3, 8 * DAY)]
    # Two of the four customer-merchant pairs have an alert within the window, so the expected count is 1 per merchant.
    expected = [("M", 2, 2, 1.0, math.sqrt(2)), ("N", 2, 0, 1.0, -math.sqrt(2))]
    assert_same_rows(
        result_of(
            alerts.common_purchase_points, alert_messages=messages, tx_archive=rows
        ),
        expected,
    )
