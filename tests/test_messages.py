"""Tests for encoding, decoding and validating topic messages. The corrupt payloads are synthetic."""

import json
import logging
import math

from tests import awkward
from tests.compare import assert_same_rows
from txrisk.jobs.archive import clean_messages
from txrisk.operators.messages import decode_alerts, decode_transactions
from txrisk.plans import ingestion, scoring
from txrisk.schemas import ALERT_FIELDS, MESSAGE_SCHEMA, TRANSACTION_FIELDS
from txrisk.sources.tables import literal_table

TIMESTAMP_JSON = '"timestamp": "2025-01-01 00:00:00"'


def messages(spark, payloads):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return literal_table(
        spark,
        [
            (message_id, awkward.START, None, data)
            for message_id, data in enumerate(encoded)
        ],
        MESSAGE_SCHEMA,
    )


def test_invalid_fields_and_malformed_payloads_decode_to_null(spark):
    cases = {
        '{"amount": 5, "user_id": "A", "extra": {"amount": 9}}': ("A", 5.0),
        ' {"amount": "12.5", "user_id": " \\u00e9"}\n': (" é", None),
        '{"amount": [1, {"user_id": "B"}], "user_id": "A"}': ("A", None),
        '{"amount": "", "user_id": ""}': ("", None),
        '{"amount": NaN, "user_id": 17}': ("17", math.nan),
        '{"amount": "-Infinity", "USER_ID": "A"}': (None, -math.inf),
        '{"amount": 5, "user_id": "A"': (None, None),
        '{"amount": 5, "user_id": "A"} and more': (None, None),
        '{"amount": 5, "user_id": "A",}': (None, None),
        '[{"amount": 5, "user_id": "A"}]': (None, None),
        b'{"amount": 5, "user_id": "\xff"}': (None, None),
        None: (None, None),
        '{"amount": 5, "user_id": "A"}],"end":true} junk': (None, None),
        '{"amount": 5, "user_id": "A"},{"end":true}]} junk': (None, None),
        '{"amount": 5, "user_id": "A"}],"more":[{}': (None, None),
        '{"x": "\\" 7", "user_id": 12345678.5, "amount": 1.50}': ("12345678.5", 1.5),
        '{"extra": {"user_id": 2.0}, "user_id": 1.50, "amount": NaN}': (
            "1.50",
            math.nan,
        ),
        '{"user_id": -1e999, "amount": -Infinity, "location": "INF 1.0"}': (
            "-1e999",
            -math.inf,
        ),
        '{"amount": "+INF", "user_id": "A"}': ("A", None),
        '{"amount": "-INF", "user_id": -0}': ("-0", None),
        '{"amount": +INF, "user_id": "A"}': (None, None),
    }
    decoded_df = decode_transactions(messages(spark, cases)).select(
        "tx_id", "user_id", "amount"
    )
    assert_same_rows(
        decoded_df, [(tx_id, *fields) for tx_id, fields in enumerate(cases.values())]
    )


def test_decode_alerts_converts_sentinel_values_to_null(spark):
    payloads = [
        '{"user_id": "None", "merchant": "none", "amount": NaN, "fraud_probability": 1, "is_fraud": 1}',
        "oops",
    ]
    assert decode_alerts(messages(spark, payloads)).select(*ALERT_FIELDS).collect() == [
        (None, None, None, "none", None, 1.0, 1)
    ]


def test_clean_messages_reports_first_reject_reason_and_preserves_payload(
    spark, tmp_path, caplog
):
    cases = {
        f'{{{TIMESTAMP_JSON}, "user_id": "", "amount": -1}}': None,
        f'{{{TIMESTAMP_JSON}, "amount": "12.5"}}': "corrupt_json",
        f'{{{TIMESTAMP_JSON}, "user_id": "A", "amount": "+INF"}}': "corrupt_json",
        "oops": "corrupt_json",
        " ": "bad_time",
        '{"timestamp": "soon"}': "bad_time",
        f"{{{TIMESTAMP_JSON}}}": "no_user",
        f'{{{TIMESTAMP_JSON}, "user_id": "A", "amount": NaN}}': "bad_amount",
    }
    with caplog.at_level(logging.INFO, "txrisk"):
        valid_df, rejected_df = clean_messages(
            messages(spark, cases), str(tmp_path / "clean")
        )
    assert [row.tx_id for row in valid_df.collect()] == [0]
    quarantined = {
        row.payload.decode(): row.reject_reason for row in rejected_df.collect()
    }
    assert quarantined == {
        payload: reason for payload, reason in cases.items() if reason
    }
    assert (
        "'valid': 1, 'corrupt_json': 3, 'bad_time': 2, 'no_user': 1, 'bad_amount': 1"
        in caplog.text
    )


def test_published_transactions_round_trip(spark, awkward_dir):
    source_rows = [
        (row["tx_id"], *map(row.get, TRANSACTION_FIELDS))
        for row in awkward.generate_tables()["tx_archive"]
    ]
    published_df = ingestion.publish_transactions(spark, awkward_dir)
    assert_same_rows(published_df.select("tx_id", *TRANSACTION_FIELDS), source_rows)
    for message in published_df.collect():
        assert message.message_key is None
        assert tuple(json.loads(message.payload)) == TRANSACTION_FIELDS


def test_routed_alerts_are_serialized_as_strict_json(spark, awkward_dir):
    scores_by_key = {
        (row["tx_id"], row["model_version"]): row
        for row in awkward.generate_tables()["score_log"]
    }
    routed_rows = scoring.route_alerts(spark, awkward_dir).collect()
    assert len(routed_rows) == len(scores_by_key)
    for tx_id, version, route, payload in routed_rows:
        row = scores_by_key[tx_id, version]
        if row["is_fraud"] == 1 or (row["fraud_probability"] or 0) > 0.5:
            fields = ((name, row[name]) for name in ALERT_FIELDS)
            expected = [
                (name, None if isinstance(x, float) and not math.isfinite(x) else x)
                for name, x in fields
            ]
            assert (route, list(json.loads(payload).items())) == ("alert", expected)
        else:
            assert (route, payload) == ("clean", None)
