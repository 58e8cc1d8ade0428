"""Tests for features on hand-computed examples, and for the jobs that maintain feature tables."""

import pytest
from pyspark.sql.functions import desc

from tests.awkward import transactions
from tests.builders import make_transaction, make_table
from tests.compare import assert_matches_sql, assert_same_rows
from txrisk.functions.times import DAY, HOUR, THIRTY_DAYS
from txrisk.operators import features
from txrisk.operators.anomaly import fit_anomaly_profile, with_anomaly_scores
from txrisk.operators.cleaning import with_event_time
from txrisk.plans import features as plans
from txrisk.plans.features_sql import POINT_IN_TIME_FEATURES, SUSPICIOUS_TRANSACTIONS
from txrisk.schemas import BEHAVIOUR_ROW_SCHEMA, TRAILING_FEATURES
from txrisk.session import configured
from txrisk.settings import MAX_PASS_ROWS, MIN_SLICE_ROWS
from txrisk.sources.tables import literal_table

# (transaction, expected 1-hour count, expected 30-day mean)
WORKED_EXAMPLE = [
    (make_transaction(1, 0, 10.0), 1, 10.0),
    (make_transaction(2, 1800, 20.0), 2, 15.0),
    (make_transaction(3, HOUR, 30.0), 4, 50.0),
    (make_transaction(4, HOUR, 140.0), 4, 50.0),
    (make_transaction(5, HOUR + 1, None), 3, 50.0),
    (make_transaction(6, THIRTY_DAYS, 50.0), 1, 50.0),
    (make_transaction(7, THIRTY_DAYS + 1, 60.0), 2, 60.0),
    (make_transaction(8, 0, 3000.0, user_id="B"), 1, 3000.0),
    (make_transaction(9, 10, 3000.01, user_id="B"), 2, 3000.01),
    (make_transaction(10, 0, 7.0, user_id="B", timestamp="junk"), 2, 8.0),
    (make_transaction(11, 0, 9.0, user_id="B", timestamp=None), 2, 8.0),
    (make_transaction(12, 0, 5.0, user_id=None), 1, 5.0),
    (make_transaction(13, 0, None, user_id="C"), 0, None),
]
EXPECTED = [(row["tx_id"], count, mean) for row, count, mean in WORKED_EXAMPLE]


@pytest.fixture
def example(spark):
    return make_table(spark, "tx_archive", (row for row, _, _ in WORKED_EXAMPLE))


def test_trailing_count_and_average(example):
    features_df = features.trailing_average(
        features.trailing_count(with_event_time(example))
    )
    assert_same_rows(features_df.select("tx_id", *TRAILING_FEATURES), EXPECTED)


# (transaction, expected 30-day mean). The largest amounts drop out of the window frame first.
EXTREME_AMOUNTS = [
    *((make_transaction(i, i, 2e16), 2e16) for i in (1, 2, 3)),
    (make_transaction(4, 4, 9e17), 2.4e17),
    (make_transaction(5, 5, 45035996273704.97, user_id="B"), 45035996273704.97),
    (make_transaction(6, 6, 1e308, user_id="C"), 1e308),
    (make_transaction(7, 7, 1e308, user_id="C"), 1e308),
    (make_transaction(8, 20 * DAY, 3e40, user_id="C"), 1e308 / 3 * 2),
    (make_transaction(9, 40 * DAY, 0.01, user_id="C"), 1.5e40),
    (make_transaction(10, 60 * DAY, 0.04, user_id="C"), 0.03),
]


def test_multi_pass_features_match_reference_sql(spark, awkward_dir):
    with configured(spark, {MAX_PASS_ROWS.key: 130, MIN_SLICE_ROWS.key: 130}):
        features_df = plans.point_in_time_features(spark, awkward_dir)
    write_ids = {path.split("-")[-2] for path in features_df.inputFiles()}
    assert len(write_ids) > 1
    assert_matches_sql(features_df, POINT_IN_TIME_FEATURES, awkward_dir)


def test_suspicious_transactions_match_reference_sql(spark, sample_dir):
    suspicious_df = plans.suspicious_transactions(spark, sample_dir)
    assert_matches_sql(suspicious_df, SUSPICIOUS_TRANSACTIONS, sample_dir)
    assert suspicious_df.select("velocity_spike", "high_value").distinct().count() == 3


def test_injected_anomalies_score_highest_with_expected_signal(spark):
    normal_rows = [
        (i, "A", None, 50.0, 1, 50.0, 50.0, 1 + i % 2, 1) for i in range(500)
    ]
    many_locations_row = (500, "B", None, 50.0, 1, 50.0, 50.0, 1, 9)
    refund_row = (501, "C", None, -50.0, 1, 50.0, 50.0, 1, 1)
    features_df = literal_table(
        spark, [*normal_rows, many_locations_row, refund_row], BEHAVIOUR_ROW_SCHEMA
    )
    top_df = (
        with_anomaly_scores(features_df, fit_anomaly_profile(features_df))
        .orderBy(desc("anomaly_score"))
        .limit(2)
    )
    assert_same_rows(
        top_df.select("tx_id", "main_signal"),
        [(500, "many_locations"), (501, "large_refund")],
    )


def test_valid_edge_case_rows_have_finite_anomaly_scores(spark, awkward_dir):
    scored_df = plans.unsupervised_anomaly_scores(spark, awkward_dir).where(
        "anomaly_score BETWEEN 0 AND 100"
    )
    assert_same_rows(
        scored_df.select("tx_id"),
        plans.read_valid_payments(spark, awkward_dir).select("tx_id"),
    )


def test_anomalies_partially_overlap_with_rule_hits(spark, larger_sample_dir):
    scores_pdf = (
        plans.unsupervised_anomaly_scores(spark, larger_sample_dir)
        .toArrow()
        .to_pandas()
    )
    assert scores_pdf.tx_id.is_unique and (scores_pdf.anomaly_score >= 0).all()
    assert scores_pdf.is_anomaly.mean() == pytest.approx(0.01, abs=0.001)
    assert (
        2 * scores_pdf.rule_hit.mean()
        < scores_pdf[scores_pdf.is_anomaly].rule_hit.mean()
        < 1
    )
