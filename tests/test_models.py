"""Tests for tree model scoring, the model registry and feature contributions."""

import math
from dataclasses import replace
from itertools import permutations, product
from statistics import fmean

import numpy as np
import pytest
from tests.builders import reference_margin
from txrisk.models.explanations import with_feature_contributions
from txrisk.models.registry import ModelRegistry, ModelUnavailableError
from txrisk.plans.scoring import explain_alerts
from txrisk.schemas import PROBABILITY
from txrisk.sources.tables import literal_table

INPUT_SCHEMA = "amount double, user_tx_count_1h bigint, user_avg_amount_30d double"
EDGE_CASE_INPUTS = list(
    product(
        [None, math.nan, math.inf, -5.0, 300.0, 3000.0],
        [None, 1, 4],
        [None, -math.inf, 200.0],
    )
)


@pytest.fixture
def model(spark, awkward_dir):
    return ModelRegistry(spark, awkward_dir).load()


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_batch_scoring_matches_reference_tree_traversal(spark, request, folder):
    model = ModelRegistry(spark, request.getfixturevalue(folder)).load()
    for row in (
        literal_table(spark, EDGE_CASE_INPUTS, INPUT_SCHEMA)
        .withColumn("margin", model.margin())
        .collect()
    ):
        assert row.margin == pytest.approx(reference_margin(model, row), abs=1e-12)


def test_save_increments_version_and_candidates_require_promotion(
    spark, model, tmp_path
):
    registry = ModelRegistry(spark, str(tmp_path))
    unversioned_model = replace(model, version=None)
    assert registry.save(unversioned_model.first_trees(1)).version == 1
    assert registry.save(unversioned_model, live=False).version == 2
    assert registry.load().version == 1
    registry.promote(2)
    assert (len(registry.load().trees), len(registry.load(1).trees)) == (3, 1)


def test_load_raises_for_missing_or_incomplete_model(spark, model, tmp_path):
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(ModelUnavailableError, match="no live model"):
        registry.load()

    registry.save(model)
    commit_dir = str(tmp_path / "model_nodes.parquet" / f"commit={model.version}")
    spark.createDataFrame(spark.read.parquet(commit_dir).toArrow()[:-1]).write.mode(
        "overwrite"
    ).parquet(commit_dir)
    with pytest.raises(ModelUnavailableError, match="incomplete"):
        registry.load()


def test_feature_contributions_match_exact_shapley_values(spark, model):
    baseline = {"amount": 50.0, "user_tx_count_1h": 1, "user_avg_amount_30d": 80.0}

    def marginal_contribution(row, order: tuple, feature: str) -> float:
        inputs = baseline | {
            preceding: row[preceding] for preceding in order[: order.index(feature)]
        }
        return reference_margin(
            model, inputs | {feature: row[feature]}
        ) - reference_margin(model, inputs)

    for row in with_feature_contributions(
        literal_table(spark, EDGE_CASE_INPUTS, INPUT_SCHEMA), model, baseline
    ).collect():
        expected = {
            feature: fmean(
                marginal_contribution(row, order, feature)
                for order in permutations(baseline)
            )
            for feature in baseline
        }
        assert {
            feature: row[f"{feature}_effect"] for feature in baseline
        } == pytest.approx(expected)
        assert expected[row.main_reason] == pytest.approx(max(expected.values()))


def test_feature_contributions_reconstruct_alert_probability(spark, sample_dir):
    alerts = explain_alerts(spark, sample_dir).toArrow().to_pandas()
    margins = alerts.typical_margin + alerts.filter(like="_effect").sum(axis=1)
    assert len(alerts) > 50 and (alerts[PROBABILITY] > 0.5).all()
    assert np.allclose(1 / (1 + np.exp(-margins)), alerts[PROBABILITY])
