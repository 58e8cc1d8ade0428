"""Tests for the model lifecycle: experiments, promotion, serving and rollback."""

from dataclasses import replace

import pytest

from tests import awkward
from tests.builders import pointwise_pr_auc, reference_margin
from tests.compare import assert_same_rows
from txrisk.models.registry import ModelRegistry, ModelUnavailableError
from txrisk.plans import evaluation, scoring
from txrisk.schemas import BEHAVIOUR_INPUTS, LABEL
from txrisk.sources.topics import FolderTopic


@pytest.fixture
def registry(spark, awkward_dir, tmp_path):
    """Return a temporary registry where version 1 goes live on day 53, and versions 2 and 3 both on day 82."""
    registry_copy = ModelRegistry(spark, f"{tmp_path}/models")
    registry_copy.start_from(ModelRegistry(spark, awkward_dir))
    return registry_copy


def test_loaded_version_matches_schedule_after_each_promotion(registry):
    assert registry.load().version == 3
    registry.promote(1)
    registry.promote(1)
    assert registry.load().version == 1 and registry.load(3).version == 3
    registry.save(replace(registry.load(2), version=None))
    assert registry.load().version == 4
    assert [version for _, version in registry.schedule()] == [1, 3, 1, 4]
    with pytest.raises(ModelUnavailableError, match="version 9"):
        registry.promote(9)


def test_backtest_ranks_all_models_per_month(spark, awkward_dir):
    rows_by_month = {}
    for row in awkward.generate_tables()["training_rows"]:
        rows_by_month.setdefault(
            f"{row['tx_timestamp']:%Y-%m}" if row["tx_timestamp"] else "undated", []
        ).append(row)
    models = {
        version: ModelRegistry(spark, awkward_dir).load(version)
        for version in (1, 2, 3)
    }
    expected = []
    for month, rows in rows_by_month.items():
        labels, runs = [row[LABEL] for row in rows], []
        for version, model in models.items():
            margins = [reference_margin(model, row) for row in rows]
            pr_auc = (
                round(pointwise_pr_auc(margins, labels), 4) if any(labels) else None
            )
            n_correct = sum(
                (margin > 0) == label for margin, label in zip(margins, labels)
            )
            runs.append(
                (
                    f"backtest-{month}",
                    f"v{version}",
                    len(rows),
                    pr_auc,
                    round(n_correct / len(rows), 4),
                )
            )
        runs.sort(key=lambda run: (run[3] or 0, run[1]), reverse=True)
        expected += [(*run, rank) for rank, run in enumerate(runs, 1)]
    ranked_df = evaluation.compare_experiment_runs(spark, awkward_dir)
    columns = [
        "experiment_name",
        "run_name",
        "row_count",
        "pr_auc",
        "accuracy",
        "run_rank",
    ]
    assert_same_rows(ranked_df.select(columns), expected)


def test_diagnostics_support_six_feature_model(spark, tmp_path):
    tables = awkward.generate_tables()
    for entry in tables["model_versions"]:
        entry["inputs"] = BEHAVIOUR_INPUTS
    for node in (
        node for node in tables["model_nodes"] if node["feature"] == "user_tx_count_1h"
    ):
        node["feature"] = "distinct_merchants_24h"
    data_dir = awkward.write_tables(tmp_path, tables)

    explanations = scoring.explain_alerts(spark, data_dir).collect()
    assert any(row.distinct_merchants_24h_effect for row in explanations)
    assert sum(
        row.true_alerts
        for row in scoring.serving_skew_report(spark, data_dir).collect()
    ) == len(explanations)
    crosstab = scoring.rules_versus_model(spark, data_dir).collect()
    assert sum(row.row_count for row in crosstab if row.model_alert) == len(
        explanations
    )
