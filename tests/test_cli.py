"""End-to-end CLI tests, from archive input to console output."""

import math

import pytest

from tests.builders import TopicFeeder, make_transaction, make_table
from txrisk import cli
from txrisk.functions.times import DAY
from txrisk.plans.scoring import topic_to_console_run
from txrisk.session import KAFKA_CONNECTOR
from txrisk.sources.topics import FolderTopic
from txrisk.streaming.console import AlertConsole
from txrisk.streaming.ingestion import alert_table

CATCH_UP_ARGS = "--starting earliest --until-caught-up --checkpoint ~/checkpoints"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that uses the test SparkSession and expands ``~`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda name, config: spark)
    return lambda command: cli.main(command.replace("~", str(tmp_path)).split())


@pytest.mark.parametrize("mode", ["placeholders", "rollover"])
def test_alternative_scoring_modes_publish_alerts(
    spark, run, awkward_dir, tmp_path, mode
):
    TopicFeeder(spark, tmp_path).send(
        make_transaction(1, 90 * DAY, 10.0),
        make_transaction(2, 90 * DAY, 5000.0, user_id="B"),
    )
    path_args = (
        f"--topic ~/topic --models {awkward_dir} --output ~/scored --alerts ~/alerts"
    )
    assert run(f"score --mode {mode} --threshold 0.1 {path_args} {CATCH_UP_ARGS}") == 0
    assert FolderTopic(f"{tmp_path}/alerts").scan(spark).select(
        "message_id"
    ).collect() == [(2,)]


def test_maintenance_commands(spark, run, tmp_path):
    make_table(
        spark, "tx_archive", [make_transaction(1, 0), make_transaction(2, DAY)]
    ).write.parquet(f"{tmp_path}/archive")
    TopicFeeder(spark, tmp_path).send(
        make_transaction(3, DAY), make_transaction(4, DAY)
    )
    for command, output_dir in [
        ("compact --output ~/days", "days"),
        ("behaviour --features ~/vectors --quarantine ~/bad", "vectors"),
        ("daily-features --features ~/daily", "daily"),
        (
            "backfill --features ~/daily --first-day 2025-01-02 --last-day 2025-01-02",
            "daily",
        ),
        (f"live-features --topic ~/topic --features ~/live {CATCH_UP_ARGS}", "live"),
    ]:
        assert run(f"{command} --archive ~/archive") == 0
        assert spark.read.parquet(f"{tmp_path}/{output_dir}").count() == 2


@pytest.mark.parametrize(
    ("options", "config"),
    [
        ("--topic kafka://a:9092/payments", {"spark.jars.packages": KAFKA_CONNECTOR}),
        (
            "--topic kafka://a:9092/payments --connector one.jar,two.jar",
            {"spark.jars": "one.jar,two.jar"},
        ),
        ("--topic kafka://a:9092/payments --connector=", {}),
        ("--topic folder", {}),
    ],
)
def test_connector_is_loaded_only_for_kafka(monkeypatch, options, config):
    session_configs = []
    monkeypatch.setattr(
        cli, "build_session", lambda name, config: session_configs.append(config)
    )
    monkeypatch.setattr(cli, "_publish", lambda spark, args: None)
    assert cli.main(f"publish --archive archive {options}".split()) == 0
    assert session_configs == [config]


def test_failed_stage_skips_downstream_stages(spark, run, tmp_path, caplog):
    FolderTopic(f"{tmp_path}/topic").publish(
        spark.sql("SELECT 1L AS message_id, binary('{}') AS payload")
    )
    assert run("run-all --topic ~/topic --output ~/system") == 1
    assert "training table is empty" in caplog.text
    output_dirs = {path.name for path in (tmp_path / "system").iterdir()}
    assert output_dirs == {"checkpoints", "archive", "quarantine", "features"}


def test_scoring_without_live_model_reports_error(run, caplog):
    assert (
        run(
            f"score --topic ~/topic --models ~/models --output ~/scored --alerts ~/alerts {CATCH_UP_ARGS}"
        )
        == 1
    )
    assert "no live model" in caplog.text
