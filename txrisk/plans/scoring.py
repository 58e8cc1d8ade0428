"""Streaming and batch scoring with registered models, plus alerting and reporting on the scores."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, xxhash64

from txrisk.functions import risk
from txrisk.jobs import scoring as jobs
from txrisk.jobs import system
from txrisk.jobs.training import BEHAVIOUR_BOOSTING
from txrisk.models import diagnostics
from txrisk.models.boosting import Boosting
from txrisk.models.ensemble import TreeEnsemble, score
from txrisk.models.explanations import (
    compute_baseline_inputs,
    with_feature_contributions,
)
from txrisk.models.registry import ModelRegistry
from txrisk.models.runs import RunTable
from txrisk.operators.features import model_features
from txrisk.operators.labels import with_labels
from txrisk.operators.messages import with_record
from txrisk.operators.scores import deduplicate_scores
from txrisk.plans.features import read_valid_payments
from txrisk.schemas import (
    ALERT_SCHEMA,
    BEHAVIOUR_INPUTS,
    LABEL,
    MODEL_INPUTS,
    PROBABILITY,
    TRAILING_FEATURES,
)
from txrisk.sources.replay import replay_all, replay_topic
from txrisk.sources.tables import read_table
from txrisk.sources.topics import FolderTopic, await_all
from txrisk.sources.workspace import new_scratch_path
from txrisk.streaming import scoring


def score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message with the active model on its user's actual trailing features, and publish alerts."""
    model = ModelRegistry(spark, data_dir).load()
    work_dir = new_scratch_path(spark, "scoring")
    source = replay_all(spark, data_dir, "tx_messages")
    alert_topic = FolderTopic(f"{work_dir}/alerts")
    await_all(
        scoring.score_stream(spark, source, model, f"{work_dir}/scored", alert_topic)
    )
    scored_df = scoring.scored_table(spark, f"{work_dir}/scored").read()
    return scored_df.select("tx_id", "user_id", *MODEL_INPUTS, PROBABILITY, "is_fraud")


def score_stream_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message on per-batch placeholder features instead of history, and publish alerts."""
    model = ModelRegistry(spark, data_dir).load()
    work_dir = new_scratch_path(spark, "scoring")
    source = replay_all(spark, data_dir, "tx_messages")
    alert_topic = FolderTopic(f"{work_dir}/alerts")
    await_all(
        scoring.score_stream_placeholders(
            spark, source, model, f"{work_dir}/verdicts", alert_topic
        )
    )
    verdicts_df = scoring.verdict_table(spark, f"{work_dir}/verdicts").read()
    return verdicts_df.select(
        "tx_id",
        "user_id",
        "amount",
        "batch_id",
        *TRAILING_FEATURES,
        PROBABILITY,
        "is_fraud",
    )


def resume_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop scoring midway, restart it from its checkpoint, and return the published alerts."""
    model = ModelRegistry(spark, data_dir).load()
    work_dir = new_scratch_path(spark, "scoring")
    replay = replay_topic(spark, data_dir, "tx_messages")
    alert_topic = FolderTopic(f"{work_dir}/alerts")
    for fraction in (0.5, 1.0):
        source = replay.release(fraction).subscription()
        await_all(
            scoring.score_stream(
                spark, source, model, f"{work_dir}/scored", alert_topic
            )
        )
    return with_record(alert_topic.scan(spark), ALERT_SCHEMA).select(
        col("message_id").alias("tx_id"), "record.*"
    )


def score_stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid transaction with the model version that was active when it arrived."""
    path = new_scratch_path(spark, "scored")
    source = replay_all(spark, data_dir, "tx_messages")
    await_all(
        scoring.score_stream_with_rollover(
            spark, source, ModelRegistry(spark, data_dir), path
        )
    )
    scored_df = scoring.scored_table(spark, path).read()
    return scored_df.select(
        "tx_id", *TRAILING_FEATURES, "model_version", PROBABILITY, "is_fraud"
    )


def rollback_model(
    spark: SparkSession,
    data_dir: str,
    rollback_ts: datetime = datetime(2025, 4, 10, tzinfo=UTC),
) -> DataFrame:
    """Roll back to the previous model version mid-stream and rescore the withdrawn version's transactions."""
    replay = replay_topic(spark, data_dir, "tx_messages")
    work_dir = new_scratch_path(spark, "rollback")
    registry = ModelRegistry(spark, f"{work_dir}/models")
    scored = scoring.scored_table(spark, f"{work_dir}/scored")
    registry.start_from(ModelRegistry(spark, data_dir))
    alerts = FolderTopic(f"{work_dir}/alerts")
    corrections = FolderTopic(f"{work_dir}/corrections")
    revisions = jobs.revision_table(spark, f"{work_dir}/revisions")
    versions = list(registry.versions())
    # The scoring stream lags slightly at rollback time, so repeat the rollback once it has caught up.
    for release in (partial(replay.release_before, rollback_ts), replay.release):
        await_all(
            scoring.score_stream_with_rollover(
                spark, release().subscription(), registry, scored.path, alerts
            )
        )
        if len(versions) > 1:
            jobs.roll_back(
                registry,
                versions[-2],
                rollback_ts,
                scored.read(),
                revisions.path,
                corrections,
            )
    predictions_df = scored.read().select("tx_id", "model_version", PROBABILITY)
    return predictions_df.join(
        revisions.read().drop("restored_version"), "tx_id", "left"
    )


def serve_behaviour_model(
    spark: SparkSession, data_dir: str, settings: Boosting = BEHAVIOUR_BOOSTING
) -> DataFrame:
    """Train a model on the archive, then score subsequent transactions using all five behaviour features."""
    root = new_scratch_path(spark, "serving")
    archive_df = read_table(spark, data_dir, "tx_archive")
    registry = ModelRegistry(spark, f"{root}/models")
    runs = RunTable(spark, f"{root}/runs", run_name="behaviour")
    source = replay_all(spark, data_dir, "tx_messages")
    alert_topic = FolderTopic(f"{root}/alerts")
    await_all(
        system.serve_behaviour_model(
            archive_df, source, registry, runs, root, alert_topic, settings
        )
    )
    scored_df = scoring.scored_table(spark, f"{root}/scored").read()
    return scored_df.select(
        "tx_id", "user_id", *BEHAVIOUR_INPUTS, PROBABILITY, "risk_level"
    )


def topic_to_console_run(
    spark: SparkSession, data_dir: str, settings: Boosting = Boosting()
) -> DataFrame:
    """Run the end-to-end pipeline on the topic and return each valid row's features, label and online score."""
    topic = replay_topic(spark, data_dir, "tx_messages").release().topic
    run = system.run_system(
        spark, topic, new_scratch_path(spark, "system"), settings=settings
    )
    predictions_df = run.scored.select(
        "tx_id", PROBABILITY, risk.is_alert().alias("is_alert")
    )
    return run.features.select("tx_id", *MODEL_INPUTS, LABEL).join(
        predictions_df, "tx_id"
    )


def score_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full archive with the active model on actual trailing features, for a historical audit."""
    model = ModelRegistry(spark, data_dir).load()
    archive_df = read_table(spark, data_dir, "tx_archive")
    return jobs.score_archive(
        archive_df, model, new_scratch_path(spark, "audit-scores")
    ).drop("model_version")


def serving_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily missed and extra alerts from scoring on placeholder features instead of actual ones."""
    model = ModelRegistry(spark, data_dir).load()
    return diagnostics.serving_skew(
        read_valid_payments(spark, data_dir, "arrival_ts", "merchant", "location"),
        model,
    )


def _build_model_features(
    model: TreeEnsemble, spark: SparkSession, data_dir: str
) -> DataFrame:
    extra_cols = ("merchant", "location")
    return model_features(
        read_valid_payments(spark, data_dir, *extra_cols), model.needs_behaviour
    ).drop(*extra_cols)


def rules_versus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived transactions flagged by each rule and by the active model."""
    model = ModelRegistry(spark, data_dir).load()
    return diagnostics.rules_versus_model(
        _build_model_features(model, spark, data_dir), model
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived transactions that the active model alerts on, with per-feature contributions."""
    model = ModelRegistry(spark, data_dir).load()
    features_df = _build_model_features(model, spark, data_dir)
    labelled = (
        with_labels(features_df)
        if model.needs_behaviour
        else read_table(spark, data_dir, "training_rows")
    )
    alerts = score(features_df, model).filter(risk.is_alert())
    baseline = compute_baseline_inputs(labelled, model.inputs)
    return with_feature_contributions(alerts, model, baseline).drop("is_fraud")


def read_logged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_scores(read_table(spark, data_dir, "score_log"))


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish alerts from the score log and return each row's route, with any alert payload read back from the topic.

    Several model versions may alert on the same transaction, so the message ID hashes transaction ID and version.
    """
    scored_df = read_logged_scores(spark, data_dir).withColumn(
        "message_id", xxhash64("tx_id", "model_version")
    )
    topic = FolderTopic(new_scratch_path(spark, "alerts"))
    jobs.write_alerts(scored_df, topic, message_id="message_id")
    return scored_df.join(topic.scan(spark), "message_id", "left").select(
        "tx_id",
        "model_version",
        when(isnull("payload"), "clean").otherwise("alert").alias("route"),
        col("payload").cast("string"),
    )


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged score as high, medium or low risk."""
    level = risk.risk_level().alias("risk_level")
    return read_logged_scores(spark, data_dir).select(
        "tx_id", "model_version", "user_id", "amount", PROBABILITY, level
    )


def verdict_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable verdict message for each logged score, as an audit column."""
    return read_logged_scores(spark, data_dir).select(
        "tx_id", "model_version", risk.verdict_message().alias("verdict")
    )
