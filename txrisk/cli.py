"""Run the transaction risk jobs. A topic is kafka://host:port/name or a folder; any path may be a Hadoop URI."""

import argparse
import importlib
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from txrisk.functions.risk import ALERT_THRESHOLD
from txrisk.functions.rules import Rules
from txrisk.jobs import archive, features, training
from txrisk.jobs.scoring import backtest_models, roll_back, score_archive
from txrisk.jobs.system import run_system, serve_behaviour_model
from txrisk.models.boosting import Boosting, NoTrainingData
from txrisk.models.registry import ModelRegistry, ModelUnavailableError
from txrisk.models.runs import DEFAULT_EXPERIMENT, RunTable
from txrisk.operators.alerts import CONSOLE_LENGTH
from txrisk.operators.labels import with_labels
from txrisk.schemas import (
    BEHAVIOUR_INPUTS,
    BEHAVIOUR_ROW_SCHEMA,
    MODEL_INPUTS,
    TABLE_SCHEMAS,
)
from txrisk.session import KAFKA_CONNECTOR, build_session, connector_config
from txrisk.sources.tables import scan_table
from txrisk.sources.topics import (
    KafkaTopic,
    Subscription,
    await_all,
    topic_from_address,
)
from txrisk.streaming import scoring
from txrisk.streaming.console import AlertConsole
from txrisk.streaming.features import stream_features
from txrisk.streaming.ingestion import archive_stream, store_alerts

log = logging.getLogger(__name__)

_PLACES = {
    "archive": "the raw transaction archive",
    "topic": "the transaction topic",
    "alerts": "the alert topic",
    "features": "the feature table",
    "models": "the folder of the model registry",
    "runs": "the table of training runs",
    "output": "where the result is stored",
    "quarantine": "where rejected rows are stored",
    "scored": "the table that the score command writes",
    "corrections": "the topic for alerts that are raised or retracted afterwards",
}
_TOPICS = ("topic", "alerts", "corrections")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("txrisk").setLevel(logging.INFO)
    needs_kafka = any(
        isinstance(topic_from_address(getattr(args, option, "")), KafkaTopic)
        for option in _TOPICS
    )
    config = connector_config(args.connector) if needs_kafka else {}
    try:
        args.run(build_session(f"txrisk {args.command}", config=config), args)
    except (
        ModelUnavailableError,
        NoTrainingData,
        archive.RowCountMismatchError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each archived transaction to a topic as a JSON message."""
    archive.publish_transactions(
        _read_archive(spark, args), topic_from_address(args.topic)
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Append the transaction topic to the raw archive."""
    await_all(
        archive_stream(spark, _build_subscription(args.topic, args), args.archive)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the archive into a table partitioned by event day."""
    archive.build_partition_manifest(
        archive.compact_by_day(_read_archive(spark, args), args.output)
    ).orderBy("event_day").show()


def _features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the labelled feature table from the archive."""
    features.build_feature_table(
        _read_archive(spark, args), args.features, _settings_from_args(Rules(), args)
    )


def _behaviour(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the table of all five behavioural features from the archive."""
    features.build_behaviour_table(
        _read_archive(spark, args), args.features, args.quarantine
    )


def _daily_features(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a feature table partitioned by event day."""
    features.build_daily_features(_read_archive(spark, args), args.features)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a date range in a feature table partitioned by event day."""
    features.backfill_feature_days(
        _read_archive(spark, args), args.features, args.first_day, args.last_day
    )


def _live_features(spark: SparkSession, args: Namespace) -> None:
    """Write each incoming transaction with its trailing-window features."""
    history_df = _read_archive(spark, args) if args.archive else None
    await_all(
        stream_features(
            spark, _build_subscription(args.topic, args), args.features, history_df
        )
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and evaluate the fraud model, log the run and promote the model."""
    job = args.job or training.train_fraud_model
    feature_columns = BEHAVIOUR_INPUTS if args.behaviour else MODEL_INPUTS
    registry = ModelRegistry(spark, args.models)
    job(
        _read_training_rows(spark, args),
        registry,
        _runs(spark, args),
        _settings_from_args(Boosting(), args),
        feature_columns,
    )


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Evaluate every registered model on each month of the feature table, and rank each month's runs."""
    runs = RunTable(spark, args.runs)
    backtest_models(
        _read_training_rows(spark, args),
        ModelRegistry(spark, args.models),
        runs,
        args.experiment,
    )
    ranking_df = runs.ranked().select(
        "experiment_name", "run_rank", "run_name", "metrics"
    )
    ranking_df.orderBy("experiment_name", "run_rank").show(truncate=False)


def _promote(spark: SparkSession, args: Namespace) -> None:
    """Promote a registered model version to production, effective immediately."""
    ModelRegistry(spark, args.models).promote(args.model_version)


def _roll_back(spark: SparkSession, args: Namespace) -> None:
    """Roll back to an earlier model version and correct the alert decisions made by newer versions."""
    registry = ModelRegistry(spark, args.models)
    scored_df = scoring.scored_table(spark, args.scored).read()
    roll_back(
        registry,
        args.model_version,
        args.moment,
        scored_df,
        args.output,
        topic_from_address(args.corrections),
    )


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the archive's five behavioural features if not already trained, then score the topic."""
    inputs = _read_archive(spark, args), _build_subscription(args.topic, args)
    outputs = (
        ModelRegistry(spark, args.models),
        _runs(spark, args),
        args.output,
        topic_from_address(args.alerts),
    )
    await_all(
        serve_behaviour_model(
            *inputs, *outputs, _settings_from_args(training.BEHAVIOUR_BOOSTING, args)
        )
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score the transaction topic, store every prediction and publish the alerts."""
    source = _build_subscription(args.topic, args)
    registry = ModelRegistry(spark, args.models)
    outputs = args.output, topic_from_address(args.alerts), args.threshold
    if args.mode == "rollover":
        query = scoring.score_stream_with_rollover(
            spark, source, registry, *outputs, behaviour=args.behaviour
        )
    elif args.mode == "placeholders":
        query = scoring.score_stream_placeholders(
            spark, source, registry.load(args.model_version), *outputs
        )
    else:
        history_df = _read_archive(spark, args) if args.archive else None
        query = scoring.score_stream(
            spark,
            source,
            registry.load(args.model_version),
            *outputs,
            archive=history_df,
        )
    await_all(query)


def _rescore(spark: SparkSession, args: Namespace) -> None:
    """Batch-score the full archive using actual feature values, for auditing."""
    model = ModelRegistry(spark, args.models).load(args.model_version)
    score_archive(_read_archive(spark, args), model, args.output, args.threshold)


def _store_alerts(spark: SparkSession, args: Namespace) -> None:
    """Append the alert topic to a typed table."""
    await_all(
        store_alerts(
            spark, _build_subscription(args.alerts, args), args.output, args.quarantine
        )
    )


def _console(spark: SparkSession, args: Namespace) -> None:
    """Maintain a feed of the latest alerts and their three summary metrics."""
    console = AlertConsole(spark, args.output, args.length)
    await_all(console.follow(_build_subscription(args.alerts, args)))
    console.summary().show()


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic, build features, train, score and update the console, all under one folder."""
    topic = topic_from_address(args.topic, args.batch_limit)
    run = run_system(
        spark,
        topic,
        args.output,
        _settings_from_args(Rules(), args),
        _settings_from_args(Boosting(), args),
    )
    run.console.summary().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query from txrisk.plans against a data folder."""
    result_df = args.plan(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txrisk", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_PLACES[location]
            )
        if set(locations) & set(_TOPICS):
            help_text = "for Kafka: Maven coordinates or jar files; empty if Spark has it already (default: %(default)s)"
            subparser.add_argument(
                "--connector", default=KAFKA_CONNECTOR, help=help_text
            )
        return subparser

    add_command("publish", _publish, "archive", "topic")
    _add_stream_options(add_command("archive", _archive, "topic", "archive"))
    add_command("compact", _compact, "archive", "output")
    _add_settings_options(
        add_command("features", _features, "archive", "features"), Rules()
    )
    add_command("behaviour", _behaviour, "archive", "features", "quarantine")
    add_command("daily-features", _daily_features, "archive", "features")

    backfill = add_command("backfill", _backfill, "archive", "features")
    for date_option in ("--first-day", "--last-day"):
        backfill.add_argument(
            date_option,
            required=True,
            type=date.fromisoformat,
            help="included; as yyyy-mm-dd",
        )

    live_features = add_command("live-features", _live_features, "topic", "features")
    live_features.add_argument(
        "--archive", help="start with the users' histories in this archive"
    )
    _add_stream_options(live_features)

    train = add_command("train", _train, "features", "models", "runs")
    job_group = train.add_mutually_exclusive_group()
    for option, job, help_text in [
        (
            "--only-if-better",
            training.retrain_and_promote,
            "go live only by beating the live model",
        ),
        (
            "--blend",
            training.train_model_ensemble,
            "blend the trees with a random forest and a logistic regression",
        ),
    ]:
        job_group.add_argument(
            option, dest="job", action="store_const", const=job, help=help_text
        )
    _add_run_name_options(train)
    _add_settings_options(train, Boosting())

    backtest = add_command("backtest", _backtest, "features", "models", "runs")
    backtest.add_argument(
        "--experiment",
        default="backtest",
        help="the name before each month (default: %(default)s)",
    )
    for command_parser in (train, backtest):
        command_parser.add_argument(
            "--behaviour",
            action="store_true",
            help="the table has all five behavioural features",
        )

    add_command("promote", _promote, "models").add_argument(
        "--model-version", type=int, required=True
    )
    rollback = add_command(
        "rollback", _roll_back, "models", "scored", "output", "corrections"
    )
    rollback.add_argument(
        "--model-version", type=int, required=True, help="the version to restore"
    )
    rollback.add_argument(
        "--moment",
        type=_parse_datetime,
        default=datetime.now(UTC),
        help="ISO time, by default UTC and now",
    )

    serve = add_command(
        "serve", _serve, "archive", "topic", "models", "runs", "output", "alerts"
    )
    _add_run_name_options(serve)
    _add_stream_options(serve)
    _add_settings_options(serve, training.BEHAVIOUR_BOOSTING)

    score = add_command("score", _score, "topic", "models", "output", "alerts")
    score.add_argument(
        "--mode",
        choices=["history", "rollover", "placeholders"],
        default="history",
        help="real features with one model (default), the same with each new live model, or no history at all",
    )
    score.add_argument(
        "--behaviour",
        action="store_true",
        help="for rollover: compute all five behavioural features",
    )
    score.add_argument(
        "--archive", help="for history: start with the users' histories in this archive"
    )
    _add_model_options(score)
    _add_stream_options(score)

    _add_model_options(add_command("rescore", _rescore, "archive", "models", "output"))
    _add_stream_options(
        add_command("store-alerts", _store_alerts, "alerts", "output", "quarantine")
    )

    console = add_command("console", _console, "alerts", "output")
    console.add_argument(
        "--length",
        type=int,
        default=CONSOLE_LENGTH,
        help="alerts to keep (default: %(default)s)",
    )
    _add_stream_options(console)

    run_all = add_command("run-all", _run_all, "topic", "output")
    _add_batch_limit(run_all)
    _add_settings_options(run_all, Rules())
    _add_settings_options(run_all, Boosting())

    query = add_command("query", _query)
    query.add_argument(
        "plan",
        type=_resolve_plan,
        help="module and function, such as features.suspicious_transactions",
    )
    query.add_argument("data_dir", help="the folder that holds the standard tables")
    query.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    return parser


def _add_stream_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where the job keeps its position and state"
    )
    parser.add_argument(
        "--starting",
        choices=["latest", "earliest"],
        default="latest",
        help="for a new checkpoint",
    )
    parser.add_argument(
        "--interval",
        default="0 seconds",
        help="time between batches (default: %(default)s)",
    )
    parser.add_argument(
        "--until-caught-up", action="store_true", help="handle what is there, then stop"
    )
    _add_batch_limit(parser)


def _add_batch_limit(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="most messages (Kafka) or files (folder) in one batch",
    )


def _add_run_name_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--experiment",
        default=DEFAULT_EXPERIMENT,
        help="to record the run in (default: %(default)s)",
    )
    parser.add_argument("--run-name", help="to record the run under")


def _add_model_options(parser: ArgumentParser) -> None:
    parser.add_argument("--model-version", type=int, help="instead of the live model")
    parser.add_argument(
        "--threshold",
        type=float,
        default=ALERT_THRESHOLD,
        help="alert above (default: %(default)s)",
    )


def _add_settings_options(parser: ArgumentParser, defaults: Rules | Boosting) -> None:
    """Add a command-line option for each field of a settings dataclass."""
    group = parser.add_argument_group(
        type(defaults).__name__.lower(), defaults.__doc__.splitlines()[0]
    )
    for field in fields(defaults):
        option = f"--{field.name.replace('_', '-')}"
        default = getattr(defaults, field.name)
        group.add_argument(
            option,
            type=field.type,
            default=default,
            metavar="N",
            help="default: %(default)s",
        )


def _settings_from_args[Settings: (Rules, Boosting)](
    defaults: Settings, args: Namespace
) -> Settings:
    return replace(
        defaults,
        **{field.name: getattr(args, field.name) for field in fields(defaults)},
    )


def _build_subscription(address: str, args: Namespace) -> Subscription:
    topic = topic_from_address(address, args.batch_limit)
    return Subscription(
        topic, args.checkpoint, args.starting, args.until_caught_up, args.interval
    )


def _read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    return scan_table(spark, args.archive, TABLE_SCHEMAS["tx_archive"])


def _read_training_rows(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.behaviour:
        return with_labels(scan_table(spark, args.features, BEHAVIOUR_ROW_SCHEMA))
    return scan_table(spark, args.features, TABLE_SCHEMAS["training_rows"])


def _runs(spark: SparkSession, args: Namespace) -> RunTable:
    return RunTable(spark, args.runs, args.experiment, args.run_name)


def _parse_datetime(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _resolve_plan(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module_name, _, function_name = name.rpartition(".")
    try:
        return getattr(
            importlib.import_module(f"txrisk.plans.{module_name}"), function_name
        )
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"txrisk.plans has no query {name}") from error
