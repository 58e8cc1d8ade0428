"""Jobs that train models, evaluate them on held-out data and record the runs."""

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import avg, col, lit

from txrisk.functions.risk import log_loss, logit
from txrisk.models.blending import train_blend
from txrisk.models.boosting import Boosting, NoTrainingData, train_classifier
from txrisk.models.ensemble import TreeEnsemble, score
from txrisk.models.registry import ModelRegistry
from txrisk.models.runs import METRIC_DIGITS, Run, RunTable
from txrisk.operators.curves import evaluate
from txrisk.operators.scores import classification_report
from txrisk.operators.splits import class_weight, stratified_folds, stratified_split
from txrisk.schemas import LABEL, MODEL_INPUTS, PROBABILITY
from txrisk.session import configured
from txrisk.sources.workspace import materialize

log = logging.getLogger(__name__)

# Hyperparameters for the larger model trained on all five behavioural features.
BEHAVIOUR_BOOSTING = Boosting(
    n_estimators=300, max_depth=6, subsample=0.8, colsample=0.8
)

# Use large batches: scoring has a per-batch overhead for each tree node, and rows have only a few numeric columns.
_LARGE_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": 40_000}


@dataclass(frozen=True)
class TrainingResult:
    """A saved model, all input rows with their ``split`` and scores, and the test metrics."""

    model: TreeEnsemble
    scored: DataFrame
    test_metrics: dict[str, float | None]


def check_class_balance(labelled: DataFrame) -> Row:
    """Log and return the class balance. Raise ``NoTrainingData`` if the input is empty."""
    balance = class_weight(labelled).first()
    if not balance.row_count:
        raise NoTrainingData(
            "The training table is empty, so no model was trained or saved."
        )
    log.info("Class balance: %s", balance.asDict())
    return balance


def fraud_weight(balance: Row) -> float:
    """Return the fraud class weight. Use 1.0 if there are no legitimate rows, as a weight of 0 prevents learning."""
    return balance.scale_pos_weight or 1.0


def train_fraud_model(
    labelled: DataFrame,
    registry: ModelRegistry,
    runs: RunTable,
    settings: Boosting = Boosting(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> TrainingResult:
    """Train and evaluate on a stratified 80/20 split, save the model as live and record the run."""
    balance = check_class_balance(labelled)
    weight = fraud_weight(balance)
    split_df = stratified_split(labelled, seed=settings.random_state, balance=balance)
    model = train_classifier(
        split_df.filter("split = 'train'"), weight, settings, inputs
    )
    with configured(labelled.sparkSession, _LARGE_ARROW_BATCH_CONF):
        scored_df = materialize(score(split_df, model), "scored")

    test_df = scored_df.filter("split = 'test'")
    metrics = evaluate(test_df).first().asDict()
    log.info(
        "Test rows: %s\n%s",
        metrics,
        "\n".join(map(str, classification_report(test_df).collect())),
    )
    model = registry.save(model)
    params = _build_run_params(settings, weight, inputs=",".join(inputs))
    runs.record(Run("train", params, metrics, model.version, registry.folder))
    return TrainingResult(model, scored_df, metrics)


def train_model_ensemble(
    labelled: DataFrame,
    registry: ModelRegistry,
    runs: RunTable,
    settings: Boosting = Boosting(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Train, save and evaluate a blended ensemble of three model types using a 60/20/20 train/blend/test split.

    Return the rows with their ``split`` and all four probabilities, scored by the model reloaded from the registry.
    """
    balance = check_class_balance(labelled)
    weight = fraud_weight(balance)
    split_df = stratified_split(
        labelled, seed=settings.random_state, balance=balance, blend_percent=20
    )
    fitted = train_blend(
        split_df.filter("split = 'train'"),
        split_df.filter("split = 'blend'"),
        weight,
        settings,
        inputs,
    )
    model = registry.load(registry.save(fitted).version)
    score_cols = model.members() | {PROBABILITY: model.probability()}
    scored_df = materialize(split_df.withColumns(score_cols), "scored")

    test_df = scored_df.filter("split = 'test'").unpivot(
        LABEL, list(score_cols), "model", PROBABILITY
    )
    loss_df = test_df.groupBy("model").agg(
        avg(log_loss(logit(PROBABILITY, 1e-15), LABEL)).alias("log_loss")
    )
    metric_rows = evaluate(test_df, ["model"]).join(loss_df, "model").collect()
    metrics = {
        f"{row.model.removesuffix('probability')}{name}".removeprefix("fraud_"): row[
            name
        ]
        for row, name in product(metric_rows, ("pr_auc", "roc_auc", "log_loss"))
    }
    runs.record(
        Run(
            "ensemble",
            _build_run_params(settings, weight, blend=model.blend),
            metrics,
            model.version,
            registry.folder,
        )
    )
    return scored_df


def validate_out_of_time(
    labelled: DataFrame,
    cutoff: datetime,
    runs: RunTable,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Train on rows before ``cutoff`` and return the rows at or after it, scored as they would be in production.

    The class weight and bins come from the training period only. Rows with a null timestamp are excluded.
    """
    train_df = labelled.filter(col("tx_timestamp") < cutoff)
    test_df = labelled.filter(col("tx_timestamp") >= cutoff)
    weight = fraud_weight(check_class_balance(train_df))
    scored_df = materialize(
        score(test_df, train_classifier(train_df, weight, settings)), "scored"
    )
    params = _build_run_params(settings, weight, cutoff=cutoff.isoformat())
    runs.record(Run("out_of_time", params, evaluate(scored_df).first().asDict()))
    return scored_df


def retrain_and_promote(
    labelled: DataFrame,
    registry: ModelRegistry,
    runs: RunTable,
    settings: Boosting = Boosting(),
    inputs: Sequence[str] = MODEL_INPUTS,
) -> DataFrame:
    """Train and save a challenger model, and promote it only if its test PR-AUC exceeds the live model's.

    Return the rows with their ``split``, both models' probabilities and the ``promoted`` flag.
    """
    champion = registry.load()
    balance = check_class_balance(labelled)
    weight = fraud_weight(balance)
    split_df = stratified_split(labelled, seed=settings.random_state, balance=balance)
    fitted = train_classifier(
        split_df.filter("split = 'train'"), weight, settings, inputs
    )
    challenger = registry.save(fitted, live=False)

    score_cols = {
        "champion_probability": champion.probability(),
        "challenger_probability": challenger.probability(),
    }
    scored_df = materialize(split_df.withColumns(score_cols), "scored")
    test_df = scored_df.filter("split = 'test'").unpivot(
        LABEL, list(score_cols), "model", PROBABILITY
    )
    results = {
        metrics.pop("model"): metrics
        for metrics in map(Row.asDict, evaluate(test_df, ["model"]).collect())
    }
    champion_metrics, challenger_metrics = (results[name] for name in score_cols)
    promoted = round(challenger_metrics["pr_auc"] or 0, METRIC_DIGITS) > round(
        champion_metrics["pr_auc"] or 0, METRIC_DIGITS
    )

    champion_params = {"challenger": challenger.version, "replaced": promoted}
    challenger_params = {"promoted": promoted}
    runs.record(
        Run(
            "champion",
            champion_params,
            champion_metrics,
            champion.version,
            registry.folder,
        ),
        Run(
            "challenger",
            _build_run_params(settings, weight, **challenger_params),
            challenger_metrics,
            challenger.version,
            registry.folder,
        ),
    )
    if promoted:
        registry.promote(challenger.version)
    return scored_df.withColumn("promoted", lit(promoted))


def tune_hyperparameters(
    labelled: DataFrame,
    runs: RunTable,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (25, 100),
    folds: int = 3,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Run a cross-validated grid search over depth and tree count, flagging the best mean PR-AUC as ``chosen``.

    Return each candidate's out-of-fold score for each row. Ties are broken by fewer trees, then lower depth. A
    model with fewer trees is a prefix of a larger one, so one fit per depth and fold covers all tree counts.
    """
    weight = fraud_weight(check_class_balance(labelled))
    folds_df = stratified_folds(labelled, folds, settings.random_state)

    def fit_and_score_fold(depth: int, fold: int) -> DataFrame:
        fold_settings = replace(
            settings, max_depth=depth, n_estimators=max(tree_counts)
        )
        model = train_classifier(
            folds_df.filter(col("fold") != fold), weight, fold_settings
        )
        score_cols = {
            str(count): model.first_trees(count).probability() for count in tree_counts
        }
        validation_df = folds_df.filter(col("fold") == fold).withColumns(
            {"max_depth": lit(depth), **score_cols}
        )
        return validation_df.unpivot(
            ["max_depth", "tx_id", LABEL, "fold"],
            list(score_cols),
            "trees",
            PROBABILITY,
        )

    # Each fit is a long sequence of small Spark jobs, so running fits concurrently improves cluster utilisation.
    with ThreadPoolExecutor() as pool:
        thread_target = inheritable_thread_target(labelled.sparkSession)
        futures = [
            pool.submit(thread_target(fit_and_score_fold), depth, fold)
            for depth, fold in product(depths, range(folds))
        ]
        trials_df = reduce(
            DataFrame.unionByName, (future.result() for future in futures)
        )
    param_cols = ["max_depth", "n_estimators"]
    trials_df = trials_df.withColumn("n_estimators", col("trees").cast("int"))
    scored_df = materialize(
        trials_df.select(*param_cols, "tx_id", LABEL, "fold", PROBABILITY), "trials"
    )

    fold_aucs: dict[tuple[int, int], dict[str, float | None]] = {}
    for row in evaluate(scored_df, [*param_cols, "fold"]).orderBy("fold").collect():
        fold_aucs.setdefault((row.n_estimators, row.max_depth), {})[
            f"pr_auc_fold_{row.fold}"
        ] = row.pr_auc
    mean_aucs = {
        candidate: fmean([auc for auc in aucs.values() if auc is not None] or [0])
        for candidate, aucs in fold_aucs.items()
    }
    best = max(sorted(mean_aucs), key=lambda candidate: round(mean_aucs[candidate], 12))

    def build_run(job: str, candidate: tuple[int, int]) -> Run:
        params = _build_run_params(
            replace(settings, n_estimators=candidate[0], max_depth=candidate[1]),
            weight,
            folds=folds,
        )
        return Run(
            job, params, {**fold_aucs[candidate], "mean_pr_auc": mean_aucs[candidate]}
        )

    runs.record(
        *(build_run("tuning_trial", candidate) for candidate in fold_aucs),
        build_run("tuning_choice", best),
    )
    return scored_df.withColumn(
        "chosen", (col("n_estimators") == best[0]) & (col("max_depth") == best[1])
    )


def _build_run_params(
    settings: Boosting, weight: float, **extra_params: object
) -> dict[str, object]:
    return {
        **asdict(settings),
        "scale_pos_weight": weight,
        "eval_metric": "logloss",
        **extra_params,
    }
