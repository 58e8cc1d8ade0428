"""What a stored model has learned, and how its decisions compare with other ways of deciding."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lead,
    lit,
    pmod,
    struct,
    try_divide,
)

from txrisk.functions.draws import DEFAULT_SEED, shuffle_key
from txrisk.functions.money import exact_total
from txrisk.functions.risk import ALERT_THRESHOLD, log_loss
from txrisk.functions.rules import Rules
from txrisk.functions.times import MINUTE, epoch_seconds, period_number, utc_date
from txrisk.models import ensemble
from txrisk.models.ensemble import TreeEnsemble, leaf_values, score
from txrisk.operators.features import (
    with_batch_row_number,
    stateless_features,
    model_features,
)
from txrisk.operators.labels import with_rule_flags
from txrisk.schemas import LABEL, PROBABILITY
from txrisk.session import register_module_by_value

_ROWS_PER_RING = 50_000


def loss_curve(labelled: DataFrame, model: TreeEnsemble) -> DataFrame:
    """The mean log loss and the number of wrong decisions after each tree.

    A task adds up its own rows and passes on one row per tree, so rows times trees never reach a shuffle.
    """
    register_module_by_value(ensemble.__name__)
    trees = model.trees
    base_margin = model.base_margin

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = 0
        losses = np.zeros(len(trees))
        errors = np.zeros(len(trees), np.int64)
        for batch in batches:
            is_fraud = batch.pop(LABEL).to_numpy() == 1
            against = np.where(is_fraud, -1.0, 1.0)
            margin = np.full(len(batch), base_margin)
            rows += len(batch)
            for index, values in enumerate(
                leaf_values(trees, batch.to_numpy(dtype=float).T)
            ):
                margin += values
                losses[index] += np.logaddexp(0, against * margin).sum()
                errors[index] += np.count_nonzero((margin > 0) != is_fraud)
        yield pd.DataFrame(
            {
                "tree_count": np.arange(len(trees)) + 1,
                "rows": rows,
                "loss": losses,
                "errors": errors,
            }
        )

    return (
        labelled.select(*model.inputs, LABEL)
        .mapInPandas(
            partial_sums, "tree_count int, rows bigint, loss double, errors bigint"
        )
        .groupBy(lit(model.version).cast("bigint").alias("model_version"), "tree_count")
        .agg(
            try_divide(F.sum("loss"), F.sum("rows")).alias("log_loss"),
            F.sum("errors").alias("error_count"),
        )
    )


def permutation_importance(
    labelled: DataFrame, model: TreeEnsemble, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per input, how much the log loss worsens when its values are dealt out anew across the whole table.

    Rows are seated at random in rings of bounded size, and each takes its neighbour's value. That is a random
    permutation of the table which needs one shuffle and neither global row numbers nor a join.
    """
    rings = labelled.count() // _ROWS_PER_RING + 1
    seated = labelled.select(
        *model.inputs, LABEL, shuffle_key("tx_id", "importance", seed).alias("seat")
    )
    ring = Window.partitionBy("ring").orderBy("seat")
    values = struct(*model.inputs)
    dealt = seated.withColumn("ring", pmod("seat", rings)).withColumn(
        "neighbour", coalesce(lead(values).over(ring), first(values).over(ring))
    )
    margins = {
        f"without_{name}": model.margin({name: f"neighbour.{name}"})
        for name in model.inputs
    }
    losses = dealt.withColumns({"margin": model.margin(), **margins}).agg(
        avg(log_loss("margin", LABEL)).alias("baseline_log_loss"),
        *(avg(log_loss(f"without_{name}", LABEL)).alias(name) for name in model.inputs),
    )
    return losses.unpivot(
        "baseline_log_loss", list(model.inputs), "feature", "shuffled_log_loss"
    ).selectExpr(
        "feature",
        "baseline_log_loss",
        "shuffled_log_loss",
        "shuffled_log_loss - baseline_log_loss AS importance",
    )


def serving_skew(
    valid: DataFrame, model: TreeEnsemble, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Per arrival day, how decisions change when placeholders (on one-minute batches) replace true features."""
    minute = period_number(epoch_seconds("arrival_ts"), MINUTE)
    featured = model_features(valid, model.needs_behaviour)
    placeholders = {"user_tx_count_1h": "ordinal", **stateless_features()}
    scored = with_batch_row_number(
        featured, "ordinal", minute, basis=valid
    ).withColumns(
        {
            "true_score": model.probability(),
            "proxy_score": model.probability(placeholders),
        }
    )
    true_alert = col("true_score") > threshold
    proxy_alert = col("proxy_score") > threshold
    return scored.groupBy(utc_date("arrival_ts").alias("arrival_day")).agg(
        count("*").alias("row_count"),
        count_if(true_alert).alias("true_alerts"),
        count_if(true_alert & ~proxy_alert).alias("missed_alerts"),
        count_if(proxy_alert & ~true_alert).alias("extra_alerts"),
        expr("avg(abs(true_score - proxy_score))").alias("mean_probability_gap"),
    )


def rules_versus_model(
    featured: DataFrame, model: TreeEnsemble, rules: Rules = Rules()
) -> DataFrame:
    """Rows, users, amount and mean probability for each combination of the two rules and the model's decision."""
    decided = score(with_rule_flags(featured, rules), model)
    return decided.groupBy(
        "velocity_spike", "high_value", (col("is_fraud") == 1).alias("model_alert")
    ).agg(
        count("*").alias("row_count"),
        count_distinct("user_id").alias("user_count"),
        exact_total("amount").alias("total_amount"),
        avg(PROBABILITY).alias("mean_probability"),
    )
