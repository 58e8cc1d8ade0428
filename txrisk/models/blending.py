"""A stacked ensemble of boosted trees, a random forest and a logistic regression (Wolpert, 1992)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, coalesce, col, least, lit, when

from txrisk.functions.columns import ColumnOrName, finite_or_null
from txrisk.functions.risk import logistic, logit
from txrisk.models.boosting import Boosting, train_classifier, train_forest
from txrisk.models.ensemble import TreeEnsemble
from txrisk.schemas import LABEL, MODEL_INPUTS
from txrisk.sources.workspace import materialize

_PROBABILITY_EPSILON = 1e-6
# MLlib returns an infinite intercept if all rows have the same label.
_MAX_INTERCEPT = 40


@dataclass(frozen=True, eq=False, kw_only=True)
class BlendedModel(TreeEnsemble):
    """A linear blend of three base models in log-odds space, stored and served like any other model.

    Trees numbered below ``forest_from`` belong to the boosted model. The leaf values of the remaining trees sum to
    the forest's probability. ``linear`` and ``blend`` each hold an intercept followed by weights.
    """

    forest_from: int
    linear: Sequence[float]
    blend: Sequence[float]

    def members(
        self, overrides: Mapping[str, ColumnOrName] | None = None
    ) -> dict[str, Column]:
        in_forest = self.nodes["tree_no"] >= self.forest_from
        params = self.base_margin, self.max_depth, self.learning_rate
        boosted = TreeEnsemble(self.inputs, self.nodes[~in_forest], *params)
        forest = replace(boosted, nodes=self.nodes[in_forest], base_margin=0.0)
        terms = _linear_terms(
            [(overrides or {}).get(name, name) for name in self.inputs]
        )
        return {
            "boosted_probability": boosted.probability(overrides),
            "forest_probability": least(forest.margin(overrides), lit(1.0)),
            "linear_probability": logistic(_weighted_sum(self.linear, terms)),
        }

    def margin(self, overrides: Mapping[str, ColumnOrName] | None = None) -> Column:
        return _weighted_sum(
            self.blend,
            [
                logit(prob, _PROBABILITY_EPSILON)
                for prob in self.members(overrides).values()
            ],
        )


def train_blend(
    train_df: DataFrame,
    holdout_df: DataFrame,
    positive_weight: float,
    params: Boosting = Boosting(),
    feature_cols: Sequence[str] = MODEL_INPUTS,
) -> BlendedModel:
    """Fit three class-weighted base models on the training set and a meta-learner on the holdout set.

    The meta-learner is fitted without class weights, so its probabilities are calibrated.
    """
    boosted = train_classifier(train_df, positive_weight, params, feature_cols)
    forest = train_forest(train_df, positive_weight, params, feature_cols)
    class_weight = when(col(LABEL) == 1, positive_weight).otherwise(1.0)
    linear = _fit_logistic(
        train_df, _linear_terms(feature_cols), class_weight, penalty=1e-4
    )

    nodes = pd.concat(
        [boosted.nodes, forest.assign(tree_no=forest["tree_no"] + len(boosted.trees))],
        ignore_index=True,
    )
    ensemble_args = (
        boosted.inputs,
        nodes,
        boosted.base_margin,
        boosted.max_depth,
        boosted.learning_rate,
    )
    model = BlendedModel(
        *ensemble_args,
        forest_from=len(boosted.trees),
        linear=linear,
        blend=[0.0, 1.0, 0.0, 0.0]
    )
    if holdout_df.isEmpty():
        return model
    log_odds = [logit(prob, _PROBABILITY_EPSILON) for prob in model.members().values()]
    return replace(
        model, blend=_fit_logistic(holdout_df, log_odds, lit(1.0), penalty=0.0)
    )


def _linear_terms(feature_cols: Sequence[ColumnOrName]) -> list[Column]:
    """Return two terms per feature: its asinh transform (0 if missing) and a missing-value indicator."""
    values = [finite_or_null(column).cast("double") for column in feature_cols]
    return [
        term
        for x in values
        for term in (coalesce(asinh(x), lit(0.0)), x.isNull().cast("double"))
    ]


def _weighted_sum(coefficients: Sequence[float], terms: Sequence[Column]) -> Column:
    intercept, *weights = coefficients
    return sum(
        (term * weight for term, weight in zip(terms, weights, strict=True)),
        lit(intercept),
    )


def _fit_logistic(
    df: DataFrame, terms: Sequence[Column], weight: Column, penalty: float
) -> list[float]:
    train_df = materialize(
        df.select(array(*terms).alias("terms"), LABEL, weight.alias("weight")),
        "regression",
    )
    estimator = LogisticRegression(
        labelCol=LABEL,
        weightCol="weight",
        regParam=penalty,
        family="binomial",
        tol=1e-7,
    )
    model = estimator.fit(train_df.withColumn("features", array_to_vector("terms")))
    intercept = np.nan_to_num(
        model.intercept, posinf=_MAX_INTERCEPT, neginf=-_MAX_INTERCEPT
    )
    return [float(intercept), *model.coefficients.toArray().tolist()]
