"""Per-feature explanations of a transaction's score that an analyst can verify.

The difference between a row's log-odds and those of a typical legitimate transaction is attributed to the
inputs as Shapley values against that baseline (Sundararajan and Najmi, "The Many Shapley Values for Model
Explanation", 2020). Fraud models have few inputs, so every combination of actual and baseline values is scored
and the contributions are exact.
"""

from collections.abc import Mapping, Sequence
from math import comb

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, lit, percentile_approx, struct

from txrisk.functions.columns import finite_or_null
from txrisk.models.ensemble import TreeEnsemble
from txrisk.schemas import LABEL


def compute_baseline_inputs(
    labelled: DataFrame, inputs: Sequence[str]
) -> dict[str, float | None]:
    """Return the approximate median of each input over the legitimate transactions."""
    medians = (
        percentile_approx(finite_or_null(name), 0.5).alias(name) for name in inputs
    )
    return labelled.filter(col(LABEL) == 0).agg(*medians).first().asDict()


def with_feature_contributions(
    features: DataFrame, model: TreeEnsemble, baseline: Mapping[str, float | None]
) -> DataFrame:
    """Add ``typical_margin``, an ``<input>_effect`` per input, and ``main_reason``, the input with the largest effect.

    The baseline margin and the effects sum to the row's log-odds. Also supports streaming DataFrames.
    """
    num_inputs = len(model.inputs)
    # Each coalition is a bitmask: input i takes the row's actual value if bit i is set, otherwise the baseline.
    coalitions = range(2**num_inputs)

    def get_baseline_overrides(mask: int) -> dict:
        return {
            name: lit(baseline[name])
            for bit, name in enumerate(model.inputs)
            if not mask >> bit & 1
        }

    def build_shapley_sql(bit: int) -> str:
        return " + ".join(
            f"(_margin_{mask | 1 << bit} - _margin_{mask}) / {num_inputs * comb(num_inputs - 1, mask.bit_count())}"
            for mask in coalitions
            if not mask >> bit & 1
        )

    margins = {
        f"_margin_{mask}": model.margin(get_baseline_overrides(mask))
        for mask in coalitions
    }
    effects = (
        f"{build_shapley_sql(bit)} AS {name}_effect"
        for bit, name in enumerate(model.inputs)
    )
    reasons = (
        struct(col(f"{name}_effect").alias("effect"), lit(name).alias("input"))
        for name in model.inputs
    )
    return (
        features.withColumns(margins)
        .selectExpr(*features.columns, "_margin_0 AS typical_margin", *effects)
        .withColumn("main_reason", array_max(array(*reasons))["input"])
    )
