"""Column expressions that derive probabilities, predictions, risk levels and verdict messages from model margins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    greatest,
    isnan,
    least,
    lit,
    log,
    log1p,
    printf,
    when,
)

from txrisk.functions.columns import ColumnOrName, as_column, is_true, reusable
from txrisk.functions.formats import short_text
from txrisk.schemas import PROBABILITY

# Probabilities strictly above these thresholds trigger an alert and a high risk level, respectively.
ALERT_THRESHOLD = 0.5
HIGH_RISK_THRESHOLD = 0.9

SCORE_BINS = 10

# Verdict message templates. The placeholders are user ID, amount and probability as a percentage.
_ALERT_TEMPLATE = "🚨 ALERT: HIGH FRAUD RISK FOR %s | Amount: $%s | Risk Prob: %s%%"
_CLEAN_TEMPLATE = "✅ Clean Transaction: %s | Amount: $%s | Risk Prob: %s%%"

# Placeholder for a null string, used in verdict messages and by legacy alert producers.
MISSING_TEXT = "None"


def logistic(margin: ColumnOrName) -> Column:
    return 1 / (1 + exp(-as_column(margin)))


def logit(probability: ColumnOrName, clip: float) -> Column:
    """Return the log-odds of a probability after clipping it to ``[clip, 1 - clip]``."""
    clipped = least(greatest(probability, lit(clip)), lit(1 - clip))
    return log(clipped / (1 - clipped))


@reusable
def log_loss(margin: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the per-row log loss, computed from the margin so it stays finite when the probability saturates."""
    signed_margin = as_column(margin) * (1 - 2 * as_column(label))
    return greatest(signed_margin, lit(0.0)) + log1p(exp(-F.abs(signed_margin)))


def is_probability(score: ColumnOrName = PROBABILITY) -> Column:
    """Check whether a logged score is within [0, 1]. False for NaN."""
    return as_column(score).between(0.0, 1.0)


def score_bin(probability: ColumnOrName = PROBABILITY) -> Column:
    """Return a probability's zero-based index among ten equal-width bins over [0, 1]. The last bin includes 1."""
    return least(floor(as_column(probability) * SCORE_BINS), lit(SCORE_BINS - 1)).cast(
        "int"
    )


@reusable
def predicted_class(
    probability: ColumnOrName = PROBABILITY, threshold: float = ALERT_THRESHOLD
) -> Column:
    return (as_column(probability) > threshold).cast("int")


@reusable
def is_alert(threshold: float = ALERT_THRESHOLD) -> Column:
    """Check whether a scored row is classified as fraud or has a probability above the threshold. Never null."""
    probability = col(PROBABILITY)
    return is_true(
        (col("is_fraud") == 1) | ((probability > threshold) & ~isnan(probability))
    )


@reusable
def risk_level(
    probability: ColumnOrName = PROBABILITY,
    high: float = HIGH_RISK_THRESHOLD,
    alert: float = ALERT_THRESHOLD,
) -> Column:
    """Return ``HIGH``, ``MEDIUM`` or ``LOW``, or null for an invalid score so it is not mistaken for low risk."""
    probability = as_column(probability)
    level = (
        when(probability > high, "HIGH")
        .when(probability > alert, "MEDIUM")
        .otherwise("LOW")
    )
    return when(is_probability(probability), level)


@reusable
def verdict_message(threshold: float = ALERT_THRESHOLD) -> Column:
    """Format the audit message for a scored row with its user, amount and fraud probability. Never null."""
    format_args = (
        coalesce("user_id", lit(MISSING_TEXT)),
        short_text("amount"),
        short_text(col(PROBABILITY) * 100),
    )
    return printf(
        when(is_alert(threshold), _ALERT_TEMPLATE).otherwise(_CLEAN_TEMPLATE),
        *format_args
    )
