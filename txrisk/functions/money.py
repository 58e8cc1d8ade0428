"""Exact money arithmetic.

Sums of doubles depend on row order, so they vary with the partitioning and can shift a mean by a cent or flip a rule.
An amount is therefore split into two integer components that are summed separately: its *excess*, the number of
multiples of 2^46 (about 70 trillion) dollars, and the remainder in *cents*. Only extreme outliers have an excess, but
tracking it lets every finite amount count in full, without overflowing a sum or losing the cents of smaller amounts.

Excess values are doubles, so their sums are exact up to 6 * 10^29 dollars and have double precision beyond that. Sums
that are subtracted from each other, as in trailing windows, use :class:`ExcessDigits` and stay exact at any magnitude.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log2,
    nullifzero,
    signum,
    when,
)

from txrisk.functions.columns import (
    ColumnOrName,
    as_column,
    is_finite,
    integer_divide,
    reusable,
)

# 18 digits is the widest decimal that Spark stores in a long; sums widen the precision automatically.
CENTS_TYPE = "decimal(18,0)"
TOTAL_CENTS_TYPE = "decimal(38,0)"
# Schema for storing the output of :func:`money_parts` and :func:`money_sums`.
MONEY_SCHEMA = f"cents {TOTAL_CENTS_TYPE}, excess double"

EXCESS_UNIT = 2**46
# Below this dollar amount, the rounding error from multiplying by 100 is far less than a cent.
_ORDINARY_AMOUNT_LIMIT = 2**30
# Below this limit, a double represents every integer exactly.
_EXACT_INTEGER_LIMIT = 2**53
_DIGIT_BITS = 30


def _round_to_cents(dollars: Column) -> Column:
    return (dollars * 100 + signum(dollars) * 0.5).cast("bigint")


@reusable
def to_cents(amount: ColumnOrName) -> Column:
    """Convert an amount, excluding its excess, to the nearest number of cents; null if not finite."""
    amount = as_column(amount)
    remainder_cents = (amount % EXCESS_UNIT).cast("bigint") * 100 + _round_to_cents(
        amount % 1
    )
    return (
        when(F.abs(amount) < _ORDINARY_AMOUNT_LIMIT, _round_to_cents(amount))
        .when(is_finite(amount), remainder_cents)
        .cast(CENTS_TYPE)
    )


@reusable
def to_excess(amount: ColumnOrName) -> Column:
    """Divide an amount by :data:`EXCESS_UNIT`, truncating towards zero; null if not finite."""
    amount = as_column(amount)
    quotient = (amount - amount % EXCESS_UNIT) / EXCESS_UNIT
    return when(F.abs(amount) < EXCESS_UNIT, 0.0).when(is_finite(amount), quotient)


def money_parts(amount: ColumnOrName) -> dict[str, Column]:
    return {"cents": to_cents(amount), "excess": to_excess(amount)}


def money_sums(amount: ColumnOrName | None = None) -> list[Column]:
    """Return sum aggregates for ``cents`` and ``excess``, from ``amount`` if given or else from existing columns."""
    parts = (
        {"cents": "cents", "excess": "excess"}
        if amount is None
        else money_parts(amount)
    )
    return [F.sum(part).alias(name) for name, part in parts.items()]


def _combine_to_cents(cents: Column, excess: Column) -> Column:
    """Combine both components into a decimal number of cents; null if the excess is too large to be exact."""
    cents_per_unit = lit(Decimal(EXCESS_UNIT * 100))
    return when(
        F.abs(excess) < _EXACT_INTEGER_LIMIT,
        excess.cast("bigint").cast("decimal(16,0)") * cents_per_unit + cents,
    )


@reusable
def to_dollars(
    cents: ColumnOrName = "cents", excess: ColumnOrName = "excess"
) -> Column:
    """Convert a sum's components to dollars, rounded to the nearest double.

    Decimal arithmetic is an order of magnitude slower, so it is only used for large sums.
    """
    cents = as_column(cents)
    excess = as_column(excess)
    return coalesce(
        when(
            (excess == 0) & (F.abs(cents) < _EXACT_INTEGER_LIMIT),
            cents.cast("bigint") / 100,
        ),
        (_combine_to_cents(cents, excess) * lit(Decimal("0.01"))).cast("double"),
        excess * EXCESS_UNIT + cents.cast("double") / 100,
    )


def total_dollars(
    cents: ColumnOrName = "cents", excess: ColumnOrName = "excess"
) -> Column:
    """Aggregate both components into a dollar total, or 0 if there are no non-null values."""
    return coalesce(to_dollars(F.sum(cents), F.sum(excess)), lit(0.0))


@reusable
def exact_total(amount: ColumnOrName) -> Column:
    """Aggregate the finite amounts into an exact sum, or 0 if there are none."""
    return total_dollars(**money_parts(amount))


@reusable
def rounded_mean(
    cents: ColumnOrName, excess: ColumnOrName, count: ColumnOrName
) -> Column:
    """Return the mean in dollars from a sum and count, rounded half away from zero to cents; null if the count is 0."""
    cents, excess, count = as_column(cents), as_column(excess), nullifzero(count)

    def add_rounding_offset(total: Column) -> Column:
        half_count = integer_divide(count, 2)
        return total + when(total < 0, -half_count).otherwise(half_count)

    bigint_total = add_rounding_offset(cents.cast("bigint"))
    decimal_total = add_rounding_offset(_combine_to_cents(cents, excess))
    return coalesce(
        when(
            (excess == 0) & (F.abs(cents) < _EXACT_INTEGER_LIMIT),
            integer_divide(bigint_total, count) / 100,
        ),
        ((decimal_total - decimal_total % count) / (count * 100)).cast("double"),
        (excess + cents.cast("double") / (EXCESS_UNIT * 100)) / count * EXCESS_UNIT,
    )


def exceeds_multiple(
    amount: ColumnOrName, factor: float, baseline: ColumnOrName
) -> Column:
    """Check whether ``amount > factor * baseline`` with both amounts rounded to cents; null if either is not finite."""
    amount = as_column(amount)
    baseline = as_column(baseline)
    exact_factor = lit(Decimal(str(factor)))
    cents_comparison = (
        _round_to_cents(amount).cast(CENTS_TYPE)
        > _round_to_cents(baseline).cast(CENTS_TYPE) * exact_factor
    )
    decimal_comparison = (
        amount.try_cast("decimal(28,2)")
        > baseline.try_cast("decimal(28,2)") * exact_factor
    )
    return when(
        F.abs(amount) + F.abs(baseline) < _ORDINARY_AMOUNT_LIMIT, cents_comparison
    ).when(
        is_finite(amount) & is_finite(baseline),
        coalesce(decimal_comparison, amount > baseline * factor),
    )


@dataclass(frozen=True)
class ExcessDigits:
    """The positions of the 30-bit integer digits needed to add and subtract a set of excess values exactly.

    Typical data needs no digits, so its only overhead is the scan for extreme amounts.
    """

    places: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "ExcessDigits":
        """Find the digit positions needed for the ``excess`` column.

        A double spans three digits, and the logarithm may be off by one.
        """
        leading_places_df = (
            df.filter("excess <> 0")
            .select(floor(log2(F.abs("excess")) / _DIGIT_BITS))
            .distinct()
        )
        return cls(
            tuple(
                sorted(
                    {
                        max(place - offset, 0)
                        for (place,) in leading_places_df.collect()
                        for offset in range(-1, 3)
                    }
                )
            )
        )

    @classmethod
    def of_amounts(cls, df: DataFrame) -> "ExcessDigits":
        outliers_df = df.filter(
            ~col("amount").between(1 - EXCESS_UNIT, EXCESS_UNIT - 1)
        )
        return cls.of(outliers_df.select(to_excess("amount").alias("excess")))

    def split(self, excess: Column) -> dict[str, Column]:
        radix = 2.0**_DIGIT_BITS
        return {
            f"_digit_{place}": (excess / radix**place % radix).cast("bigint")
            for place in self.places
        }

    def join(self, prefix: str) -> Column:
        """Reconstruct the excess from the per-digit sums in the ``{prefix}_digit_{place}`` columns."""
        terms = (
            col(f"{prefix}_digit_{place}") * 2.0 ** (_DIGIT_BITS * place)
            for place in reversed(self.places)
        )
        return sum(terms, lit(0.0))
