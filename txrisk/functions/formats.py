"""Rounding and string formatting for message payloads, the alert console and audit logs."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    format_string,
    lit,
    regexp_replace,
    replace,
    substring_index,
    when,
)

from txrisk.functions.columns import ColumnOrName, as_column, is_finite


def format_fixed_point(number: ColumnOrName, scale: int) -> Column:
    """Format a finite number with exactly ``scale`` decimal places and no thousands separators.

    This rounds the exact binary value half to even, as Python and C do: 2.675 gives 2.67. Spark's
    ``round`` and ``bround`` round the decimal string representation instead and give 2.68.
    """
    return replace(format_number(number, scale), lit(","), lit(""))


def round_metric(number: ColumnOrName, scale: int) -> Column:
    """Round a number using :func:`format_fixed_point`. Null, NaN and infinities pass through."""
    rounded = format_fixed_point(number, scale).try_cast("double")
    return when(is_finite(number), rounded).otherwise(as_column(number))


def short_text(number: ColumnOrName) -> Column:
    """Format to two decimal places, dropping one trailing zero (``300.0``, ``87.5``, ``-12.04``).

    Infinities become ``inf`` or ``-inf``; null and NaN become ``nan``.
    """
    number = as_column(number)
    return (
        when(is_finite(number), regexp_replace(format_fixed_point(number, 2), "0$", ""))
        .when(number == math.inf, "inf")
        .when(number == -math.inf, "-inf")
        .otherwise("nan")
    )


def format_percent(probability: ColumnOrName, pad: bool = False) -> Column:
    """Format a probability as ``96.2%``, or ``96.20%`` when padded. Nulls are preserved."""
    percent = as_column(probability) * 100
    formatted = format_fixed_point(percent, 2) if pad else short_text(percent)
    return when(percent.isNotNull(), concat(formatted, lit("%")))


def format_money(dollars: ColumnOrName) -> Column:
    """Format a dollar amount as ``$177,500.00`` or ``$-3.10``."""
    return concat(lit("$"), format_number(dollars, 2))


def format_wire_fields(
    timestamp: ColumnOrName, user_id: ColumnOrName
) -> tuple[Column, Column]:
    """Format a transaction's ``timestamp`` (truncated to seconds) and ``user_id`` (e.g. ``USR_0043``) as strings."""
    user_id = as_column(user_id)
    # ``date_format`` would apply the session time zone and shift timestamps that fall in a DST transition.
    timestamp_str = substring_index(as_column(timestamp).cast("string"), ".", 1)
    user_id_str = when(user_id.isNotNull(), format_string("USR_%04d", user_id))
    return timestamp_str.alias("timestamp"), user_id_str.alias("user_id")
