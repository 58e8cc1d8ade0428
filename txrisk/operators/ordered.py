"""Skew-tolerant running aggregates, row numbers and lag values within groups of any size.

Each function is equivalent to a window partitioned by ``keys`` and ordered by ``order_cols``, but hot keys are
spread across many tasks (see :mod:`txrisk.operators.slicing`). The ``order_cols`` must be numeric and non-null.
The input is scanned more than once. If it is expensive to compute, pass a cheaper DataFrame with the same rows as
``basis``, such as the one it was derived from.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lag, lit, max_by, struct

from txrisk.functions.columns import ColumnOrName
from txrisk.operators.slicing import SLICE_COLUMN, Slicing

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    maxima: Mapping[str, ColumnOrName] | None = None,
    totals: Mapping[str, str] | None = None,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add running sums and maxima per group, up to and including the current row.

    With no non-null values, sums are 0 and maxima are null. ``totals`` maps additional output columns to names in
    ``sums``; each holds that sum over the whole group.
    """
    maxima, totals = maxima or {}, totals or {}
    basis = df if basis is None else basis
    measures = [(name, F.sum, value) for name, value in sums.items()]
    measures += [(name, F.max, value) for name, value in maxima.items()]
    slicing = Slicing.plan(basis, keys, order_cols)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    result_df = slicing.label(df).withColumns(
        {
            name: agg_fn(value).over(slice_window.rowsBetween(_FIRST, 0))
            for name, agg_fn, value in measures
        }
        | {
            name: F.sum(sums[sum_name]).over(slice_window.rowsBetween(_FIRST, _LAST))
            for name, sum_name in totals.items()
        }
    )
    result_df = result_df.withColumns(
        {name: coalesce(name, lit(0)) for name in [*sums, *totals]}
    )
    if not slicing.cuts:
        return result_df.drop(SLICE_COLUMN)

    cross_slice_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    cross_slice_aggs = struct(
        *(
            agg_fn(name).over(cross_slice_window.rowsBetween(_FIRST, -1)).alias(name)
            for name, agg_fn, _ in measures
        ),
        *(
            F.sum(sum_name)
            .over(cross_slice_window.rowsBetween(_FIRST, _LAST))
            .alias(name)
            for name, sum_name in totals.items()
        ),
    )
    cross_slice_df = (
        slicing.label(basis.filter(slicing.is_hot()))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*(agg_fn(value).alias(name) for name, agg_fn, value in measures))
        .select(*keys, SLICE_COLUMN, cross_slice_aggs.alias("_balance"))
    )
    return (
        slicing.attach(result_df, cross_slice_df)
        .withColumns(
            {name: col(name) + coalesce(f"_balance.{name}", lit(0)) for name in sums}
        )
        .withColumns({name: greatest(name, f"_balance.{name}") for name in maxima})
        .withColumns({name: coalesce(f"_balance.{name}", name) for name in totals})
        .drop(SLICE_COLUMN, "_balance")
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    basis: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_aggregates(
        df, keys, order_cols, {output_col: lit(1)}, basis=basis
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    lag_cols: Sequence[str],
    basis: DataFrame | None = None,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``lag_cols`` from the preceding row, or null for a group's first row.

    Pass a precomputed ``slicing`` on ``keys`` and ``order_cols`` to skip the scan needed to plan one.
    """
    basis = df if basis is None else basis
    slicing = slicing or Slicing.plan(basis, keys, order_cols)
    lag_struct = struct(*lag_cols)

    slice_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order_cols)
    result_df = slicing.label(df).withColumn(
        "previous", lag(lag_struct).over(slice_window)
    )
    if not slicing.cuts:
        return result_df.drop(SLICE_COLUMN)

    boundary_rows_df = (
        slicing.label(basis.filter(slicing.is_hot()))
        .groupBy(*keys, SLICE_COLUMN)
        .agg(max_by(lag_struct, struct(*order_cols)).alias("_last"))
        .select(
            *keys,
            SLICE_COLUMN,
            lag("_last")
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias("_opening"),
        )
    )
    return (
        slicing.attach(result_df, boundary_rows_df)
        .withColumn("previous", coalesce("previous", "_opening"))
        .drop(SLICE_COLUMN, "_opening")
    )
