"""Sums and distinct counts over trailing time windows, in linear time and for groups of any size.

Spark recomputes a bounded range frame whenever it moves, which is quadratic for a high-volume user. This module
computes a trailing sum as the difference of two cumulative sums: *values that have entered the frame* minus
*values that have expired*. Distinct counts work the same way: a value enters with its first occurrence after
a gap longer than the frame and expires with its last occurrence before the next such gap.

Hot keys are sliced by time (see :mod:`txrisk.operators.slicing`). Each slice needs two inputs from earlier
slices: its opening balance, and an *expiry row* for each earlier second whose rows expire during the slice.
Idle periods are split as well, because an entire frame's expiry rows can fall into one.
"""

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    inline,
    isnull,
    lag,
    lead,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from txrisk.functions.columns import is_true
from txrisk.functions.times import period_number
from txrisk.operators.slicing import SLICE_COLUMN, Slicing
from txrisk.session import configured, shuffle_partitions
from txrisk.settings import WINDOW_TASK_ROWS

# A row's role in its slice. Expiry rows use their delay (the offset from event time to expiry) as their role.
_OWN = 0
_IN_BALANCE = -1

# A scan task buffers its rows only once, so it can hold this many times the rows of a window task, which sorts them.
_WINDOW_TASKS_PER_SCAN = 4


@dataclass(frozen=True)
class Sum:
    """The sum of a column over ``[time - span, time]``."""

    column: str
    span: int


@dataclass(frozen=True)
class DistinctCount:
    """The number of distinct non-null values of a string column over ``[time - span, time]``."""

    column: str
    span: int


Measures = Mapping[str, Sum | DistinctCount]


@dataclass(frozen=True)
class _MeasureDelta:
    """A measure's delta columns: ``enters`` is added at event time and ``leaves`` is subtracted ``delay`` later."""

    enters: str
    leaves: str
    delay: int


def with_trailing_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Measures,
    row_id: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Add a column per measure, aggregated over each row's trailing frame in its group (0 if it has no values).

    ``time`` must be a non-null integer column. Frame bounds are inclusive, so rows with equal times include each
    other. The rows are shuffled once regardless of the number of measures. Pass a precomputed ``slicing`` by
    ``keys`` and ``time`` to skip the sampling scan.
    """
    slicing = slicing or plan_slices(rows, keys, [time], row_id)
    events = rows.withColumn("_wanted", lit(True))
    if slicing.cuts:
        totals = _sliced_totals(events, slicing, measures, row_id)
    else:
        totals = _frame_totals(
            events.withColumn("_role", lit(_OWN)), slicing, keys, time, measures
        )
    return totals.select(*rows.columns, *measures)


def plan_slices(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], row_id: str
) -> Slicing:
    """Plan slices for :func:`with_trailing_aggregates`.

    Groups of up to two slices are not split, so the slice size limit is half the per-task row limit.
    """
    return Slicing.plan(
        rows,
        keys,
        order,
        row_id,
        most_rows=WINDOW_TASK_ROWS.get(rows.sparkSession) // 2,
    )


def bounded_scans(table: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits a stored table's scan partition size while writing trailing aggregates.

    A task that feeds a wide shuffle buffers all its rows, which take about ten times their Parquet size.
    """
    spark = table.sparkSession
    conf_key = "spark.sql.files.minPartitionNum"
    num_partitions = math.ceil(
        table.count() / (_WINDOW_TASKS_PER_SCAN * WINDOW_TASK_ROWS.get(spark))
    )
    current_min = int(
        spark.conf.get(conf_key, None) or spark.sparkContext.defaultParallelism
    )
    return configured(
        spark, {conf_key: num_partitions} if num_partitions > current_min else {}
    )


def _dealt(events: DataFrame, slicing: Slicing, group: Sequence[str]) -> DataFrame:
    """Repartition events by group into bounded partitions. Explicitly assigned partition IDs go in ``_task``.

    Adaptive query execution sizes partitions by compressed bytes, which greatly underestimates repeated sorts of the
    same rows, and it never adds partitions. It is relied on only when its minimum partition count is sufficient.
    """
    spark = events.sparkSession
    num_partitions = min(
        math.ceil(slicing.estimated_rows / WINDOW_TASK_ROWS.get(spark)),
        slicing.slice_count,
    )
    if num_partitions <= min(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark)
    ):
        return events.repartition(*group)
    if not slicing.cuts:
        return events.repartition(num_partitions, *group)
    # A hot slice and its expiry rows fill a partition, and hashing could colocate several, so assign slices
    # round-robin. Reserve their partitions as long as at least half of all partitions remain for the other rows.
    num_slices = len(slicing.cuts) + 1
    num_reserved = num_slices if 2 * num_slices <= num_partitions else 0
    hashed_id = num_reserved + pmod(F.hash(*group), lit(num_partitions - num_reserved))
    partition_id = when(
        slicing.is_hot() & isnull("_lane"), col(SLICE_COLUMN) % num_partitions
    ).otherwise(hashed_id)
    return events.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )


def _build_measure_deltas(measures: Measures) -> dict[str, _MeasureDelta]:
    def build_delta(name: str, measure: Sum | DistinctCount) -> _MeasureDelta:
        if isinstance(measure, Sum):
            return _MeasureDelta(measure.column, measure.column, measure.span + 1)
        return _MeasureDelta(f"_opens_{name}", f"_closes_{name}", measure.span + 1)

    return {name: build_delta(name, measure) for name, measure in measures.items()}


def _distinct_measures(measures: Measures) -> dict[str, DistinctCount]:
    return {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, DistinctCount)
    }


def _cumulative_window_sql(group: Sequence[str], order: str, delay: int) -> str:
    bounds = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {delay} PRECEDING"
    return f"OVER (PARTITION BY {', '.join(group)} ORDER BY {order} {bounds})"


def _frame_totals(
    events: DataFrame,
    slicing: Slicing,
    group: Sequence[str],
    time: str,
    measures: Measures,
    is_marked: Column | None = None,
) -> DataFrame:
    """Compute each measure as cumulative additions minus expirations per group, and return the ``_wanted`` rows.

    Every sort key starts with a hash, because Spark's fast prefix comparison covers only the first eight bytes,
    which IDs have in common.
    """
    # All windows reuse one shuffle. Running it first also avoids shuffling their helper columns.
    events = _dealt(events, slicing, group)
    if "_task" in events.columns:
        group = [*group, "_task"]
    for name, measure in _distinct_measures(measures).items():
        value_window = f"OVER (PARTITION BY _hash, {', '.join(group)}, {measure.column} ORDER BY {time})"
        markers = {}
        for marker_col, offset_func in [
            (f"_opens_{name}", "lag"),
            (f"_closes_{name}", "lead"),
        ]:
            within_span = (
                f"abs({time} - {offset_func}({time}) {value_window}) <= {measure.span}"
            )
            flag = expr(f"if({measure.column} IS NULL OR {within_span}, 0, 1)")
            markers[marker_col] = (
                flag
                if is_marked is None
                else when(is_marked, col(marker_col)).otherwise(flag)
            )
        events = events.withColumn(
            "_hash", xxhash64(*group, measure.column)
        ).withColumns(markers)

    def build_cumsum_sql(value_col: str, delay: int) -> str:
        value_sql = f"if(_role IN ({_OWN}, {delay}), {value_col}, NULL)"
        return f"coalesce(sum({value_sql}) {_cumulative_window_sql(['_hash', *group], time, delay)}, 0)"

    measure_exprs = {
        name: expr(
            f"{build_cumsum_sql(delta.enters, 0)} - {build_cumsum_sql(delta.leaves, delta.delay)}"
        )
        for name, delta in _build_measure_deltas(measures).items()
    }
    return (
        events.withColumn("_hash", xxhash64(*group))
        .withColumns(measure_exprs)
        .filter("_wanted")
    )


def _sliced_totals(
    events: DataFrame, slicing: Slicing, measures: Measures, row_id: str
) -> DataFrame:
    """Apply :func:`_frame_totals` per slice and add each slice's opening balance.

    Changes exactly on a boundary are included in the opening balance. Boundary rows therefore do not depend on
    their window and are salted with ``_lane``, which also spreads out large numbers of rows in the same second.
    """
    (time,) = slicing.order
    deltas = _build_measure_deltas(measures)
    is_hot = slicing.is_hot()
    slicing = _with_expiry_boundaries(slicing, deltas)
    if distinct_measures := _distinct_measures(measures):
        markers = _distinct_interval_markers(
            events.filter(is_hot), slicing.keys, time, distinct_measures
        )
        events = events.unionByName(markers, allowMissingColumns=True)
    sliced_events = (
        slicing.label(events)
        .withColumn("_role", when(slicing.is_cut(), _IN_BALANCE).otherwise(_OWN))
        .filter(f"_wanted OR _role = {_OWN}")
        .withColumn(
            "_lane",
            expr(
                f"if(_role = {_OWN}, NULL, pmod(xxhash64({row_id}), {slicing.slice_count}))"
            ),
        )
    )
    delta_rows = _hot_key_deltas(events, slicing, deltas)
    expiry_rows = delta_rows.filter(
        f"_role <> {_OWN} AND NOT _on_cut AND ({SLICE_COLUMN} <> _home OR _home_on_cut)"
    )

    combined = sliced_events.unionByName(expiry_rows, allowMissingColumns=True)
    totals = _frame_totals(
        combined,
        slicing,
        [*slicing.keys, SLICE_COLUMN, "_lane"],
        time,
        measures,
        is_marked=is_hot,
    )
    return slicing.attach(
        totals, _opening_balances(delta_rows, slicing, deltas)
    ).withColumns(
        {name: expr(f"{name} + coalesce(_opening_{name}, 0)") for name in deltas}
    )


def _with_expiry_boundaries(
    slicing: Slicing, deltas: Mapping[str, _MeasureDelta]
) -> Slicing:
    """Add boundaries so that no slice receives expiry rows from more than two others for any one delay.

    Boundaries follow a group's row distribution, so an idle period or the time after its last row is a single slice.
    When several boundaries shifted by a delay fall into one slice, it is also split at those shifted times.
    """
    boundaries = set(slicing.cuts)
    for delay in {delta.delay for delta in deltas.values()}:
        shifted = ((group, time + delay) for group, time in slicing.cuts)
        for _, same_slice in groupby(
            shifted,
            key=lambda boundary: (boundary[0], bisect_right(slicing.cuts, boundary)),
        ):
            if len(candidates := list(same_slice)) > 1:
                boundaries.update(candidates)
    return replace(slicing, cuts=tuple(sorted(boundaries)))


def _distinct_interval_markers(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    measures: Mapping[str, DistinctCount],
) -> DataFrame:
    """Build start and end marker rows for each interval in which a value is continuously present in the frame.

    Used for groups too large for one window partition. A value cannot expire between occurrences within a frame-sized
    time bucket, so only each bucket's first and last occurrence are needed, and these are aggregated map-side.
    """
    measure_values = array(
        *(
            struct(
                lit(index).alias("_measure"),
                lit(m.span).alias("_span"),
                col(m.column).alias("_value"),
            )
            for index, m in enumerate(measures.values())
        )
    )
    span = col("_span")
    first = col("_first")
    last = col("_last")
    by_bucket = Window.partitionBy(*keys, "_measure", "_value").orderBy("_block")
    markers = (
        rows.select(*keys, time, inline(measure_values))
        .filter(col("_value").isNotNull())
        .groupBy(
            *keys,
            "_measure",
            "_span",
            "_value",
            period_number(time, span + 1).alias("_block"),
        )
        .agg(F.min(time).alias("_first"), F.max(time).alias("_last"))
        .withColumn(
            "_opens", when(~is_true(first - lag(last).over(by_bucket) <= span), first)
        )
        .withColumn(
            "_closes", when(~is_true(lead(first).over(by_bucket) - last <= span), last)
        )
        .withColumn(time, explode(array_distinct(array("_opens", "_closes"))))
        .filter(col(time).isNotNull())
    )
    flags = [
        is_true((col("_measure") == index) & (col(time) == col(marker)))
        .cast("int")
        .alias(f"{marker}_{name}")
        for index, name in enumerate(measures)
        for marker in ("_opens", "_closes")
    ]
    return markers.select(*keys, time, *flags)


def _hot_key_deltas(
    events: DataFrame, slicing: Slicing, deltas: Mapping[str, _MeasureDelta]
) -> DataFrame:
    """Aggregate hot keys per second, emitting each total in its source slice and in its expiry slice for each delay."""
    (time,) = slicing.order
    value_cols = sorted(
        {column for delta in deltas.values() for column in (delta.enters, delta.leaves)}
    )
    roles = sorted({_OWN, *(delta.delay for delta in deltas.values())})
    totals = (
        events.filter(slicing.is_hot())
        .groupBy(*slicing.keys, time)
        .agg(*(F.sum(c).alias(c) for c in value_cols))
    )
    delta_rows = (
        slicing.label(totals, "_home")
        .withColumn("_home_on_cut", slicing.is_cut("_home"))
        .withColumn("_role", explode(lit(roles)))
    )
    effective_time = [col(time) + col("_role")]
    return slicing.label(delta_rows, at=effective_time).withColumn(
        "_on_cut", slicing.is_cut(at=effective_time)
    )


def _opening_balances(
    delta_rows: DataFrame, slicing: Slicing, deltas: Mapping[str, _MeasureDelta]
) -> DataFrame:
    """Compute each hot slice's opening measures by summing the deltas in earlier slices and on its lower boundary."""
    prior_window = _cumulative_window_sql(slicing.keys, SLICE_COLUMN, 1)
    aggregates, balances = [], []
    for name, delta in deltas.items():
        change = f"CASE _role WHEN {_OWN} THEN {delta.enters} WHEN {delta.delay} THEN -{delta.leaves} END"
        aggregates += [
            f"sum({change}) AS {name}",
            f"sum(if(_on_cut, {change}, NULL)) AS _cut_{name}",
        ]
        balances.append(
            f"coalesce(sum({name}) {prior_window}, 0) + coalesce(_cut_{name}, 0) AS _opening_{name}"
        )
    per_slice = delta_rows.groupBy(*slicing.keys, SLICE_COLUMN).agg(
        *map(expr, aggregates)
    )
    return per_slice.selectExpr(*slicing.keys, SLICE_COLUMN, *balances)
