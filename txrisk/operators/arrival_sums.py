"""Point-in-time sums, bounded by both the *event time* and the *arrival order* of each row.

An online scorer can only count rows that have arrived, and late data makes arrival order differ from event time.
No window frame can express a condition on two orderings, so Spark groups the events by key and a vectorised
sweep sums them.

Hot keys are split along both orderings (see :mod:`txrisk.operators.slicing`). One sweep per time slice covers the
changes in a query row's own slice. One sweep per arrival chunk covers those in earlier slices, starting from
each slice's total over the earlier chunks. No task processes more than one slice or chunk of the key.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, greatest, lead, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from txrisk.operators.slicing import SLICE_COLUMN, Slicing
from txrisk.session import (
    configured,
    persisted,
    register_module_by_value,
    shuffle_partitions,
)

# Sentinel ``_arrival`` for changes that arrived before every query row.
MIN_TIME = -(2**62)

_ARRIVAL_ORDER = ["_arrival", "tx_id"]

# With any lower limit, Spark checks the Arrow batch size after every row, which takes a quarter of a sweep's runtime.
_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": 2**31 - 1}


@contextmanager
def sums_on_arrival(
    changes: DataFrame, key: str, measures: Sequence[str]
) -> Iterator[DataFrame]:
    """For each query row, sum its key's changes at or before it in both event time and arrival order.

    Each change has a non-null ``key``, the event time ``_second``, ``_arrival`` and ``tx_id`` for arrival order,
    and integer ``measures``. A change with a non-null ``_question`` struct is also a query row, and the struct's
    fields are returned with the sums. The result is only valid inside the ``with`` block.
    """
    events = changes.select(key, "_second", *_ARRIVAL_ORDER, *measures, "_question")
    with configured(events.sparkSession, _ARROW_BATCH_CONFIG), persisted(events):
        time_slicing = Slicing.plan(events, [key], ["_second", *_ARRIVAL_ORDER])
        sweep = _PrefixSumSweep(key, measures, shards=2 * time_slicing.slice_count)
        events = time_slicing.label(events)
        totals = list(sweep.sums)
        if time_slicing.cuts:
            is_hot = time_slicing.is_hot()
            opening_cols = {name: f"_opening{name}" for name in sweep.sums}
            hot_queries = _sum_earlier_slices(
                events.where(is_hot), sweep
            ).withColumnsRenamed(opening_cols)
            events = events.where(~is_hot | col("_question").isNull()).unionByName(
                hot_queries, allowMissingColumns=True
            )
            totals = [
                f"{name} + coalesce({opening_col}, 0)"
                for name, opening_col in opening_cols.items()
            ]
        query_sums = sweep.run(
            events, part=SLICE_COLUMN, time="_second", inclusive=True
        )
        yield query_sums.selectExpr(
            "_question.*",
            *(f"{total} AS {name}" for total, name in zip(totals, measures)),
        )


@dataclass(frozen=True)
class _PrefixSumSweep:
    """Computes query row sums within each ``(key, part)`` group. Many groups share one shard and one UDF call."""

    key: str
    measures: Sequence[str]
    shards: int

    @property
    def sums(self) -> list[str]:
        return [f"_sum_{name}" for name in self.measures]

    def run(
        self, events: DataFrame, part: str, time: str, inclusive: bool
    ) -> DataFrame:
        """Return the query rows with their :attr:`sums`. Changes with the same ``time`` count if ``inclusive``."""
        register_module_by_value(__name__)
        sharded = events.withColumn(
            "_shard", expr(f"int(pmod(xxhash64({self.key}, {part}), {self.shards}))")
        )
        schema = StructType(
            [*sharded.schema, *(StructField(name, LongType()) for name in self.sums)]
        )
        arrow_schema = to_arrow_schema(schema)
        key, measures = self.key, self.measures

        def process_shard(shard: pa.Table) -> pa.Table:
            query_indices, sums = _compute_query_sums(
                shard, key, part, time, measures, inclusive
            )
            # Input timestamps carry the session time zone; the schema relabels them as UTC, as Spark expects.
            return pa.table(
                [*shard.take(query_indices).columns, *sums.T], schema=arrow_schema
            )

        # There are too few shards for hash partitioning to balance them, so assign them to tasks round-robin.
        num_tasks = min(self.shards, shuffle_partitions(events.sparkSession))
        return (
            sharded.repartitionById(num_tasks, "_shard")
            .groupBy("_shard")
            .applyInArrow(process_shard, schema)
            .drop("_shard")
        )


def _sum_earlier_slices(events: DataFrame, sweep: _PrefixSumSweep) -> DataFrame:
    """Return each query row with the sums of the earlier time slices as of its arrival."""
    is_recent = col("_arrival") > MIN_TIME
    arrival_slicing = Slicing.plan(events.where(is_recent), [sweep.key], _ARRIVAL_ORDER)
    chunked = arrival_slicing.label(events, "_chunk").withColumn(
        "_chunk", when(is_recent, col("_chunk")).otherwise(-1)
    )
    opening_balances = _chunk_opening_balances(chunked, sweep.key, sweep.measures)
    combined = chunked.where(is_recent).unionByName(
        opening_balances, allowMissingColumns=True
    )
    return sweep.run(combined, part="_chunk", time=SLICE_COLUMN, inclusive=False).drop(
        "_chunk"
    )


def _chunk_opening_balances(
    events: DataFrame, key: str, measures: Sequence[str]
) -> DataFrame:
    """For each arrival chunk, return one change per time slice with the totals of all earlier chunks."""
    chunk_window = Window.partitionBy(key, SLICE_COLUMN).orderBy("_chunk")
    chunk = col("_chunk")
    chunk_totals = events.groupBy(key, SLICE_COLUMN, "_chunk").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    # Safe to broadcast: only hot keys reach this point, and there are no more of them than slice boundaries.
    chunk_bounds = (
        events.where(chunk >= 0)
        .groupBy(key)
        .agg(F.min(chunk).alias("_first"), F.max(chunk).alias("_last"))
    )
    running_totals = chunk_totals.join(broadcast(chunk_bounds), key).select(
        key,
        SLICE_COLUMN,
        *(F.sum(name).over(chunk_window).alias(name) for name in measures),
        greatest(chunk + 1, "_first").alias("_from"),
        coalesce(lead(chunk).over(chunk_window), "_last").alias("_until"),
    )
    return running_totals.where("_from <= _until").selectExpr(
        key,
        SLICE_COLUMN,
        f"{MIN_TIME} AS _arrival",
        "0L AS tx_id",
        *measures,
        "explode(sequence(_from, _until)) AS _chunk",
    )


def _compute_query_sums(
    events: pa.Table,
    key: str,
    part: str,
    time: str,
    measures: Sequence[str],
    inclusive: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the query rows and one row of sums for each."""
    key_codes = events[key].combine_chunks().dictionary_encode().indices.to_numpy()
    group_ids = (key_codes.astype(np.int64) << 32) + events[part].to_numpy()
    is_query = events["_question"].is_valid().to_numpy()

    arrival_order = np.lexsort(
        (is_query, events["tx_id"].to_numpy(), events["_arrival"].to_numpy(), group_ids)
    )
    group_ids = group_ids[arrival_order]
    is_query = is_query[arrival_order]
    weights = np.column_stack(
        [events[name].to_numpy()[arrival_order] for name in measures]
    )
    # When times are tied, earlier arrivals rank lower only if they should be included.
    tie_break = np.arange(len(group_ids)) * (1 if inclusive else -1)
    time_ranks = np.argsort(
        np.lexsort((tie_break, events[time].to_numpy()[arrival_order], group_ids))
    )

    # Earlier groups sort first in both orderings, so they are counted in full and must be subtracted.
    earlier_group_totals = (weights.cumsum(axis=0) - weights)[
        np.searchsorted(group_ids, group_ids)
    ]
    sums = (
        dominance_sums(time_ranks, weights)
        - earlier_group_totals
        + (weights if inclusive else 0)
    )
    return arrival_order[is_query], sums[is_query]


def dominance_sums(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each row ``i``, return the sum of ``weights[j]`` over the rows ``j < i`` with a lower rank.

    ``ranks`` is a permutation of the row indices. Rows are radix-sorted by rank, most significant bit first.
    Each pair is split at exactly one bit, where the lower-ranked row, if earlier, adds its weight to the other's sum.
    """
    sums = np.zeros_like(weights)
    prefix_sums = np.zeros((len(ranks) + 1, weights.shape[1]), weights.dtype)
    order = np.arange(len(ranks))
    for bit in reversed(range(len(ranks).bit_length())):
        rank_prefixes = ranks[order] >> bit
        is_higher = (rank_prefixes & 1).astype(bool)
        lower = order[~is_higher]
        higher = order[is_higher]
        np.cumsum(
            weights.take(lower, axis=0), axis=0, out=prefix_sums[1 : len(lower) + 1]
        )
        lower_before = np.flatnonzero(is_higher) - np.arange(len(higher))
        lower_in_earlier_blocks = rank_prefixes[is_higher] >> 1 << bit
        increments = prefix_sums.take(lower_before, axis=0) - prefix_sums.take(
            lower_in_earlier_blocks, axis=0
        )
        sums[higher] = sums.take(higher, axis=0) + increments
        in_upper_half = (np.arange(len(ranks)) >> bit & 1).astype(bool)
        order[~in_upper_half], order[in_upper_half] = lower, higher
    return sums
