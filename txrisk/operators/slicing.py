"""Mitigate window skew by range-partitioning hot keys into ordered slices.

A window partitioned by user sends all of a user's rows to one task. This module uses a small sample to detect
groups too large for one task, and takes quantiles of their sort order as slice boundaries (``cuts``). An operator
then processes each slice and carries one row of state forward to the next. Other groups are never split and
incur none of this overhead. Sampling affects only load balancing, never results.
"""

import json
import math
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit, struct, when, xxhash64

from txrisk.functions.columns import ColumnOrName, with_pushdown_barrier, is_true
from txrisk.session import persisted, shuffle_partitions
from txrisk.settings import MAX_BROADCAST_ROWS, MIN_SLICE_ROWS

SLICE_COLUMN = "_slice"

_SLICES_PER_TASK = 4
_PREFERRED_MAX_SLICE_ROWS = 1_000_000
# Together these cap the sample (about 790,000 rows), the boundary count and every per-slice table for any input.
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 24


@dataclass(frozen=True)
class Slicing:
    """Slice boundaries for a DataFrame's hot keys. Each boundary in ``cuts`` is ``(group hash, *order values)``.

    Groups are identified by hash, so null is handled like any other key. A hash collision with a hot key
    is harmless: the colliding group is split as well.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cut_types: tuple[str, ...]
    cuts: tuple[tuple, ...]
    estimated_rows: int
    slice_rows: int

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = (),
        row_id: ColumnOrName | None = None,
        row_count: int | None = None,
        min_rows: int = 0,
        most_rows: int = _PREFERRED_MAX_SLICE_ROWS,
    ) -> "Slicing":
        """Compute boundaries for rows grouped by ``keys`` and sorted by the numeric, non-null ``order`` columns.

        Rows are sampled by hashing ``row_id`` (by default, the key and order columns), which must be unique per
        row. Unlike ``DataFrame.sample``, a hash filter is pushed down, so skipped rows are never
        parsed. The input is scanned once, or not at all if ``row_count`` shows that it is small.
        ``min_rows`` raises the slice size above the load-balancing target, and ``most_rows`` sets a soft cap on it.
        """
        spark = df.sparkSession
        samples_per_slice = min(_SAMPLES_PER_SLICE, MIN_SLICE_ROWS.get(spark))
        pilot_fraction = samples_per_slice / MIN_SLICE_ROWS.get(spark)
        sample_hash = xxhash64(
            *([*keys, *order] if row_id is None else [row_id])
        ).alias("_draw")
        pilot_sample = df.select(_group_hash(keys), *order, sample_hash).filter(
            _sample_predicate_sql(pilot_fraction)
        )

        sample = []
        with persisted(pilot_sample) if row_count is None else nullcontext():
            if row_count is None:
                row_count = round(pilot_sample.count() / pilot_fraction)
            slice_rows = max(_target_slice_rows(spark, row_count, most_rows), min_rows)
            if row_count >= 2 * slice_rows:
                sample = pilot_sample.filter(
                    _sample_predicate_sql(samples_per_slice / slice_rows)
                ).collect()

        boundaries = set()
        for _, group in groupby(sorted(row[:-1] for row in sample), key=itemgetter(0)):
            group_samples = list(group)
            if len(group_samples) >= 2 * samples_per_slice:
                boundaries.update(group_samples[samples_per_slice::samples_per_slice])
        boundary_types = tuple(dtype for _, dtype in pilot_sample.dtypes[:-1])
        return cls(
            tuple(keys),
            tuple(order),
            boundary_types,
            tuple(sorted(boundaries)),
            row_count,
            slice_rows,
        )

    def without_tie_breakers(self) -> "Slicing":
        """Return a copy sliced on the first ``order`` column only, so that one sample serves both sort orders."""
        boundaries = tuple(sorted({boundary[:2] for boundary in self.cuts}))
        return replace(
            self, order=self.order[:1], cut_types=self.cut_types[:2], cuts=boundaries
        )

    @property
    def point_type(self) -> str:
        fields = ",".join(
            f"f{index}:{dtype}" for index, dtype in enumerate(self.cut_types)
        )
        return f"struct<{fields}>"

    @property
    def slice_count(self) -> int:
        """The estimated number of slices needed to hold the entire input."""
        return self.estimated_rows // self.slice_rows + 1

    def is_hot(self) -> Column:
        """Check whether a row has a hot key, meaning that its group is split into slices."""
        hashes = ", ".join(
            f"{group_hash}L"
            for group_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        return expr(f"{_group_hash_sql(self.keys)} IN ({hashes})")

    def label(
        self,
        df: DataFrame,
        slice_col: str = SLICE_COLUMN,
        at: Sequence[ColumnOrName] | None = None,
    ) -> DataFrame:
        """Add a slice ID column, which increases with the sort order within a hot key and is 0 for all other keys.

        ``at`` overrides the row's own sort values. The binary search uses one projection per level,
        so that it stays within generated code regardless of the number of boundaries.
        """
        if not self.cuts:
            return df.withColumn(slice_col, lit(0))
        df = df.withColumns(
            {"_point": when(self.is_hot(), self._point(at)), slice_col: lit(0)}
        )
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = self._array_sql(self.cuts[(1 << bit) - 1 :: 2 << bit])
            df = df.withColumn(
                slice_col,
                expr(
                    f"{slice_col} * 2 + if(get({pivots}, {slice_col}) <= _point, 1, 0)"
                ),
            )
        return df.withColumn(slice_col, with_pushdown_barrier(slice_col)).drop("_point")

    def is_cut(
        self, slice_col: str = SLICE_COLUMN, at: Sequence[ColumnOrName] | None = None
    ) -> Column:
        """Check whether the sort position used to assign ``slice_col`` is exactly that slice's lower boundary."""
        return is_true(
            expr(f"get({self._array_sql(self.cuts)}, {slice_col} - 1)")
            == self._point(at)
        )

    def attach(self, df: DataFrame, per_slice: DataFrame) -> DataFrame:
        """Left-join a table with one row per hot slice. The slice count is capped, so it is safe to broadcast."""
        aliases = {name: f"_slice_{name}" for name in (*self.keys, SLICE_COLUMN)}
        join_condition = expr(
            " AND ".join(f"{name} <=> {alias}" for name, alias in aliases.items())
        )
        lookup = broadcast(per_slice.withColumnsRenamed(aliases))
        return df.join(lookup, join_condition, "left").drop(*aliases.values())

    def look_up(
        self, df: DataFrame, per_group: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with one row per group, broadcasting the few hot-key entries to avoid shuffling skewed rows.

        Adaptive query execution cannot split a skewed join whose other side comes directly from an aggregation.
        """
        keys = list(self.keys)
        if not self.cuts:
            return df.join(per_group, keys, how)
        is_hot = self.is_hot()
        hot_joined = df.filter(is_hot).join(
            broadcast(per_group.filter(is_hot)), keys, how
        )
        return df.filter(~is_hot).join(per_group, keys, how).unionByName(hot_joined)

    def _point(self, at: Sequence[ColumnOrName] | None) -> Column:
        return struct(_group_hash(self.keys), *(at or self.order)).cast(self.point_type)

    def _array_sql(self, boundaries: Sequence[tuple]) -> str:
        """Render boundaries as a constant SQL array. They are all numeric, and the optimizer parses the JSON once."""
        records = [
            {f"f{index}": value for index, value in enumerate(boundary)}
            for boundary in boundaries
        ]
        return f"from_json('{json.dumps(records)}', 'array<{self.point_type}>')"


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if ``row_count`` is within the session's limit. Assumes narrow rows."""
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS.get(df.sparkSession) else df


def look_up(
    df: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    row_id: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table with one row per key to a potentially skewed DataFrame.

    A small table is broadcast in full. Otherwise only its hot-key entries are broadcast and the rest is shuffled.
    ``row_id`` must be unique within each key.
    """
    if lookup_count <= MAX_BROADCAST_ROWS.get(df.sparkSession):
        return df.join(broadcast(lookup), list(keys), how)
    return Slicing.plan(df, keys, row_id=row_id).look_up(df, lookup, how)


def _group_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(['0', *keys])})"


def _group_hash(keys: Sequence[str]) -> Column:
    return expr(_group_hash_sql(keys))


def _sample_predicate_sql(fraction: float) -> str:
    """Build a SQL predicate that selects the given ``fraction`` of all 64-bit hashes."""
    return f"_draw <= {min(round(fraction * 2**64), 2**64 - 1) - 2**63}L"


def _target_slice_rows(spark: SparkSession, row_count: int, most_rows: int) -> int:
    num_partitions = shuffle_partitions(spark)
    balanced_size = min(
        math.ceil(row_count / (num_partitions * _SLICES_PER_TASK)), most_rows
    )
    return max(
        balanced_size, MIN_SLICE_ROWS.get(spark), math.ceil(row_count / _MAX_SLICES)
    )
