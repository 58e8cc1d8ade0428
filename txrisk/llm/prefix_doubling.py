"""Build a distributed suffix array with longest common prefix (LCP) lengths using only DataFrame operations.

The input is a set of symbol sequences. A suffix is identified by its position ``at``; positions are consecutive within
a sequence, and ``end`` is its exclusive end. Each iteration doubles the compared prefix length: it pairs each suffix's
``key`` with the key half a prefix ahead, ranks the distinct pairs, and appends that rank (the ``name`` column) to the
key. Keys therefore sort in suffix order, and their n-th elements are equal if the first 2^n symbols are.

A suffix is resolved once its prefix is unique or reaches the end, and a sequence is skipped once all its suffixes are
resolved. The number of iterations is logarithmic in the longest repeat. Each is materialized, so losing an executor
recomputes at most one. To avoid skew, pairs are deduplicated before sorting and joined back using :class:`Slicing`.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    floor,
    greatest,
    isnotnull,
    last,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
    zip_with,
)

from txrisk.llm.frames import store, materialize_with_count
from txrisk.operators.slicing import Slicing

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a suffix array (``at``, ``rank``, ``lcp``) from the integer columns ``at``, ``end`` and ``symbol``.

    Ranks increase in suffix order but are not consecutive; ties are broken by position. ``lcp`` is the number of
    leading symbols a suffix shares with the previous one.
    """
    ranked_df = (
        _build_sort_keys(symbols)
        .orderBy("key", "at")
        .withColumn("rank", monotonically_increasing_id())
    )
    return _compute_lcp(store(ranked_df, "suffix-array"))


def with_previous_non_null(suffixes: DataFrame, name: str, value: Column) -> DataFrame:
    """Add column ``name`` with the last non-null ``value`` among the suffixes of lower rank.

    The high bits of a rank identify the range partition that assigned it. Each partition is windowed separately and
    falls back to the last value from the preceding partitions, so only one row per partition is broadcast.
    """
    df = suffixes.withColumns({"piece": shiftright("rank", _ROW_BITS), name: value})

    def lag_non_null(window: WindowSpec) -> Column:
        return last(name, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_values = df.groupBy("piece").agg(
        max_by(name, when(isnotnull(name), col("rank"))).alias(name)
    )
    initial_values = last_values.select(
        "piece", lag_non_null(Window.orderBy("piece")).alias("opening")
    )
    lagged_df = df.withColumn(
        name, lag_non_null(Window.partitionBy("piece").orderBy("rank"))
    )
    joined_df = lagged_df.join(broadcast(initial_values), "piece")
    return joined_df.withColumn(name, coalesce(name, "opening")).drop(
        "piece", "opening"
    )


def _build_sort_keys(symbols: DataFrame) -> DataFrame:
    suffixes = symbols.select(
        "at", "end", array("symbol").alias("key"), lit(True).alias("tied")
    )
    sequence_window = Window.partitionBy("end").orderBy("at")
    unbounded_window = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    iteration_dfs, prefix_length = [], 1
    while True:
        next_key = coalesce(lead("key", prefix_length).over(sequence_window), array())
        suffixes = suffixes.withColumns(
            {"further": next_key, "needed": F.max("tied").over(unbounded_window)}
        )
        suffixes, tied_count = materialize_with_count(
            suffixes, "suffixes", count_if("tied")
        )
        iteration_dfs.append(suffixes)
        if not tied_count:
            return (
                reduce(DataFrame.unionByName, iteration_dfs)
                .filter("NOT needed")
                .select("at", "end", "key")
            )

        prefix_length *= 2
        tied_df = suffixes.filter("tied")
        pairs = tied_df.groupBy("key", "further").count().orderBy("key", "further")
        ranks = store(pairs.withColumn("name", monotonically_increasing_id()), "names")
        ranked_df = Slicing.plan(
            tied_df, ["key", "further"], row_id="at", row_count=tied_count
        ).look_up(tied_df, ranks)
        still_tied = expr("count > 1 AND end - at >= shiftleft(1L, size(key))")
        rekeyed_df = ranked_df.select(
            "at",
            "end",
            array_append("key", col("name")).alias("key"),
            still_tied.alias("tied"),
        )
        suffixes = rekeyed_df.unionByName(
            suffixes.filter("needed AND NOT tied").select(rekeyed_df.columns)
        )


def _compute_lcp(suffixes: DataFrame) -> DataFrame:
    """Compute the LCP of adjacent suffixes by repeatedly skipping the longest prefix on which their keys match."""
    neighbours = with_previous_non_null(
        suffixes, "previous", struct("at", "end", "key")
    )
    pairs = neighbours.selectExpr(
        "rank",
        "at",
        "previous.at AS other",
        "least(end - at, previous.end - previous.at) AS room",
        "0L AS lcp",
        "key AS at_key",
        "previous.key AS other_key",
    )
    iteration_dfs = []
    while True:
        levels = _common_key_prefix_length("at_key", "other_key")
        matched_length = floor(F.pow(2, levels - 1))
        lcp_increment = when(expr("at_key = other_key"), expr("room - lcp")).otherwise(
            matched_length
        )
        pairs = pairs.withColumns({"lcp": col("lcp") + lcp_increment, "levels": levels})
        pairs = pairs.selectExpr(
            "rank", "at", "other", "room", "lcp", "levels > 1 AND lcp < room AS open"
        )
        pairs, unresolved_count = materialize_with_count(
            pairs, "common-prefixes", count_if("open")
        )
        iteration_dfs.append(pairs)
        if not unresolved_count:
            return (
                reduce(DataFrame.unionByName, iteration_dfs)
                .filter("NOT open")
                .select("at", "rank", "lcp")
            )

        pairs = pairs.filter("open")
        for side in ("at", "other"):
            keys = suffixes.selectExpr("at AS behind", f"key AS {side}_key")
            pairs = pairs.withColumn("behind", col(side) + col("lcp")).join(
                keys, "behind"
            )


def _common_key_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the number of leading elements shared by two different keys, or 0 if either is null."""
    first_difference = array_position(
        zip_with(left_col, right_col, lambda a, b: a.eqNullSafe(b)), False
    )
    return greatest(first_difference - 1, lit(0))
