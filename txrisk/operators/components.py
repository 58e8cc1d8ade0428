"""Connected components of an undirected graph."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, greatest, least, xxhash64

from txrisk.operators.slicing import Slicing
from txrisk.sources.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each ``node`` in the two-column ``edge_list`` with its ``component`` (the smallest connected node).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so a long chain needs only a logarithmic number of iterations. No step collects a node's
    neighbours: each is a min aggregation and a lookup join that avoids shuffling the edges of high-degree nodes.
    Every iteration is materialised in the shared folder, so losing an executor recomputes at most one iteration.
    """
    pairs = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges, previous_stats = _materialize_edges(pairs.filter("high <> low"))
    while True:
        edges, current_stats = _materialize_edges(
            _run_star_iteration(edges, previous_stats["edges"])
        )
        if current_stats == previous_stats:
            break
        previous_stats = current_stats
    members = edges.selectExpr("high AS node", "low AS component")
    return members.unionByName(
        edges.selectExpr("low AS node", "low AS component").distinct()
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialise the distinct edges. Also return a count and checksum, observed on write, to detect convergence."""
    observation = Observation()
    observed = edges.distinct().observe(
        observation, count("*").alias("edges"), bit_xor(_edge_hash()).alias("sum")
    )
    return materialize(observed, "components"), observation.get


def _run_star_iteration(edges: DataFrame, edge_count: int) -> DataFrame:
    """Reconnect each node's larger neighbours (large-star), then itself and its smaller ones (small-star), to the smallest."""
    by_low, by_high = (
        Slicing.plan(edges, [endpoint], row_id=_edge_hash(), row_count=edge_count)
        for endpoint in ("low", "high")
    )
    min_neighbour = F.min("low").alias("smallest")

    large_stars = by_low.look_up(
        edges, edges.groupBy(col("high").alias("low")).agg(min_neighbour), "left"
    )
    large_star_edges = large_stars.selectExpr("high", "coalesce(smallest, low) AS low")

    small_stars = by_high.look_up(
        large_star_edges, large_star_edges.groupBy("high").agg(min_neighbour)
    )
    return small_stars.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    )


def _edge_hash() -> Column:
    return xxhash64("high", "low")
