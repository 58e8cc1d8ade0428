"""Risk propagation over the bipartite graph of users and merchants."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, monotonically_increasing_id

from txrisk.operators.slicing import Slicing
from txrisk.settings import MAX_BROADCAST_ROWS
from txrisk.sources.workspace import materialize


@dataclass
class _BipartiteSide:
    """One side of the graph (users or merchants): its node ID column, size, hot-key slicing and current risks."""

    key: str
    size: int
    slicing: Slicing
    risks: DataFrame

    def risks_along(self, edges: DataFrame) -> DataFrame:
        risks = self.risks.select(self.key, "risk")
        if self.size <= MAX_BROADCAST_ROWS.get(edges.sparkSession):
            return edges.join(broadcast(risks), self.key)
        return self.slicing.look_up(edges, risks)


def propagate_risk(
    transactions: DataFrame,
    flagged_users: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute ``risk = (1 - damping) * flagged + damping * (mean risk of neighbours)`` for every user and merchant.

    A user and a merchant are neighbours if they share a transaction. The equations are solved by successive
    over-relaxation, alternating between users and merchants, which needs a third as many iterations as the plain
    fixed-point method. It stops once the residuals guarantee that no error exceeds ``tolerance``. Every iteration
    is materialised, and none collects a node's neighbours into a list.
    """
    pairs = materialize(
        transactions.select("user_id", "merchant").dropna().distinct(), "neighbours"
    )
    flags = flagged_users.select("user_id", lit(True).alias("flagged")).distinct()
    users = _assign_node_ids(
        pairs.groupBy("user_id").count().join(flags, "user_id", "left").fillna(False),
        "user",
    )
    merchants = _assign_node_ids(
        pairs.groupBy("merchant").count().withColumn("flagged", lit(False)), "shop"
    )

    edges, edge_count, edge_id = pairs, pairs.count(), monotonically_increasing_id()
    for nodes, name_col, id_col in (
        (users, "user_id", "user"),
        (merchants, "merchant", "shop"),
    ):
        slicing = Slicing.plan(pairs, [name_col], row_id=edge_id, row_count=edge_count)
        edges = slicing.look_up(edges, nodes.select(name_col, id_col))
    edges = materialize(edges.select("user", "shop"), "edges")

    def build_side(nodes: DataFrame, id_col: str) -> _BipartiteSide:
        base_risk = col("flagged").cast("double") * (1 - damping)
        slicing = Slicing.plan(edges, [id_col], row_id=edge_id, row_count=edge_count)
        return _BipartiteSide(
            id_col,
            nodes.count(),
            slicing,
            nodes.select(id_col, base_risk.alias("own"), base_risk.alias("risk")),
        )

    user_side = build_side(users, "user")
    merchant_side = build_side(merchants, "shop")
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    error_bound = math.inf
    while error_bound > tolerance:
        merchant_residual, user_residual = (
            _update_risks(*sides, edges, damping, relaxation)
            for sides in ((merchant_side, user_side), (user_side, merchant_side))
        )
        error_bound = (
            (relaxation - 1) * merchant_residual + relaxation * user_residual
        ) / (1 - damping)

    def build_output(
        nodes: DataFrame, side: _BipartiteSide, node_type: str, name_col: str
    ) -> DataFrame:
        columns = [
            f"'{node_type}' AS node_type",
            f"{name_col} AS node_name",
            "count AS neighbour_count",
            "flagged",
        ]
        return nodes.join(side.risks, side.key).selectExpr(
            *columns, "greatest(0D, least(risk, 1D)) AS risk"
        )

    return build_output(users, user_side, "user", "user_id").union(
        build_output(merchants, merchant_side, "merchant", "merchant")
    )


def _assign_node_ids(nodes: DataFrame, id_col: str) -> DataFrame:
    return materialize(nodes.withColumn(id_col, monotonically_increasing_id()), "nodes")


def _update_risks(
    side: _BipartiteSide,
    other: _BipartiteSide,
    edges: DataFrame,
    damping: float,
    relaxation: float,
) -> float:
    """Apply one over-relaxation step to ``side.risks`` and return the largest absolute residual before the update."""
    neighbour_risks = other.risks_along(edges).select(
        side.key, col("risk").alias("offered")
    )
    by_node = neighbour_risks.unionByName(side.risks, allowMissingColumns=True).groupBy(
        side.key
    )
    residual = (F.max("own") + damping * avg("offered") - F.max("risk")).alias(
        "residual"
    )
    observation = Observation()
    with_residuals = by_node.agg(
        F.max("own").alias("own"), F.max("risk").alias("risk"), residual
    ).observe(observation, F.max(F.abs("residual")).alias("value"))
    updated_risks = with_residuals.withColumn(
        "risk", col("risk") + relaxation * col("residual")
    )
    side.risks = materialize(updated_risks.drop("residual"), "risks")
    return observation.get.get("value") or 0.0
