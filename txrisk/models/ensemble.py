"""A gradient-boosted tree model stored as a node table, and functions to score with it.

Loaded and newly trained models share this representation, so batch and streaming jobs score them identically.
"""

import functools
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from txrisk.functions.columns import ColumnOrName, as_column
from txrisk.functions.risk import ALERT_THRESHOLD, logistic, predicted_class
from txrisk.schemas import MODEL_INPUTS, PROBABILITY
from txrisk.session import register_module_by_value

LEAF = "leaf"
NODE_COLUMNS = (
    "tree_no",
    "node_no",
    "feature",
    "threshold",
    "yes_node",
    "no_node",
    "missing_node",
    "leaf_value",
)

# A tree as sent to executors: its root node and its leaf values. A node is either a leaf index or the tuple
# ``(input index, threshold, yes, no, missing)``.
Tree = tuple[tuple | np.integer, np.ndarray]


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A model whose log-odds are ``base_margin`` plus the ``leaf_value`` that a row reaches in each tree.

    At each split, a null or non-finite input goes to ``missing_node``, a value below the threshold to ``yes_node``
    and any other value to ``no_node``.
    """

    inputs: tuple[str, ...]
    nodes: pd.DataFrame
    base_margin: float
    max_depth: int
    learning_rate: float
    version: int | None = None

    @functools.cached_property
    def trees(self) -> list[Tree]:
        nodes_by_tree: dict[int, dict] = {}
        for node in self.nodes.sort_values("tree_no").itertuples():
            nodes_by_tree.setdefault(node.tree_no, {})[node.node_no] = node
        return [_build_tree(nodes, self.inputs) for nodes in nodes_by_tree.values()]

    @property
    def needs_behaviour(self) -> bool:
        """Whether the model needs inputs other than the amount and the two trailing-window features."""
        return not set(self.inputs) <= set(MODEL_INPUTS)

    def first_trees(self, num_trees: int) -> "TreeEnsemble":
        """Return the model truncated to its first ``num_trees`` boosting rounds."""
        return replace(
            self,
            nodes=self.nodes[self.nodes["tree_no"].rank(method="dense") <= num_trees],
        )

    def margin(
        self, input_overrides: Mapping[str, ColumnOrName] | None = None
    ) -> Column:
        """Return the log-odds of fraud. ``input_overrides`` maps input names to replacement columns.

        Uses a vectorised Arrow UDF because nested ``CASE`` expressions for thousands of nodes exceed the JVM's
        compilation limits.
        """
        register_module_by_value(__name__)
        trees, base_margin = self.trees, self.base_margin

        @arrow_udf("double")
        def tree_margin(*inputs: pa.Array) -> pa.Array:
            features = np.array(
                [values.to_numpy(zero_copy_only=False) for values in inputs]
            )
            return pa.array(
                sum(
                    leaf_values(trees, features),
                    np.full(features.shape[1], base_margin),
                )
            )

        input_cols = {name: name for name in self.inputs} | dict(input_overrides or {})
        return tree_margin(
            *(as_column(input_cols[name]).cast("double") for name in self.inputs)
        )

    def probability(
        self, input_overrides: Mapping[str, ColumnOrName] | None = None
    ) -> Column:
        return logistic(self.margin(input_overrides))


def score(
    df: DataFrame, model: TreeEnsemble, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Add ``fraud_probability`` and ``is_fraud`` to a batch or streaming DataFrame."""
    scored = df.withColumn(PROBABILITY, model.probability())
    return scored.withColumn("is_fraud", predicted_class(threshold=threshold))


def _build_tree(nodes: Mapping[int, tuple], inputs: Sequence[str]) -> Tree:
    leaf_index_type = np.min_scalar_type(-len(nodes)).type
    values = []

    @functools.cache
    def build_node(node_no: int) -> tuple | np.integer:
        node = nodes[node_no]
        if node.feature == LEAF:
            values.append(node.leaf_value)
            return leaf_index_type(len(values) - 1)
        children = map(build_node, (node.yes_node, node.no_node, node.missing_node))
        return inputs.index(node.feature), node.threshold, *children

    return build_node(0), np.array(values)


def leaf_values(trees: Sequence[Tree], features: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, yield the leaf value of every row. ``features`` holds one array per input.

    Traversal is vectorised: each node selects between its children's leaf indices for the whole batch using
    small-integer arithmetic. Split conditions shared by several trees are cached.
    """
    is_missing = ~np.isfinite(features)

    @functools.lru_cache(maxsize=1024)
    def evaluate_split(index: int, threshold: float, default_yes: bool) -> np.ndarray:
        return np.where(
            is_missing[index], default_yes, features[index] < threshold
        ).view(np.int8)

    def find_leaves(node: tuple | np.integer) -> np.ndarray | np.integer:
        if not isinstance(node, tuple):
            return node
        index, threshold, yes, no, missing = node
        leaves_if_no = find_leaves(no)
        leaves = leaves_if_no + evaluate_split(index, threshold, missing is yes) * (
            find_leaves(yes) - leaves_if_no
        )
        return (
            leaves
            if missing is yes or missing is no
            else np.where(is_missing[index], find_leaves(missing), leaves)
        )

    for root, values in trees:
        yield np.broadcast_to(values.take(find_leaves(root)), features.shape[1])
