"""Distributed random forest training: all trees are fitted at once, each on the cells of its bootstrap sample.

Spark ML's forest shares one weight and one label per example across all trees, so it would need the raw
rows and would scan them at every depth. Here a node with many cells is split using per-bin aggregates,
and its cells are routed by joining them to the split. The cells of a small node are grouped so that one
task can build the whole subtree. Both paths use the same split rule, so the trees do not depend on the
size cutoff between them.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    posexplode,
    row_number,
    when,
)

from forecourt.ml.trees.grid import Axes, Grid
from forecourt.ml.trees.model import LEAF
from forecourt.ml.trees.setting import TreeSetting
from forecourt.operators.joins import FIELD_BYTES, Lookup
from forecourt.storage import checkpoint

# Fraction of features sampled at each node. A node becomes a leaf if no sampled feature can split it.
# With many rare levels, the usual one third would stop so many branches early that predicted prices flatten.
FEATURE_FRACTION = 0.5

CELLS_PER_BRANCH = 4096
CELLS_PER_TASK = 50_000
DRAWS_PER_BATCH = 1 << 20

NODE_KEY = ["tree", "node"]
# The root is node 1, and the children of k are 2k and 2k + 1.
SPLIT_SCHEMA = "tree int, node bigint, axis int, code int, n_rows bigint, value double, gain double"


def fit_forest_nodes(
    samples: DataFrame, n_cells: int, grid: Grid, setting: TreeSetting, seed: int
) -> DataFrame:
    """Fit a random forest and return its node table.

    ``samples`` has ``tree``, the grid's code columns, ``n`` and ``total``, with at most ``n_cells`` rows per tree.
    """
    code_cols = grid.code_columns
    rule = _SplitRule(grid.axes, grid.code_columns, setting.max_depth, seed)
    cells = samples.withColumn("node", lit(1).cast("bigint"))
    splits = []
    bin_id = get(array(*code_cols), col("axis"))
    goes_right = when(
        col("axis") < grid.axes.n_ordered, bin_id > col("code")
    ).otherwise(bin_id == col("code"))
    next_node = coalesce(2 * col("node") + goes_right.cast("int"), col("node"))
    while n_cells > CELLS_PER_BRANCH:
        cells = checkpoint(cells)
        large_nodes = (
            cells.groupBy(NODE_KEY)
            .count()
            .filter(col("count") > CELLS_PER_BRANCH)
            .select(NODE_KEY)
        )
        if not (n_large := large_nodes.count()):
            break
        by_axis = _lookup(large_nodes, n_large).attach_to(cells, NODE_KEY)
        by_axis = by_axis.select(
            *NODE_KEY, "n", "total", posexplode(array(*code_cols)).alias("axis", "code")
        )
        bin_stats = by_axis.groupBy(*NODE_KEY, "axis", "code").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        splits.append(
            checkpoint(
                bin_stats.groupBy(NODE_KEY).applyInArrow(
                    lambda g: rule.split_node(g), SPLIT_SCHEMA
                )
            )
        )
        routed = _lookup(
            splits[-1].select(*NODE_KEY, "axis", "code"), n_large
        ).attach_to(cells, NODE_KEY, "left")
        cells = (
            routed.filter(~col("axis").eqNullSafe(LEAF))
            .withColumn("node", next_node)
            .drop("axis", "code")
        )

    subtrees = cells.repartition(
        math.ceil(n_cells * setting.num_trees / CELLS_PER_TASK), *NODE_KEY
    ).groupBy(NODE_KEY)
    nodes = subtrees.applyInArrow(lambda g: rule.finish_branch(g), SPLIT_SCHEMA)
    for splits_df in splits:
        nodes = nodes.unionByName(splits_df)
    return _with_node_ids(nodes)


def _lookup(table: DataFrame, n_rows: int) -> Lookup:
    return Lookup(table, n_rows * (len(table.columns) + 1) * FIELD_BYTES)


def _with_node_ids(nodes: DataFrame) -> DataFrame:
    """Assign breadth-first node ids from 0 in each tree, so the k-th split has children 2k - 1 and 2k."""
    window = (
        Window.partitionBy("tree")
        .orderBy("node")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_split = col("axis") != LEAF
    right_id = (2 * count_if(is_split).over(window)).cast("int")
    return nodes.select(
        "tree",
        (row_number().over(window) - 1).alias("id"),
        when(is_split, right_id - 1).otherwise(LEAF).alias("left"),
        when(is_split, right_id).otherwise(LEAF).alias("right"),
        *("axis", "code", "n_rows", "value", "gain"),
    )


@dataclass(frozen=True)
class _SplitRule:
    """Selects the split with the largest reduction in squared error among a node's sampled features."""

    axes: Axes
    code_columns: list[str]
    max_depth: int
    seed: int

    def split_node(self, bin_stats: pa.Table) -> pa.Table:
        """Find the best split for one node from its aggregates by ``axis`` and ``code``."""
        arrays = (
            bin_stats[name].to_numpy()
            for name in ("node", "axis", "code", "n", "total")
        )
        return pa.table(self._splits(bin_stats["tree"][0].as_py(), *arrays))

    def finish_branch(self, cells: pa.Table) -> pa.Table:
        """Build the subtree rooted at one node from that node's cells."""
        tree = cells["tree"][0].as_py()
        layers = []
        n_axes = len(self.code_columns)
        node, n, total = (cells[name].to_numpy() for name in ("node", "n", "total"))
        codes = np.column_stack([cells[name].to_numpy() for name in self.code_columns])
        while len(node):
            cell, axis = np.divmod(np.arange(codes.size), n_axes)
            layers.append(
                splits := self._splits(
                    tree, node[cell], axis, codes.ravel(), n[cell], total[cell]
                )
            )
            node_idx = np.searchsorted(splits["node"], node)
            axis, code = splits["axis"][node_idx], splits["code"][node_idx]
            bin_id = codes[np.arange(len(node)), axis]
            child = 2 * node + np.where(
                axis < self.axes.n_ordered, bin_id > code, bin_id == code
            )
            node, codes, n, total = (
                values[axis != LEAF] for values in (child, codes, n, total)
            )
        return pa.table(
            {
                name: np.concatenate([splits[name] for splits in layers])
                for name in layers[0]
            }
        )

    def _splits(
        self,
        tree: int,
        node: np.ndarray,
        axis: np.ndarray,
        code: np.ndarray,
        n: np.ndarray,
        total: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Return each node's best split as ``SPLIT_SCHEMA`` columns. The input counts each row once per axis."""
        sizes = np.array(self.axes.sizes)
        n_ordered = self.axes.n_ordered
        nodes, idx = np.unique(node, return_inverse=True)
        shape = (len(nodes), len(sizes), sizes.max())
        bins, inv = np.unique(
            np.ravel_multi_index((idx, axis, code), shape), return_inverse=True
        )
        n, total, (idx, axis, code) = (
            np.bincount(inv, n),
            np.bincount(inv, total),
            np.unravel_index(bins, shape),
        )
        n_node, total_node = (
            np.bincount(idx, stat * (axis == 0)) for stat in (n, total)
        )

        # One side of a split holds the bins up to a threshold (numeric) or a single level (categorical).
        first_bin = np.searchsorted(bins, bins - code)
        n, total = (
            np.where(axis < n_ordered, x.cumsum() - (x.cumsum() - x)[first_bin], x)
            for x in (n, total)
        )
        n_rest = n_node[idx] - n
        mean = total / n
        mean_rest = (total_node[idx] - total) / np.maximum(n_rest, 1)
        is_valid = (code < sizes[axis] - 1) & (nodes[idx] < 2**self.max_depth)
        is_valid &= self._is_drawn(tree, nodes, idx, axis, code) & ~np.isclose(
            mean, mean_rest, rtol=1e-12, atol=0
        )
        gain = is_valid * n * n_rest / n_node[idx] * (mean - mean_rest) ** 2

        node_offsets = np.searchsorted(idx, np.arange(len(nodes)))
        max_gain_idx = np.flatnonzero(
            gain == np.maximum.reduceat(gain, node_offsets)[idx]
        )
        best = max_gain_idx[np.searchsorted(max_gain_idx, node_offsets)]
        return {
            "tree": np.full(len(nodes), tree, np.int32),
            "node": nodes,
            "axis": np.where(gain[best] > 0, axis[best], LEAF).astype(np.int32),
            "code": np.where(gain[best] > 0, code[best], LEAF).astype(np.int32),
            "n_rows": n_node.astype(np.int64),
            "value": total_node / n_node,
            "gain": gain[best],
        }

    def _is_drawn(
        self,
        tree: int,
        nodes: np.ndarray,
        ix: np.ndarray,
        axis: np.ndarray,
        code: np.ndarray,
    ) -> np.ndarray:
        """Return whether each bin's feature is sampled at its node, ``nodes[ix]``.

        Each node samples the features with the lowest hashes. A feature here is a slot of the feature
        vector: a numeric feature, a one-hot level indicator or the constant.
        """
        sizes, n_ordered = self.axes
        slot_offsets = np.cumsum(
            [0, *[1] * n_ordered, *(size - 1 for size in sizes[n_ordered:])]
        )
        slots = np.arange(slot_offsets[-1] + 1, dtype=np.uint64)
        kth = math.ceil(FEATURE_FRACTION * len(slots)) - 1
        seeds = _splitmix64(
            _splitmix64(nodes.astype(np.uint64) + (tree << 32)) + self.seed % 2**64
        )
        batches = np.array_split(
            seeds, math.ceil(len(seeds) * len(slots) / DRAWS_PER_BATCH)
        )
        cutoffs = [
            np.partition(_splitmix64(batch[:, None] + slots), kth).take(kth, axis=1)
            for batch in batches
        ]
        slot = slots[slot_offsets[axis] + code * (axis >= n_ordered)]
        return _splitmix64(seeds[ix] + slot) <= np.concatenate(cutoffs)[ix]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with SplitMix64."""
    values = (values + 1) * 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
