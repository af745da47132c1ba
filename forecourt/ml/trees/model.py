"""A fitted decision tree, random forest or boosted model, stored as a DataFrame of nodes."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, inline, lit, pmod, sequence

from forecourt.functions.columns import column, literal_array
from forecourt.ml.trees.grid import Grid
from forecourt.ml.trees.setting import TreeSetting
from forecourt.operators.joins import FIELD_BYTES, Lookup
from forecourt.session import create_local_df
from forecourt.storage import checkpoint, read_json, write_json

# Node ids start at 0 (the root) within each tree. A leaf has ``LEAF`` for its children, axis and code.
NODE_SCHEMA = "tree int, id int, left int, right int, axis int, code int, n_rows bigint, value double, gain double"
LEAF = -1

CELLS_PER_TASK = 250_000
TREES_PER_TASK = 16


@dataclass(frozen=True)
class TreeModel:
    """A fitted model: a grid that bins rows into cells, and tree nodes that map each cell to a prediction."""

    setting: TreeSetting
    grid: Grid
    nodes: DataFrame

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column, which is null for rows with an unknown level.

        The trees are traversed once per cell, not once per row. Rows are then joined to their cell's
        prediction, which keeps them in the JVM and costs the same regardless of forest size.
        """
        return self._look_up(self.grid.locate(df), name).drop(*self.grid.code_columns)

    def errors(
        self, df: DataFrame, n_cells: int, settings: Sequence[TreeSetting]
    ) -> list[float]:
        """Compute the RMSE of the model truncated to each setting's tree count and depth.

        ``df`` holds the evaluation cells: bin codes and the label aggregates ``n``, ``total`` and ``squares``.
        """
        sql = "sqrt(greatest(sum(squares - 2 * part_{0} * total + n * part_{0} * part_{0}), 0) / sum(n))"
        return list(
            self._predict_cells(df, n_cells, settings)
            .selectExpr(*map(sql.format, range(len(settings))))
            .first()
        )

    def partial_dependence(self, df: DataFrame, count: str | None = None) -> DataFrame:
        """Compute the mean prediction over ``df`` with each numeric ``feature`` set to each of its bins in turn.

        A bin covers the interval (``above``, ``up_to``], and ``n_rows`` is its observed row count.
        The other features keep their values, so their effect is held fixed.

        For input already aggregated by this grid's cells, pass the code columns and name the ``count`` column.
        """
        code_cols = self.grid.code_columns
        bins = [
            {"axis": axis, "bin": code, "feature": name, "above": lower, "up_to": upper}
            for axis, (name, cuts) in enumerate(self.grid.thresholds.items())
            for code, (lower, upper) in enumerate(pairwise([None, *cuts, None]))
        ]
        bins_array = literal_array(
            bins,
            "struct<axis int, bin int, feature string, above double, up_to double>",
        )
        binned, n_rows = (
            (df, F.sum(column(count)))
            if count
            else (self.grid.locate(df), F.count("*"))
        )
        perturbed = (
            checkpoint(binned.groupBy(code_cols).agg(n_rows.alias("count")).dropna())
            .select("*", inline(bins_array))
            .withColumn(
                "own", expr(f"IF(array({', '.join(code_cols)})[axis] = bin, count, 0)")
            )
            .withColumns(
                {
                    code: expr(f"IF(axis = {axis}, bin, {code})")
                    for axis, code in enumerate(code_cols)
                }
            )
        )
        return (
            self._look_up(perturbed, "prediction")
            .groupBy("feature", "above", "up_to")
            .agg(
                F.sum("own").alias("n_rows"),
                expr("sum(count * prediction) / sum(count) AS mean_prediction"),
            )
        )

    def readable_nodes(self) -> DataFrame:
        """Return the nodes with each split decoded to a ``feature`` and ``threshold``, both null for a leaf.

        The root is ``node`` 1, and the children of k are 2k and 2k + 1.
        """
        splits = create_local_df(
            self.nodes.sparkSession,
            [
                (*key, term.name, threshold)
                for key, (term, threshold) in self.grid.splits().items()
            ],
            "axis int, code int, feature string, threshold double",
        )
        numbered = self.nodes.groupBy("tree").applyInArrow(
            _with_node_numbers, f"{NODE_SCHEMA}, node bigint"
        )
        decoded = Lookup.measure(splits).attach_to(numbered, ["axis", "code"], "left")
        return decoded.select("tree", "node", "feature", "threshold", "n_rows", "value")

    def importances(self) -> dict[str, float]:
        """Return each feature's share of a tree's squared-error reduction, averaged over the trees."""
        gains = np.zeros((self.setting.num_trees, len(self.grid.columns)))
        for tree, axis, gain in (
            self.nodes.filter(col("axis") != LEAF)
            .groupBy("tree", "axis")
            .sum("gain")
            .collect()
        ):
            gains[tree, axis] = gain
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )
        return dict(zip(self.grid.columns, importances.tolist(), strict=True))

    def checkpointed(self) -> "TreeModel":
        """Return a copy of the model with its nodes checkpointed to the shared folder."""
        return TreeModel(self.setting, self.grid, checkpoint(self.nodes))

    def save(self, folder: str) -> None:
        """Save the model to a new folder. The metadata file is written last and acts as a commit marker."""
        self.nodes.write.parquet(f"{folder}/nodes")
        metadata = {"setting": self.setting._asdict(), "grid": asdict(self.grid)}
        write_json(self.nodes.sparkSession, f"{folder}/trees.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TreeModel":
        """Load a saved model."""
        metadata = read_json(spark, f"{folder}/trees.json")
        if metadata is None:
            raise FileNotFoundError(f"No complete model is stored in {folder}")
        nodes = spark.read.schema(NODE_SCHEMA).parquet(f"{folder}/nodes")
        return cls(TreeSetting(**metadata["setting"]), Grid(**metadata["grid"]), nodes)

    def _look_up(self, binned: DataFrame, name: str) -> DataFrame:
        """Join per-cell predictions to the rows. Scores every cell of a small grid, otherwise only non-empty ones."""
        code_cols = self.grid.code_columns
        if self.grid.n_cells <= CELLS_PER_TASK:
            cells = self.grid.all_cells(binned.sparkSession)
            n_cells = self.grid.n_cells
        else:
            cells = checkpoint(binned.select(code_cols).dropna().distinct())
            n_cells = cells.count()
        predictions = checkpoint(
            self._predict_cells(cells, n_cells, [self.setting]).withColumnRenamed(
                "part_0", name
            )
        )
        return Lookup(
            predictions, n_cells * (len(code_cols) + 2) * FIELD_BYTES
        ).attach_to(binned, code_cols, "left")

    def _predict_cells(
        self, cells: DataFrame, n_cells: int, settings: Sequence[TreeSetting]
    ) -> DataFrame:
        """Score a bounded batch of cells against a group of trees in each task, then sum the partial predictions."""
        code_cols = self.grid.code_columns
        n_ordered = self.grid.axes.n_ordered
        pred_cols = [f"part_{i}" for i in range(len(settings))]

        def predict_batch(batch: pa.Table, nodes: pa.Table) -> pa.Table:
            cell_codes = np.column_stack([batch[code].to_numpy() for code in code_cols])
            totals = np.zeros((len(settings), len(cell_codes)))
            tree_ids = nodes["tree"].to_numpy()
            for tree_id in np.unique(tree_ids):
                tree, depths = nodes.filter(tree_ids == tree_id).sort_by("id"), {
                    s.max_depth for s in settings
                }
                values = {
                    depth: _values_reached(tree, cell_codes, n_ordered, depth)
                    for depth in depths
                }
                for total, setting in zip(totals, settings):
                    total += values[setting.max_depth] * (tree_id < setting.num_trees)
            inputs = batch.drop_columns("task")
            return pa.table(
                [*inputs.columns, *totals], names=[*inputs.column_names, *pred_cols]
            )

        n_groups = math.ceil(self.setting.num_trees / TREES_PER_TASK)
        n_batches = max(math.ceil(n_cells / CELLS_PER_TASK), 1)
        n_tasks = n_groups * n_batches
        first_task = pmod(F.hash(*code_cols), lit(n_batches)) * n_groups
        cell_tasks = sequence(first_task, first_task + (n_groups - 1))
        tree_tasks = sequence(
            (col("tree") % n_groups).cast("int"), lit(n_tasks - 1), lit(n_groups)
        )
        sides = [
            df.withColumn("task", explode(tasks))
            .repartitionById(n_tasks, "task")
            .groupBy("task")
            for df, tasks in [(cells, cell_tasks), (self.nodes, tree_tasks)]
        ]
        schema = ", ".join(
            [
                cells.schema.toNullable().toDDL(),
                *(f"{name} double" for name in pred_cols),
            ]
        )
        passthrough = (
            F.max(name).alias(name) for name in cells.columns if name not in code_cols
        )
        preds = (
            (F.sum(name) / setting.n_votes).alias(name)
            for name, setting in zip(pred_cols, settings)
        )
        return (
            sides[0]
            .cogroup(sides[1])
            .applyInArrow(predict_batch, schema)
            .groupBy(code_cols)
            .agg(*passthrough, *preds)
        )


def _values_reached(
    tree: pa.Table, cells: np.ndarray, n_ordered: int, max_depth: int
) -> np.ndarray:
    """Traverse the tree for at most ``max_depth`` splits and return the value of each cell's final node."""
    left, right, axis, code, value = (
        tree[name].to_numpy() for name in ("left", "right", "axis", "code", "value")
    )
    node_ids = np.zeros(len(cells), np.int64)
    active = np.arange(len(cells))
    for _ in range(max_depth):
        active = active[axis[node_ids[active]] != LEAF]
        node = node_ids[active]
        bin_id = cells[active, axis[node]]
        goes_right = np.where(
            axis[node] < n_ordered, bin_id > code[node], bin_id == code[node]
        )
        node_ids[active] = np.where(goes_right, right[node], left[node])
    return value[node_ids]


def _with_node_numbers(tree: pa.Table) -> pa.Table:
    tree = tree.sort_by("id")
    left = tree["left"].to_numpy()
    right = tree["right"].to_numpy()
    numbers = np.ones(len(tree), np.int64)
    frontier = np.zeros(1, np.int64)
    while len(frontier := frontier[left[frontier] != LEAF]):
        numbers[left[frontier]], numbers[right[frontier]] = (
            2 * numbers[frontier],
            2 * numbers[frontier] + 1,
        )
        frontier = np.concatenate([left[frontier], right[frontier]])
    return tree.append_column("node", [numbers])
