"""Spark ML training of single and boosted trees on binned features, with the result read back as a node table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, get, greatest, lit

from forecourt.functions.columns import literal_array
from forecourt.ml.trees.grid import Grid
from forecourt.ml.trees.model import LEAF
from forecourt.ml.trees.setting import TreeSetting
from forecourt.storage import OwnFolders, shared_folder

# The features are already binned, but Spark ML finds split candidates in a sample of maxBins squared rows.
# Use the largest value whose square fits in a 32-bit int, so that rare levels are sampled too.
SPARK_ML_BINS = 46_340

# Memory budget for the split statistics that one task aggregates at a time. Several fits run concurrently.
STATISTICS_MB = 64

STORED_NODES_SCHEMA = """
    treeID int,
    nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, gain: double, leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>
    >
"""


@contextmanager
def grown_nodes(
    examples: DataFrame, grid: Grid, setting: TreeSetting, seed: int
) -> Iterator[DataFrame]:
    """Fit a Spark ML model and yield its node table, which is only valid inside the ``with`` block.

    ``examples`` has the grid's code columns, ``label`` and ``weight``.
    """
    spark, (sizes, n_ordered) = examples.sparkSession, grid.axes
    model = _build_estimator(setting, seed).fit(_with_features(examples, grid))

    # Map each feature vector slot to (axis, level). The level is None for numeric features.
    slots = [(axis, None) for axis in range(n_ordered)]
    slots += [
        (axis, level)
        for axis in range(n_ordered, len(sizes))
        for level in range(sizes[axis] - 1)
    ]
    slot = get(literal_array(slots, "array<int>"), col("split.featureIndex"))
    threshold_bin = floor(get("split.leftCategoriesOrThreshold", 0)).cast("int")
    n_rows = col("impurityStats")[0]

    # Python can only access a Spark ML model's nodes by reading the saved model files.
    temp_folders = OwnFolders(spark)
    folder = temp_folders.make(f"{shared_folder(spark)}/forecourt/trees")
    try:
        model.save(folder)
        nodes = (
            spark.read.schema(STORED_NODES_SCHEMA)
            .parquet(f"{folder}/data")
            .select("treeID", "nodeData.*")
        )
        yield nodes.select(
            col("treeID").alias("tree"),
            "id",
            col("leftChild").alias("left"),
            col("rightChild").alias("right"),
            coalesce(slot[0], lit(LEAF)).alias("axis"),
            coalesce(slot[1], threshold_bin, lit(LEAF)).alias("code"),
            n_rows.cast("bigint").alias("n_rows"),
            (
                col("prediction")
                * get(literal_array(model.treeWeights, "double"), col("treeID"))
            ).alias("value"),
            (greatest("gain", lit(0.0)) * n_rows).alias("gain"),
        )
    finally:
        temp_folders.remove_all_but(set())


def _with_features(examples: DataFrame, grid: Grid) -> DataFrame:
    """Add a sparse feature vector of bin codes and one-hot levels. A constant last slot keeps it non-empty."""
    sizes, n_ordered = grid.axes
    n_levels = {
        code: size
        for code, size in zip(grid.code_columns[n_ordered:], sizes[n_ordered:])
        if size > 1
    }
    for code, size in n_levels.items():
        examples = examples.withMetadata(
            code, {"ml_attr": {"type": "nominal", "num_vals": size}}
        )
    indicators = [f"{code}_indicators" for code in n_levels]
    if n_levels:
        examples = (
            OneHotEncoder(inputCols=list(n_levels), outputCols=indicators)
            .fit(examples)
            .transform(examples)
        )
    assembler = VectorAssembler(
        inputCols=[*grid.code_columns[:n_ordered], *indicators, "_zero"],
        outputCol="features",
    )
    # Without metadata every slot is treated as continuous, so rows that match a level always go right.
    return assembler.transform(examples.withColumn("_zero", lit(0))).withMetadata(
        "features", {}
    )


def _build_estimator(
    setting: TreeSetting, seed: int
) -> GBTRegressor | RandomForestRegressor:
    params = {
        "maxDepth": setting.max_depth,
        "maxBins": SPARK_ML_BINS,
        "maxMemoryInMB": STATISTICS_MB,
    }
    params |= {"weightCol": "weight", "seed": seed}
    if setting.kind == "boosted":
        # Halve the step size because Spark ML fits the squared-loss gradient, which is twice the residual.
        return GBTRegressor(
            maxIter=setting.num_trees, stepSize=setting.step_size / 2, **params
        )
    return RandomForestRegressor(
        numTrees=1, bootstrap=False, featureSubsetStrategy="all", **params
    )
