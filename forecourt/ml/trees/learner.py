"""Training and cross-validation of tree models on per-cell aggregates.

A cell is one combination of feature bins. Squared-error splits depend only on each cell's row count
and mean label, so single and boosted trees are trained on count-weighted cells and match those trained
on the raw rows. A forest needs a bootstrap sample per tree. The samples are also aggregated by cell,
once for all settings and folds, so no fit has to scan the raw rows.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from threading import Semaphore

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, expr, lit, xxhash64

from forecourt.functions.columns import literal_array
from forecourt.functions.missing import require_finite
from forecourt.functions.packing import pack_codes
from forecourt.functions.splitting import Split
from forecourt.ml.features import Features
from forecourt.ml.trees.bootstrap import (
    draw_bootstrap_samples,
    explode_samples,
    sample_columns,
)
from forecourt.ml.trees.forest import fit_forest_nodes
from forecourt.ml.trees.grid import Grid, count_features, fit_grids
from forecourt.ml.trees.model import NODE_SCHEMA, TreeModel
from forecourt.ml.trees.setting import TreeSetting
from forecourt.ml.trees.sparkml import grown_nodes
from forecourt.ml.tuning import FoldScore, Search, TuningResult
from forecourt.session import heap_bytes, create_local_df, map_concurrently
from forecourt.storage import checkpoint, temporary_copy

# Spark ML stores one value per feature for each example, plus about this many values of overhead.
VALUES_PER_EXAMPLE = 40
VALUES_PER_PARTITION = 20_000_000
MIN_PARTITIONS, MAX_PARTITIONS = 2, 1 << 17

CELL_AGGREGATES = {"n": "count(*)", "total": "sum(_y)", "squares": "sum(_y * _y)"}

# Duplicate rows are sampled in chunks of at most this size. The first chunk stays in the partition where
# the rows were counted; the others can go to any partition.
LONGEST_RUN = 512
ROWS_PER_SAMPLING_TASK = 2_000_000

# Spark ML holds trees in driver memory during training. Forests stay on the executors.
HEAP_PER_FIT = 512 << 20


class TreeLearner:
    """Fits tree models that predict ``label``, on the training rows of ``split`` or on all rows if it is None.

    ``settings`` declares up front which settings will be fitted. Features must not be null. Test rows
    only affect the list of categorical levels, and models do not depend on how the input is partitioned.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        label: str,
        settings: Sequence[TreeSetting],
        split: Split | None = None,
        seed: int = 12345,
    ):
        for setting in settings:
            setting.check()
        self.spark, self.seed = df.sparkSession, seed
        self._room_in_heap = Semaphore(max(1, heap_bytes(self.spark) // HEAP_PER_FIT))
        self.folds = split.folds if split else range(1)
        counts = count_features(
            df, features, split.is_training() if split else lit(True)
        )
        self.grids = fit_grids(
            counts, features, sorted({setting.max_bins for setting in settings})
        )
        self.finest = Grid.overlay(self.grids.values())
        self._codes = self.finest.code_columns

        numeric_cols = {name: require_finite(name) for name in features.numeric}
        fold_and_label = {
            "_fold": split.training_fold() if split else lit(0),
            "_y": require_finite(label),
        }
        encoded = self.finest.locate(df.withColumns(fold_and_label | numeric_cols))
        binned = encoded.select("_fold", *self._codes, "_y")
        forests = [setting for setting in settings if setting.kind == "forest"]
        self._n_samples = max((forest.num_trees for forest in forests), default=0)
        self._forest_grids = {
            forest.max_bins: self.grids[forest.max_bins] for forest in forests
        }
        if forests and Grid.overlay(self._forest_grids.values()) == self.finest:
            # Samples and cell aggregates use the same grid, so one pass computes both without a temporary copy.
            self._samples = self._sampled(binned)
            cells = checkpoint(
                self._samples.select("_fold", *self._codes, *CELL_AGGREGATES)
            )
        else:
            with temporary_copy(binned) if forests else nullcontext(binned) as binned:
                cells = checkpoint(
                    binned.groupBy("_fold", *self._codes).agg(*_cell_aggregates())
                )
                self._samples = self._sampled(binned) if forests else None
        # Filter after the checkpoint so that predicate pushdown does not hash every key a second time.
        self.cells = cells.filter(col("_fold").isNotNull())
        sizes = self.cells.groupBy("_fold").agg(F.sum("n"), count("*")).collect()
        self._fold_sizes = {fold: n for fold, n, _ in sizes}
        self._n_cells = sum(n_cells for *_, n_cells in sizes)

    def tune(self, settings: Sequence[TreeSetting]) -> TuningResult:
        """Cross-validate the settings, and refit the best on all training rows."""
        search = self.search(settings)
        return TuningResult(search, self.fit(search.best))

    def search(self, settings: Sequence[TreeSetting]) -> Search:
        """Compute each setting's mean RMSE across the folds."""
        return Search.from_folds(settings, self.score_folds(settings, self.folds))

    def fit(self, setting: TreeSetting) -> TreeModel:
        """Fit a model with the given setting on all training rows."""
        with self._grown(setting, None) as model:
            return model.checkpointed()

    def score_folds(
        self, settings: Sequence[TreeSetting], folds: Sequence[int]
    ) -> list[FoldScore]:
        """Evaluate each setting on each of the ``folds``, fitting on the remaining training rows."""
        results = map_concurrently(
            self.spark, lambda trial: self.score(*trial), self.trials(settings, folds)
        )
        scores_by_key = {score[:2]: score for scores in results for score in scores}
        return [scores_by_key[setting, fold] for setting in settings for fold in folds]

    @staticmethod
    def trials(
        settings: Sequence[TreeSetting], folds: Sequence[int]
    ) -> list[tuple[list[TreeSetting], int]]:
        """List the fits a search needs: one per fold and family of settings that differ only in model size."""
        families: dict[TreeSetting, list[TreeSetting]] = {}
        for setting in settings:
            families.setdefault(setting.family, []).append(setting)
        return [(family, fold) for family in families.values() for fold in folds]

    def score(self, family: Sequence[TreeSetting], fold: int) -> list[FoldScore]:
        """Evaluate a family of settings on one fold by fitting the largest, deepest model and truncating it."""
        n_val = self._fold_sizes.get(fold, 0)
        n_train, errors = sum(self._fold_sizes.values()) - n_val, [None] * len(family)
        if n_train and n_val:
            max_sizes = {
                name: max(getattr(setting, name) for setting in family)
                for name in ("max_depth", "num_trees")
            }
            with self._grown(family[0]._replace(**max_sizes), fold) as model:
                val_cells = self._merged(
                    self.cells.filter(col("_fold") == fold), model.grid
                )
                errors = model.errors(
                    val_cells, min(self._n_cells, model.grid.n_cells), family
                )
        return [
            FoldScore(setting, fold, n_train, n_val, rmse)
            for setting, rmse in zip(family, errors, strict=True)
        ]

    def fingerprint(self) -> int:
        """Return a hash of the training data and seed that is independent of row order and partitioning."""
        rounded = (col(name).cast("float") for name in ("total", "squares"))
        cell_hash = xxhash64("_fold", *self._codes, "n", *rounded)
        return self.cells.agg(xxhash64(bit_xor(cell_hash), lit(self.seed))).first()[0]

    @contextmanager
    def _grown(self, setting: TreeSetting, val_fold: int | None) -> Iterator[TreeModel]:
        grid = self.grids[setting.max_bins]
        folds = [fold for fold in self._fold_sizes if fold != val_fold]
        if not folds:
            yield TreeModel(setting, grid, create_local_df(self.spark, [], NODE_SCHEMA))
            return
        n_cells = min(self._n_cells, grid.n_cells)
        if setting.kind == "forest":
            samples = self._samples_of(setting, folds)
            yield TreeModel(
                setting,
                grid,
                fit_forest_nodes(samples, n_cells, grid, setting, self.seed),
            )
            return
        cells = self._merged(self.cells.filter(col("_fold").isin(folds)), grid)
        weighted = cells.selectExpr(*self._codes, "total / n AS label", "n AS weight")
        examples = self._dealt(weighted, n_cells, self._codes)
        with self._room_in_heap, grown_nodes(
            examples, grid, setting, self.seed
        ) as nodes:
            yield TreeModel(setting, grid, nodes)

    def _sampled(self, df: DataFrame) -> DataFrame:
        """Draw each tree's bootstrap sample from the binned rows, aggregated by fold and cell.

        Only the forests' bins are used, so that other settings do not affect the sampling.
        """
        keys = ["_fold", *self._codes]
        grid = Grid.overlay(self._forest_grids.values())
        # Filtering on the fold would hash every key again. Instead, test rows get a null label and a zero count.
        label = {"_y": expr("_y * int(_fold IS NOT NULL)")}
        packed, unpacked = pack_codes(
            dict(zip(keys, [len(self.folds), *grid.axes.sizes], strict=True))
        )
        grouped = (
            df.withColumns(self._codes_in(grid, self.finest) | label)
            .withColumns(packed)
            .groupBy(*packed, "_y")
        )
        counts = grouped.agg(count("_fold").alias("n")).filter(col("n") > 0)
        return self._drawn(counts.withColumns(unpacked), keys)

    def _drawn(self, counts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Draw bootstrap samples from row counts ``n`` grouped by ``keys`` and label.

        Large groups are split into chunks, and only the chunks after the first are reshuffled for sampling.
        """

        def sample(chunks: DataFrame, *extra_keys: str) -> DataFrame:
            sized = chunks.withColumn("n", expr(f"least(n - before, {LONGEST_RUN})"))
            return draw_bootstrap_samples(
                sized,
                keys,
                self._n_samples,
                self.seed,
                *_cell_aggregates(),
                apart=extra_keys,
            )

        tags = {
            "_long_y": expr(f"IF(n > {LONGEST_RUN}, _y, 0)"),
            "_long_n": expr(f"IF(n > {LONGEST_RUN}, n, 0)"),
        }
        first = checkpoint(
            sample(counts.withColumns(tags | {"before": lit(0).cast("bigint")}), *tags)
        )
        if not (n_rows := first.agg(F.sum("_long_n")).first()[0]):
            return first.drop(*tags)
        offsets_sql = (
            f"explode(sequence({LONGEST_RUN}, _long_n - 1, {LONGEST_RUN})) AS before"
        )
        remaining = first.filter("_long_n > 0").selectExpr(
            *keys, "_long_y AS _y", "_long_n AS n", offsets_sql
        )
        repartitioned = remaining.repartition(
            n_rows // ROWS_PER_SAMPLING_TASK + MIN_PARTITIONS, *keys, "_y", "before"
        )
        sums = (
            expr(f"sum({name}) AS {name}")
            for name in [*CELL_AGGREGATES, *sample_columns(self._n_samples)]
        )
        return checkpoint(
            first.drop(*tags)
            .unionByName(sample(repartitioned))
            .groupBy(*keys)
            .agg(*sums)
        )

    def _samples_of(self, forest: TreeSetting, folds: Sequence[int]) -> DataFrame:
        """Return each tree's bootstrap sample from ``folds``, aggregated to the cells of the forest's grid."""
        if (
            forest.num_trees > self._n_samples
            or forest.max_bins not in self._forest_grids
        ):
            raise ValueError(
                "A forest has to be among the settings that the tree learner is made with"
            )
        codes = self._codes_in(
            self.grids[forest.max_bins], Grid.overlay(self._forest_grids.values())
        )
        sums = (
            expr(f"sum({name}) AS {name}") for name in sample_columns(forest.num_trees)
        )
        cells = (
            self._samples.filter(col("_fold").isin(folds))
            .withColumns(codes)
            .groupBy(self._codes)
            .agg(*sums)
        )
        return cells.select(*self._codes, explode_samples(forest.num_trees)).filter(
            col("n") > 0
        )

    def _dealt(
        self, examples: DataFrame, n_examples: int, by: Sequence[Column | str]
    ) -> DataFrame:
        """Repartition and sort deterministically, because random sampling depends on partitioning and row order."""
        n_values = n_examples * (
            VALUES_PER_EXAMPLE + sum(map(len, self.finest.levels.values()))
        )
        n_partitions = min(
            max(math.ceil(n_values / VALUES_PER_PARTITION), MIN_PARTITIONS),
            MAX_PARTITIONS,
        )
        return examples.repartition(n_partitions, *by).sortWithinPartitions(*by)

    def _codes_in(self, grid: Grid, fine_grid: Grid) -> dict[str, Column]:
        """Build expressions that map the bin codes of ``fine_grid`` to those of the coarser ``grid``."""
        bin_mappings = (
            literal_array(grid.bins_of(fine_grid, name), "int")
            for name in grid.thresholds
        )
        numeric = {
            code: mapping[col(code)] for code, mapping in zip(self._codes, bin_mappings)
        }
        return {code: numeric.get(code, col(code)) for code in self._codes}

    def _merged(self, cells: DataFrame, grid: Grid) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n", "total", "squares"))
        return (
            cells.withColumns(self._codes_in(grid, self.finest))
            .groupBy(self._codes)
            .agg(*sums)
        )


def _cell_aggregates() -> list[Column]:
    return [expr(sql).alias(name) for name, sql in CELL_AGGREGATES.items()]
