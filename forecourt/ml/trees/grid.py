"""Feature binning: each row maps to one cell of a grid whose size is bounded regardless of row count."""

import math
from bisect import bisect_left
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, when

from forecourt.functions.columns import column, index_of
from forecourt.ml.features import Features, Term
from forecourt.operators.frequencies import Frequencies


class Axes(NamedTuple):
    """The number of bins per feature. The first ``n_ordered`` features are numeric, the rest categorical."""

    sizes: tuple[int, ...]
    n_ordered: int


@dataclass(frozen=True)
class Grid:
    """Bin definitions: ascending numeric thresholds, and categorical levels by descending frequency."""

    thresholds: dict[str, list[float]]
    levels: dict[str, list[str]]

    @classmethod
    def overlay(cls, grids: Collection["Grid"]) -> "Grid":
        """Merge the thresholds of ``grids``, which must have the same features and levels, into one grid."""
        first = next(iter(grids))
        cuts = {
            name: sorted({cut for grid in grids for cut in grid.thresholds[name]})
            for name in first.thresholds
        }
        return cls(cuts, first.levels)

    @property
    def columns(self) -> list[str]:
        """The feature names, in axis order."""
        return [*self.thresholds, *self.levels]

    @property
    def code_columns(self) -> list[str]:
        """The names of the bin index columns added by ``locate``, one per axis."""
        return [f"_code_{axis}" for axis in range(len(self.columns))]

    @property
    def axes(self) -> Axes:
        """The number of bins on each axis."""
        n_bins = [len(cuts) + 1 for cuts in self.thresholds.values()]
        return Axes(
            (*n_bins, *(max(len(levels), 1) for levels in self.levels.values())),
            len(n_bins),
        )

    @property
    def n_cells(self) -> int:
        """The total number of cells, including empty ones."""
        return math.prod(self.axes.sizes)

    def splits(self) -> dict[tuple[int, int], tuple[Term, float]]:
        """Map each (axis, bin) split to its term and threshold. Rows at or below the threshold go left."""
        by_axis = [
            [(Term(name), cut) for cut in cuts]
            for name, cuts in self.thresholds.items()
        ]
        by_axis += [
            [(Term(name, level), 0.5) for level in levels[:-1]]
            for name, levels in self.levels.items()
        ]
        return {
            (axis, code): split
            for axis, splits in enumerate(by_axis)
            for code, split in enumerate(splits)
        }

    def locate(self, df: DataFrame) -> DataFrame:
        """Bin the features into ``code_columns``. A null numeric value or an unknown level gets a null code."""
        codes = dict(zip(self.columns, self.code_columns, strict=True))
        to_bin = {name: cuts for name, cuts in self.thresholds.items() if cuts}
        if to_bin:
            # Bucketizer upper bounds are exclusive, whereas the thresholds are inclusive.
            edges = [
                [-math.inf, *(math.nextafter(x, math.inf) for x in cuts), math.inf]
                for cuts in to_bin.values()
            ]
            binner = Bucketizer(
                splitsArray=edges,
                inputCols=list(to_bin),
                outputCols=[codes[name] for name in to_bin],
            )
            df = binner.transform(df)
        numeric = {
            name: col(codes[name]) if name in to_bin else lit(0)
            for name in self.thresholds
        }
        categorical = {
            name: index_of(column(name), levels) for name, levels in self.levels.items()
        }
        return df.withColumns(
            {
                codes[name]: code.cast("int")
                for name, code in (numeric | categorical).items()
            }
        )

    def bins_of(self, fine_grid: "Grid", name: str) -> list[int]:
        """Map each bin of a numeric feature in ``fine_grid`` to the bin of this grid that contains it."""
        return [
            bisect_left(self.thresholds[name], upper)
            for upper in [*fine_grid.thresholds[name], math.inf]
        ]

    def all_cells(self, spark: SparkSession) -> DataFrame:
        """Return one row of ``code_columns`` for every cell in the grid."""
        sizes = self.axes.sizes
        return spark.range(self.n_cells).selectExpr(
            *(
                f"int(id div {math.prod(sizes[:axis])} % {sizes[axis]}) AS {name}"
                for axis, name in enumerate(self.code_columns)
            )
        )


def count_features(
    df: DataFrame, features: Features, is_training: Column
) -> Frequencies:
    """Count value frequencies in one pass: numeric features over training rows, categorical over all rows."""
    if len(features.columns) < len(features.numeric) + len(features.categorical):
        raise ValueError("A tree's feature is either numeric or categorical, not both")
    masked_cols = {
        name: when(col("_training"), column(name)) for name in features.numeric
    }
    return Frequencies.count(
        df.withColumn("_training", is_training).withColumns(masked_cols),
        features.columns,
    )


def fit_grids(
    counts: Frequencies, features: Features, bin_counts: Collection[int]
) -> dict[int, Grid]:
    """Fit one grid for each of the ``bin_counts``, without using labels.

    A numeric feature is binned at its exact quantiles, or gets one bin per value if its cardinality allows.
    """
    low_cardinality = [
        name for name in features.numeric if counts.n_levels[name] <= max(bin_counts)
    ]
    level_rows = _collect_levels_by_frequency(
        counts, [*low_cardinality, *features.categorical]
    )
    levels = {
        name: [row.level for row in level_rows[name]] for name in features.categorical
    }
    quantiles = counts.quantiles(bin_counts)

    def get_thresholds(name: str, n_bins: int) -> list[float]:
        if counts.n_levels[name] <= n_bins:
            upper_bounds = {row.value for row in level_rows[name]}
        else:
            upper_bounds = {value for value, _ in quantiles[name, n_bins]}
        return sorted(upper_bounds)[:-1]

    return {
        bins: Grid(
            {name: get_thresholds(name, bins) for name in features.numeric}, levels
        )
        for bins in bin_counts
    }


def _collect_levels_by_frequency(
    counts: Frequencies, columns: list[str]
) -> dict[str, list[Row]]:
    """Collect all levels of ``columns`` to the driver, most frequent first. The model has to hold them anyway."""
    rows = counts.table.filter(col("column_name").isin(columns)).collect()
    rows.sort(key=lambda row: (-row.n_rows, row.level))
    return {name: [row for row in rows if row.column_name == name] for name in columns}
