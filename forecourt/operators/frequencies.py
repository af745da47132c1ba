"""Single-pass value counts for multiple columns, and exact order statistics derived from them."""

from bisect import bisect_left, bisect_right
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, product
from statistics import fmean

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when
from pyspark.sql.types import NumericType

from forecourt.functions.columns import column, map_lookup
from forecourt.operators.joins import estimate_row_bytes
from forecourt.operators.ordering import with_running_totals
from forecourt.storage import checkpoint

# Up to this many levels, one window partition per column is faster than range partitioning.
LEVELS_PER_TASK = 500_000


def count_levels(df: DataFrame, columns: Sequence[str], **figures: Column) -> DataFrame:
    """Return value counts, with one row per column and distinct non-null value.

    Each row holds ``column_name``, the value as a string (``level``) and as a double (``value``, null
    if non-numeric), ``n_rows`` and any extra aggregates in ``figures``. An aggregate named ``n_rows``
    overrides the default row count.
    """
    cols = {name: column(name) for name in columns}
    numeric_cols = [
        col
        for name, col in cols.items()
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    figures = {"n_rows": F.count("*"), **figures}
    grouped = df.groupingSets([[col] for col in cols.values()], *cols.values())
    counts_df = grouped.agg(
        *(agg_expr.alias(f"_{name}") for name, agg_expr in figures.items())
    )
    return counts_df.select(
        coalesce(*(when(col.isNotNull(), name) for name, col in cols.items())).alias(
            "column_name"
        ),
        coalesce(*(col.cast("string") for col in cols.values())).alias("level"),
        coalesce(*(col.cast("double") for col in numeric_cols or [lit(None)])).alias(
            "value"
        ),
        *(F.col(f"_{name}").alias(name) for name in figures),
    ).filter(F.col("column_name").isNotNull())


@dataclass(frozen=True)
class Frequencies:
    """The checkpointed result of ``count_levels``, with each column's cardinality, row count and size in bytes."""

    table: DataFrame
    n_levels: dict[str, int]
    n_rows: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def count(
        cls, df: DataFrame, columns: Sequence[str], **figures: Column
    ) -> "Frequencies":
        """Count the values of ``columns`` in one pass over ``df``."""
        table = checkpoint(count_levels(df, columns, **figures))
        sizes_df = table.groupBy("column_name").agg(
            F.count("*"), F.sum("n_rows"), F.sum(estimate_row_bytes(table))
        )
        sizes = dict.fromkeys(columns, (0, 0, 0)) | {
            name: size for name, *size in sizes_df.collect()
        }
        return cls(
            table, *({name: size[i] for name, size in sizes.items()} for i in range(3))
        )

    @property
    def is_small(self) -> bool:
        """Whether each column's levels can be sorted in a single task."""
        return max(self.n_levels.values()) <= LEVELS_PER_TASK

    def ranked(self) -> DataFrame:
        """Add a zero-based ``level_index`` per column, ordered by descending frequency, then lexicographically."""
        order = [-F.col("n_rows"), F.col("level")]
        ranked_df = self._running_total("level_index", order, lit(1), self.n_levels)
        return ranked_df.withColumn(
            "level_index", (F.col("level_index") - 1).cast("int")
        )

    def quantiles(
        self, bin_counts: Collection[int]
    ) -> dict[tuple[str, int], list[tuple[float, float]]]:
        """Return the upper boundaries of each numeric column's equal-frequency bins, keyed by (column, bin count).

        Each boundary is the pair of values just below and just above it, which are usually equal.
        Columns with no values are omitted.
        """
        cumulative_df = self._running_total(
            "stop", [F.col("value"), F.col("level")], F.col("n_rows"), self.n_rows
        )
        spans_df = cumulative_df.filter(F.col("value").isNotNull()).withColumns(
            {
                "start": expr("stop - n_rows"),
                "n": map_lookup(F.col("column_name"), self.n_rows, "bigint"),
            }
        )
        touches_boundary = " OR ".join(
            f"stop * {n_bins} div n * n >= start * {n_bins}" for n_bins in bin_counts
        )
        boundary_spans_df = spans_df.filter(touches_boundary).select(
            "column_name", "start", "stop", "value"
        )
        spans_by_column: dict[str, list] = {}
        for name, *span in sorted(boundary_spans_df.collect()):
            spans_by_column.setdefault(name, []).append(span)

        bounds = {}
        for (name, spans), n_bins in product(spans_by_column.items(), bin_counts):
            starts, stops, values = zip(*spans, strict=True)
            ranks = (
                Fraction(i * self.n_rows[name], n_bins) for i in range(1, n_bins + 1)
            )
            bounds[name, n_bins] = [
                (values[bisect_left(stops, r)], values[bisect_right(starts, r) - 1])
                for r in ranks
            ]
        return bounds

    def medians(self) -> dict[str, float | None]:
        """Return each numeric column's exact median, or None if it has no values."""
        bounds = self.quantiles([2])
        return {
            name: fmean(bounds[name, 2][0]) if (name, 2) in bounds else None
            for name in self.n_rows
        }

    def _running_total(
        self, name: str, order: list[Column], weight: Column, totals: dict[str, int]
    ) -> DataFrame:
        """Add a per-column running total of ``weight`` sorted by ``order``; ``totals`` holds each column's sum."""
        group_key = F.col("column_name")
        if self.is_small:
            window = (
                Window.partitionBy(group_key)
                .orderBy(*order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            return self.table.withColumn(name, F.sum(weight).over(window))
        names = sorted(totals)
        offsets = dict(
            zip(
                names,
                accumulate((totals[col_name] for col_name in names[:-1]), initial=0),
                strict=True,
            )
        )
        running_df = with_running_totals(
            self.table, {name: [group_key, *order]}, sum(self.n_levels.values()), weight
        )
        return running_df.withColumn(
            name, F.col(name) - map_lookup(group_key, offsets, "bigint")
        )
