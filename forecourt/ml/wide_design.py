"""Linear algebra over numeric columns and an unbounded number of one-hot encoded levels.

The cardinality of a column such as mileage grows with the table, so neither the covariance matrix
nor even a single feature vector fits in one process. The features are split in two:

* the *head* is a small set of terms: the numeric columns and each column's most frequent levels;
* the *tail* is all other levels. A tail vector is stored as a DataFrame with one row per level.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, concat, count, expr, lit, when
from pyspark.sql.types import ArrayType

from forecourt.functions.columns import column, literal_array, map_lookup, quoted
from forecourt.ml.features import Features, Term
from forecourt.ml.moments import Moments, collect_moments
from forecourt.operators.frequencies import Frequencies, count_levels
from forecourt.operators.joins import FIELD_BYTES, Lookup
from forecourt.session import create_local_df
from forecourt.storage import OwnFolders, checkpoint, materialise_to_storage

LEVEL_KEY = ["column_name", "level"]


@dataclass(frozen=True)
class TailVectors:
    """``width`` tail vectors, stored as a DataFrame of ``column_name``, ``level`` and an ``entries`` array."""

    table: DataFrame
    width: int

    def combined(self, weights: np.ndarray) -> "TailVectors":
        """Return one linear combination of these vectors per column of ``weights``."""
        sums = (
            " + ".join(f"{w!r}D * entries[{i}]" for i, w in enumerate(row))
            for row in weights.T.tolist()
        )
        return TailVectors(
            self.table.withColumn("entries", expr(f"array({', '.join(sums)})")),
            weights.shape[1],
        )

    def followed_by(self, other: "TailVectors") -> "TailVectors":
        """Return these vectors with those of ``other`` appended."""
        joined_df = self.table.join(
            other.table.withColumnRenamed("entries", "more"), LEVEL_KEY
        )
        entries = concat("entries", "more").alias("entries")
        return TailVectors(
            joined_df.select(*LEVEL_KEY, entries), self.width + other.width
        )

    def stored(self, folders: OwnFolders) -> "TailVectors":
        """Materialise the vectors to truncate their lineage, replacing earlier copies in ``folders``."""
        return replace(self, table=materialise_to_storage(self.table, folders))

    def gram(self) -> np.ndarray:
        """Compute the Gram matrix of pairwise dot products."""
        indices = range(self.width)
        sums = (
            f"sum(entries[{min(i, j)}] * entries[{max(i, j)}])"
            for i in indices
            for j in indices
        )
        return np.reshape(
            self.table.selectExpr(f"array({', '.join(sums)})").first()[0],
            (self.width, self.width),
        )

    def extremes(self) -> np.ndarray:
        """Return each vector's entry with the largest absolute value."""
        agg_exprs = (
            f"max_by(entries[{i}], abs(entries[{i}]))" for i in range(self.width)
        )
        return np.array(self.table.selectExpr(*agg_exprs).first())


@dataclass(frozen=True)
class Projection:
    """A projection of rows onto ``width`` vectors over all features.

    A categorical column's entries are a literal map keyed by level, or a lookup table if it has a tail.
    """

    width: int
    numeric: dict[str, list[float]]
    categorical: dict[str, dict[str, list[float]] | Lookup]

    def apply(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Add each row's dot products with the leading vectors as ``output_cols``; surplus columns are 0."""
        entry_cols = [f"_entries_{i}" for i in range(len(self.categorical))]
        for alias, (name, entries) in zip(
            entry_cols, self.categorical.items(), strict=True
        ):
            if isinstance(entries, Lookup):
                df = entries.attach_to(df, [name], "left").withColumnRenamed(
                    "_entries", alias
                )
            else:
                key_type = df.schema[name].dataType.simpleString()
                df = df.withColumn(
                    alias, map_lookup(column(name), entries, "array<double>", key_type)
                )
        products = dict.fromkeys(output_cols, lit(0.0))
        for i, output_col in enumerate(output_cols[: self.width]):
            terms = [
                f"{weights[i]!r}D * {quoted(name)}"
                for name, weights in self.numeric.items()
            ]
            products[output_col] = expr(
                " + ".join(
                    [*terms, *(f"zeroifnull({alias}[{i}])" for alias in entry_cols)]
                )
            )
        return df.withColumns(products).drop(*entry_cols)


class WideDesign:
    """A design matrix of distinct feature rows and their counts, with features split into head and tail.

    The input is scanned once. Each categorical column's rarest level has no indicator, and the
    ``head_levels`` most frequent of the rest go in the head. ``weight`` names a frequency weight column.
    """

    def __init__(
        self,
        df: DataFrame,
        features: Features,
        head_levels: int,
        weight: str | None = None,
    ):
        self.features = features
        n_rows = F.sum(column(weight)) if weight else count("*")
        self.patterns = checkpoint(
            df.groupBy(*map(column, features.columns)).agg(n_rows.alias("_n"))
        )
        means = (
            f"zeroifnull(sum(_n * double({quoted(name)})) / sum(_n))"
            for name in features.numeric
        )
        self.n_rows, *self.centre = self.patterns.selectExpr(
            "zeroifnull(sum(_n))", *means
        ).first()
        self.counts = Frequencies.count(
            self.patterns, features.categorical, n_rows=F.sum("_n")
        )

        n_slots = {
            name: max(n_levels - 1, 0)
            for name, n_levels in self.counts.n_levels.items()
        }
        self.n_features = len(features.numeric) + sum(n_slots.values())
        self.tail_columns = [
            name for name in features.categorical if n_slots[name] > head_levels
        ]

        groups = self._divide_levels(n_slots, head_levels)
        tails = [group for group in groups if group.role == "tail"]
        frequent_terms = sorted(
            Term(group.column_name, group.level)
            for group in groups
            if group.role == "head"
        )
        self.head = (*map(Term, features.numeric), *frequent_terms)
        self.rarest = {
            group.column_name: group.level for group in groups if group.role == "rarest"
        }
        self.tail_variance = sum(tail.variance for tail in tails)
        # Upper bound on the variance along any unit vector in the tail.
        self.tail_bound = sum(tail.most_rows / (self.n_rows - 1) for tail in tails)

    def projection(self, head: np.ndarray, tail: TailVectors | None) -> Projection:
        """Build a projection from the columns of ``head`` and the corresponding ``tail`` vectors."""
        entries = dict(zip(self.head, head.tolist(), strict=True))
        categorical = {
            name: {
                level: entries[Term(name, level)] for level in self._head_levels(name)
            }
            for name in self.features.categorical
        }
        if tail:
            categorical |= {
                name: self._lookup(name, categorical[name], tail)
                for name in self.tail_columns
            }
        return Projection(
            head.shape[1],
            {name: entries[Term(name)] for name in self.features.numeric},
            categorical,
        )

    def moments(self, directions: TailVectors | None = None) -> Moments:
        """Compute the moments of the head terms, followed by the rows' projections onto any tail ``directions``."""
        patterns, scores = self.patterns, []
        if directions:
            scores = [f"_along_{i}" for i in range(directions.width)]
            patterns = self.projection(
                np.zeros((len(self.head), len(scores))), directions
            ).apply(patterns, scores)
        centred = {
            f"_centred_{i}": column(name) - self.centre[i]
            for i, name in enumerate(self.features.numeric)
        }
        head_only = {}
        for name in self.features.categorical:
            levels = literal_array(self._head_levels(name), "string").cast(
                ArrayType(patterns.schema[name].dataType)
            )
            head_only[name] = when(array_contains(levels, column(name)), column(name))

        moment_features = Features((*centred, *scores), self.features.categorical)
        moments = collect_moments(
            patterns.withColumns(centred | head_only), moment_features, weight="_n"
        ).pooled()
        ordered = moments.take(
            [*map(Term, centred), *self.head[len(centred) :], *map(Term, scores)]
        )
        mean = ordered.mean + np.pad(
            self.centre, (0, len(ordered.mean) - len(self.centre))
        )
        return replace(ordered, terms=(*self.head, *map(Term, scores)), mean=mean)

    def tail_covariance(self, projection: Projection, means: np.ndarray) -> TailVectors:
        """Compute each tail indicator's covariance with the ``projection`` scores, given their ``means``."""
        scores = [f"_score_{i}" for i in range(len(means))]
        sums = (
            f"sum(_n * ({score} - {mean!r}D)) / {self.n_rows - 1}D"
            for score, mean in zip(scores, means.tolist(), strict=True)
        )
        per_level_df = count_levels(
            projection.apply(self.patterns, scores),
            self.tail_columns,
            entries=expr(f"array({', '.join(sums)})"),
        )
        excluded = {
            name: [self.rarest[name], *self._head_levels(name)]
            for name in self.tail_columns
        }
        in_tail = ~array_contains(
            map_lookup(col("column_name"), excluded, "array<string>"), col("level")
        )
        return TailVectors(
            per_level_df.filter(in_tail).select(*LEVEL_KEY, "entries"), len(means)
        )

    def _divide_levels(self, n_slots: dict[str, int], head_levels: int) -> list[Row]:
        """Collect one summary row for each head level, each column's rarest level and each column's tail."""
        role = (
            when(
                col("level_index") == map_lookup(col("column_name"), n_slots, "int"),
                "rarest",
            )
            .when(col("level_index") < head_levels, "head")
            .otherwise("tail")
        )
        variance = expr(
            f"n_rows * (1 - n_rows / {self.n_rows}) / {max(self.n_rows - 1, 1)}"
        )
        return (
            self.counts.ranked()
            .withColumn("role", role)
            .groupBy(
                "column_name", "role", expr("IF(role = 'tail', NULL, level) AS level")
            )
            .agg(F.sum(variance).alias("variance"), F.max("n_rows").alias("most_rows"))
            .collect()
        )

    def _head_levels(self, name: str) -> list[str]:
        return [
            term.level
            for term in self.head
            if term.column == name and term.level is not None
        ]

    def _lookup(
        self, name: str, head: dict[str, list[float]], tail: TailVectors
    ) -> Lookup:
        """Build a lookup of one column's head and tail entries, with the join key cast to the column's type."""
        head_df = create_local_df(
            self.patterns.sparkSession,
            head.items(),
            "level string, entries array<double>",
        )
        table = head_df.union(
            tail.table.filter(col("column_name") == name).select("level", "entries")
        ).select(
            col("level").try_cast(self.patterns.schema[name].dataType).alias(name),
            col("entries").alias("_entries"),
        )
        return Lookup(
            table,
            self.counts.n_bytes[name]
            + self.counts.n_levels[name] * tail.width * FIELD_BYTES,
        )
