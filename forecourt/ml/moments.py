"""Sufficient statistics for linear models: counts, means and co-moments.

One aggregation computes the moments of every fold. Moments of disjoint row sets can be merged, so any
number of models can be fitted and scored on held-out folds without rescanning the data.

Pairs of level indicators are stored as sparse co-occurrence counts, so memory grows with the number of
levels and observed combinations rather than quadratically in the number of levels.
"""

from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import combinations, combinations_with_replacement, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, forall, lit

from forecourt.functions.columns import column
from forecourt.functions.missing import is_finite, require_finite
from forecourt.ml.features import Features, Term, has_known_levels

# A standard deviation this small relative to the mean is rounding error from merging partial means,
# and is treated as zero.
NEGLIGIBLE_SPREAD = 1e-13


@dataclass(frozen=True)
class Moments:
    """The row count, term means and centred cross-product sums of a set of rows.

    ``scatter`` holds those sums for every term against each numeric term. Each row of ``pairs`` holds two
    indicator indices and a co-occurrence count. Both orderings are stored, and a pair may appear more than once.
    """

    terms: tuple[Term, ...]
    n: int
    mean: np.ndarray
    scatter: np.ndarray
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((0, 3), np.int64))

    @classmethod
    def empty(cls, terms: Sequence[Term]) -> "Moments":
        """Return the moments of an empty dataset."""
        n_numeric = sum(term.level is None for term in terms)
        return cls(
            tuple(terms), 0, np.zeros(len(terms)), np.zeros((len(terms), n_numeric))
        )

    @cached_property
    def is_numeric(self) -> np.ndarray:
        """A mask that is true for numeric terms and false for indicators."""
        return np.array([term.level is None for term in self.terms], bool)

    @cached_property
    def variances(self) -> np.ndarray:
        """The population variance of each term, exactly zero for constant terms."""
        variances = self.mean * (1 - self.mean)
        variances[self.is_numeric] = np.diag(self.scatter[self.is_numeric]) / max(
            self.n, 1
        )
        return variances * (variances > (NEGLIGIBLE_SPREAD * self.mean) ** 2)

    def __add__(self, other: "Moments") -> "Moments":
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        delta = other.mean - self.mean
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta[self.is_numeric]) * (self.n * other.n / n)
        )
        return Moments(
            self.terms,
            n,
            self.mean + delta * (other.n / n),
            scatter,
            np.vstack([self.pairs, other.pairs]),
        )

    def take(self, terms: Sequence[Term]) -> "Moments":
        """Return the moments of a subset of the terms, in the given order."""
        term_index = {term: i for i, term in enumerate(self.terms)}
        indices = np.array([term_index[term] for term in terms], np.int64)
        pairs = np.column_stack(
            [self._places_among(indices)[self.pairs[:, :2]], self.pairs[:, 2]]
        )
        scatter = self.scatter[np.ix_(indices, self._scatter_columns(indices))]
        return Moments(
            tuple(terms),
            self.n,
            self.mean[indices],
            scatter,
            pairs[(pairs >= 0).all(axis=1)],
        )

    def covariance(
        self, sample: bool = False, columns: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the population or sample covariance matrix, or selected ``columns``. Constant terms get zeros."""
        indices = np.arange(len(self.terms)) if columns is None else columns
        proportions = self.mean * ~self.is_numeric
        positions = self._places_among(indices)
        sums = np.outer(proportions, -self.n * proportions[indices])
        sums[indices, positions[indices]] += self.n * proportions[indices]
        first, second, pair_counts = self.pairs[positions[self.pairs[:, 1]] >= 0].T
        np.add.at(sums, (first, positions[second]), pair_counts)
        sums[self.is_numeric] = self.scatter[indices].T
        sums[:, self.is_numeric[indices]] = self.scatter[
            :, self._scatter_columns(indices)
        ]
        non_constant = self.variances > 0
        return (
            sums
            * np.outer(non_constant, non_constant[indices])
            / max(self.n - sample, 1)
        )

    def covariance_times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by the columns of ``vectors`` without materialising it."""
        non_constant = (self.variances > 0)[:, None]
        proportions = self.mean * ~self.is_numeric
        numeric = (vectors * non_constant)[self.is_numeric]
        levels = vectors * non_constant * ~self.is_numeric[:, None]
        sums = self.scatter @ numeric + self.n * proportions[:, None] * (
            levels - proportions @ levels
        )
        sums[self.is_numeric] += self.scatter.T @ levels
        first, second, pair_counts = self.pairs.T
        for total, vector in zip(sums.T, levels.T):
            total += np.bincount(first, pair_counts * vector[second], len(total))
        return sums * non_constant / max(self.n, 1)

    def level_counts(self, col_name: str) -> dict[str, int]:
        """Return the row count for each observed level of a categorical column."""
        return {
            term.level: round(proportion * self.n)
            for term, proportion in zip(self.terms, self.mean, strict=True)
            if term.column == col_name and term.level is not None and proportion > 0
        }

    def has_seen(self, columns: Sequence[str]) -> Column:
        """Return a predicate for rows whose levels in all ``columns`` were observed in the summarised data."""
        return has_known_levels({name: self.level_counts(name) for name in columns})

    def _places_among(self, indices: np.ndarray) -> np.ndarray:
        positions = np.full(len(self.terms), -1)
        positions[indices] = np.arange(len(indices))
        return positions

    def _scatter_columns(self, indices: np.ndarray) -> np.ndarray:
        return (np.cumsum(self.is_numeric) - 1)[indices[self.is_numeric[indices]]]


@dataclass(frozen=True)
class GroupedMoments:
    """Per-group moments over a shared list of terms, with levels ordered by descending frequency."""

    terms: tuple[Term, ...]
    groups: dict[Hashable, Moments]

    def __getitem__(self, group: Hashable) -> Moments:
        return self.groups.get(group) or Moments.empty(self.terms)

    def pooled(self, groups: Iterable[Hashable] | None = None) -> Moments:
        """Merge the moments of the given groups, or of all groups by default."""
        return sum(
            (self[group] for group in (self.groups if groups is None else groups)),
            Moments.empty(self.terms),
        )

    def predictors(self, features: Features) -> list[Term]:
        """Return the model terms for ``features``, dropping each column's rarest level as the reference level."""
        selected = [Term(name) for name in features.numeric]
        for name in features.categorical:
            selected += [
                term
                for term in self.terms
                if term.column == name and term.level is not None
            ][:-1]
        return selected


def collect_moments(
    df: DataFrame,
    features: Features,
    by: Column | None = None,
    weight: str | None = None,
    variances: Mapping[str, str] | None = None,
) -> GroupedMoments:
    """Compute the moments of the numeric columns and all level indicators, grouped ``by`` a low-cardinality key.

    Indicators are never materialised. Spark aggregates the numeric columns per pair of levels, and the
    indicator moments are derived from those groups. Numeric values must be finite; a null level sets no
    indicator.

    For pre-aggregated input, ``weight`` names the row count column, and ``variances`` maps each column of
    means to the column holding its population variances. Weighted sums lose precision when a column's
    mean is millions of times its standard deviation, so centre such columns first.
    """
    groups = _collect_groups(
        df, features, lit(True) if by is None else by, weight, variances or {}
    )
    terms, codes = tuple(map(Term, features.numeric)), np.empty(
        (len(groups), len(features.categorical)), np.int64
    )
    for i, name in enumerate(features.categorical):
        levels, level_counts = groups[f"c{i}"].to_pylist(), Counter()
        for level, count in zip(levels, groups["n"].to_pylist()):
            level_counts[level] += count
        sorted_levels = sorted(
            level_counts.keys() - {None},
            key=lambda level: (-level_counts[level], level),
        )
        positions = {
            level: position
            for position, level in enumerate(sorted_levels, start=len(terms))
        }
        codes[:, i] = [positions.get(level, -1) for level in levels]
        terms += tuple(Term(name, level) for level in sorted_levels)

    indices_by_key: dict[Hashable, list[int]] = {}
    for i, key in enumerate(groups["part"].to_pylist()):
        indices_by_key.setdefault(key, []).append(i)
    return GroupedMoments(
        terms,
        {
            key: _assemble_moments(groups.take(idx), codes[idx], terms)
            for key, idx in indices_by_key.items()
        },
    )


def vector_moments(df: DataFrame, col_name: str, size: int) -> Moments:
    """Compute the moments of an array column's elements, using only arrays of exactly ``size`` finite values.

    Each task accumulates a cross-product matrix for its partition, and Spark sums the matrices element-wise.
    """
    vectors_df = df.select(column(col_name).alias("vector")).filter(
        F.size("vector") == size
    )
    first_row = vectors_df.filter(forall("vector", is_finite)).first()
    terms = tuple(Term(f"{col_name}[{i}]") for i in range(size))
    if first_row is None:
        return Moments.empty(terms)
    # Shift by one of the rows so a large common offset does not cause catastrophic cancellation in the variances.
    offset = np.array(first_row.vector, dtype=np.float64)

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        products = np.zeros((size + 1, size + 1))
        for batch in batches:
            block = (
                batch["vector"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, size)
                - offset
            )
            block = np.pad(
                block[np.isfinite(block).all(axis=1)],
                [(0, 0), (1, 0)],
                constant_values=1,
            )
            products += block.T @ block
        yield pa.record_batch(
            {"entry": np.arange(products.size), "product": products.ravel()}
        )

    sums_df = (
        vectors_df.mapInArrow(sum_products, "entry bigint, product double")
        .groupBy("entry")
        .agg(F.sum("product"))
    )
    products = (
        sums_df.toArrow().sort_by("entry")[1].to_numpy().reshape(size + 1, size + 1)
    )
    n, totals = products[0, 0], products[0, 1:]
    return Moments(
        terms,
        int(n),
        offset + totals / n,
        products[1:, 1:] - np.outer(totals, totals) / n,
    )


def _collect_groups(
    df: DataFrame,
    features: Features,
    group_key: Column,
    weight: str | None,
    variances: Mapping[str, str],
) -> pa.Table:
    """Aggregate the count, means and upper triangle of the scatter matrix per group key and pair of levels."""
    numeric_cols = {
        f"x{i}": require_finite(name) for i, name in enumerate(features.numeric)
    }
    level_cols = {f"c{i}": column(name) for i, name in enumerate(features.categorical)}
    var_cols = {
        f"vx{features.numeric.index(name)}": column(variance)
        for name, variance in variances.items()
    }
    inputs = {
        "part": group_key,
        "w": column(weight) if weight else lit(1),
        **numeric_cols,
        **level_cols,
        **var_cols,
    }

    def scatter_sql(a: str, b: str) -> str:
        if not weight:
            return f"covar_pop({a}, {b}) * sum(w)"
        between = f"sum(w * {a} * {b}) - sum(w * {a}) * sum(w * {b}) / sum(w)"
        within = f"sum(w * v{a})" if a == b and f"v{a}" in var_cols else "0"
        return (
            f"IF(min({a}) < max({a}) AND min({b}) < max({b}), {between}, 0) + {within}"
        )

    mean_exprs = ", ".join(f"sum(w * {alias}) / sum(w)" for alias in numeric_cols)
    scatter_exprs = ", ".join(
        scatter_sql(*pair) for pair in combinations_with_replacement(numeric_cols, 2)
    )
    col_pairs = list(combinations(level_cols, 2)) or [level_cols]
    return (
        df.select(*inputs.values())
        .toDF(*inputs)
        .groupingSets(
            [["part", *col_pair] for col_pair in col_pairs], "part", *level_cols
        )
        .agg(
            *map(
                expr,
                [
                    "sum(w) AS n",
                    f"array({mean_exprs}) AS means",
                    f"array({scatter_exprs}) AS scatter",
                ],
            )
        )
        .withColumns({alias: col(alias).cast("string") for alias in level_cols})
        .toArrow()
    )


def _assemble_moments(
    groups: pa.Table, codes: np.ndarray, terms: tuple[Term, ...]
) -> Moments:
    """Build moments from grouping-set aggregates that count each row once per pair of categorical columns.

    ``codes`` holds the term index of each group's level in each column, or -1 if it has none.
    """
    n_categorical = codes.shape[1]
    sets_per_row = max(n_categorical * (n_categorical - 1) // 2, 1)
    sets_per_level = max(n_categorical - 1, 1)

    counts = groups["n"].to_numpy()
    means, upper_triangles = (
        np.stack(groups[name].to_numpy()).astype(np.float64)
        for name in ("means", "scatter")
    )
    n = int(counts.sum()) // sets_per_row
    n_numeric = means.shape[1]
    grand_mean = np.average(means, axis=0, weights=counts)
    weighted_deviations = (means - grand_mean) * counts[:, None]
    within = np.zeros((n_numeric, n_numeric))
    within[np.triu_indices(n_numeric)] = upper_triangles.sum(axis=0)

    group_idx, _ = np.nonzero(codes >= 0)
    mean = (
        np.bincount(codes[codes >= 0], counts[group_idx], len(terms))
        / sets_per_level
        / n
    )
    mean[:n_numeric] = grand_mean
    scatter = np.zeros((len(terms), n_numeric))
    scatter[:n_numeric] = (
        within + np.triu(within, 1).T + weighted_deviations.T @ (means - grand_mean)
    ) / sets_per_row
    np.add.at(
        scatter, codes[codes >= 0], weighted_deviations[group_idx] / sets_per_level
    )
    pair_blocks = [
        np.column_stack([codes[:, col_pair], counts])
        for col_pair in permutations(range(n_categorical), 2)
    ]
    pairs = np.array(pair_blocks, np.int64).reshape(-1, 3)
    return Moments(terms, n, mean, scatter, pairs[(pairs >= 0).all(axis=1)])
