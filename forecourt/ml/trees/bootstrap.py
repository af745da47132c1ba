"""Poisson bootstrap sampling for each tree of a random forest, aggregated by cell."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, xxhash64

# The Poisson(1) CDF scaled to the hash range: a tree samples a row at most k times if its hash is below bound k.
HASH_BOUNDS = [
    int((cdf - 0.5) * 2**64)
    for cdf in accumulate(1 / math.e / math.factorial(k) for k in range(13))
]


def sample_columns(n_trees: int) -> list[str]:
    """Return the column names for each tree's sampled row count and label sum."""
    return [f"{stat}_{tree}" for tree in range(n_trees) for stat in ("n", "total")]


def draw_bootstrap_samples(
    runs_df: DataFrame,
    keys: Sequence[str],
    n_trees: int,
    seed: int,
    *extra_aggs: Column,
    apart: Sequence[str] = (),
) -> DataFrame:
    """Draw a bootstrap sample per tree and aggregate the ``sample_columns`` by ``keys``.

    Each input row is a run of ``n`` identical rows with label ``_y``, preceded by ``before`` duplicates.
    Every row is sampled independently for each tree, using a hash of its content and its index among duplicates.
    ``extra_aggs`` are computed in the same pass and see every row once. ``apart`` lists additional grouping
    columns that do not affect the sampling.
    """
    exploded_df = runs_df.withColumn(
        "_place", expr("explode(sequence(before, before + n - 1))")
    )
    hashed_df = exploded_df.withColumn(
        "_row", xxhash64(lit(seed), *keys, "_y", "_place")
    )
    sums = (
        expr(f"sum({_poisson_count_sql(tree)}{factor})")
        for tree in range(n_trees)
        for factor in ("", " * _y")
    )
    sample_aggs = (
        total.alias(name) for total, name in zip(sums, sample_columns(n_trees))
    )
    return hashed_df.groupBy(*keys, *apart).agg(*extra_aggs, *sample_aggs)


def explode_samples(n_trees: int) -> Column:
    """Return a generator expression that unpivots the ``sample_columns`` into rows of ``tree``, ``n`` and ``total``."""
    stack_args = ", ".join(f"{tree}, n_{tree}, total_{tree}" for tree in range(n_trees))
    return expr(f"stack({n_trees}, {stack_args}) AS (tree, n, total)")


def _poisson_count_sql(tree: int) -> str:
    cases = (
        f"WHEN xxhash64(_row, {tree}) < {bound}L THEN {count}"
        for count, bound in enumerate(HASH_BOUNDS)
    )
    return f"CASE {' '.join(cases)} ELSE {len(HASH_BOUNDS)} END"
