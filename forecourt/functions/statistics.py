"""Aggregate expressions that are robust to constant columns and small groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, when, xxhash64

HLL_BITS = 12


def is_non_constant(value: Column) -> Column:
    """Check whether a column has at least two distinct values.

    Variance is unreliable here: merging partial aggregates can give a constant column a tiny positive variance.
    """
    return F.min(value) < F.max(value)


def hash_or_null(value: Column) -> Column:
    """Hash a value of any type for use in a HyperLogLog sketch. Nulls stay null and are not counted."""
    return when(value.isNotNull(), xxhash64(value))


def approx_distinct(value: Column) -> Column:
    """Estimate the number of distinct non-null values, with a relative error of about 1.6%.

    Unlike ``approx_count_distinct``, the sketch stays small and nearly exact for the many
    low-cardinality groups.
    """
    return hll_sketch_estimate(hll_sketch_agg(hash_or_null(value), HLL_BITS))
