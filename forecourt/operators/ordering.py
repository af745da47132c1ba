"""Ranking, running totals and top-k selection without a single-partition sort of the whole table."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    from_json,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from forecourt.functions.columns import column, literal_array, quoted
from forecourt.operators.joins import Lookup

MAX_RANGES = 1 << 16
MIN_ROWS_PER_RANGE = 500
MAX_ROWS_PER_RANGE = 2_000_000
RANGES_PER_CORE = 2
SAMPLES_PER_RANGE = 16
MIN_SAMPLE = 5000

# Groups below this size are cheaper to sort than to prefilter.
MIN_ROWS_TO_PREFILTER = 100


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column], k: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, overall or ``within`` each group, with a 1-based rank in ``place``.

    Each task keeps only its local top ``k`` rows per group before the shuffle, so a heavily
    skewed group costs no more than any other.
    """
    if not within:
        df = df.orderBy(*order_by).limit(k)
    rank = row_number().over(
        Window.partitionBy(*map(column, within)).orderBy(*order_by)
    )
    return df.withColumn("place", rank).filter(col("place") <= k)


def top_k_per_group(
    df: DataFrame, group_col: str, value_col: str, key: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows by descending ``value_col`` (nulls last), then ascending ``key``.

    To avoid sorting most rows, a first pass hashes each group into ``k`` buckets by key. The bucket
    maxima come from ``k`` distinct rows, so no row below the smallest maximum can be in the top ``k``.
    """
    value = column(value_col)
    buckets_df = df.groupBy(column(group_col), pmod(xxhash64(column(key)), lit(k))).agg(
        F.max(value).alias("_best"), count("*").alias("_n")
    )
    should_prefilter = (count("_best") == k) & (F.sum("_n") >= MIN_ROWS_TO_PREFILTER)
    thresholds_df = buckets_df.groupBy(column(group_col)).agg(
        when(should_prefilter, F.min("_best")).alias("_floor")
    )
    lookup = Lookup.measure(thresholds_df.filter("_floor IS NOT NULL"))
    if lookup.is_small:
        joined_df = lookup.attach_to(df, [group_col], "left", match_nulls=True)
        df = joined_df.filter(col("_floor").isNull() | (value >= col("_floor"))).drop(
            "_floor"
        )
    return top_k_rows(
        df, [value.desc_nulls_last(), column(key).asc()], k, within=[group_col]
    )


def with_running_totals(
    df: DataFrame,
    orderings: Mapping[str, Sequence[Column]],
    n_rows: int,
    weight: Column | None = None,
) -> DataFrame:
    """Add a cumulative sum of the integer ``weight`` for each named ordering, or a row number if unweighted.

    Each ordering lists sort expressions (ascending, nulls first) that together form a unique key.
    The data is range-partitioned on that key, and each partition is summed independently and offset
    by the total of the preceding partitions. Bounds use the full key, so a skewed leading value can
    span several partitions. ``n_rows`` is only used to size the partitions and may be an estimate.

    ``repartitionByRange`` would resample on every execution. These bounds are literals in the plan,
    so the partition totals and windows stay consistent under recomputation.
    """
    weight = lit(1) if weight is None else weight
    keys = {
        name: struct(*(value.alias(f"key_{i}") for i, value in enumerate(order_by)))
        for name, order_by in orderings.items()
    }
    n_ranges = _range_count(df, n_rows)
    for name, bounds in _sample_range_bounds(df, keys, n_rows, n_ranges).items():
        df = _with_range_id(df, name, keys[name], bounds, n_ranges)

    exploded_df = df.select(
        posexplode(array(*map(column, orderings))), weight.alias("weight")
    )
    totals = {
        (i, range_id): total
        for i, range_id, total in exploded_df.groupBy("pos", "col")
        .sum("weight")
        .collect()
    }
    for i, (name, order_by) in enumerate(orderings.items()):
        range_offsets = accumulate(
            (totals.get((i, range_id)) or 0 for range_id in range(n_ranges)), initial=0
        )
        window = (
            Window.partitionBy(column(name))
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offset = get(literal_array(list(range_offsets), "bigint"), column(name))
        df = df.repartitionById(n_ranges, column(name)).withColumn(
            name, offset + F.sum(weight).over(window)
        )
    return df


def _range_count(df: DataFrame, n_rows: int) -> int:
    target_parallelism = (
        RANGES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    target_ranges = max(target_parallelism, n_rows // MAX_ROWS_PER_RANGE)
    return max(2, min(target_ranges, n_rows // MIN_ROWS_PER_RANGE, MAX_RANGES))


def _sample_range_bounds(
    df: DataFrame, keys: Mapping[str, Column], n_rows: int, n_ranges: int
) -> dict[str, Column]:
    """Return a constant array of range bounds for each sort key, evenly spaced in a bounded-size sample."""
    sample_df = df.sample(
        min(1.0, max(SAMPLES_PER_RANGE * n_ranges, MIN_SAMPLE) / max(n_rows, 1)), seed=0
    )
    sorted_df = sample_df.agg(
        *(sort_array(collect_list(key)).alias(name) for name, key in keys.items())
    )
    bounds_sql = f"to_json(transform(sequence(1, {n_ranges - 1}), cut -> get({{0}}, int(cut / {n_ranges} * size({{0}})))))"
    bounds_row = sorted_df.selectExpr(
        *(bounds_sql.format(quoted(name)) for name in keys)
    ).first()
    return {
        field.name: from_json(lit(bounds), field.dataType)
        for field, bounds in zip(sorted_df.schema, bounds_row)
    }


def _with_range_id(
    df: DataFrame, name: str, key: Column, cuts: Column, n_ranges: int
) -> DataFrame:
    """Add the range ID (number of ``cuts`` <= ``key``) by binary search. One projection per step preserves codegen."""
    df = df.withColumns({"_key": key, "_cuts": cuts, "_passed": lit(0)})
    for power in reversed(range((n_ranges - 1).bit_length())):
        condition = f"_key >= get(_cuts, _passed + {2**power - 1})"
        df = df.withColumn("_passed", expr(f"_passed + IF({condition}, {2**power}, 0)"))
    return df.drop("_key", "_cuts").withColumnRenamed("_passed", name)
