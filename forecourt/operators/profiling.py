"""Column-level data profiling. Each operator scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    skewness,
    spark_partition_id,
    sqrt,
    stddev,
    struct,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType, StringType, StructField

from forecourt.functions.columns import column, explode_metrics
from forecourt.functions.missing import finite_or_null, is_missing
from forecourt.functions.statistics import (
    HLL_BITS,
    approx_distinct,
    hash_or_null,
    is_non_constant,
)
from forecourt.operators.frequencies import Frequencies
from forecourt.session import create_local_df

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Keeps the quartile rank error within 0.01%, with a 2x safety margin.
KLL_SIZE = 65535

# Sketches are large, so this bounds how many of them one task has to merge.
MERGE_GROUPS = 1024


def describe_schema(df: DataFrame) -> DataFrame:
    """Return each column's name, 1-based ordinal, data type and declared nullability."""
    return create_local_df(
        df.sparkSession,
        [
            (field.name, ordinal, field.dataType.simpleString(), field.nullable)
            for ordinal, field in enumerate(df.schema, start=1)
        ],
        "column_name string, ordinal int, data_type string, nullable boolean",
    )


def audit_schema(df: DataFrame) -> DataFrame:
    """Return the ``describe_schema`` output plus a ``has_nulls`` flag. NaN and empty strings do not count as null."""
    metrics = {
        field.name: {
            "ordinal": lit(ordinal),
            "data_type": lit(field.dataType.simpleString()),
            "nullable": lit(field.nullable),
            "has_nulls": count(column(field.name)) < count("*"),
        }
        for ordinal, field in enumerate(df.schema, start=1)
    }
    return df.select(explode_metrics(metrics))


def profile(df: DataFrame) -> DataFrame:
    """Return the schema, counts, moments, quartiles and range of every numeric and string column.

    ``n_values`` and the statistics exclude nulls and non-finite numbers. Distinct counts and
    quartiles come from sketches, which are merged in two stages so that the final task does not
    receive one from every scan task.
    """
    fields = [
        field
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    ]
    merged_df = _merge_profiles(_partial_profiles(df, fields))
    squared_deviations = aggregate(
        "parts",
        lit(0.0),
        lambda acc, part: acc
        + part.n * (part.variance + (part.mean - col("mean")) ** 2),
    )
    sum_of_squares = squared_deviations * (col("min_value") < col("max_value")).cast(
        "double"
    )
    schema_df = describe_schema(df).filter(
        col("column_name").isin([field.name for field in fields])
    )
    # Both sides have one row per column. The left join keeps every column in the result when the input is empty.
    return schema_df.join(broadcast(merged_df), "column_name", "left").select(
        *schema_df.columns,
        *(
            zeroifnull(name).alias(name)
            for name in ("n_missing", "n_values", "approx_distinct")
        ),
        "mean",
        when(col("n_values") > 1, sqrt(sum_of_squares / (col("n_values") - 1))).alias(
            "stddev"
        ),
        "min_value",
        *(
            when(
                col("mean").isNotNull(),
                kll_sketch_get_quantile_double("quantiles", lit(rank)),
            ).alias(name)
            for name, rank in QUARTILES.items()
        ),
        "max_value",
        "min_text",
        "max_text",
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate the number of distinct non-null values in each column."""
    estimates = {
        name: {"approx_distinct": approx_distinct(column(name))} for name in df.columns
    }
    return df.select(explode_metrics(estimates))


def describe(
    df: DataFrame, columns: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Compute exact ``metrics`` over the finite values of each numeric column.

    Supported metrics are ``n_values``, ``gap_share``, ``mean``, ``stddev`` (sample), ``skewness``
    (population), ``min_value`` and ``max_value``. Undefined metrics are null.
    """
    metrics_by_column = {}
    for name in columns:
        value = finite_or_null(df.schema[name])
        supported_metrics = {
            "n_values": count(value),
            "gap_share": try_divide(count("*") - count(value), count("*")),
            "mean": avg(value).cast("double"),
            "stddev": stddev(value) * is_non_constant(value).cast("double"),
            "skewness": when(is_non_constant(value), skewness(value)),
            "min_value": F.min(value),
            "max_value": F.max(value),
        }
        metrics_by_column[name] = {
            metric: supported_metrics[metric] for metric in metrics
        }
    return df.select(explode_metrics(metrics_by_column))


def exact_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact median and count of each numeric column's finite values.

    Uses value counts because Spark's ``percentile`` collects all distinct values in a single task.
    """
    finite_df = df.select(
        *(finite_or_null(df.schema[name]).alias(name) for name in columns)
    )
    counts = Frequencies.count(finite_df, columns)
    return create_local_df(
        df.sparkSession,
        [
            (name, counts.n_rows[name], median)
            for name, median in counts.medians().items()
        ],
        "column_name string, n_values bigint, median double",
    )


def compare_profiles(
    base_df: DataFrame, other_df: DataFrame, columns: Sequence[str], other_name: str
) -> DataFrame:
    """Compare numeric columns by missing rate, mean and stddev. ``shift`` is the mean difference in base stddevs."""
    metrics = ["gap_share", "mean", "stddev"]
    sides = {"base": base_df, other_name: other_df}
    left_df, right_df = (
        describe(df, columns, metrics).toDF(
            "column_name", *(f"{side}_{metric}" for metric in metrics)
        )
        for side, df in sides.items()
    )
    shift = try_divide(col(f"{other_name}_mean") - col("base_mean"), col("base_stddev"))
    return left_df.join(right_df, "column_name").select(
        "column_name",
        *(f"{side}_{metric}" for metric in metrics for side in sides),
        shift.alias("shift"),
    )


def profile_groups(
    df: DataFrame, group_col: str, value_col: str, distinct_col: str
) -> DataFrame:
    """Return each group's row count, ``value_col`` mean and quartiles, and approximate ``distinct_col`` cardinality.

    Only sketches are shuffled, and they are merged in two stages, so a very large group costs
    little more than a small one regardless of the number of scan tasks.
    """
    field = df.schema[value_col]
    inputs_df = df.select(
        column(group_col).alias("key"),
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        finite_or_null(field).cast("double").alias("value"),
        hash_or_null(column(distinct_col)).alias("hashed"),
    )
    partials_df = inputs_df.groupBy("key", "merge_group").agg(
        count("*").alias("n_rows"),
        count("value").alias("n_values"),
        F.sum("value").alias("total"),
        kll_sketch_agg_double("value", KLL_SIZE).alias("quantiles"),
        hll_sketch_agg("hashed", HLL_BITS).alias("distinct"),
    )
    merged_df = partials_df.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_values", "total")),
        kll_merge_agg_double("quantiles", KLL_SIZE).alias("quantiles"),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("approx_distinct"),
    )
    sketch = when(col("n_values") > 0, col("quantiles"))
    mean = try_divide("total", "n_values").alias("mean")
    quartiles = (
        kll_sketch_get_quantile_double(sketch, lit(rank))
        .try_cast(field.dataType)
        .alias(name)
        for name, rank in QUARTILES.items()
    )
    return merged_df.select(
        col("key").alias(group_col),
        "n_rows",
        "n_values",
        mean,
        *quartiles,
        "approx_distinct",
    )


def audit_constant_columns(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return non-missing and distinct counts per group and column, flagging constant or empty ones as ``droppable``.

    Pre-aggregating by group and value reduces skew by spreading a large group across its distinct values.
    """
    cleaned_df = df.select(
        column(group_col),
        *(
            when(~is_missing(df.schema[name]), column(name)).alias(name)
            for name in columns
        ),
    )
    counts_df = cleaned_df.groupingSets(
        [[column(group_col), column(name)] for name in columns],
        column(group_col),
        *map(column, columns),
    ).agg(count("*").alias("_n"))
    metrics = {
        name: {
            "n_values": F.sum(when(column(name).isNotNull(), col("_n")).otherwise(0)),
            "n_distinct": count(column(name)),
        }
        for name in columns
    }
    metrics_df = counts_df.groupBy(column(group_col)).agg(explode_metrics(metrics))
    return metrics_df.withColumn("droppable", col("n_distinct") <= 1)


def _partial_profiles(df: DataFrame, fields: Sequence[StructField]) -> DataFrame:
    """Compute mergeable partial aggregates for each column and group of input partitions."""
    # Sketch aggregates evaluate their arguments in interpreted mode, so project them first to use codegen.
    inputs = {"merge_group": spark_partition_id() % MERGE_GROUPS}
    metrics = {}
    null_double, null_string, null_sketch = (
        lit(None).cast(dtype) for dtype in ("double", "string", "binary")
    )
    for i, field in enumerate(fields):
        value_col = f"value_{i}"
        hash_col = f"hash_{i}"
        missing_col = f"missing_{i}"
        is_numeric = isinstance(field.dataType, NumericType)
        value = finite_or_null(field)
        inputs[value_col] = value.cast("double") if is_numeric else value
        inputs[hash_col] = hash_or_null(value)
        inputs[missing_col] = when(is_missing(field), True)
        metrics[field.name] = {
            "n_missing": count(missing_col),
            "n": count(hash_col),
            "distinct": hll_sketch_agg(hash_col, HLL_BITS),
            "quantiles": (
                kll_sketch_agg_double(value_col, KLL_SIZE)
                if is_numeric
                else null_sketch
            ),
            "mean": avg(value_col) if is_numeric else null_double,
            "variance": var_pop(value_col) if is_numeric else null_double,
            "min_value": F.min(value_col) if is_numeric else null_double,
            "max_value": F.max(value_col) if is_numeric else null_double,
            "min_text": null_string if is_numeric else F.min(value_col),
            "max_text": null_string if is_numeric else F.max(value_col),
        }
    return (
        df.select(*inputs.values())
        .toDF(*inputs)
        .groupBy("merge_group")
        .agg(explode_metrics(metrics))
    )


def _merge_profiles(partials_df: DataFrame) -> DataFrame:
    """Merge partial profiles into one row per column. ``parts`` holds the moments of up to ``MERGE_GROUPS`` groups."""
    return partials_df.groupBy("column_name").agg(
        F.sum("n_missing").alias("n_missing"),
        F.sum("n").alias("n_values"),
        hll_sketch_estimate(hll_union_agg("distinct")).alias("approx_distinct"),
        try_divide(F.sum(col("n") * col("mean")), F.sum("n")).alias("mean"),
        collect_list(when(col("n") > 0, struct("n", "mean", "variance"))).alias(
            "parts"
        ),
        kll_merge_agg_double("quantiles", KLL_SIZE).alias("quantiles"),
        *(F.min(name).alias(name) for name in ("min_value", "min_text")),
        *(F.max(name).alias(name) for name in ("max_value", "max_text")),
    )
