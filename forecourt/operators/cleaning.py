"""Converting types, and finding, dropping and filling missing cells."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    IntegralType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from forecourt.functions.columns import column, explode_metrics
from forecourt.functions.missing import finite_or_null, is_missing
from forecourt.functions.parsing import parse_number_lenient
from forecourt.operators.joins import Lookup
from forecourt.storage import checkpoint


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns in ``schema`` to their declared types. Values that fail to cast become null."""
    return df.withColumns({field.name: _try_cast_column(df, field) for field in schema})


def count_cast_failures(df: DataFrame, schema: StructType) -> DataFrame:
    """Count each non-empty ``raw_value`` that ``cast_columns`` would turn into null, per column."""
    failed_values = {}
    for field in schema:
        if not isinstance(field.dataType, StringType):
            raw_value = column(field.name).cast("string")
            failed_values[field.name] = {
                "raw_value": when(_try_cast_column(df, field).isNull(), raw_value)
            }
    failures_df = df.select(explode_metrics(failed_values)).filter(
        col("raw_value") != ""
    )
    return failures_df.groupBy("column_name", "raw_value").agg(
        count("*").alias("n_rows")
    )


def flag_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a ``<column>_missing`` flag for each column, and ``n_missing``, the row's missing value count."""
    flags = {f"{name}_missing": is_missing(df.schema[name]) for name in columns}
    return df.withColumns(flags).withColumn(
        "n_missing", sum(column(flag).cast("int") for flag in flags)
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``columns``."""
    for name in columns:
        df = df.filter(~is_missing(df.schema[name]))
    return df


def require_complete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a lazy assertion that fails the job on a missing value in ``columns``, without an extra pass."""
    for name in columns:
        df = df.filter(
            assert_true(
                ~is_missing(df.schema[name]), f"{name} has a missing cell"
            ).isNull()
        )
    return df


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per ``key`` with ``columns``, assuming rows that share a key are exact duplicates.

    Partial aggregation removes duplicates before the shuffle, however many there are.
    """
    return df.select(*map(column, [key, *columns])).distinct()


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each numeric column's count of finite values, their mean (0 if none) and its fill value."""
    metrics = {}
    for name in columns:
        field = df.schema[name]
        metrics[name] = {
            "n_values": count(finite_or_null(field)),
            "mean": zeroifnull(avg(finite_or_null(field)).cast("double")),
            "fill_value": zeroifnull(_fill_value(field).cast("double")),
        }
    return df.select(explode_metrics(metrics))


@dataclass(frozen=True)
class MeanFill:
    """A mean imputer for numeric columns, fitted on one DataFrame and applicable to any other."""

    values: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MeanFill":
        """Fit each column's mean, truncated for integer columns and 0 for columns with no values."""
        return cls.fit_and_count(df, columns)[0]

    @classmethod
    def fit_and_count(
        cls, df: DataFrame, columns: Sequence[str]
    ) -> tuple["MeanFill", int]:
        """Fit the means and count the rows in a single pass."""
        mean_exprs = (zeroifnull(_fill_value(df.schema[name])) for name in columns)
        n_rows, *means = df.agg(count("*"), *mean_exprs).first()
        return cls(dict(zip(columns, means, strict=True))), n_rows

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute missing values, preserving column types."""
        return df.withColumns(
            {
                name: _filled(df.schema[name], lit(value))
                for name, value in self.values.items()
            }
        )

    def apply_where(
        self, df: DataFrame, name: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Return the imputed rows whose column ``name`` satisfies ``predicate``.

        Stored values and the fill value are tested separately so that predicate pushdown can skip files.
        """
        missing = is_missing(df.schema[name])
        return self.apply(
            df.filter(
                missing & predicate(lit(self.values[name]))
                | ~missing & predicate(column(name))
            )
        )


@dataclass(frozen=True)
class AuditedFill:
    """Filled rows, with missing cells per column as counted before and after."""

    rows: DataFrame
    n_rows: int
    missing_before: dict[str, int]
    missing_after: dict[str, int]


def fill_and_audit(
    df: DataFrame,
    columns: Sequence[str],
    before: Sequence[str] = (),
    after: Sequence[str] = (),
) -> AuditedFill:
    """Impute ``columns`` with their means, and raise if any of them still has missing values.

    Missing values are counted in ``columns`` and in any extra columns listed in ``before`` and ``after``.
    The initial counts are computed in the same pass as the means.
    """
    means = [zeroifnull(_fill_value(df.schema[name])) for name in columns]
    n_rows, missing_before, *values = df.agg(
        count("*"), _missing_counts(df, [*before, *columns]), *means
    ).first()
    filled_df = MeanFill(dict(zip(columns, values, strict=True))).apply(df)
    missing_after = (
        filled_df.agg(_missing_counts(filled_df, [*after, *columns]))
        .first()[0]
        .asDict()
    )
    if incomplete_cols := [name for name in columns if missing_after[name]]:
        raise ValueError(f"Filling left gaps in {', '.join(incomplete_cols)}")
    return AuditedFill(filled_df, n_rows, missing_before.asDict(), missing_after)


def fill_by_group(df: DataFrame, group: str, columns: Sequence[str]) -> DataFrame:
    """Impute missing values with the group mean and flag them in ``<column>_filled``.

    A group with no values falls back to the global mean. Most rows are complete and bypass the
    join, and the lookup contains only groups with missing values.
    """
    fields = [df.schema[name] for name in columns]
    flagged = df.withColumns(
        {f"{field.name}_filled": is_missing(field) for field in fields}
    )
    has_missing = lit(False)
    agg_exprs = []
    for i, field in enumerate(fields):
        has_missing |= is_missing(field)
        value = finite_or_null(field).cast("double")
        agg_exprs += [F.sum(value).alias(f"_sum_{i}"), count(value).alias(f"_n_{i}")]
    group_stats = checkpoint(
        df.groupBy(column(group)).agg(
            bool_or(has_missing).alias("_has_gap"), *agg_exprs
        )
    )

    indices = range(len(fields))
    means = group_stats.filter("_has_gap").select(
        column(group),
        *(try_divide(f"_sum_{i}", f"_n_{i}").alias(f"_mean_{i}") for i in indices),
    )
    global_means = group_stats.agg(
        *(try_divide(F.sum(f"_sum_{i}"), F.sum(f"_n_{i}")) for i in indices)
    ).first()
    fills = {
        field.name: _filled(field, coalesce(f"_mean_{i}", lit(global_means[i] or 0.0)))
        for i, field in enumerate(fields)
    }
    imputed = (
        Lookup.measure(means)
        .attach_to(flagged.filter(has_missing), [group], match_nulls=True)
        .withColumns(fills)
    )
    return flagged.filter(~has_missing).union(
        imputed.select(*map(column, flagged.columns))
    )


def _try_cast_column(df: DataFrame, target: StructField) -> Column:
    source_col = column(target.name)
    is_string = isinstance(df.select(source_col).schema[0].dataType, StringType)
    if is_string and isinstance(target.dataType, NumericType):
        return parse_number_lenient(source_col, target.dataType)
    return source_col.try_cast(target.dataType)


def _fill_value(field: StructField) -> Column:
    return avg(finite_or_null(field)).cast(
        "bigint" if isinstance(field.dataType, IntegralType) else "double"
    )


def _filled(field: StructField, value: Column) -> Column:
    return when(is_missing(field), value.cast(field.dataType)).otherwise(
        column(field.name)
    )


def _missing_counts(df: DataFrame, columns: Sequence[str]) -> Column:
    return struct(
        *(
            count_if(is_missing(df.schema[name])).alias(name)
            for name in dict.fromkeys(columns)
        )
    )
