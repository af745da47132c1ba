"""Column expressions for detecting and handling missing and non-finite values."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, raise_error, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from forecourt.functions.columns import column, quoted


def is_missing(field: StructField) -> Column:
    """Check for null, NaN, an empty string or the string "NaN". Whitespace-only strings and 0 are not missing.

    The check is specific to the column's type, so it needs no casts and is safe in ANSI mode.
    """
    col_sql = quoted(field.name)
    if isinstance(field.dataType, StringType):
        # Check the length first so that most values skip the slower regex match.
        is_nan_string = (
            f"octet_length(trim({col_sql})) = 3 AND {col_sql} RLIKE '(?i)nan'"
        )
        return expr(f"{col_sql} IS NULL OR {col_sql} = '' OR {is_nan_string}")
    if isinstance(field.dataType, FloatType | DoubleType):
        return expr(f"{col_sql} IS NULL OR isnan({col_sql})")
    return expr(f"{col_sql} IS NULL")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number.cast("double")) < float("inf")


def finite_or_null(field: StructField) -> Column:
    """Replace NaN and infinite values with null in floating-point columns. Other types are unchanged."""
    value = column(field.name)
    return (
        when(is_finite(value), value)
        if isinstance(field.dataType, FloatType | DoubleType)
        else value
    )


def require_finite(name: str) -> Column:
    """Cast the column to double, failing the job on null or non-finite values that would silently distort a fit."""
    number = column(name).cast("double")
    error = raise_error(
        f"{name} has a missing or infinite value: fill or drop those before fitting a model"
    )
    return when(is_finite(number), number).otherwise(error)


def has_levels(*names: str) -> Column:
    """Check that all the given categorical columns are non-null and non-empty, so they can be encoded."""
    return expr(
        " AND ".join(
            f"{col_sql} IS NOT NULL AND string({col_sql}) <> ''"
            for col_sql in map(quoted, names)
        )
    )
