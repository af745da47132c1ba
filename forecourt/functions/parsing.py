"""Parse numbers from strings, returning null for malformed input instead of failing the job.

Spark's casts accept exponents, ``NaN`` and suffixes such as ``1.6f``, so the text is matched
against an explicit pattern before it is cast.
"""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index, trim, when
from pyspark.sql.types import DataType, IntegralType

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?[0-9]++(?:\.[0-9]++)?\z"


def parse_number_lenient(text: Column, data_type: DataType) -> Column:
    """Parse a number, trimming spaces and truncating fractions for integer types. Return null if invalid."""
    trimmed = trim(text)
    digits = (
        substring_index(trimmed, ".", 1)
        if isinstance(data_type, IntegralType)
        else trimmed
    )
    return when(trimmed.rlike(DECIMAL_PATTERN), digits.try_cast(data_type))


def parse_number_strict(text: Column, data_type: DataType) -> Column:
    """Parse a number, rejecting spaces and, for integer types, fractions. Return null if invalid."""
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return when(text.rlike(pattern), text.try_cast(data_type))
