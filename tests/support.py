"""Test helpers for comparing Spark results with DuckDB results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def run_sql(source: str, sql: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in the ``source`` directory registered as views."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, source: str, sql: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the query result, ignoring row order."""
    assert_tables_equal(df.toArrow(), run_sql(source, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    for found, wanted in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert all(map(_values_match, found, wanted)), f"{found} is not {wanted}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def simulate_executor_loss(spark: SparkSession) -> None:
    """Simulate losing an executor by dropping its cached blocks and shuffle output."""
    spark.catalog.clearCache()
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def _sorted_rows(table: pa.Table) -> list[tuple]:
    float_mask = [pa.types.is_float64(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) for value, is_float in zip(row, float_mask) if not is_float
        ]
        return exact_values, [
            f"{value:.5g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
