"""Feature encoding: level indexing, one-hot encoding, sparse vectors and scaling.

Spark ML's ``StringIndexer`` keeps every level in one process. Here the levels stay in a DataFrame, so
a column such as mileage, whose cardinality grows with the data, can be encoded too.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from forecourt.functions.columns import column, literal_array, explode_metrics
from forecourt.operators.frequencies import Frequencies, count_levels
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import top_k_rows
from forecourt.operators.profiling import describe
from forecourt.storage import checkpoint


@dataclass(frozen=True)
class LevelIndex:
    """A zero-based index of each column's levels, ordered by descending frequency, then lexicographically.

    ``table`` has the columns ``column_name``, ``level``, ``level_index`` and ``n_rows``.
    """

    table: DataFrame
    n_levels: dict[str, int]
    n_bytes: dict[str, int]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], weight: str | None = None
    ) -> "LevelIndex":
        """Index the non-null levels of all ``columns`` in one pass. ``weight`` names a frequency weight column."""
        counts = Frequencies.count(
            df, columns, n_rows=F.sum(column(weight)) if weight else count("*")
        )
        table = counts.ranked().select("column_name", "level", "level_index", "n_rows")
        return cls(
            table if counts.is_small else checkpoint(table),
            counts.n_levels,
            counts.n_bytes,
        )

    def encode(self, df: DataFrame, keep_unknown: bool = False) -> DataFrame:
        """Add ``<column>_index``. Rows with an unknown level are dropped, or get a null index if ``keep_unknown``."""
        for name in self.n_levels:
            level = col("level").try_cast(df.schema[name].dataType)
            df = self._lookup(name, level).attach_to(
                df, [name], "left" if keep_unknown else "inner"
            )
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Map each ``<column>_index`` back to its level, added as a string column."""
        for name in self.n_levels:
            df = self._lookup(name, col("level")).attach_to(
                df, [f"{name}_index"], "left"
            )
        return df

    def n_slots(self, name: str) -> int:
        """Return the size of a column's one-hot vector, which omits the rarest level."""
        return max(self.n_levels[name] - 1, 0)

    def hot_slot(self, name: str) -> Column:
        """Return the active index of an encoded row's one-hot vector, or null for the rarest level."""
        index = column(f"{name}_index")
        return when(index < self.n_slots(name), index)

    def _lookup(self, name: str, level: Column) -> Lookup:
        levels = self.table.filter(col("column_name") == name)
        return Lookup(
            levels.select(level.alias(name), col("level_index").alias(f"{name}_index")),
            self.n_bytes[name],
        )


def one_hot(df: DataFrame, key: str, index: LevelIndex) -> DataFrame:
    """Return one row per input row and indexed column, with its one-hot ``vector_size`` and ``hot_slot``."""
    vectors = {
        name: {
            "vector_size": lit(index.n_slots(name)),
            "hot_slot": index.hot_slot(name),
        }
        for name in index.n_levels
    }
    return index.encode(df).select(column(key), explode_metrics(vectors))


def feature_slots(
    df: DataFrame, key: str, numeric_cols: Sequence[str], index: LevelIndex
) -> DataFrame:
    """Return feature vectors in long format: one row per non-zero ``slot``, with its ``slot_value``.

    Each vector holds ``numeric_cols`` followed by the one-hot vector of each indexed column.
    """
    entries = [
        (lit(slot), column(name).cast("double"))
        for slot, name in enumerate(numeric_cols)
    ]
    size = len(numeric_cols)
    for name in index.n_levels:
        entries.append((index.hot_slot(name) + size, lit(1.0)))
        size += index.n_slots(name)
    slots = array(
        *(
            struct(slot.alias("slot"), value.alias("slot_value"))
            for slot, value in entries
        )
    )
    return (
        index.encode(df)
        .select(column(key), inline(slots), lit(size).alias("vector_size"))
        .filter("slot IS NOT NULL AND slot_value <> 0")
    )


def with_feature_vector(
    df: DataFrame, numeric_cols: Sequence[str], index: LevelIndex
) -> DataFrame:
    """Add a ``features`` vector column for Spark ML estimators, with the same layout as ``feature_slots``."""
    encoded_cols = [name for name in index.n_levels if index.n_slots(name)]
    df = index.encode(df)
    for name in encoded_cols:
        # Supplying the cardinality as metadata lets the encoder fit without scanning the data.
        metadata = {"ml_attr": {"type": "nominal", "num_vals": index.n_levels[name]}}
        df = df.withMetadata(f"{name}_index", metadata)
        df = (
            OneHotEncoder(inputCol=f"{name}_index", outputCol=f"_{name}_vector")
            .fit(df)
            .transform(df)
        )
    vectors = [f"_{name}_vector" for name in encoded_cols]
    return (
        VectorAssembler(inputCols=[*numeric_cols, *vectors], outputCol="features")
        .transform(df)
        .drop(*vectors)
    )


def find_unknown_levels(
    df: DataFrame, known_df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one row per non-empty cell of ``df`` whose level is absent from that column of ``known_df``."""
    levels_df = count_levels(known_df, columns).select(
        "column_name", "level", lit(True).alias("_known")
    )
    level_exprs = {name: {"level": column(name).cast("string")} for name in columns}
    unpivoted_df = df.select(*map(column, keep), explode_metrics(level_exprs)).filter(
        col("level") != ""
    )
    joined_df = Lookup.measure(levels_df).attach_to(
        unpivoted_df, ["column_name", "level"], "left"
    )
    return joined_df.filter(col("_known").isNull()).drop("_known")


@dataclass(frozen=True)
class Scaler:
    """A standard scaler holding each column's mean and sample standard deviation."""

    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of all ``columns`` in one pass."""
        stats = describe(df, columns, ["mean", "stddev"]).collect()
        return cls({name: (mean, stddev) for name, mean, stddev in stats})

    def scaled(self, name: str, centre: bool = False) -> Column:
        """Scale a column to unit variance, optionally centring it. Return 0 if its variance was zero or undefined."""
        mean, stddev = self.moments[name]
        if not stddev:
            return lit(0.0)
        return (column(name) - mean if centre else column(name)) / stddev


@dataclass(frozen=True)
class CategoryNumbers:
    """The distinct values of low-cardinality numeric columns, which are treated as categorical."""

    categories: dict[str, list[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], max_categories: int = 20
    ) -> "CategoryNumbers":
        """Detect the categorical columns and sort their values in ascending order, but with 0 first."""
        smallest_df = top_k_rows(
            count_levels(df, columns),
            [col("value")],
            max_categories + 1,
            ["column_name"],
        )
        values_by_column = {name: [] for name in columns}
        for name, value in smallest_df.select("column_name", "value").collect():
            values_by_column[name].append(value)
        return cls(
            {
                name: sorted(values, key=lambda value: (value != 0, value))
                for name, values in values_by_column.items()
                if len(values) <= max_categories
            }
        )

    def numbered(self, name: str) -> Column:
        """Return a categorical column's category index (null if unknown), or any other column's value."""
        value = column(name).cast("double")
        if name not in self.categories:
            return value
        position = array_position(literal_array(self.categories[name], "double"), value)
        return (nullif(position, lit(0)) - 1).cast("double")
