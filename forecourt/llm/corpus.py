"""Helpers for applying operators to a document table while preserving its other columns."""

from collections.abc import Callable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, inline, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from forecourt.functions.columns import column
from forecourt.llm.text import SLICE_BYTES, iter_slices

# Composite key that identifies documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ("doc", "variant")
MAX_DOC_ID = (1 << 63) - 1

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


class Corpus:
    """A document table with internal column names that cannot collide with an operator's columns.

    ``rows`` contains ``text``, ``doc_id`` if a key is given, the columns in ``extra_cols``, and all
    original columns under positional aliases. ``restore`` reinstates the original names.
    """

    def __init__(
        self, docs: DataFrame, text: str, key: str | None = None, **extra_cols: str
    ):
        working_cols = {
            alias: column(name).cast("string")
            for alias, name in {"text": text, **extra_cols}.items()
        }
        if key is not None:
            working_cols["doc_id"] = column(key).cast("bigint")
        self._names = docs.columns
        self.carried = [f"_carried_{position}" for position in range(len(self._names))]
        self.rows = docs.select("*", *working_cols.values()).toDF(
            *self.carried, *working_cols
        )

    @cached_property
    def has_unique_ids(self) -> bool:
        """Whether all document ids are unique. Reads only the id column."""
        return (
            self.rows.groupBy(_doc_id_nulls_last()).count().where("count > 1").isEmpty()
        )

    @cached_property
    def identified(self) -> DataFrame:
        """``rows`` with the ``DOC_KEY_COLUMNS`` added, which also define the document order.

        ``doc`` is the id, with nulls ordered last. ``variant`` is a hash of the text when ids are not
        unique. Rows with the same id and text are treated as the same document.
        """
        variant = lit(0).cast("bigint") if self.has_unique_ids else xxhash64("text")
        return self.rows.withColumns({"doc": _doc_id_nulls_last(), "variant": variant})

    @property
    def texts(self) -> DataFrame:
        """The document key and text of each row."""
        return self.identified.select(*DOC_KEY_COLUMNS, "text")

    def restore(
        self, df: DataFrame, *added_cols: str, text_as: str | None = None
    ) -> DataFrame:
        """Select the original columns from ``df``, then ``added_cols``, which replace any columns of the same name.

        If ``text_as`` is given, the working text also replaces the column of that name.
        """
        new_cols = {name.lower(): F.col(name) for name in added_cols}
        if text_as is not None:
            new_cols[text_as.lower()] = F.col("text").alias(text_as)
        restored = [
            new_cols.get(name.lower(), F.col(alias).alias(name))
            for alias, name in zip(self.carried, self._names)
        ]
        original_names = {name.lower() for name in self._names}
        return df.select(
            *restored,
            *(col for name, col in new_cols.items() if name not in original_names),
        )


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    input_cols: Sequence[str],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to Arrow arrays of ``input_cols``.

    ``func`` is called on slices of about ``slice_bytes`` bytes of the first input. Other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(fields))]
        for row_slice in iter_slices(columns[0], slice_bytes):
            results = func(*(values[row_slice] for values in columns))
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(results, fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(chunks)

    return _with_struct_fields(
        df, arrow_udf(compute_batch, struct)(*input_cols), struct.names
    )


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns like ``withColumns``, but evaluate each expression only once per row."""
    return _with_struct_fields(
        df,
        F.struct(*(value.alias(name) for name, value in columns.items())),
        list(columns),
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, str(BATCH_BYTES))


def _with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand a struct into columns with a generator, so Catalyst cannot duplicate it into downstream filters."""
    return df.select(
        *(name for name in df.columns if name not in names), inline(array(struct))
    )


def _doc_id_nulls_last() -> Column:
    return coalesce("doc_id", lit(MAX_DOC_ID))
