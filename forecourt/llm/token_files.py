"""Store a corpus as a single stream of token ids in patched frame-of-reference (PFOR) blocks.

The stream is split at document boundaries into segments of about a million ids. A folder holds two tables:

    segments  one row per segment: document ids, document lengths and ``pfor``-encoded tokens
    index     one row per segment: start offset in the stream and token count

Parquet is used only as a container, so that Spark commits the files on any file system and task retries
leave no partial output. The index is written last, so its presence marks the folder as complete.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from forecourt.llm import pfor
from forecourt.llm.arrays import to_list_array, sizes_to_offsets
from forecourt.llm.corpus import DOC_KEY_COLUMNS, Corpus, limit_arrow_batch_size
from forecourt.llm.text import slice_batches
from forecourt.llm.tokenizing import Encoder
from forecourt.llm.workspace import SHUFFLE_CLEANUP_CONF
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import with_running_totals
from forecourt.session import default_settings

SEGMENT_SCHEMA = "segment bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, blocks binary"
INDEX_SCHEMA = "segment bigint, start bigint, n_tokens bigint"

SEGMENT_TEXT_BYTES = 3 << 20
DOCUMENTS_PER_FILE = 100_000

# Segments are large and already compressed, so flush row groups early and disable further compression.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    eos_id: int,
    by_word: bool = False,
    percentile: float = 90,
    key: str = "doc_id",
    text: str = "text",
) -> "TokenFiles":
    """Tokenize each text in full, append ``eos_id``, and write the tokens to a new ``folder`` in document id order.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that must be readable from the driver. Set ``by_word``
    for a tokenizer that discards whitespace. ``percentile`` determines the bit width of each block.

    Null or empty text produces only ``eos_id``. Null ids sort last, rows with the same id are ordered by
    a hash of their text, and duplicate rows are all written. Empty input produces an empty stream. Other
    columns are not stored.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for segment_idx, batch in enumerate(
            slice_batches(batches, size=SEGMENT_TEXT_BYTES)
        ):
            encoder = encoder or Encoder(tokenizer_json, by_word)
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            batch_bounds = np.array([0, len(batch)])
            yield pa.record_batch(
                {
                    "segment": [batch["file"][0].as_py() << 32 | segment_idx],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(batch["doc_id"], batch_bounds),
                    "lengths": to_list_array(np.diff(offsets) + 1, batch_bounds),
                    "blocks": [pfor.encode(ids, percentile)],
                }
            )

    n_files = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(docs.count() / DOCUMENTS_PER_FILE),
    )
    salted_df = Corpus(docs, text, key).identified.select(
        *DOC_KEY_COLUMNS, "doc_id", "text", spark_partition_id().alias("salt")
    )
    # Duplicate rows are interchangeable, so the salt can safely spread a hot key across files.
    sorted_df = salted_df.repartitionByRange(
        n_files, *DOC_KEY_COLUMNS, "salt"
    ).sortWithinPartitions(*DOC_KEY_COLUMNS)
    partitioned_df = sorted_df.select(
        "doc_id", "text", spark_partition_id().alias("file")
    )
    limit_arrow_batch_size(spark)
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        partitioned_df.mapInArrow(encode_segments, SEGMENT_SCHEMA).write.options(
            **PARQUET_OPTIONS
        ).format("parquet").save(f"{folder}/segments")

    files = TokenFiles(spark, folder)
    sizes_df = files.segments().select("segment", "n_tokens")
    end_offsets_df = with_running_totals(
        sizes_df, {"end": [col("segment")]}, sizes_df.count(), col("n_tokens")
    )
    end_offsets_df.selectExpr(
        "segment", "end - n_tokens AS start", "n_tokens"
    ).write.parquet(f"{folder}/index")
    return files


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a folder written by ``write_token_files``."""

    spark: SparkSession
    folder: str

    def segments(self) -> DataFrame:
        """Read the encoded segments."""
        return self.spark.read.schema(SEGMENT_SCHEMA).parquet(f"{self.folder}/segments")

    def index(self) -> DataFrame:
        """Read the start offset and token count of each segment."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and token ``ids``."""
        return self._per_document(
            "ids",
            "array<bigint>",
            lambda ids, offsets: to_list_array(ids.astype(np.int64), offsets),
        )

    def checksums(self) -> DataFrame:
        """Like ``documents``, but replace the ids with their CRC-32, computed over little-endian 32-bit integers."""
        return self._per_document("ids_crc32", "bigint", _checksums)

    def stretch(self, start: int, stop: int) -> DataFrame:
        """Read the token ``ids`` in the range ``[start, stop)``, as one row per segment with its own ``start`` offset.

        The index selects the segments to read, and each segment's block index selects the blocks to decode.
        """
        overlapping_df = self.index().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        first_segment, last_segment = overlapping_df.agg(
            F.min("segment"), F.max("segment")
        ).first()

        def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for segment_start, blocks in zip(
                    batch["start"].to_pylist(), batch["blocks"]
                ):
                    ids = pfor.decode(
                        blocks.as_py(),
                        max(start - segment_start, 0),
                        stop - segment_start,
                    ).astype(np.int64)
                    yield pa.record_batch(
                        {
                            "start": [max(start, segment_start)],
                            "ids": to_list_array(ids, [0, len(ids)]),
                        }
                    )

        segments_df = self._placed(overlapping_df).filter(
            col("segment").between(lit(first_segment), lit(last_segment))
        )
        return segments_df.select("start", "blocks").mapInArrow(
            decode_range, "start bigint, ids array<bigint>"
        )

    def _placed(self, index: DataFrame) -> DataFrame:
        limit_arrow_batch_size(self.spark)
        return Lookup.measure(index.drop("n_tokens")).attach_to(
            self.segments(), ["segment"]
        )

    def _per_document(
        self,
        name: str,
        data_type: str,
        build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start, doc_ids, lengths, blocks in zip(*batch.columns):
                    offsets = sizes_to_offsets(lengths.values.to_numpy())
                    doc_columns = {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                    }
                    token_columns = {
                        "n_tokens": lengths.values,
                        name: build_column(pfor.decode(blocks.as_py()), offsets),
                    }
                    yield pa.record_batch(doc_columns | token_columns)

        segments_df = self._placed(self.index()).select(
            "start", "doc_ids", "lengths", "blocks"
        )
        return segments_df.mapInArrow(
            decode_documents,
            f"doc_id bigint, start bigint, n_tokens bigint, {name} {data_type}",
        )


def _checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    ids = ids.astype("<u4", copy=False)
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
