"""Aggregate word spans from many shards into one row per document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.arrays import (
    to_list_array,
    columns_to_numpy,
    from_list_array,
    segment_ids,
    concat_ranges,
    run_offsets,
    spread,
)
from forecourt.llm.shards import Shards, TableTransform
from forecourt.llm.text import Words

SPANS_SCHEMA = "doc bigint, variant bigint, starts array<int>, lengths array<int>, n_covered bigint"


def gather_spans(records: Shards, find: TableTransform, n_shards: int) -> DataFrame:
    """Return each document's sorted spans, merging those that overlap or are adjacent.

    ``find`` maps a shard's records to spans with the columns ``doc``, ``variant``, ``start`` and ``length``.
    """

    def shard_by_document(shard: pa.Table) -> pa.Table:
        spans = find(shard).select(["doc", "variant", "start", "length"])
        return spans.append_column(
            "shard",
            [
                spread(n_shards, *columns_to_numpy(spans, "doc", "variant")).astype(
                    np.int32
                )
            ],
        )

    return records.rescatter(shard_by_document, n_shards).gather(_merged, SPANS_SCHEMA)


def covered_words(
    words: Words, starts: pa.Array, lengths: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``words`` covered by the spans, and the text index of each."""
    (span_starts, n_spans), (span_lengths, _) = from_list_array(
        starts
    ), from_list_array(lengths)
    text_idx = segment_ids(n_spans)
    return concat_ranges(
        words.offsets[text_idx] + span_starts, span_lengths
    ), np.repeat(text_idx, span_lengths)


def _merged(spans: pa.Table) -> pa.Table:
    doc, variant, start, length = columns_to_numpy(
        spans, "doc", "variant", "start", "length"
    )
    order = np.lexsort((start, variant, doc))
    doc_offsets = run_offsets(doc[order], variant[order])
    # Pack the document index into the high bits so that one running maximum works across all documents.
    starts = segment_ids(np.diff(doc_offsets)) << 32 | start[order]
    max_ends = np.maximum.accumulate(starts + length[order])
    boundaries = np.flatnonzero(np.append(True, starts[1:] > max_ends[:-1]))
    lengths = max_ends[np.append(boundaries[1:], len(starts)) - 1] - starts[boundaries]
    offsets = np.searchsorted(boundaries, doc_offsets)
    first_rows = order[doc_offsets[:-1]]
    return pa.table(
        {
            "doc": doc[first_rows],
            "variant": variant[first_rows],
            "starts": to_list_array(start[order[boundaries]], offsets),
            "lengths": to_list_array(lengths, offsets),
            "n_covered": np.add.reduceat(lengths, offsets[:-1]),
        }
    )
