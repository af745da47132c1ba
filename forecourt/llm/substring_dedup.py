"""Exact substring deduplication across documents, using prefix-partitioned suffix trees.

1. ``suffix_screen`` filters out most of the suffixes that cannot start a duplicate span.
2. The remaining suffixes are partitioned by variable-length prefix into groups that fit in memory.
3. Each task builds the subtrees for its groups. Leaves under the same node at the window depth start
   with the same words, so those from any document after the earliest are duplicates.
4. Overlapping duplicates are merged into maximal spans per document, which are then removed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zip_with,
)

from forecourt.llm.arrays import (
    columns_to_numpy,
    from_list_array,
    min_by_group,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    spread,
)
from forecourt.llm.corpus import DOC_KEY_COLUMNS, Corpus, with_arrow_columns
from forecourt.llm.shards import Shards, shard_count
from forecourt.llm.spans import covered_words, gather_spans
from forecourt.llm.suffix_routes import SuffixPartitioner
from forecourt.llm.suffix_screen import find_candidate_spans
from forecourt.llm.suffix_tree import (
    Subtree,
    group_prefixes,
    prefix_hashes,
    suffix_labels,
)
from forecourt.llm.text import Words, dedup_within_batches, slice_batches
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import Lookup

# Size estimates: the fixed overhead of a suffix record, and the assumed size of a word.
RECORD_BYTES = 32
WORD_BYTES = 7

# A group is limited to 1 / GROUPS_PER_SHARD of a shard, estimated from SAMPLES_PER_GROUP sampled suffixes.
# MAX_GROUPS caps the total number of groups, which also bounds the prefix table sent to every task.
GROUPS_PER_SHARD = 8
SAMPLES_PER_GROUP = 16
MAX_GROUPS = 1 << 22


def dedup_substrings(
    docs: DataFrame,
    window: int = 13,
    keep_spacing: bool = True,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are compared exactly, and windows are matched against the original input. The text column is
    replaced by the remaining text, with its original whitespace if ``keep_spacing`` is set and single
    spaces otherwise. Adds or replaces ``n_words``, ``n_removed`` and ``repeats``, which lists the
    maximal duplicate spans by starting word and length.

    Null text stays null and has zero words. Nothing is removed from text that is shorter than the window
    or only repeats itself. Null ids sort last. Rows with the same id are not deduplicated against each
    other, and each produces an output row. Empty input gives empty output, and other columns pass through.
    """
    if window < 1:
        raise ValueError("A window must have at least one word")
    corpus = Corpus(docs, text, key)
    n_bytes = corpus.rows.agg(F.sum(octet_length("text"))).first()[0] or 0
    with Workspace(docs.sparkSession) as workspace:
        candidate_spans = workspace.keep(
            find_candidate_spans(corpus.texts, n_bytes, window)
        )
        duplicate_spans = workspace.keep(
            _find_duplicate_spans(corpus.texts, candidate_spans, window)
        )
    joined_df = duplicate_spans.attach_to(corpus.identified, DOC_KEY_COLUMNS, "left")
    spans = zip_with(
        "starts",
        "lengths",
        lambda start, length: struct(start.alias("start"), length.alias("length")),
    )
    summary_columns = {
        "n_removed": coalesce("n_covered", lit(0)),
        "repeats": coalesce(spans, array()),
    }
    remove_spans = partial(_remove_spans, keep_spacing=keep_spacing)
    deduped_df = with_arrow_columns(
        joined_df,
        remove_spans,
        ["text", "starts", "lengths"],
        "kept binary, n_words bigint",
    )
    result_df = deduped_df.withColumns(
        {"text": col("kept").cast("string"), **summary_columns}
    )
    return corpus.restore(result_df, "n_words", "n_removed", "repeats", text_as=text)


def _find_duplicate_spans(
    texts: DataFrame, candidate_spans: Lookup, depth: int
) -> DataFrame:
    spark = texts.sparkSession
    n_suffixes = candidate_spans.table.agg(F.sum("n_covered")).first()[0] or 0
    n_shards = shard_count(spark, n_suffixes * (RECORD_BYTES + depth * WORD_BYTES))
    skewed_prefixes = _find_skewed_prefixes(
        texts,
        candidate_spans.table,
        n_suffixes / min(n_shards * GROUPS_PER_SHARD, MAX_GROUPS),
        depth,
    )

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        partitioner = SuffixPartitioner(skewed_prefixes, n_shards)
        for batch in slice_batches(dedup_within_batches(batches)):
            words = Words.of(batch["text"])
            starts, text_idx = covered_words(words, batch["starts"], batch["lengths"])
            labels, order = suffix_labels(words, starts, depth)
            starts, text_idx = starts[order], text_idx[order]
            columns = {
                "label": labels,
                "doc": batch["doc"].take(text_idx),
                "variant": batch["variant"].take(text_idx),
                "start": (starts - words.offsets[text_idx]).astype(np.int32),
            }
            yield from partitioner.send(
                pa.table(columns),
                group_prefixes(words.hashes(), starts, depth, skewed_prefixes.index),
            )

    combine = partial(_resolve_local_duplicates, n_shards=n_shards)
    suffix_shards = Shards.scatter(
        candidate_spans.attach_to(texts, DOC_KEY_COLUMNS),
        emit_suffixes,
        n_shards,
        combine,
    )
    return gather_spans(
        suffix_shards,
        partial(_find_duplicate_windows, depth=depth),
        shard_count(spark, n_suffixes * RECORD_BYTES),
    )


def _find_skewed_prefixes(
    texts: DataFrame, candidates_df: DataFrame, group_size: float, depth: int
) -> pd.Series:
    """Find the prefixes with over ``group_size`` suffixes by sampling, and how many groups those with tied ids would fill.

    This only affects partitioning, never the result.
    """
    stride = max(1, math.ceil(group_size / SAMPLES_PER_GROUP))

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words, (n_covered, phase) = Words.of(batch["text"]), columns_to_numpy(
                batch, "n_covered", "phase"
            )
            starts, text_idx = covered_words(words, batch["starts"], batch["lengths"])
            is_sampled = concat_ranges(0, n_covered) % stride == phase[text_idx]
            hashes = prefix_hashes(words.hashes(), starts[is_sampled], depth).view(
                np.int64
            )
            yield pa.record_batch(
                {
                    "prefix": hashes,
                    "doc": batch["doc"].take(np.tile(text_idx[is_sampled], depth)),
                }
            )

    sampled_spans_df = candidates_df.withColumn(
        "phase", pmod(xxhash64(*DOC_KEY_COLUMNS), lit(stride))
    ).where("phase < n_covered")
    sampled_texts_df = Lookup.measure(sampled_spans_df).attach_to(
        texts, DOC_KEY_COLUMNS
    )
    by_prefix = sampled_texts_df.mapInArrow(
        sample_prefixes, "prefix bigint, doc bigint"
    ).groupBy("prefix")
    counts_df = by_prefix.agg(
        count("*").alias("n_samples"), count_distinct("doc").alias("n_ids")
    )
    skewed_counts = counts_df.where(col("n_samples") > SAMPLES_PER_GROUP).toArrow()
    prefix, n_samples, n_ids = columns_to_numpy(
        skewed_counts, "prefix", "n_samples", "n_ids"
    )
    return pd.Series(
        (n_samples - n_ids) // SAMPLES_PER_GROUP + 1, prefix.view(np.uint64)
    )


def _resolve_local_duplicates(suffixes: pa.Table, n_shards: int) -> pa.Table:
    """Detect duplicate suffixes before the shuffle, null their labels and spread them across shards.

    No prefix can split the suffixes of a very frequent window, so this map-side step keeps their group small.
    """
    labels = suffixes["label"].combine_chunks()
    doc = suffixes["doc"].to_numpy()
    shard = suffixes["shard"].to_numpy().copy()
    is_duplicate = doc > min_by_group(
        doc, labels.dictionary_encode("encode").indices.to_numpy()
    )
    shard[is_duplicate] = spread(
        n_shards, doc[is_duplicate], suffixes["start"].to_numpy()[is_duplicate]
    )
    masked_labels = labels.take(pa.array(np.arange(len(labels)), mask=is_duplicate))
    return suffixes.set_column(0, "shard", [shard]).set_column(
        1, "label", masked_labels
    )


def _find_duplicate_windows(suffixes: pa.Table, depth: int) -> pa.Table:
    """Return the windows that share a full-depth node with an earlier document or are already marked as duplicates."""
    labels = suffixes["label"].combine_chunks()
    is_duplicate = pc.is_null(labels).to_numpy(zero_copy_only=False)
    doc = suffixes["doc"].to_numpy()[~is_duplicate]
    is_duplicate[~is_duplicate] = doc > min_by_group(
        doc, Subtree.build(labels.drop_null()).deep_nodes()
    )
    windows = suffixes.drop_columns("label").filter(is_duplicate)
    return windows.append_column("length", [np.full(windows.num_rows, depth, np.int32)])


def _remove_spans(
    texts: pa.Array, starts: pa.Array, lengths: pa.Array, keep_spacing: bool
) -> list:
    """Remove each span and its trailing whitespace. Return the remaining texts and the original word counts."""
    words = Words.of(texts)
    (span_starts, n_spans), (span_lengths, _) = from_list_array(
        starts
    ), from_list_array(lengths)
    text_idx = segment_ids(n_spans)
    if keep_spacing:
        data = words.data
        byte_offsets = np.append(words.starts, len(words.data))
        text_starts = words.bounds
        text_ends = words.bounds - 1
    else:
        data, byte_offsets = words.single_spaced()
        text_starts = text_ends = byte_offsets[words.offsets]
    span_starts = span_starts + words.offsets[text_idx]
    span_bounds = (
        np.stack(
            [
                byte_offsets[span_starts],
                np.minimum(
                    byte_offsets[span_starts + span_lengths], text_ends[text_idx + 1]
                ),
            ],
            axis=1,
        )
        .ravel()
        .tolist()
    )
    deduped_texts, raw_bytes = [], data.tobytes()
    for (low, high), text_start, text_end, is_valid in zip(
        pairwise(2 * sizes_to_offsets(n_spans)),
        text_starts,
        text_ends[1:],
        texts.is_valid(),
    ):
        bounds = [text_start, *span_bounds[low:high], text_end]
        remaining = b"".join(
            raw_bytes[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
        )
        deduped_texts.append(
            (remaining if keep_spacing else remaining[:-1])
            if is_valid.as_py()
            else None
        )
    return [deduped_texts, words.counts]
