"""Task-local candidate filters for an exact Jaccard similarity join between lines.

The prefix, length and positional filters follow Xiao, Wang, Lin and Yu (2008), and the bitmap filter
follows Sandes, Teodoro and Melo (2017). None of them rejects a pair that meets the threshold.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa

from forecourt.llm.arrays import (
    to_binary_array,
    to_list_array,
    columns_to_numpy,
    from_binary_array,
    mix64,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    sorted_distinct,
)
from forecourt.llm.text import LINE_FEED, Words, slice_batches

# The composite key of a line. Its sort order defines which of two lines is earlier.
LINE_KEY = ("doc", "variant", "line")
EARLIER_LINE_KEY = tuple(f"earlier_{name}" for name in LINE_KEY)

SIGNATURE_SCHEMA = "doc bigint, variant bigint, line int, size int, prefix array<int>, bitmap binary, digest bigint, check bigint"
CANDIDATE_SCHEMA = (
    "doc bigint, variant bigint, line int, "
    "earlier_doc bigint, earlier_variant bigint, earlier_line int, cut_off boolean"
)

# Tokens are counted in 2 ** SLOT_BITS hash slots. A collision only overestimates a token's frequency.
SLOT_BITS = 22

# Bit flags for a posting's role in its cell: index entry, probe, or both.
ENTRY, PROBE = 1, 2

MAX_BITMAP_WORDS = 128
PAIRS_PER_BATCH = 1 << 18


def token_slots(tokens: np.ndarray) -> np.ndarray:
    """Map each token hash to its slot in the frequency table."""
    return (tokens & ((1 << SLOT_BITS) - 1)).astype(np.int64)


def signatures(
    batches: Iterator[pa.RecordBatch], counts: np.ndarray, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Compute each non-blank line's signature: key, distinct token count, prefix of rarest tokens, bitmap and digest."""
    for batch in slice_batches(batches):
        words = Words.of(batch["text"], lower_case=True)
        line_ends = np.flatnonzero(words.data == LINE_FEED)
        word_to_line = segment_ids(
            np.diff(np.searchsorted(words.starts, line_ends), prepend=0)
        )
        token_codes, distinct_hashes = pd.factorize(words.hashes())
        hash_order = np.argsort(distinct_hashes)
        frequency_order = hash_order[
            np.argsort(counts[token_slots(distinct_hashes[hash_order])], kind="stable")
        ]
        ranks = np.empty_like(frequency_order)
        ranks[frequency_order] = np.arange(len(ranks))
        line_token_keys = sorted_distinct(word_to_line << 32 | ranks[token_codes])
        tokens = distinct_hashes[frequency_order][line_token_keys & 0xFFFFFFFF]
        offsets = run_offsets(line_token_keys >> 32)

        starts, sizes = offsets[:-1], np.diff(offsets)
        lines = line_token_keys[starts] >> 32
        first_lines = np.searchsorted(line_ends, words.bounds)
        text_idx = np.searchsorted(first_lines, lines, "right") - 1
        prefix_lengths = sizes - _min_match_size(sizes, threshold) + 1
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(text_idx),
                "variant": batch["variant"].take(text_idx),
                "line": (lines - first_lines[text_idx]).astype(np.int32),
                "size": sizes.astype(np.int32),
                "prefix": to_list_array(
                    tokens[concat_ranges(starts, prefix_lengths)].astype(np.int32),
                    sizes_to_offsets(prefix_lengths),
                ),
                "bitmap": _build_bitmaps(tokens, sizes),
                "digest": np.add.reduceat(tokens, starts).view(np.int64),
                "check": np.add.reduceat(mix64(tokens), starts).view(np.int64),
            }
        )


def candidates(postings: pa.Table, threshold: Fraction, quota: int) -> pa.Table:
    """For each probe, return up to ``quota`` earlier lines that have its token in their prefix and pass all filters.

    ``cut_off`` marks a probe whose candidates may be truncated. A probe that sees only some of its
    token's entries reports this with an extra row pairing it with itself.
    """
    token, size, position, role, sees_all = columns_to_numpy(
        postings, "token", "size", "position", "role", "sees_all"
    )
    line_keys = columns_to_numpy(postings, *LINE_KEY)
    bitmap_filter = _BitmapFilter(postings["bitmap"].combine_chunks())
    p = threshold.numerator
    q = threshold.denominator
    size = size.astype(np.int64)
    # Positional filter: if this is a pair's first shared token, only tokens from this position on can overlap.
    max_match_size = np.minimum((size - position) * (p + q) // p - size, 0xFFFFFFFF)

    token_base = token.astype(np.int64) << 32
    order = np.argsort(token_base + size)
    entries = order[role[order] & ENTRY > 0]
    probes = order[role[order] & PROBE > 0]
    entry_keys = (token_base + size)[entries]
    low = np.searchsorted(
        entry_keys, (token_base + _min_match_size(size, threshold))[probes]
    )
    high = np.searchsorted(entry_keys, (token_base + max_match_size)[probes], "right")

    partial_probes = probes[~sees_all[probes]]
    pairs = [np.stack([partial_probes, partial_probes])]
    n_candidates = np.zeros(len(size), np.int64)
    while len(active := np.flatnonzero((low < high) & (n_candidates[probes] < quota))):
        probes = probes[active]
        low = low[active]
        high = high[active]
        n_scanned = np.minimum(high - low, max(1, PAIRS_PER_BATCH // len(probes)))
        x, y = np.repeat(probes, n_scanned), entries[concat_ranges(low, n_scanned)]
        low += n_scanned
        max_distance = (size[x] + size[y]) * (q - p) // (p + q)
        matches = np.flatnonzero(
            (bitmap_filter.coarse_difference(x, y) <= max_distance) & (x != y)
        )
        matches = matches[
            _precedes(line_keys, y[matches], x[matches])
            & (size[x[matches]] <= max_match_size[y[matches]])
        ]
        matches = matches[
            bitmap_filter.difference(x[matches], y[matches]) <= max_distance[matches]
        ]
        matches = matches[
            n_candidates[x[matches]]
            + concat_ranges(0, np.diff(run_offsets(x[matches])))
            < quota
        ]
        np.add.at(n_candidates, x[matches], 1)
        pairs.append(np.stack([x[matches], y[matches]]))

    x, y = np.hstack(pairs)
    columns = [
        *(values[x] for values in line_keys),
        *(values[y] for values in line_keys),
        (n_candidates[x] == quota) | (x == y),
    ]
    return pa.table(columns, names=[*LINE_KEY, *EARLIER_LINE_KEY, "cut_off"])


def _min_match_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _precedes(
    keys: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    is_less = np.zeros(len(left), bool)
    for key in reversed(keys):
        is_less = (key[left] < key[right]) | ((key[left] == key[right]) & is_less)
    return is_less


def _build_bitmaps(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build XOR bitmaps, toggling one bit per token. Each is 2**k 64-bit words, with over half as many bits as tokens."""
    widths = np.minimum(1 << np.frexp((sizes + 63) // 128)[1], MAX_BITMAP_WORDS)
    offsets = sizes_to_offsets(widths)
    bits = (tokens >> 32).view(np.int64)
    words = np.zeros(offsets[-1], np.int64)
    word_idx = np.repeat(offsets[:-1], sizes) + (
        (bits >> 6) & np.repeat(widths - 1, sizes)
    )
    np.bitwise_xor.at(words, word_idx, 1 << (bits & 63))
    return to_binary_array(words, 8 * offsets).cast(pa.binary())


class _BitmapFilter:
    """Uses bitmap Hamming distance as a lower bound on two sets' symmetric difference. The bound holds under any folding."""

    def __init__(self, bitmaps: pa.Array):
        data, offsets = from_binary_array(bitmaps)
        self.words = data.view(np.uint64)
        self.starts = offsets[:-1] // 8
        self.widths = np.diff(offsets) // 8
        self.folded = np.bitwise_xor.reduceat(self.words, self.starts)

    def coarse_difference(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.bitwise_count(self.folded[x] ^ self.folded[y])

    def difference(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        min_widths = np.minimum(self.widths[x], self.widths[y])
        distances = np.zeros(len(x), np.int64)
        for word_idx in range(min_widths.max(initial=0)):
            active = np.flatnonzero(min_widths > word_idx)
            left, right = (
                self._folded_word(side[active], word_idx, min_widths[active])
                for side in (x, y)
            )
            distances[active] += np.bitwise_count(left ^ right)
        return distances

    def _folded_word(
        self, set_idx: np.ndarray, word_idx: int, widths: np.ndarray
    ) -> np.ndarray:
        n_folds = self.widths[set_idx] // widths
        source_idx = np.repeat(
            self.starts[set_idx] + word_idx, n_folds
        ) + concat_ranges(0, n_folds) * np.repeat(widths, n_folds)
        return np.bitwise_xor.reduceat(
            self.words[source_idx], sizes_to_offsets(n_folds)[:-1]
        )
