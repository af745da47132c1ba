"""Prefix partitioning and subtree construction for a word-level suffix tree.

As in ERA (Mansour et al., 2011), a prefix is extended until its suffixes fit in memory, small groups
share a task, and a subtree is stored as its sorted leaves plus a longest common prefix (LCP) array.
Only a fixed depth is needed, so each suffix is truncated to that depth and shuffled with its words.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from forecourt.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    from_binary_array,
    mix64,
)
from forecourt.llm.text import Words


def suffix_labels(
    words: Words, starts: np.ndarray, depth: int
) -> tuple[pa.Array, np.ndarray]:
    """Return each suffix's label (its first ``depth`` words, each followed by a space) and its index in ``starts``."""
    data, offsets = words.single_spaced()
    # Suffixes with the same start modulo ``depth`` tile the text without overlapping.
    tiles, phases = np.divmod(starts, depth)
    rows_by_phase = [
        np.flatnonzero(phases == phase) for phase in range(min(depth, len(offsets)))
    ]
    labels = [
        to_binary_array(data, offsets[phase::depth]).take(tiles[rows])
        for phase, rows in enumerate(rows_by_phase)
    ]
    return pa.concat_arrays(labels), np.concatenate(rows_by_phase)


def prefix_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, depth: int
) -> np.ndarray:
    """Hash every prefix of 1 to ``depth`` words for the suffixes at ``starts``."""
    prefixes = [word_hashes[starts]]
    for length in range(1, depth):
        prefixes.append(mix64(prefixes[-1]) + word_hashes[starts + length])
    return np.concatenate(prefixes)


def group_prefixes(
    word_hashes: np.ndarray, starts: np.ndarray, depth: int, skewed_prefixes: pd.Index
) -> np.ndarray:
    """Hash each suffix's shortest prefix that is not in ``skewed_prefixes``, falling back to all ``depth`` words."""
    prefixes = word_hashes[starts]
    active_rows = np.arange(len(starts))
    for length in range(1, depth):
        active_rows = active_rows[
            skewed_prefixes.get_indexer(prefixes[active_rows]) >= 0
        ]
        prefixes[active_rows] = (
            mix64(prefixes[active_rows]) + word_hashes[starts[active_rows] + length]
        )
    return prefixes


@dataclass(frozen=True)
class Subtree:
    """A subtree stored as a suffix array (``leaves``), suffix lengths (``depths``) and an LCP array (``branches``).

    Depths are in bytes. An internal node is a run of leaves whose common prefix reaches at least its depth.
    """

    leaves: np.ndarray
    depths: np.ndarray
    branches: np.ndarray

    @classmethod
    def build(cls, labels: pa.Array) -> "Subtree":
        """Sort the labels and compute the LCP of all adjacent pairs at once, comparing eight bytes at a time."""
        leaves = pc.sort_indices(labels).to_numpy().astype(np.int64)
        data, offsets = from_binary_array(labels.take(leaves))
        uint64_view = sliding_uint64_view(data)
        depths = np.diff(offsets)
        lcp = np.zeros(len(leaves), np.int64)
        max_lcp = np.minimum(depths, np.roll(depths, 1))
        active_pairs, depth = np.arange(1, len(leaves)), 0
        while len(active_pairs):
            diff_bits = (
                uint64_view[offsets[active_pairs - 1] + depth]
                ^ uint64_view[offsets[active_pairs] + depth]
            )
            done = (diff_bits != 0) | (max_lcp[active_pairs] <= depth + 8)
            trailing_zeros = np.bitwise_count(
                ~diff_bits[done] & (diff_bits[done] - 1)
            ).astype(np.int64)
            lcp[active_pairs[done]] = depth + trailing_zeros // 8
            active_pairs = active_pairs[~done]
            depth = depth + 8
        return cls(leaves, depths, np.minimum(lcp, max_lcp))

    def deep_nodes(self) -> np.ndarray:
        """Return the id of each suffix's full-depth node. Suffixes that share a node have identical labels."""
        node_ids = np.empty_like(self.leaves)
        node_ids[self.leaves] = np.cumsum(self.branches < self.depths) - 1
        return node_ids
