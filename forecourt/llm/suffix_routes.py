"""Partition suffixes into shards by prefix group, salting the skewed groups that no prefix can split.

Suffixes of the same window share all their prefixes. Most are marked as duplicates before the shuffle,
but not those tied for the smallest id, as happens when many documents have a null id. Such a window is
salted across several shards, and each task replicates the earliest occurrence it has seen to all of them.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from forecourt.llm.arrays import columns_to_numpy, concat_ranges, spread
from forecourt.llm.corpus import MAX_DOC_ID


class SuffixPartitioner:
    """Assigns one task's suffixes to shards. ``n_buckets`` maps a prefix hash to its group's number of salt buckets."""

    def __init__(self, n_buckets: pd.Series, n_shards: int):
        self._split = n_buckets[n_buckets > 1].clip(upper=n_shards)
        self._n_shards = n_shards
        self._announced: dict[bytes, int] = {}

    def send(self, suffixes: pa.Table, group_keys: np.ndarray) -> Iterator[pa.Table]:
        """Yield the suffixes with a leading ``shard`` column, then the rows replicated to every salt bucket of a window."""
        shards = spread(self._n_shards, group_keys)
        split_idx = self._split.index.get_indexer(group_keys)
        skewed_rows = np.flatnonzero(split_idx >= 0)
        skewed_suffixes = suffixes.take(skewed_rows)
        base_shards = shards[skewed_rows]
        n_buckets = self._split.to_numpy()[split_idx[skewed_rows]]
        shards[skewed_rows] += spread(
            n_buckets, *columns_to_numpy(skewed_suffixes, "doc", "variant", "start")
        )
        yield self._addressed(suffixes, shards)
        if len(skewed_rows):
            earliest_rows = self._earliest_so_far(skewed_suffixes)
            replica_rows = np.repeat(earliest_rows, n_buckets[earliest_rows])
            yield self._addressed(
                skewed_suffixes.take(replica_rows),
                base_shards[replica_rows] + concat_ranges(0, n_buckets[earliest_rows]),
            )

    def _earliest_so_far(self, suffixes: pa.Table) -> np.ndarray:
        """Update this task's minimum document id per window, and return the indices of the rows that lowered it."""
        earliest = (
            suffixes.to_pandas()
            .sort_values("doc", kind="stable")
            .drop_duplicates("label")
        )
        updates = earliest[
            earliest.doc
            < [self._announced.get(label, MAX_DOC_ID) for label in earliest.label]
        ]
        self._announced.update(zip(updates.label, updates.doc))
        return updates.index.to_numpy()

    def _addressed(self, suffixes: pa.Table, shards: np.ndarray) -> pa.Table:
        return suffixes.add_column(
            0, "shard", [(shards % self._n_shards).astype(np.int32)]
        )
