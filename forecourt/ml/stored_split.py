"""Materialise a train/test split once for jobs that make several passes over their data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame

from forecourt.functions.columns import column
from forecourt.functions.splitting import Split
from forecourt.storage import temporary_copy

# Up to this many rows, rehashing the keys on every pass is too cheap to justify materialising a copy.
MAX_UNMATERIALIZED_ROWS = 1_000_000


@contextmanager
def split_once(
    rows: DataFrame, n_rows: int, split: Split, keep: Sequence[str]
) -> Iterator[tuple[DataFrame, Split]]:
    """Yield a DataFrame with the ``keep`` columns and a split with the same test rows and training folds as ``split``.

    Hashing the key dominates the per-row cost of a pass. If ``n_rows`` (which may be an estimate) is large,
    the rows are materialised with their fold assignments. That copy is only valid inside the ``with`` block.
    """
    if n_rows <= MAX_UNMATERIALIZED_ROWS:
        yield rows, split
        return
    stored_split = _StoredSplit("_training_fold", n_folds=split.n_folds)
    with temporary_copy(
        rows.select(*map(column, keep), split.training_fold().alias(stored_split.key))
    ) as stored_df:
        yield stored_df, stored_split


class _StoredSplit(Split):
    """A precomputed split whose ``key`` column holds the fold for training rows and null for test rows."""

    def is_training(self) -> Column:
        return self.fold().isNotNull()

    def fold(self) -> Column:
        return column(self.key)
