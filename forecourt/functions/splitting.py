"""Deterministic train/test splits and cross-validation fold assignment."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

from forecourt.functions.columns import quoted


@dataclass(frozen=True)
class Split:
    """Assigns rows to train/test splits and folds by hashing their key.

    Unlike ``randomSplit``, the assignment depends only on the key, not on partitioning, row order
    or task retries. The training and test sets therefore stay disjoint without sorting or caching.
    For a table without a key, pass several columns: rows with equal values get the same assignment.
    """

    key: str | tuple[str, ...]
    seed: int = 12345
    training_percent: int = 75
    n_folds: int = 5

    @property
    def folds(self) -> range:
        """The fold indices."""
        return range(self.n_folds)

    def is_training(self) -> Column:
        """Check whether the row belongs to the training set."""
        return self._hash(f"{self.seed}:") % 100 < self.training_percent

    def fold(self) -> Column:
        """Return the row's fold, assigned independently of the train/test split."""
        return (self._hash("fold:") % self.n_folds).cast("int")

    def training_fold(self) -> Column:
        """Return the fold for training rows and null for test rows."""
        return when(self.is_training(), self.fold())

    def _hash(self, salt: str) -> Column:
        key = (
            quoted(self.key)
            if isinstance(self.key, str)
            else f"struct({', '.join(map(quoted, self.key))})"
        )
        return expr(
            f"bigint(conv(left(md5(concat('{salt}', string({key}))), 8), 16, 10))"
        )
