"""Model features: numeric columns and one-hot indicators for the levels of categorical columns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, zeroifnull

from forecourt.functions.columns import column, map_lookup, index_of


class Term(NamedTuple):
    """A numeric column, or the 0/1 indicator of one ``level`` of a categorical column."""

    column: str
    level: str | None = None

    @property
    def name(self) -> str:
        """The term's name, formatted as ``column`` or ``column=level``."""
        return self.column if self.level is None else f"{self.column}={self.level}"


@dataclass(frozen=True)
class Features:
    """A model's numeric and categorical (one-hot encoded) feature columns."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The distinct feature column names."""
        return list(dict.fromkeys(self.numeric + self.categorical))

    def plus(self, *numeric: str) -> "Features":
        """Return a copy with additional numeric columns."""
        return Features(self.numeric + numeric, self.categorical)


def has_known_levels(known_levels: Mapping[str, Iterable[str]]) -> Column:
    """Return a condition that is true when every column in ``known_levels`` has one of its listed levels."""
    condition = lit(True)
    for name, levels in known_levels.items():
        condition &= index_of(column(name), levels).isNotNull()
    return condition


def weighted_sum(terms: Sequence[Term], weights: Iterable[float]) -> Column:
    """Return the weighted sum of the terms. A categorical level with no matching term contributes zero."""
    total = lit(0.0)
    categorical_weights: dict[str, dict[str, float]] = {}
    for term, weight in zip(terms, weights, strict=True):
        if term.level is None:
            total += column(term.column) * float(weight)
        else:
            categorical_weights.setdefault(term.column, {})[term.level] = float(weight)
    for name, level_weights in categorical_weights.items():
        total += zeroifnull(map_lookup(column(name), level_weights, "double"))
    return total
