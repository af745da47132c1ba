"""Hyperparameter grids and grid search results."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import product
from statistics import fmean
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame


class Regressor(Protocol):
    """A fitted regression model."""

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        """Add a prediction column."""


class FoldScore(NamedTuple):
    """A setting's RMSE on one held-out fold after fitting on the others. ``rmse`` is None if it can't be computed."""

    setting: NamedTuple
    fold: int
    n_fit: int
    n_held: int
    rmse: float | None


@dataclass(frozen=True)
class Search:
    """Grid search results: the RMSE of each evaluated setting, in grid order."""

    rmse: dict[NamedTuple, float | None]

    @classmethod
    def from_folds(
        cls, settings: Sequence[NamedTuple], scores: Iterable[FoldScore]
    ) -> "Search":
        """Average each setting's RMSE across folds, skipping folds without a score."""
        fold_errors = {setting: [] for setting in settings}
        for score in scores:
            if score.rmse is not None:
                fold_errors[score.setting].append(score.rmse)
        return cls(
            {
                setting: fmean(errors) if errors else None
                for setting, errors in fold_errors.items()
            }
        )

    @property
    def best(self) -> NamedTuple:
        """The setting with the lowest RMSE. Ties go to the first in grid order."""
        return min(self.rmse, key=lambda setting: nulls_last_key(self.rmse[setting]))

    def records(self) -> list[dict]:
        """Return one record per setting, with its parameters, ``rmse`` and a ``best`` flag."""
        best = self.best
        return [
            {**setting._asdict(), "rmse": rmse, "best": setting == best}
            for setting, rmse in self.rmse.items()
        ]


@dataclass(frozen=True)
class TuningResult:
    """Grid search results and the best model, refitted on all training rows."""

    search: Search
    model: Regressor


def parameter_grid[S](factory: Callable[..., S], **candidates: Sequence) -> list[S]:
    """Build a setting for every combination of the candidate values."""
    return [
        factory(**dict(zip(candidates, values, strict=True)))
        for values in product(*candidates.values())
    ]


def nulls_last_key(error: float | None) -> float:
    """Return a sort key that orders missing errors last."""
    return float("inf") if error is None else error
