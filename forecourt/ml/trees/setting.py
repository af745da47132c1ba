"""Hyperparameters for tree models."""

from typing import NamedTuple

MAX_DEPTH = 30

# The hyperparameters that apply to each kind of model.
PARAMETERS = {
    "tree": ("max_depth", "max_bins"),
    "forest": ("num_trees", "max_depth", "max_bins"),
    "boosted": ("num_trees", "max_depth", "max_bins", "step_size"),
}


class TreeSetting(NamedTuple):
    """Hyperparameters for a single ``"tree"``, a random ``"forest"`` or a ``"boosted"`` ensemble."""

    kind: str
    max_depth: int
    max_bins: int
    num_trees: int = 1
    step_size: float = 1.0

    def check(self) -> None:
        """Raise ``ValueError`` if the setting is invalid."""
        if self.kind not in PARAMETERS:
            raise ValueError(f"Unknown kind of tree model: {self.kind}")
        if not 0 <= self.max_depth <= MAX_DEPTH or self.max_bins < 2:
            raise ValueError(
                f"A tree needs a depth from 0 to {MAX_DEPTH} and at least 2 bins"
            )
        if self.num_trees < 1 or (self.kind == "tree" and self.num_trees > 1):
            raise ValueError(f"A {self.kind} model cannot have {self.num_trees} trees")

    def parameters(self) -> dict[str, float]:
        """Return the hyperparameters that apply to this kind of model."""
        return {name: getattr(self, name) for name in PARAMETERS[self.kind]}

    @property
    def family(self) -> "TreeSetting":
        """A grouping key for settings whose models are truncations of the group's largest, deepest model."""
        return self._replace(
            num_trees=0, max_depth=self.max_depth if self.kind == "boosted" else 0
        )

    @property
    def n_votes(self) -> int:
        """The divisor for the summed tree predictions: forests average them, while boosting sums them."""
        return self.num_trees if self.kind == "forest" else 1
