"""Settings for the training and tuning jobs, with the study's defaults."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

SEED = 5043
TRAIN_FRACTION = 0.7
TRIAL_FRACTION = 0.0001
PREVIEW_ROWS = 100
FOLDS = 10

IMPURITIES = ("entropy", "gini")
METRICS = ("accuracy", "f1", "weighted_precision", "weighted_recall")

# Maximum tree depth supported by MLlib.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Training uses all labelled rows, or a seeded sample capped at roughly ``max_fit_rows``, and reports the number of
    rows used. Counting and scoring always cover every row. Bin boundaries are the exact quantiles of all rows used for
    training, or of a sample of ``max_bin_rows`` of them.
    """

    impurity: str = "gini"
    max_depth: int = 30
    num_trees: int = 40
    max_bins: int = 70
    seed: int = SEED
    feature_subset: str = "sqrt"
    max_fit_rows: int | None = None
    max_bin_rows: int | None = None

    def __post_init__(self) -> None:
        if self.impurity not in IMPURITIES:
            raise ValueError(
                f"impurity must be one of {IMPURITIES}, not {self.impurity!r}"
            )
        if not 0 <= self.max_depth <= MAX_TREE_DEPTH:
            raise ValueError(
                f"max_depth must lie between 0 and {MAX_TREE_DEPTH}, not {self.max_depth}"
            )
        if self.num_trees < 1 or self.max_bins < 2:
            raise ValueError("a forest needs at least one tree and two bins")
        if any(
            limit is not None and limit < 1
            for limit in (self.max_fit_rows, self.max_bin_rows)
        ):
            raise ValueError("max_fit_rows and max_bin_rows must be at least 1")

    def rows_fitted(self, n_rows: int) -> int:
        """Return the approximate number of rows used for training, out of ``n_rows``."""
        return min(n_rows, self.max_fit_rows or n_rows)

    def features_per_node(self, n_features: int) -> int:
        """Return the number of features considered for the split at each node."""
        sizes = {
            "all": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": math.log2(n_features),
            "onethird": n_features / 3,
        }
        sizes["auto"] = sizes["sqrt" if self.num_trees > 1 else "all"]
        if self.feature_subset.isdecimal():
            return min(int(self.feature_subset), n_features)
        subset_size = (
            sizes[self.feature_subset]
            if self.feature_subset in sizes
            else float(self.feature_subset) * n_features
        )
        return max(1, math.ceil(subset_size))


# A fast-to-train forest for studies that fit one model per held-out group.
LIGHT_FOREST = ForestSettings(
    max_depth=7, num_trees=50, max_bins=17, max_fit_rows=1_000_000
)


@dataclass(frozen=True)
class TuningSettings:
    """Hyperparameter grid and cross-validation settings."""

    max_bins: tuple[int, ...] = (17, 30)
    max_depth: tuple[int, ...] = (7, 12)
    num_trees: tuple[int, ...] = (50, 80)
    impurity: tuple[str, ...] = IMPURITIES
    folds: int = FOLDS
    metric: str = "accuracy"

    def __post_init__(self) -> None:
        if self.metric not in METRICS:
            raise ValueError(f"metric must be one of {METRICS}, not {self.metric!r}")
        if self.folds < 2:
            raise ValueError("cross-validation needs at least two folds")
        if not all((self.max_bins, self.max_depth, self.num_trees, self.impurity)):
            raise ValueError("every setting of the grid needs at least one value")

    def candidates(
        self, base: ForestSettings = ForestSettings()
    ) -> list[ForestSettings]:
        """Return each distinct combination in the grid, with the remaining settings taken from ``base``."""
        grid = product(self.max_bins, self.max_depth, self.num_trees, self.impurity)
        return [
            replace(
                base, max_bins=bins, max_depth=depth, num_trees=trees, impurity=impurity
            )
            for bins, depth, trees, impurity in dict.fromkeys(grid)
        ]
