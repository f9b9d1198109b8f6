"""Prediction task definitions and tree hyperparameters."""

from dataclasses import dataclass, replace
from itertools import product

from larkwood.functions.chance import DEFAULT_SEED


@dataclass(frozen=True)
class Problem:
    """Column configuration for a prediction task.

    `key` identifies a row and is used for deterministic splits. `classes` lists the label values
    in ascending order, and is empty for regression. If `max_categories` is set, features with at
    most that many distinct values are treated as unordered categories.
    """

    key: str
    features: tuple[str, ...]
    label: str
    classes: tuple[int, ...] = ()
    max_categories: int | None = None


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for a decision tree, or a random forest if `trees` is greater than 1.

    A fitted model is held in one process and sent to every executor. Training therefore uses a
    random sample of at most `max_training_rows`, which also caps the number of leaves per tree.
    Use `None` to train on all rows when `max_depth` already keeps the model small.
    """

    impurity: str = "gini"
    max_depth: int = 5
    max_bins: int = 32
    min_gain: float = 0.0
    min_leaf_rows: int = 1
    trees: int = 1
    seed: int = DEFAULT_SEED
    max_training_rows: int | None = 600_000


# Presets: an untuned tree, the best known tree, a forest of those, and two regression models.
BASELINE_TREE = TreeSettings()
TUNED_TREE = TreeSettings(impurity="entropy", max_depth=30, max_bins=40)
FOREST = replace(TUNED_TREE, trees=25)
REGRESSION_TREE = TreeSettings(impurity="variance", max_training_rows=None)
REGRESSION_FOREST = replace(REGRESSION_TREE, trees=25)

# An untuned tree trained without sampling, so its decision rules describe the full table.
RULE_TREE = replace(BASELINE_TREE, max_training_rows=None)

# The 16 hyperparameter combinations for grid search.
SEARCH_GRID = tuple(
    TreeSettings(impurity, max_depth, max_bins, min_gain)
    for impurity, max_depth, max_bins, min_gain in product(
        ("gini", "entropy"), (20, 30), (30, 40), (0.0, 0.025)
    )
)
# A tree needs one bin per category, and there are 40 soil types.
CATEGORICAL_GRID = tuple(
    settings for settings in SEARCH_GRID if settings.max_bins >= 40
)
