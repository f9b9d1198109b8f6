"""Hyperparameters for implicit-feedback alternating least squares (ALS).

The model follows Hu, Koren and Volinsky (2008). A pair played `r` times has preference 1 with
confidence `1 + alpha * r`; unobserved pairs have preference 0 with confidence 1. As in Zhou
et al. (2008), a vector's L2 penalty is weighted by `regularisation` times its number of pairs.
"""

from dataclasses import dataclass
from itertools import product

from larkwood.functions.chance import DEFAULT_SEED


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: factor rank, loss weights, iteration count and random seed."""

    rank: int
    regularisation: float
    alpha: float
    iterations: int = 5
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.rank, self.iterations) < 1
            or self.regularisation <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                f"alpha must not be negative, and the rest must be positive: {self}"
            )


# Baseline settings, the best known settings, and the search grid used to find them.
UNTUNED = AlsSettings(rank=10, regularisation=0.01, alpha=1.0)
TUNED = AlsSettings(rank=40, regularisation=5.0, alpha=50.0)
SEARCH_GRID = tuple(
    AlsSettings(rank, regularisation, alpha, iterations=20)
    for rank, regularisation, alpha in product((30, 40), (4.0, 5.0), (40.0, 50.0))
)
