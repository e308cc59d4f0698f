"""Default parameters for the data splits and models."""

from dataclasses import dataclass
from fractions import Fraction

# The rating scale, in stars.
MIN_RATING = 0.5
MAX_RATING = 5.0

# Regularization of movie and user effects, expressed as a pseudo-count of ratings with zero residual.
MOVIE_PENALTY = 2.3
USER_PENALTY = 4.8

# Reference year for computing a movie's age.
AS_OF_YEAR = 2023

# Minimum number of ratings required to use a genre combination's mean.
MIN_GENRE_SUPPORT = 1000

# Nearest-neighbour smoothing: the default k, the candidate values for tuning, and the number of tuning resamples.
DEFAULT_NEIGHBOURS = 9
NEIGHBOUR_CHOICES = (5, 7, 9)
DEFAULT_RESAMPLES = 25

# Number of movies recommended per user.
DEFAULT_TOP_K = 10

# Minimum number of users who must have rated both movies for their similarity to be used.
MIN_COMMON_USERS = 20

# Random seed for everything except the holdout split.
SEED = 2023


@dataclass(frozen=True)
class SplitParameters:
    """Holdout and test split parameters. Shares are ``Fraction`` values to avoid rounding error in sample sizes."""

    holdout_share: Fraction = Fraction(1, 10)
    holdout_seed: int = 1
    test_share: Fraction = Fraction(1, 5)
    test_seed: int = SEED

    def __post_init__(self) -> None:
        if not (0 < self.holdout_share < 1 and 0 < self.test_share < 1):
            raise ValueError("shares must lie strictly between 0 and 1")


@dataclass(frozen=True)
class ModelParameters:
    """Hyperparameters of the additive model. If several neighbour counts are given, fitting selects the best."""

    movie_penalty: float = MOVIE_PENALTY
    user_penalty: float = USER_PENALTY
    as_of_year: int = AS_OF_YEAR
    rate_neighbours: tuple[int, ...] = (DEFAULT_NEIGHBOURS,)
    week_neighbours: tuple[int, ...] = (DEFAULT_NEIGHBOURS,)
    min_genre_support: int = MIN_GENRE_SUPPORT
    resamples: int = DEFAULT_RESAMPLES
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.movie_penalty < 0 or self.user_penalty < 0:
            raise ValueError("penalties must not be negative")
        if (
            min(self.rate_neighbours, default=0) < 1
            or min(self.week_neighbours, default=0) < 1
        ):
            raise ValueError(
                "each smoothed term needs at least one positive neighbour count"
            )
        if self.resamples < 1:
            raise ValueError("tuning needs at least one resample")


@dataclass(frozen=True)
class NeighbourParameters:
    """Hyperparameters of the item-based neighbour model. ``damping`` is the weight of a zero pseudo-residual."""

    n_neighbours: int = 10
    min_common: int = MIN_COMMON_USERS
    damping: float = 1.0

    def __post_init__(self) -> None:
        if self.n_neighbours < 1 or self.min_common < 1 or self.damping < 0:
            raise ValueError(
                "the numbers of neighbours and common users must be positive, the damping not negative"
            )


@dataclass(frozen=True)
class FactorParameters:
    """Hyperparameters of the latent-factor model: the rank and the ridge penalties of the factors and the baseline.

    A factor vector fitted on ``n`` ratings has the penalty ``factor_penalty + n * penalty_per_rating``.
    Use ``tune_factors`` to select the rank and these two penalties for other datasets.
    """

    rank: int = 8
    factor_penalty: float = 2.0
    iterations: int = 4
    movie_penalty: float = MOVIE_PENALTY
    user_penalty: float = USER_PENALTY
    seed: int = SEED
    penalty_per_rating: float = 0.08

    def __post_init__(self) -> None:
        if self.rank < 1 or self.iterations < 1 or self.factor_penalty <= 0:
            raise ValueError("rank, iterations and the factor penalty must be positive")
        if self.penalty_per_rating < 0:
            raise ValueError("the penalty per rating must not be negative")
