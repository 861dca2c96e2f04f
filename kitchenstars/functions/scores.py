"""Column expressions for star rating metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, least, lit, sqrt, try_divide

from kitchenstars.schemas import STAR_COLUMNS, STARS

LOW_STARS = (1, 2)
RATING_MEASURES = (
    "n_orders",
    "n_rated",
    "n_ratings",
    "n_low",
    "star_sum",
    *STAR_COLUMNS,
)


def has_valid_score() -> Column:
    """Check whether the review score is between one and five stars."""
    return col("score").between(STARS[0], STARS[-1])


def has_low_score() -> Column:
    """Check whether the review score is one or two stars."""
    return col("score").isin(*LOW_STARS)


def sum_columns(*names: str) -> list[Column]:
    """Build a sum aggregate per column, keeping its name and returning 0 if all values are null."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in names]


def rating_count() -> Column:
    """Sum the five star count columns of a row, treating nulls as 0."""
    return expr(" + ".join(f"coalesce({name}, 0L)" for name in STAR_COLUMNS))


def mean_score() -> Column:
    """Return ``star_sum / n_ratings``, or null if there are no ratings."""
    return try_divide("star_sum", "n_ratings")


def score_variance() -> Column:
    """Compute the sample variance of a star histogram.

    The result is exactly 0 if all ratings are equal, and null for a single rating.
    """
    squared_deviations = (
        col(name) * (star - mean_score()) ** 2
        for star, name in zip(STARS, STAR_COLUMNS)
    )
    return try_divide(sum(squared_deviations), col("n_ratings") - 1)


def star_overlap(left: str, right: str) -> Column:
    """Compute the histogram intersection of two struct columns, from 0 (disjoint) to 1 (equal)."""
    overlap_terms = (
        f"least({left}.{name} / {left}.n_ratings, {right}.{name} / {right}.n_ratings)"
        for name in STAR_COLUMNS
    )
    return least(expr(" + ".join(overlap_terms)), lit(1.0))


def days_per_review() -> Column:
    """Return ``days_product / n_reviews``, or null if there are no reviews."""
    return try_divide("days_product", "n_reviews")


def score_bit() -> Column:
    """Encode a valid score as a bit flag, so ``bit_or`` collects distinct scores in a bitmask."""
    return expr("shiftleft(1, score)")


def rating_measures(bitmask_col: str) -> dict[str, Column]:
    """Derive the additive ``RATING_MEASURES`` of an order from its nullable score bitmask."""
    bitmask = f"coalesce({bitmask_col}, 0)"
    star_flags = {star: f"getbit({bitmask}, {star})" for star in STARS}
    measures = {
        "n_orders": "1",
        "n_rated": f"{bitmask} != 0",
        "n_ratings": f"bit_count({bitmask})",
        "n_low": " + ".join(star_flags[star] for star in LOW_STARS),
        "star_sum": " + ".join(f"{star} * {flag}" for star, flag in star_flags.items()),
        **dict(zip(STAR_COLUMNS, star_flags.values())),
    }
    return {name: expr(f"bigint({measure})") for name, measure in measures.items()}


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval for ``successes`` out of ``trials``."""
    k = successes.cast("double")
    n = trials.cast("double")
    return (k + z * z / 2 - z * sqrt(k * (n - k) / n + z * z / 4)) / (n + z * z)
