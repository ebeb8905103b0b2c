"""Exact significance tests as column expressions."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    least,
    lit,
    ln,
    sequence,
    sqrt,
    when,
)

# Truncate the tail after this many standard deviations plus extra terms; the rest rounds away.
_DEVIATIONS = 10
_EXTRA_TERMS = 40


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return P(X >= successes) for a binomially distributed X."""
    if probability in (0, 1):
        return (successes <= trials * probability).cast("double")
    return (
        when(successes <= 0, 1.0)
        .when(
            successes > trials * probability,
            _sum_upper_tail(successes, trials, probability),
        )
        .otherwise(1 - _sum_upper_tail(trials - successes + 1, trials, 1 - probability))
    )


def _sum_upper_tail(start: Column, trials: Column, probability: float) -> Column:
    """Sum the upper tail from a count above the mean, where terms decay at an increasing rate."""
    log_first_term = (
        _log_factorial(trials)
        - _log_factorial(start)
        - _log_factorial(trials - start)
        + start * math.log(probability)
        + (trials - start) * math.log1p(-probability)
    )
    tail_width = (
        ceil(_DEVIATIONS * sqrt(trials * probability * (1 - probability)))
        + _EXTRA_TERMS
    )
    odds = probability / (1 - probability)
    return exp(log_first_term) * aggregate(
        sequence(least(trials, start + tail_width), start, lit(-1)),
        lit(0.0),
        lambda acc, k: 1 + acc * odds * (trials - k) / (k + 1),
    )


def _log_factorial(count: Column) -> Column:
    """Compute ln(count!) exactly if the factorial fits in 64 bits, else by Stirling's series."""
    n = count.cast("double")
    correction = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5)
    series = (n + 0.5) * ln(n) - n + math.log(2 * math.pi) / 2 + correction
    return when(count <= 20, ln(factorial(count.cast("int")))).otherwise(series)
