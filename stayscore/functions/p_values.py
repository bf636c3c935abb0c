"""Upper-tail probabilities (p-values) of the test statistics used for drift detection."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    exp,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
)

_KOLMOGOROV_TERMS = 100
# Below this value the alternating series converges too slowly, and the tail probability is 1 to twelve digits.
_KOLMOGOROV_FLOOR = 0.2
# At or above the cutoff, erfc(sqrt(x)) < 1e-18. Below it, the series converges within _ERFC_TERMS terms.
_ERFC_CUTOFF = 40
_ERFC_TERMS = 200


def kolmogorov_tail(scaled_distance: Column) -> Column:
    """Compute the Kolmogorov survival function: 2 * sum of (-1)^(k-1) * exp(-2 k^2 x^2)."""
    series = aggregate(
        sequence(lit(1), lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: acc
        + F.pow(-1.0, k - 1) * exp(-2 * F.pow(k * scaled_distance, 2)),
    )
    return when(scaled_distance < _KOLMOGOROV_FLOOR, 1.0).otherwise(
        _clip_probability(2 * series)
    )


def chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Compute the chi-squared survival function using its closed form for integer degrees of freedom."""
    x = statistic / 2
    n_terms = floor(dof / 2).cast("int")
    erfc = when(
        x < _ERFC_CUTOFF, 1 - _gamma_series(x, 0.5, lit(_ERFC_TERMS))
    ).otherwise(0.0)
    return (
        when((dof == 0) | (x <= 0), 1.0)
        .when(dof % 2 == 0, _clip_probability(_gamma_series(x, 0.0, n_terms)))
        .otherwise(_clip_probability(erfc + _gamma_series(x, 0.5, n_terms)))
    )


def _gamma_series(x: Column, first_power: float, n_terms: Column) -> Column:
    """Sum exp(-x) x^a / Gamma(a + 1) for a = first_power, first_power + 1, ..., computing terms in log space."""

    def make_state(power: Column, log_term: Column, total: Column) -> Column:
        return struct(
            power.alias("power"), log_term.alias("log_term"), total.alias("total")
        )

    def add_term(acc: Column, step: Column) -> Column:
        power = acc["power"] + step
        return make_state(
            power, acc["log_term"] + log(x / power), acc["total"] + exp(acc["log_term"])
        )

    initial = make_state(
        lit(first_power),
        first_power * log(x) - x - math.lgamma(first_power + 1),
        lit(0.0),
    )
    return aggregate(
        array_repeat(lit(1), n_terms), initial, add_term, lambda acc: acc["total"]
    )


def _clip_probability(value: Column) -> Column:
    return least(greatest(value, lit(0.0)), lit(1.0))
