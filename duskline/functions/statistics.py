"""SQL expressions for tail probabilities, rounding and deterministic random draws."""

from __future__ import annotations

SEED = 42


def round_half_even(value: str, decimals: int) -> str:
    """Round half to even, tolerating floating-point error from chained divisions."""
    return f"bround(round({value}, 11), {decimals})"


def chi_squared_tail(statistic: str) -> str:
    """Return the upper-tail probability of the chi-squared distribution with one degree of freedom.

    This is twice the normal tail at ``sqrt(statistic)``. Uses a power series near zero and Laplace's continued
    fraction elsewhere (Abramowitz and Stegun 26.2.11 and 26.2.14) to preserve precision for very small probabilities.
    """
    z = f"sqrt({statistic})"
    twice_density = f"sqrt(2 / pi()) * exp(-({statistic}) / 2)"
    series = f"aggregate(sequence(60, 1), 1D, (rest, i) -> 1 + rest * ({statistic}) / (2 * i + 1))"
    continued_fraction = (
        f"aggregate(sequence(120, 1), {z}, (rest, i) -> {z} + i / rest)"
    )
    return f"if({statistic} < 6, 1 - {twice_density} * {z} * {series}, {twice_density} / {continued_fraction})"


def student_t_p_value(t: str, dof: str) -> str:
    """Return the two-sided p-value of a Student's t statistic with integer degrees of freedom.

    For integer ``dof``, the CDF is a finite sum of cosine powers (Abramowitz and Stegun 26.7.3 and 26.7.4).
    """
    angle = f"atan(abs({t}) / sqrt({dof}))"
    powers = f"filter(sequence({dof}, 0), i -> i BETWEEN 2 AND ({dof}) - 2 AND (({dof}) - i) % 2 = 0)"
    series = f"sin({angle}) * aggregate({powers}, 1D, (rest, i) -> 1 + rest * pow(cos({angle}), 2) * (i - 1) / i)"
    odd_dof_expr = f"2 / pi() * ({angle} + if({dof} > 1, cos({angle}) * {series}, 0))"
    return f"abs(1 - if(({dof}) % 2 = 0, {series}, {odd_dof_expr}))"


def sample_skew(value: str) -> str:
    """Build an aggregate for bias-corrected skewness, which is null for a constant column or under three values."""
    n = f"double(count({value}))"
    return f"if({n} > 2 AND min({value}) < max({value}), skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2), NULL)"


def most_frequent(value: str, count: str) -> str:
    """Build an aggregate for the value with the highest count, breaking ties by the smallest value."""
    return f"min(struct(-{count}, {value} AS value)).value"


def uniform_draw(seed: int, *keys: str) -> str:
    """Hash the seed and keys to a uniform value in the open interval (0, 1), deterministic across task retries."""
    return f"((shiftrightunsigned(xxhash64({int(seed)}L, {', '.join(keys)}), 12) + 0.5D) / {2**52}D)"
