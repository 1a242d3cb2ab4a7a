"""Unit constants, exact rounding and quantiles."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

MIB = 2**20
GIB = 2**30
MICROS_PER_SECOND = 10**6


def round_ratio(
    numerator: str,
    denominator: str = "1",
    *,
    factor: Fraction | float = 1,
    places: int = 2,
) -> Column:
    """Compute ``numerator * factor / denominator``, rounded half away from zero without floating-point error.

    Both operands are integer SQL expressions, and ``factor`` is treated as an exact decimal (1.1 is 11/10), so
    an exact tie such as 0.605 always rounds to 0.61. Returns a bigint if ``places`` is zero, otherwise a
    double. Returns null if an operand is null or the denominator is zero.

    Floating-point division is sufficient for almost all rows. When the quotient is within its error bound of
    a tie, decimal division counts the whole half-units instead, and an odd count rounds away from zero.
    """
    scale = 10**places * Fraction(str(factor))
    multiplier, divisor = (2 * scale).as_integer_ratio()
    if not 0 < multiplier < 10**17 or divisor >= 10**17:
        raise ValueError(
            f"factor must be positive and have a moderate number of digits, got {factor}"
        )

    approx = f"try_divide(({numerator}) * {float(scale)}D, {denominator})"
    # Above 4e18 the half-unit count would overflow 64 bits, and a double has no fractional digits left to round.
    is_near_tie = f"abs({approx} - rint({approx})) + abs({approx}) * 1e-15 >= 0.5D AND abs({approx}) < 4e18"
    half_units = f"(({numerator}) * {multiplier}BD) div (({denominator}) * {divisor}BD)"
    exact = f"shiftright({half_units} + int({approx} > 0), 1)"
    if places == 0:
        return F.expr(f"IF({is_near_tie}, {exact}, try_cast(rint({approx}) AS BIGINT))")
    # Adding zero normalizes -0.0 to 0.0.
    return F.expr(f"IF({is_near_tie}, {exact}, rint({approx}) + 0) / {10**places}D")


def quantile_of_sorted(values: Column, quantile: float) -> Column:
    """Return the quantile of a sorted array, interpolated at position ``quantile * (n - 1)``, or null if empty."""
    position = (F.size(values) - 1) * quantile
    lower = F.get(values, F.floor(position).cast("int"))
    upper = F.get(values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position % 1)


def quantile_of_ranked(
    value_col: str, rank_col: str, count_col: str, quantile: float
) -> Column:
    """Compute an interpolated quantile as an aggregate over rows that have rank and group size columns.

    Unlike ``percentile``, this keeps only two values per group in memory rather than the whole group.
    """
    position = (F.col(count_col) - 1) * quantile + 1
    lower = F.max(F.when(F.col(rank_col) == F.floor(position), F.col(value_col)))
    upper = F.max(F.when(F.col(rank_col) == F.ceil(position), F.col(value_col)))
    return lower + (upper - lower) * F.max(position % 1)
