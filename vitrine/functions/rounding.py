"""SQL builders for means and ratios that stay exact until the final rounding.

Floating-point sums are order-dependent, so a mean close to a rounding tie could round differently
between runs. Values are summed as decimals to avoid this.
"""

from collections.abc import Sequence
from enum import Enum

# No decimal type with scale 16 can hold the sum of a trillion large values, so values are split by
# magnitude into three partial sums. Doubles from 1e10 have only six decimal places of precision,
# and those from 1e20 lack even integer precision.
SUM_PARTS = ("fine", "coarse", "outsized")
_COARSE_THRESHOLD = 1e10
OVERFLOW_THRESHOLD = 1e20

# Doubles of this magnitude or larger have no fractional part to round.
_INTEGER_THRESHOLD = 1e16


class RoundingMode(Enum):
    """Tie-breaking rule for rounding. Each value names the Spark function that implements it."""

    TO_EVEN = "bround"
    AWAY_FROM_ZERO = "round"


def decimal_sql(expr: str) -> str:
    """Cast the double `expr` to its decimal representation; null if its magnitude is >= 1e10."""
    return f"CASE WHEN abs({expr}) < {_COARSE_THRESHOLD}D THEN CAST({expr} AS DECIMAL(28, 16)) END"


def parts_sql(expr: str) -> list[str]:
    """Split the double `expr` into one term per sum in `SUM_PARTS`. At most one is non-null."""
    is_coarse = (
        f"abs({expr}) >= {_COARSE_THRESHOLD}D AND abs({expr}) < {OVERFLOW_THRESHOLD}D"
    )
    return [
        decimal_sql(expr),
        f"CASE WHEN {is_coarse} THEN CAST({expr} AS DECIMAL(28, 6)) END",
        f"CASE WHEN abs({expr}) >= {OVERFLOW_THRESHOLD}D THEN {expr} END",
    ]


def rounded_double_sql(expr: str, mode: RoundingMode, scale: int = 2) -> str:
    """Scale, round and rescale the double `expr`, so 1.015 gives 1.01 in either rounding mode."""
    rounded = f"{mode.value}({expr} * 1E{scale}D) / 1E{scale}D"
    return f"if(abs({expr}) < {_INTEGER_THRESHOLD}D, {rounded}, {expr})"


def rounded_ratio_sql(total: str, count: str, mode: RoundingMode, scale: int) -> str:
    """Divide the decimal or integer `total` by `count` and round; null if `count` is 0."""
    half_step = f"(nullif({count}, 0) * 5E-{scale + 1}BD)"
    unscaled = f"(abs({total}) DIV {half_step} + 1) DIV 2"
    if mode is RoundingMode.TO_EVEN:
        # Undo the round-up for ties whose lower neighbour is even.
        unscaled += f" - int(abs({total}) % (4 * {half_step}) = {half_step})"
    return f"(signum({total}) * ({unscaled}) / 1E{scale}D)"


def mean_of_totals_sql(
    partial_sums: Sequence[str],
    count: str,
    mode: RoundingMode,
    *,
    as_double: bool = False,
) -> str:
    """Compute the mean of `count` values to two decimal places from their `SUM_PARTS` sums.

    Rounds the exact decimal mean by default, or the double-precision mean if `as_double` is set.
    """
    fine, coarse, overflow = partial_sums
    approx_total = " + ".join(
        f"coalesce(double({total}), 0D)" for total in partial_sums
    )
    approx_mean = f"try_divide({approx_total}, {count})"
    if as_double:
        return rounded_double_sql(approx_mean, mode)
    exact = " + ".join(
        f"coalesce(CAST({total} AS DECIMAL(37, 16)), 0)" for total in (fine, coarse)
    )
    in_range = f"abs({approx_total}) < least({OVERFLOW_THRESHOLD}D, {_INTEGER_THRESHOLD}D * {count})"
    return (
        f"CASE WHEN {overflow} IS NULL AND {in_range} "
        f"THEN {rounded_ratio_sql(f'({exact})', count, mode, 2)} "
        f"ELSE {mode.value}({approx_mean}, 2) END"
    )


def rounded_mean_sql(expr: str, mode: RoundingMode, *, as_double: bool = False) -> str:
    """Aggregate the non-null values of `expr` to a mean, rounded as in `mean_of_totals_sql`."""
    partial_sums = [f"sum({part})" for part in parts_sql(expr)]
    return mean_of_totals_sql(partial_sums, f"count({expr})", mode, as_double=as_double)
