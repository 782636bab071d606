"""Division and rounding that give deterministic results on any cluster.

Money is summed as decimals, so totals do not depend on how rows are partitioned. These helpers
keep that exactness through the final division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this many units of the last decimal place, double division errs by less than 1e-6 units.
_FAST_PATH_MAX_UNITS = 1e9
_FAST_PATH_MAX_ROUNDING_DISTANCE = 0.4999


def divide_exact(
    dividend: str, divisor: str, scale: int, *, half_even: bool = False
) -> Column:
    """Return the exact quotient rounded once to ``scale`` (at most 4); null on a zero divisor.

    Ties round away from zero unless ``half_even`` is set. Spark divides wide decimals to as few as
    six places, which can turn a near-tie into a tie. Multiplying back by the divisor detects when
    that has caused rounding in the wrong direction.
    """
    # The decimal factor keeps two integers from being divided as doubles.
    quotient = f"try_divide(({dividend}) * 1BD, {divisor})"
    rounded = f"{'bround' if half_even else 'round'}({quotient}, {scale})"
    corrected = f"round(2 * {quotient} - {rounded}, {scale})"
    residual = f"abs(({dividend}) - {rounded} * ({divisor}))"
    return F.expr(
        f"if({residual} > abs({divisor}) * 5E-{scale + 1}BD, {corrected}, {rounded})"
    )


def divide_per_row(dividend: Column | str, divisor: Column | str, scale: int) -> Column:
    """Divide a row's amount, rounding half to even at ``scale`` (at most 4); null on a zero divisor.

    Decimal division is slow, so it is only used when the quotient is very large or close to a
    rounding tie. For all other rows, doubles are precise enough to give the same rounded result.
    """
    double_operands = (
        F.call_function("double", operand) for operand in (dividend, divisor)
    )
    units = F.try_divide(*double_operands) * 10**scale
    rounded = F.rint(units)
    use_fast_path = (F.abs(units) < _FAST_PATH_MAX_UNITS) & (
        F.abs(units - rounded) < _FAST_PATH_MAX_ROUNDING_DISTANCE
    )
    fast_result = rounded.try_cast("int") * F.expr(f"1E-{scale}BD")
    return F.when(use_fast_path, fast_result).otherwise(
        F.bround(F.try_divide(dividend, divisor), scale)
    )


def percent(part: str, total: str, scale: int = 2) -> Column:
    """Return ``part`` as a percentage of ``total``, ties away from zero; null if ``total`` is 0."""
    return divide_exact(f"({part}) * 100", total, scale)


def ratio(dividend: str, divisor: str) -> Column:
    """Return the unrounded quotient as a double; null on a zero divisor."""
    return F.expr(f"try_divide(double({dividend}), double({divisor}))")


def sum_or_zero(values: str) -> Column:
    """Sum ``values``, returning 0 instead of null when there are none."""
    return F.expr(f"coalesce(sum({values}), 0)")
