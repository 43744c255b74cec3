"""Compare, sort and round ratios of counts without floating-point error."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, lit, when

_WIDE_DECIMAL_TYPE = "decimal(38,0)"
_LIMB_BASE = 10**12
_NUM_LIMBS = 4


def as_fraction(threshold: float) -> Fraction:
    """Convert a threshold to its intended fraction, e.g. 0.03 to 3/100 rather than the nearest double."""
    return Fraction(threshold).limit_denominator(10**9)


def wide_product(left: Column | str, right: Column | str) -> Column:
    """Multiply two counts as wide decimals to avoid overflow."""
    left, right = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (left, right)
    )
    return left.cast(_WIDE_DECIMAL_TYPE) * right


def ratio_at_least(numerator: Column, denominator: Column, threshold: float) -> Column:
    """Check ``numerator / denominator >= threshold`` exactly, so a ratio equal to the threshold passes."""
    min_ratio = as_fraction(threshold)
    return wide_product(numerator, lit(min_ratio.denominator)) >= wide_product(
        denominator, lit(min_ratio.numerator)
    )


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an array sort key from the ratio's integer part and 48 decimal places, using long division."""
    remainder = numerator.cast(_WIDE_DECIMAL_TYPE)
    limbs = []
    for _ in range(_NUM_LIMBS + 1):
        limbs.append(call_function("div", remainder, denominator))
        remainder = remainder % denominator * _LIMB_BASE
    return array(*limbs)


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half to even at one decimal place, or null when ``total`` is 0."""
    scaled = part * 1000
    tenths = call_function("div", scaled, total)
    excess = scaled % total * 2 - total
    round_up = (excess > 0) | ((excess == 0) & (tenths % 2 == 1))
    return when(total > 0, (tenths + round_up.cast("long")) / 10)
