"""Arithmetic on monetary amounts.

Sums stay exact decimals. Display-only ratios are doubles computed from those sums. Ratios that
are rounded or compared with a threshold are computed exactly, so that a value just below a
boundary never crosses it. Division by zero returns null, whether or not ANSI mode is enabled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, format_number, lit, nullif, try_divide, when
from pyspark.sql.types import DecimalType

MONEY_SUM_TYPE = "decimal(28,2)"
QUANTITY_SUM_TYPE = "decimal(28,4)"

Operand = Column | str

_LOW_DIGITS = 5


def _cast(value: Operand, type_name: str) -> Column:
    """Cast a Column or SQL expression string to `type_name`."""
    if isinstance(value, str):
        return expr(f"CAST({value} AS {type_name})")
    return value.cast(type_name)


def cast_money(amount: Operand) -> Column:
    """Cast an amount to the decimal type used for all monetary sums."""
    return _cast(amount, MONEY_SUM_TYPE)


def exact_sum(amount: str, amount_type: DecimalType) -> Column:
    """Sum a decimal expression, returning a decimal with precision 28 and the same scale.

    Spark sums decimals of up to eight digits as plain integers, and wider ones as byte arrays that
    it decodes for every row, which takes nearly twice as long. So the five low-order digits of each
    amount are summed as a narrow decimal and the high-order digits, which few amounts have, as a
    bigint. Neither sum can overflow below 10^13 rows or a total of 23 digits.
    """
    scale = amount_type.scale
    result_type = f"decimal(28,{amount_type.scale})"
    if amount_type.precision > 18 or scale > _LOW_DIGITS:
        return expr(f"CAST(sum({amount}) AS {result_type})")
    high_unit = 10 ** (_LOW_DIGITS - scale)
    narrow_type = f"decimal(8,{scale})"
    is_small = f"({amount}) > -{high_unit} AND ({amount}) < {high_unit}"
    unscaled = f"bigint(({amount}) * {10**scale})"
    low_part = f"{unscaled} % {10**_LOW_DIGITS} * 1E-{scale}BD"
    low_sum = f"sum(if({is_small}, CAST({amount} AS {narrow_type}), CAST({low_part} AS {narrow_type})))"
    high_sum = f"sum(if({is_small}, NULL, {unscaled} div {10**_LOW_DIGITS}))"
    total = f"CAST({high_sum} AS decimal(19,0)) * {high_unit} + {low_sum}"
    return expr(
        f"if({high_sum} IS NULL, CAST({low_sum} AS {result_type}), CAST({total} AS {result_type}))"
    )


def ratio(numerator: Operand, denominator: Operand) -> Column:
    """Return the unrounded quotient, or null if `denominator` is zero."""
    return try_divide(_cast(numerator, "double"), _cast(denominator, "double"))


def percent(part: Operand, whole: Operand) -> Column:
    """Return `part` as an unrounded percentage of `whole`, or null if `whole` is zero."""
    return try_divide(_cast(part, "double") * 100, _cast(whole, "double"))


def rounded_ratio(
    amount: Operand, divisor: Operand, result_type: DecimalType
) -> Column:
    """Divide amounts and round once, half away from zero. Return null if `result_type` overflows.

    Spark rounds a decimal quotient to six places, and double rounding gives the wrong result for
    0.0049999. Subtracting the remainder first truncates the quotient exactly, one place past the
    result's scale, which leaves the final cast as the only rounding step.
    """
    scale_factor = 10 ** (result_type.scale + 1)
    divisor = nullif(_cast(divisor, "decimal(30,2)"), lit(0))
    scaled = _cast(amount, "decimal(32,2)") * scale_factor
    truncated = try_divide(scaled - scaled % divisor, divisor)
    return (truncated / scale_factor).try_cast(result_type)


def rounded_percent(part: Operand, whole: Operand, result_type: DecimalType) -> Column:
    """Return `part` as a percentage of `whole`, rounded as in `rounded_ratio`."""
    return rounded_ratio(_cast(part, "decimal(30,2)") * 100, whole, result_type)


def percent_at_least(
    part: Operand, whole: Operand, threshold: float | Decimal
) -> Column:
    """Check exactly if `part` is at least `threshold` percent of `whole`; null if `whole` is 0."""
    whole = cast_money(whole)
    excess = cast_money(part) * 100 - whole * lit(Decimal(str(threshold)))
    return when(whole > 0, excess >= 0).when(whole < 0, excess <= 0)


def format_decimal(value: Operand, decimals: int) -> Column:
    """Format a number as text such as 1,234.50. `format_number` alone would round half to even."""
    return format_number(F.round(value, decimals), decimals)
