"""Exact arithmetic on monetary amounts.

Source amounts are doubles, whose sums depend on the order of addition and therefore on Spark's
partitioning. To stay deterministic, sums and published ratios rely on decimal or integer arithmetic.
Residuals (out-of-range amounts or digits beyond six decimal places) are summed separately as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendmill.functions.columns import ColumnOrName, as_column, coalesce_zero

# Distance from a rounding tie, in units of the last retained digit, within which doubles may round incorrectly.
_ROUNDING_TOLERANCE = 0.001
_MILLION = 1e6
# At or above this magnitude, a double cannot resolve one millionth of a rupee.
_SPLIT_LIMIT = 2.0**33
_AMOUNT_TYPE = "decimal(24, 6)"


def to_decimal_amount(amount: ColumnOrName) -> Column:
    """Cast an amount to a decimal with scale 6. Amounts of 10^18 or more fail the job, reporting the value."""
    return _cast_or_raise(
        amount,
        _AMOUNT_TYPE,
        "The amount %s is out of range; this job takes amounts below 10^18.",
    )


def to_decimal_rate(rate: ColumnOrName) -> Column:
    """Cast a rate or fraction to a decimal with scale 10. Rates of 1000 or more fail the job, reporting the value."""
    return _cast_or_raise(
        rate,
        "decimal(13, 10)",
        "The rate %s is out of range; rates are fractions below 1000.",
    )


def split_amount(amount: ColumnOrName) -> tuple[Column, Column, Column]:
    """Split an amount into whole rupees (bigint), remaining millionths (bigint) and a residual (double).

    Bigint sums are as exact as decimal sums, and several times faster in per-row window aggregations.
    The residual is null for typical amounts and holds the entire amount at or above `_SPLIT_LIMIT`.
    """
    value = as_column(amount)
    in_range_value = F.when(F.abs(value) >= _SPLIT_LIMIT, 0.0).otherwise(value)
    rupees = F.rint(in_range_value)
    millionths = F.rint((in_range_value - rupees) * _MILLION)
    residual = value - (rupees * _MILLION + millionths) / _MILLION
    return (
        rupees.cast("bigint"),
        millionths.cast("bigint"),
        F.when(residual != 0, residual),
    )


def combine_to_millionths(
    rupees: ColumnOrName, millionths: ColumnOrName, residual: ColumnOrName
) -> Column:
    """Combine `split_amount` parts, or their sums, into millionths as a double; integral if there is no residual."""
    return (
        as_column(rupees) * _MILLION
        + as_column(millionths)
        + coalesce_zero(residual) * _MILLION
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Aggregate function: sum non-null amounts of any magnitude as a double, or return null if there are none."""
    decimal_amount = as_column(amount).try_cast(_AMOUNT_TYPE)
    residual = as_column(amount).cast("double") - coalesce_zero(
        decimal_amount.cast("double")
    )
    return coalesce_zero(F.sum(decimal_amount).cast("double")) + F.sum(residual)


def sum_amounts_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate function: like `sum_amounts`, but return 0 if there are no non-null amounts."""
    return coalesce_zero(sum_amounts(amount))


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimal_places: int
) -> Column:
    """Divide two integers or decimals, rounding half away from zero. Return null on division by zero.

    Most rows take a fast path using doubles. Only quotients near a rounding tie fall back to integer
    division, which avoids the intermediate rounding of Spark's decimal division.
    """
    num = as_column(numerator)
    denom = as_column(denominator)
    scale = 10**decimal_places
    scaled_ratio = F.try_divide(num.cast("double"), denom.cast("double")) * scale
    approx_rounded = F.rint(scaled_ratio)
    dividend, divisor = (
        F.abs(operand).try_cast("decimal(38, 12)") for operand in (num, denom)
    )
    exact_rounded = F.signum(scaled_ratio) * F.call_function(
        "div", dividend * (2 * scale) + divisor, divisor * 2
    )
    is_near_tie = (
        (F.abs(scaled_ratio - approx_rounded) > 0.5 - _ROUNDING_TOLERANCE)
        & (dividend > 0)
        & (divisor > 0)
    )
    rounded = F.when(is_near_tie, exact_rounded).otherwise(approx_rounded)
    # Adding zero turns -0.0 into 0.0.
    return rounded / scale + 0.0


def _cast_or_raise(
    column: ColumnOrName, decimal_type: str, error_template: str
) -> Column:
    value = as_column(column)
    cast_error = F.raise_error(F.format_string(error_template, value.cast("string")))
    return F.coalesce(
        value.try_cast(decimal_type), F.when(value.isNotNull(), cast_error)
    )
