"""Deterministic arithmetic: ties and thresholds do not depend on floating-point error or row order."""

import math
from collections.abc import Sequence
from decimal import Decimal, localcontext

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark widens the precision of a sum by ten digits, so summing ten billion values cannot overflow.
_SUM_TYPE = "decimal(28,24)"
# Enough precision to span from the first digit of the largest double to the last digit of the smallest.
_WIDE_DECIMAL_PRECISION = 700


def ceil_fraction_of(count: Column, fraction: float) -> Column:
    """Return ``ceil(count * fraction)`` using decimal arithmetic.

    With doubles, 0.07 * 100 is slightly more than 7, which would drop an itemset that is exactly at the threshold.
    """
    return F.ceil(
        count.cast("decimal(18,0)") * F.lit(Decimal(repr(float(fraction))))
    ).cast("long")


def exact_ratio(numerator: Sequence[Column], denominator: Sequence[Column]) -> Column:
    """Divide one product of counts by another so that equal fractions always give equal doubles.

    On a large table, the product of two basket counts exceeds double precision, so this uses integer long division,
    nine decimal places at a time.
    """
    dividend, divisor = (
        math.prod(term.cast("decimal(38,0)") for term in terms)
        for terms in (numerator, denominator)
    )
    digit_groups = []
    for _ in range(4):
        digit_groups.append(F.call_function("div", dividend, divisor))
        dividend = dividend % divisor * 10**9
    return F.format_string("%d.%09d%09d%09d", *digit_groups).cast("double")


def to_exact_decimal(score: Column) -> Column:
    """Cast a double to a decimal for ``decimal_sum``, returning null if the cast overflows or loses precision."""
    decimal = score.try_cast(_SUM_TYPE)
    return F.when(decimal.cast("double") == score, decimal)


def decimal_sum(decimal_col: str) -> Column:
    """Sum scores converted with ``to_exact_decimal``, so that 0.1 + 0.2 ties with 0.3."""
    return F.sum(decimal_col).cast("double")


def wide_decimal_sum(score_col: str) -> Column:
    """Sum doubles of any magnitude as decimals. Uses ``collect_list``, so it is slower and suits small groups only."""

    def sum_groups(groups: pa.Array) -> pa.Array:
        with localcontext(prec=_WIDE_DECIMAL_PRECISION, traps=[]):
            sums = [
                float(sum(Decimal(repr(term)) for term in terms))
                for terms in groups.to_pylist()
            ]
        return pa.array(sums, pa.float64())

    return F.arrow_udf(sum_groups, "double")(F.collect_list(score_col))


def to_four_places(score: Column) -> Column:
    """Round a score to four decimal places for clients, with ties rounded toward positive infinity."""
    return F.when(F.abs(score) < 1e14, F.floor(score * 10000 + 0.5) / 10000).otherwise(
        score
    )


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Returns false for null, NaN and infinity."""
    return F.coalesce(F.abs(number) < math.inf, F.lit(False))
