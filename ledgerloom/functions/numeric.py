"""Rounding and averaging that give the same digits on every engine and partitioning.

Float sums depend on the order rows are added, so means are taken as an exact sum
(integer or decimal) divided once in double precision. The quotient is then moved
to DECIMAL(38,10) and rounded half away from zero, so ties such as 35.25 -> 35.3
do not depend on the binary representation of the double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_WIDE = DecimalType(38, 10)


def round_half_up(col: Column, digits: int) -> Column:
    """Round half away from zero to ``digits`` decimals and return a double."""
    return F.round(col.cast(_WIDE), digits).cast("double")


def exact(col: Column, scale: int | None = None) -> Column:
    """An exactly summable form of a numeric column.

    Integers stay integers; doubles become DECIMAL(28, scale) so that their
    sum no longer depends on the order of addition.
    """
    if scale is None:
        return col
    return col.cast(DecimalType(28, scale))


def mean_rounded(col: Column, digits: int, scale: int | None = None) -> Column:
    """Aggregate: mean of the non-null values, rounded half away from zero.

    ``scale`` is given for double inputs (decimals kept when summing); integer
    and decimal inputs are summed as they are. Null when there is no value.
    """
    value = exact(col, scale)
    mean = F.try_divide(F.sum(value).cast("double"), F.count(value).cast("double"))
    return round_half_up(mean, digits)


def share_rounded(part: Column, whole: Column, digits: int = 2) -> Column:
    """``part / whole * 100`` rounded half away from zero; null when ``whole`` is 0."""
    return round_half_up(
        F.try_divide(part.cast("double"), whole.cast("double")) * F.lit(100.0), digits
    )
