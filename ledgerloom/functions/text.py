"""Text cleaning expressions for scraped repository records and star counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that a missing value turns into on its way through text formats.
MISSING_TEXTS = ["None", "nan"]

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
SIGNED_INTEGER = r"^[+-]?\d+$"
# Number in front of a `k` suffix: optional sign, digits, optional fraction.
K_MANTISSA = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_present(col: Column) -> Column:
    """True when the text is neither null, empty, nor one of the placeholder texts."""
    return col.isNotNull() & (col != F.lit("")) & ~col.isin(*MISSING_TEXTS)


def blank_missing(col: Column) -> Column:
    """Null and the exact placeholder texts become ``""``; everything else is kept."""
    return F.when(col.isNull() | col.isin(*MISSING_TEXTS), F.lit("")).otherwise(col)


def stars_to_long(col: Column) -> Column:
    """Star text to an integer: a decimal number truncated toward zero, else 0."""
    text = strip_ws(col)
    value = F.when(
        text.rlike(DECIMAL_NUMBER), text.try_cast("double").try_cast("long")
    )
    return F.coalesce(value, F.lit(0).cast("long"))


def parse_compact_count(col: Column) -> Column:
    """Compact counts such as ``1.2k`` or ``1,234`` to an integer, null if unreadable.

    The text is stripped, commas and spaces are removed and it is lowercased. A
    ``k`` suffix multiplies the rest by 1000 in double precision and truncates
    (so ``32.3k`` is 32299); otherwise it must be an optionally signed integer.
    """
    text = F.lower(F.regexp_replace(strip_ws(col), "[, ]", ""))
    mantissa = F.substring(text, F.lit(1), F.length(text) - 1)
    k_value = (mantissa.try_cast("double") * F.lit(1000.0)).try_cast("long")
    return (
        F.when(text.endswith("k") & mantissa.rlike(K_MANTISSA), k_value)
        .when(text.rlike(SIGNED_INTEGER), text.try_cast("long"))
    )
