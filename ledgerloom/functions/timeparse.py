"""Parse ISO-like instants written as text into UTC wall-clock timestamps.

The result is TIMESTAMP_NTZ holding the UTC time, so ordering and date
extraction never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# YYYY-MM-DD, `T` or space, HH:MM:SS, optional fraction, then Z, +HH:MM, -HH:MM or nothing.
ISO_INSTANT = (
    r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?$"
)


def parse_utc_instant(col: Column) -> Column:
    """Text to a UTC TIMESTAMP_NTZ; anything that is not a valid ISO instant is null."""
    ok = col.rlike(ISO_INSTANT)

    def part(i: int) -> Column:
        return F.regexp_extract(col, ISO_INSTANT, i)

    fraction = part(7)
    seconds = part(6).cast("decimal(16,6)") + F.when(
        fraction != "", F.concat(F.lit("0"), fraction).cast("decimal(16,6)")
    ).otherwise(F.lit(0).cast("decimal(16,6)"))
    local = F.try_make_timestamp_ntz(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        part(4).cast("int"),
        part(5).cast("int"),
        seconds.cast("decimal(16,6)"),
    )
    zone = part(8)
    sign = F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        (zone == "") | (zone == "Z"), F.lit(0)
    ).otherwise(
        sign * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    utc = F.timestamp_add("MINUTE", -offset_minutes, local)
    return F.when(ok & (part(6).cast("int") < 60), utc)


def wall_clock_micros(col: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-free timestamp, read as written.

    Built from the wall-clock fields with an explicit UTC zone, so a time that
    falls in a daylight-saving gap of the session zone is not shifted.
    """
    return F.unix_micros(
        F.make_timestamp(
            F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.minute(col),
            F.date_part(F.lit("SECOND"), col), F.lit("UTC"),
        )
    )
