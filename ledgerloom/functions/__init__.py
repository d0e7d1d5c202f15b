"""Column expressions shared by the jobs. All are JVM-side built-ins, no Python UDFs."""

from ledgerloom.functions.numeric import mean_rounded, round_half_up, share_rounded
from ledgerloom.functions.text import (
    blank_missing,
    is_present,
    parse_compact_count,
    stars_to_long,
    strip_ws,
)
from ledgerloom.functions.timeparse import parse_utc_instant

__all__ = [
    "mean_rounded",
    "round_half_up",
    "share_rounded",
    "blank_missing",
    "is_present",
    "stars_to_long",
    "strip_ws",
    "parse_utc_instant",
]
