"""Keyed merges: current state per key from repeated, re-sent and late rows.

Each merge is one ``groupBy(key)`` whose aggregate is a ``max`` over a struct
that puts the winning rule first (latest day or arrival) and the remaining
columns after it as the deterministic tie-break. ``max`` is associative,
commutative and idempotent, so merging batch by batch, in any grouping, or
re-merging a batch that was already applied, gives the same state as one pass.
The aggregate is partial (map-side), so a hot key costs one row per task in
the shuffle, not its row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.schemas import BANK_COLUMNS, POWER_COLUMNS

BANK_ATTRIBUTES = [c for c in BANK_COLUMNS if c not in ("RowNumber", "CustomerId")]
POWER_VALUES = [c for c in POWER_COLUMNS if c not in ("site_id", "datetime", "received_at")]


# ----------------------------------------------------------------- bank


def bank_state(rows: DataFrame) -> DataFrame:
    """Per-customer merge state from bank rows (or from a previous state)."""
    if "first_seen" in rows.columns:
        return rows
    win = F.struct(
        F.col("snapshot_date").alias("day"), F.col("RowNumber"), *[F.col(c) for c in BANK_ATTRIBUTES]
    )
    return rows.groupBy("CustomerId").agg(
        F.max(win).alias("w"),
        F.min("snapshot_date").alias("first_seen"),
    )


def merge_bank_states(current: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Fold new bank rows (any number of days) into the per-customer state."""
    both = bank_state(current).unionByName(bank_state(new_rows))
    return both.groupBy("CustomerId").agg(F.max("w").alias("w"), F.min("first_seen").alias("first_seen"))


def bank_current(state: DataFrame) -> DataFrame:
    """One current row per customer; ``is_current`` when seen on the latest day of all."""
    latest = state.select(F.max("w.day")).scalar()
    return state.select(
        "CustomerId",
        *[F.col(f"w.{c}").alias(c) for c in BANK_ATTRIBUTES],
        "first_seen",
        F.col("w.day").alias("last_seen"),
        (F.col("w.day") == latest).alias("is_current"),
    )


def customer_upsert(rows: DataFrame) -> DataFrame:
    return bank_current(bank_state(rows))


# ---------------------------------------------------------------- power


def readings_state(rows: DataFrame) -> DataFrame:
    """Latest arrival per (site_id, datetime); ties broken by the largest values, nulls lowest."""
    win = F.struct(F.col("received_at"), *[F.col(c) for c in POWER_VALUES])
    return (
        rows.where(F.col("datetime").isNotNull())
        .groupBy("site_id", "datetime")
        .agg(F.max(win).alias("w"))
        .select(
            "site_id", "datetime",
            *[F.col(f"w.{c}").alias(c) for c in POWER_VALUES],
            F.col("w.received_at").alias("received_at"),
        )
    )


def merge_readings(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of readings into the keyed readings table."""
    return readings_state(current.select(*POWER_COLUMNS).unionByName(batch.select(*POWER_COLUMNS)))
