"""Drift of a new bank export, against figures taken from the parsed lines in pandas."""

import math

import pandas as pd
import pytest

from ledgerloom.plans import bank, bank_drift
from ledgerloom.schemas import BANK_CSV_SCHEMA, BANK_TEXT_COLUMNS
from ledgerloom.sources.delimited import type_bank_fields
from ledgerloom.sources.tables import read_table
from ledgerloom.sources.zip_csv import scan_zip_csv


def by_pandas(new: pd.DataFrame, stored: pd.DataFrame):
    out = []
    for c in bank_drift.COMPARED:
        a, b = (x[c].dropna() for x in (stored, new))
        text = c in BANK_TEXT_COLUMNS
        out.append((
            c, *((100 * x[c].isna().mean() if len(x) else None) for x in (stored, new)),
            *((None if text or not len(v) else v.astype(float).mean()) for v in (a, b)), len(set(b) - set(a)),
        ))
    return out


def same(got, want):
    for g, w in zip(got, want, strict=True):
        for x, y in zip(g, w, strict=True):
            assert (x == y) or math.isclose(x, y, rel_tol=1e-9), (g, w)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_latest_export_against_the_day_before(spark, data_root, odd_dir, name, scratch_dir):
    folder = f"{data_root}/{name}"
    missing = f"{scratch_dir}/missing"
    got = [tuple(r) for r in bank_drift.run_export_drift(spark, folder, missing).collect()]
    archives = read_table(spark, folder, "bank_archives")
    new = type_bank_fields(scan_zip_csv(archives)).toPandas()
    stored = bank.load(spark, folder).toPandas()
    same(got, by_pandas(new, stored[stored.snapshot_date == stored.snapshot_date.max()]))
    assert spark.read.parquet(missing).count() >= 1


def test_repeats_nan_and_spelling(spark):
    columns = BANK_CSV_SCHEMA.fieldNames()

    def rows(*changes):
        base = dict.fromkeys(columns) | {"Geography": "Spain", "Balance": 0.0, "Exited": 0}
        return spark.createDataFrame([tuple((base | c)[k] for k in columns) for c in changes], BANK_CSV_SCHEMA)

    stored = rows({}, {}, {"Balance": float("nan")}, {"Geography": None})
    new = rows({"Geography": "spain"}, {"Geography": "Spain "}, {"Geography": "Spain "}, {"Balance": -0.0}, {"Exited": 1})
    found = {r.column_name: tuple(r)[1:] for r in bank_drift.column_drift(new, stored).collect()}
    assert found["Geography"] == (25.0, 0.0, None, None, 2)
    assert found["Balance"] == (25.0, 0.0, 0.0, 0.0, 0)
    assert found["Exited"] == (0.0, 0.0, 0.0, 0.2, 1)
    assert found["Age"] == (100.0, 100.0, None, None, 0)
    nothing = bank_drift.column_drift(new.limit(0), stored.limit(0)).collect()
    assert [tuple(r)[1:] for r in nothing] == [(None, None, None, None, 0)] * 12
