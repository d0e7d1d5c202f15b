"""Sources and sinks: each format written here, then read back through the real reader."""

import datetime as dt
import io
import json
import os
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.schemas import BANK_COLUMNS, POWER_SCHEMA, REPO_SCHEMA
from ledgerloom.sources import snapshots
from ledgerloom.sources.any_format import scan_any_format
from ledgerloom.sources.delimited import drop_index_columns, load_typed_csv, read_tsv_text, scan_csv, scan_tsv
from ledgerloom.sources.json_files import scan_json_array, scan_json_lines, write_json_records
from ledgerloom.sources.zip_csv import archives_missing_member, scan_zip_csv

HEADER = ",".join(BANK_COLUMNS)
# Made-up export lines: quoted commas, doubled quotes, empty fields, bad numbers.
LINES = [
    '1,101,"Smith, Jr.",700,Norland,Male,30,2,0,1,1,1,1000.5,0',
    '2,102,"O""Brien",n/a,Norland ,Female,41.0,3,12.5,2,0,0,,1',
    '3,103,,650,,Male,,,,,,,,',
    '3,103,,650,,Male,,,,,,,,',
    '4,104,"",600,Estavia,Female,22,1,-5,1,1,0,2000,0',
]


def _zip(member, text, crlf=False):
    buf = io.BytesIO()
    body = ("\r\n" if crlf else "\n").join([HEADER] + LINES) + ("\r\n" if crlf else "\n")
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(member, body)
        zf.writestr("LICENSE.txt", "not data\n")
    return buf.getvalue()


@pytest.fixture()
def archives(spark):
    rows = [
        (1, "a.zip", "Bank_Churn.csv", dt.date(2024, 3, 6), _zip("Bank_Churn.csv", HEADER)),
        (2, "b.zip", "Bank_Churn.csv", dt.date(2024, 3, 6), _zip("Bank_Churn.csv", HEADER, crlf=True)),
        (3, "c.zip", "Bank_Churn.csv", dt.date(2024, 3, 6), _zip("other.csv", HEADER)),
    ]
    return spark.createDataFrame(
        rows, "archive_id long, archive_name string, member_name string, snapshot_date date, content binary"
    )


def test_zip_members_as_raw_text(archives):
    rows = scan_zip_csv(archives).orderBy("archive_id", "line_no").collect()
    assert [(r.archive_id, r.line_no) for r in rows] == [(a, n) for a in (1, 2) for n in range(1, 6)]
    first = rows[0]
    assert first.Surname == "Smith, Jr." and first.EstimatedSalary == "1000.5"
    assert rows[1].Surname == 'O"Brien' and rows[1].Geography == "Norland " and rows[1].EstimatedSalary is None
    assert rows[4].Surname == ""
    assert rows[5].Exited == "0"  # CRLF line endings leave no trailing carriage return
    missing = archives_missing_member(archives).collect()
    assert [(m.archive_id, m.members) for m in missing] == [(3, ["other.csv", "LICENSE.txt"])]


def test_scan_csv_types(spark, scratch_dir):
    path = os.path.join(scratch_dir, "export.csv")
    with open(path, "w", newline="") as f:
        f.write("\r\n".join([HEADER] + LINES) + "\r\n")
    rows = scan_csv(spark, path).collect()
    assert len(rows) == 5
    assert rows[1].CreditScore is None and rows[1].Age is None and rows[1].Balance == 12.5
    assert rows[0].Surname == "Smith, Jr." and rows[1].Surname == 'O"Brien'
    assert rows[2].Surname is None and rows[4].Surname is None
    assert rows[4].Balance == -5.0


def test_load_typed_csv_nulls_bad_values(spark, scratch_dir):
    path = os.path.join(scratch_dir, "power.csv")
    with open(path, "w") as f:
        f.write(",".join(POWER_SCHEMA.fieldNames()) + "\n")
        f.write("1,2017-01-01 00:00:00,123456.7,70,0.1,1,2,10.5,20,30,2017-01-01 00:05:00\n")
        f.write("1,,5,x,0.2,1,2,10,20,,2017-01-01 00:06:00\n")
    rows = load_typed_csv(spark, path).collect()
    assert rows[0].temperature is None and rows[0].humidity == Decimal("70.00")
    assert rows[0].datetime == dt.datetime(2017, 1, 1)
    assert rows[1].datetime is None and rows[1].humidity is None and rows[1].power_consumption_zone3 is None


def test_json_round_trips(spark, sf_small, scratch_dir):
    readings = spark.read.parquet(f"{sf_small}/power_readings.parquet")
    out = os.path.join(scratch_dir, "records")
    write_json_records(readings, out)
    first = open([os.path.join(out, f) for f in sorted(os.listdir(out)) if f.endswith(".json")][0]).readline()
    assert set(json.loads(first)) == set(POWER_SCHEMA.fieldNames())
    back = scan_json_lines(spark, out, POWER_SCHEMA)
    assert back.exceptAll(readings).count() == 0 and readings.exceptAll(back).count() == 0


def test_json_lines_skip_blank_lines(spark, scratch_dir):
    path = os.path.join(scratch_dir, "lines.json")
    rec = {"site_id": 1, "datetime": "2017-01-01T00:00:00", "temperature": 1.5, "humidity": None,
           "wind_speed": None, "general_diffuse_flows": None, "diffuse_flows": None,
           "power_consumption_zone1": 12345.12345, "power_consumption_zone2": None,
           "power_consumption_zone3": None, "received_at": "2017-01-01T00:01:00"}
    with open(path, "w") as f:
        f.write("\n" + json.dumps(rec) + "\n   \n\t\n" + json.dumps(rec) + "\n")
    rows = scan_json_lines(spark, path, POWER_SCHEMA).collect()
    assert len(rows) == 2 and rows[0].power_consumption_zone1 == Decimal("12345.12345")


def test_json_array_files(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "arrays")
    os.makedirs(folder)
    rec = {"owner": "a", "name": "b", "full_name": "a/b", "url": "u", "description": None,
           "language": "Go", "topics": ["x"], "stars": "5", "updated_at": None, "fetched_at": "2024-03-01T00:00:00+00:00"}
    with open(os.path.join(folder, "one"), "w") as f:
        json.dump([rec, rec], f, indent=2)
    with open(os.path.join(folder, "two"), "w") as f:
        f.write(json.dumps([{k: v for k, v in rec.items() if k != "language"}]))
    with open(os.path.join(folder, "three"), "w") as f:
        f.write("[]")
    rows = scan_json_array(spark, folder, REPO_SCHEMA).collect()
    assert len(rows) == 3 and sorted(str(r.language) for r in rows) == ["Go", "Go", "None"]
    with pytest.raises(Exception):
        scan_json_array(spark, os.path.join(scratch_dir, "absent"), REPO_SCHEMA).collect()


def _tsv(path, extra=False):
    cols = ["", "owner", "name", "full_name", "url", "description", "language", "topics", "stars",
            "updated_at", "fetched_at"] + (["0"] if extra else [])
    rows = [
        ["0", "a", "b", "a/b", "u", 'says "hi"', "Go", "['etl', None, '']", "5", "", "2024-03-01T00:00:00+00:00"],
        ["1", "c", "d", "c/d", "u2", "", "", "[]", "", "", "2024-03-01T00:00:00+00:00"],
        ["2", "e", "f", "e/f", "u3", "x", "Rust", "oops", "1.2k", "", "2024-03-02T00:00:00+00:00"],
    ]
    with open(path, "w") as f:
        for r in [cols] + rows:
            r = r + (["9"] if extra and r is not cols else [])
            f.write("\t".join('"' + v.replace('"', '""') + '"' if '"' in v else v for v in r) + "\n")


def test_tsv_and_index_columns(spark, scratch_dir):
    path = os.path.join(scratch_dir, "repos.tsv")
    _tsv(path, extra=True)
    plain = drop_index_columns(read_tsv_text(spark, path))
    assert plain.columns == [c for c in REPO_SCHEMA.fieldNames()]
    rows = scan_tsv(spark, path).orderBy("full_name").collect()
    assert [r.topics for r in rows] == [["etl"], [], []]
    assert rows[0].description == 'says "hi"' and rows[1].description is None


def test_any_format_by_content(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "mixed")
    os.makedirs(folder)
    rec = {"owner": "a", "name": "b", "full_name": "a/b", "url": "u", "description": None,
           "language": "Go", "topics": ["x"], "stars": "5", "updated_at": None, "fetched_at": "2024-03-01T00:00:00+00:00"}
    with open(os.path.join(folder, "f1"), "w") as f:
        f.write("  \n" + json.dumps([rec], indent=1))
    with open(os.path.join(folder, "f2"), "w") as f:
        f.write(json.dumps(rec) + "\n" + json.dumps(rec) + "\n")
    _tsv(os.path.join(folder, "f3"))
    rows = scan_any_format(spark, folder).collect()
    assert len(rows) == 6
    assert sorted(r.full_name for r in rows) == ["a/b", "a/b", "a/b", "a/b", "c/d", "e/f"]


def test_snapshot_rewrite_replaces_only_its_day(spark, sf_small, scratch_dir):
    rows = spark.read.parquet(f"{sf_small}/bank_customers.parquet")
    root = os.path.join(scratch_dir, "store")
    snapshots.write_snapshots(rows, root, "bronze", "file", "snapshot_date")
    days = snapshots.stored_days(spark, root, "bronze", "file")
    assert len(days) == 5
    before = {d: snapshots.read_snapshot(spark, root, "bronze", "file", d).count() for d in days}
    day = days[1]
    fewer = rows.where(F.col("snapshot_date") == day).limit(3)
    snapshots.write_snapshot(fewer, root, "bronze", "file", day)
    assert snapshots.read_snapshot(spark, root, "bronze", "file", day).count() == 3
    snapshots.write_snapshot(fewer.limit(0), root, "bronze", "file", day)
    assert snapshots.read_snapshot(spark, root, "bronze", "file", day).count() == 0
    for d in days:
        if d != day:
            assert snapshots.read_snapshot(spark, root, "bronze", "file", d).count() == before[d]
    plan = snapshots.read_snapshot(spark, root, "bronze", "file", days[0])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "process_date" in plan


def test_long_labels_lists_and_backslashes_in_topic_text(spark):
    from pyspark.sql import functions as F

    from ledgerloom.functions.topics import topics_from_text

    lists = [["x" * 100_000], [f"label{i:05}" for i in range(10_000)], ["C:\\new", "a\\\\tb", "it's"], []]
    df = spark.createDataFrame([(repr(v),) for v in lists] + [("['a' 'b']",), ("['a',,'b']",)], "t string")
    assert [r.v for r in df.select(topics_from_text(F.col("t")).alias("v")).collect()] == [*lists, [], []]


def test_format_is_found_behind_much_white_space(spark, scratch_dir):
    from ledgerloom.sources.any_format import detect_format

    path = f"{scratch_dir}/late.json"
    with open(path, "w") as out:
        out.write(" " * 1_000_000 + '[{"name": "a"}]')
    assert detect_format(spark, path) == "array"
