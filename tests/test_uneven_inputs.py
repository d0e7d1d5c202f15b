"""Files whose columns differ in order, damaged files, page fragments and readings at the edges."""

import datetime as dt

import pytest

from ledgerloom.plans import pipelines, power
from ledgerloom.schemas import POWER_SCHEMA, REPO_SCHEMA
from ledgerloom.sources import snapshots
from ledgerloom.sources.delimited import scan_csv, scan_tsv
from ledgerloom.sources.html_cards import cards_of_page
from ledgerloom.sources.json_files import scan_json_array


def test_columns_follow_each_files_header(spark, tmp_path):
    # Made-up rows for the test.
    (tmp_path / "a.csv").write_text("Age,CreditScore\n30,700\n")
    (tmp_path / "b.csv").write_text("CreditScore,Age\r\n650,41\r\n")
    (tmp_path / "empty.csv").write_text("")
    assert {(r.Age, r.CreditScore) for r in scan_csv(spark, str(tmp_path)).collect()} == {(30, 700), (41, 650)}
    tables = tmp_path / "tsv"
    tables.mkdir()
    (tables / "a").write_text("\towner\tname\n0\tann\tone\n")
    (tables / "b").write_text("\tname\towner\n0\ttwo\tbob\n")
    assert {(r.owner, r.name) for r in scan_tsv(spark, str(tables)).collect()} == {("ann", "one"), ("bob", "two")}


def test_damaged_json_array_raises(spark, tmp_path):
    (tmp_path / "whole").write_text('[{"owner": "a"}, {}]')
    assert scan_json_array(spark, str(tmp_path), REPO_SCHEMA).count() == 2
    (tmp_path / "cut").write_text('[{"owner": "a"}, {"own')
    with pytest.raises(Exception, match="damaged JSON array"):
        scan_json_array(spark, str(tmp_path), REPO_SCHEMA).collect()


FRAGMENTS = [
    ("<a href=x />12</a>", [("x", "12")], []),
    ("<p/>text</p>", [], ["text"]),
    ("<table><tr><td><a href=x>1<td><p>2<tr><td>3</table><p>4", [("x", "1")], ["2", "4"]),
    ("<textarea><a href=x>1</a></textarea><a href=y>2</a>", [("y", "2")], []),
]


@pytest.mark.parametrize("html,links,paragraphs", FRAGMENTS)
def test_page_fragments(html, links, paragraphs):
    [(_, found, texts, _, _)] = cards_of_page(f"<article>{html}</article>")
    assert ([(x["href"], x["text"]) for x in found], texts) == (links, paragraphs)


def test_power_summary_of_no_rows_and_in_a_clock_change(spark):
    empty = spark.createDataFrame([], POWER_SCHEMA)
    assert tuple(power.analysis(empty, "summary").first()) == (0, 0, None, None)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = dt.datetime(2024, 3, 10, 2, 30)
        rows = spark.createDataFrame([(1, gap, *[None] * 8, gap)], POWER_SCHEMA)
        assert power.analysis(rows, "summary").first().date_range_start == "2024-03-10 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rebuild_of_chosen_power_days_leaves_others(spark, sf_small, tmp_path):
    root, readings = str(tmp_path), power.load(spark, sf_small)
    for day in ("2024-01-01", "2024-01-02"):
        snapshots.write_snapshot(readings, root, "bronze", "db", day)
    rebuilt = pipelines.rebuild_silver(spark, root, days=["2024-01-02", "2020-05-05"])
    assert {str(r.process_date) for r in rebuilt.select("process_date").distinct().collect()} == {"2024-01-02"}
    assert snapshots.stored_days(spark, root, "silver", "db") == ["2024-01-02"]
