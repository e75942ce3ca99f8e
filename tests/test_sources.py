"""Feed sources: header parsing, CSV text reading and the text schema."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tallyframe.functions.parsing import parse_header
from tallyframe.operators.reshape import unpivot_feed
from tallyframe.operators.series import build_clean_table
from tallyframe.sources.feeds import day_headers, feed_from_csv, read_feed_csv


@pytest.mark.parametrize(
    "header,expected",
    [
        ("d_3_2_20", dt.date(2020, 3, 2)),
        ("d_12_31_99", dt.date(1999, 12, 31)),
        ("d_1_2_68", dt.date(2068, 1, 2)),
        ("d_1_2_69", dt.date(1969, 1, 2)),
    ],
)
def test_header_dates(header, expected):
    assert parse_header(header) == expected


@pytest.mark.parametrize("header", ["Population", "d_13_1_20", "d_2_30_21", "d_1_1_2020", "d_01_2_20", "d_1_02_20", "1/2/20", "d_1_2_20\n", ""])
def test_stray_header_fails(header):
    with pytest.raises(ValueError):
        parse_header(header)


def test_stray_column_fails_when_feed_opens():
    with pytest.raises(ValueError):
        day_headers(["province_state", "country_region", "lat", "lon", "d_1_1_20", "Population"])


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)
    return path


def test_csv_feed_keeps_text_and_quoted_commas(spark):
    folder = tempfile.mkdtemp(prefix="csv-feed-")
    confirmed = _write(
        os.path.join(folder, "confirmed.csv"),
        "Province/State,Country/Region,Lat,Long,5/30/21,5/31/21,6/1/21\n"
        "North,Arcadia,12.5,44.25,40,52,90\n"
        ',"Isles, Outer",-8.25,150.5,6,6,11\n'
        "NA,Freedonia,NA,,3.0,NA,NaN\n",
    )
    deaths = _write(
        os.path.join(folder, "deaths.csv"),
        "Province/State,Country/Region,Lat,Long,5/30/21,5/31/21,6/1/21\n"
        "North,Arcadia,12.5,44.25,2,2,9\n"
        ',"Isles, Outer",-8.25,150.5,0,1,1\n',
    )
    c = read_feed_csv(spark, confirmed, "confirmed")
    d = read_feed_csv(spark, deaths, "deaths")
    assert c.frame.columns[:4] == ["province_state", "country_region", "lat", "lon"]
    assert [h.date for h in c.days] == [dt.date(2021, 5, 30), dt.date(2021, 5, 31), dt.date(2021, 6, 1)]
    long = unpivot_feed(c).collect()
    assert len(long) == 9
    isles = [r for r in long if r.country_region == "Isles, Outer"]
    assert [r.cumulative for r in isles] == [6, 6, 11]
    assert {r.province_state for r in long} == {None, "North"}
    odd = sorted((r for r in long if r.country_region == "Freedonia"), key=lambda r: r.date)
    assert [r.cumulative for r in odd] == [3, None, None]
    assert odd[0].latitude is None and odd[0].longitude is None
    aliases = spark.createDataFrame([("Isles, Outer", "Outer Isles")], "alias string, canonical string")
    clean = build_clean_table(c, d, aliases).collect()
    assert {r.country_region for r in clean} == {"Arcadia", "Outer Isles", "Freedonia"}


def test_csv_columns_are_found_by_name_and_text_stays_exact(spark):
    records = spark.createDataFrame(
        [
            ('"say ""hi"", twice ",2.0,Freedonia ,1.5,"NA"',),
            ("Province/State,1/2/20,Country/Region,Lat,Long",),
            ("Province/State of mind,,Elsewhere,<NA>,-7",),
        ],
        "record string",
    )
    read = feed_from_csv(records, "confirmed")
    assert read.frame.columns == ["province_state", "country_region", "lat", "lon", "d_1_2_20"]
    assert {tuple(r) for r in read.frame.collect()} == {
        ('say "hi", twice ', "Freedonia ", "1.5", None, "2.0"),
        ("Province/State of mind", "Elsewhere", None, "-7", None),
    }


@pytest.mark.parametrize(
    "header", ["Province/State,Country/Region,Lat,1/2/20", "Province/State,Country/Region,Lat,Long,01/2/20", "Lat,Long"]
)
def test_csv_with_wrong_header_fails(spark, header):
    with pytest.raises(ValueError):
        feed_from_csv(spark.createDataFrame([(header,)], "record string"), "confirmed")


def test_csv_records_without_quotes_are_cut_at_commas(spark):
    """Quoted and plain records give the same fields; only the quoted ones go through the CSV parser."""
    records = ["Province/State,Country/Region,Lat,Long,1/1/21,1/2/21", "P,X,1,2,NA, 5.0", "\"P\",X,1,2,NA, 5.0", ",\"a, \"\"b\"\"\",,2,7,nan", "Q,Y,1"]
    read = feed_from_csv(spark.createDataFrame([(r,) for r in records], "record string"), "confirmed")
    plan = read.frame._jdf.queryExecution().optimizedPlan().toString()
    assert "split(record" in plan and "from_csv(" in plan
    assert sorted(map(tuple, read.frame.collect()), key=repr) == sorted([
        ("P", "X", "1", "2", None, " 5.0"), ("P", "X", "1", "2", None, " 5.0"), (None, 'a, "b"', None, "2", "7", None), ("Q", "Y", "1", None, None, None),
    ], key=repr)
