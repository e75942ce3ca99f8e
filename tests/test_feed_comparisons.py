"""Comparisons between feeds, feed versions and days, against values worked out by hand or in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from tallyframe.operators import reports
from tallyframe.operators.restatements import rewritten_counts
from tallyframe.operators.series import build_clean_table
from tallyframe.plans.jobs import Inputs
from tests.helpers import aliases, feed

DAYS = ["d_1_1_20", "d_1_2_20", "d_1_3_20"]


def test_rewritten_counts_between_versions(spark):
    old = feed(spark, "deaths", DAYS, [(None, "US", 1, 1, 1, 2, 3), (None, "US", 1, 1, 0, 4, "NA"), ("gone", "B", None, None, 5, None, 5)])
    new = feed(
        spark, "deaths", ["d_1_3_20", "d_1_2_20", "d_1_4_20"],
        [(None, "United States", 1, 1, "3.0", 9, 9), ("new", "C", 2, 2, None, 7, 8)],
    )
    rows = {tuple(r)[2:] for r in rewritten_counts(old, new, aliases(spark)).collect()}
    second, third = dt.date(2020, 1, 2), dt.date(2020, 1, 3)
    assert rows == {
        ("United States", 1.0, 1.0, second, 4, 9),
        ("B", None, None, third, 5, None),
        ("C", 2.0, 2.0, second, None, 7),
    }
    assert rewritten_counts(old, old, aliases(spark)).isEmpty()


def test_locations_at_other_coordinates_are_joined(spark):
    c = feed(spark, "confirmed", DAYS[:1], [("p", "A", 1, 1, 10), ("q", "A", 1, 1, 20), ("r", "A", None, 3, 30)])
    d = feed(spark, "deaths", DAYS[:1], [("p", "A", 1, 2, 1), ("q", "A", 1, 2, 2), ("q", "A", 1, 3, 3), ("r", "A", 9, 3, 4)])
    joined = build_clean_table(c, d, aliases(spark), reconcile=True)
    rows = {(r.province_state, r.latitude, r.longitude, r.cumulative_confirmed, r.cumulative_deaths) for r in joined.collect()}
    assert rows == {
        ("p", 1.0, 1.0, 10, 1),
        ("q", 1.0, 1.0, 20, None), ("q", 1.0, 2.0, None, 2), ("q", 1.0, 3.0, None, 3),
        ("r", None, 3.0, 30, 4),
    }


def test_date_gaps(spark):
    days = [("A", 1), ("A", 1), ("A", 4), ("B", 2), ("B", 3), ("C", 9)]
    table = spark.createDataFrame([(c, dt.date(2020, 1, d)) for c, d in days], "country_region string, report_date date")
    assert [tuple(r) for r in reports.date_gaps(table).collect()] == [("A", dt.date(2020, 1, 1), dt.date(2020, 1, 4), 2)]


def test_case_death_lag_matches_pandas(spark, small_dir):
    country = Inputs(spark, small_dir).country().where((F.dayofmonth("report_date") != 7) & (F.col("report_date") < "2020-09-01"))
    table = country.toPandas()
    table["day"] = pd.to_datetime(table["report_date"])
    found = {(r.country_region, r.lag): r for r in reports.case_death_lag(country, 5).collect()}
    assert len(found) == table["country_region"].nunique() * 6
    for (name, lag), row in found.items():
        own = table[table["country_region"] == name]
        later = own.assign(day=own["day"] - pd.Timedelta(days=lag))[["day", "new_deaths"]]
        pairs = own[["day", "new_confirmed"]].merge(later, on="day")
        assert row.pairs == len(pairs)
        if pairs["new_confirmed"].nunique() < 2 or pairs["new_deaths"].nunique() < 2:
            assert row.correlation is None
        else:
            assert abs(row.correlation - pairs["new_confirmed"].corr(pairs["new_deaths"])) < 1e-9
