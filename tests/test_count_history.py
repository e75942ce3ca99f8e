"""Periods of each location-day's values, by hand and against the values known at one time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tallyframe.operators.reshape import long_values
from tallyframe.operators.restatements import count_history
from tallyframe.plans import jobs
from tallyframe.schema import LOCATION, UPDATE_KEY
from tests.helpers import aliases, feed


def test_periods_of_one_location(spark):
    c = feed(spark, "confirmed", ["d_1_1_20", "d_1_2_20"], [("p", "A", 1, 1, 5, "NA"), ("p", "A", 1, 1, 7, None)])
    at = lambda day, hour=0: dt.datetime(2021, 1, day, hour)
    one, two, three = (dt.date(2020, 1, d) for d in (1, 2, 3))
    messages = [  # made up: late, repeated, tied and unchanged ones
        ("m4", one, None, at(4)), ("m1", one, 7, at(1)), ("m2", one, 9, at(2)), ("m2", one, 9, at(2)), ("m3", one, 8, at(2)),
        ("m5", two, None, at(1)), ("m6", three, None, at(1)), ("m7", three, 3, at(2)), ("m8", three, -3, at(3)),
    ]
    rows = [(i, "confirmed", "p", "A", 1.0, 1.0, day, n, t) for i, day, n, t in messages]
    columns = "update_id string, feed string, province_state string, country_region string, latitude double, longitude double, report_date date, cumulative long, published_at timestamp"
    got = count_history([c], spark.createDataFrame(rows, columns), aliases(spark)).collect()
    assert {(r.report_date, r.cumulative, r.valid_from, r.valid_to) for r in got} == {
        (one, 7, None, at(2)), (one, 8, at(2), at(4)), (one, None, at(4), None),
        (two, None, None, None), (three, None, at(1), at(2)), (three, 3, at(2), None),
    }
    assert len(got) == 6


def test_history_holds_what_was_known_at_a_time(spark, odd_dir):
    t = F.lit(jobs.AS_OF)
    history = jobs.count_history(spark, odd_dir)
    then = history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= t)) & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    i = jobs.Inputs(spark, odd_dir)
    known = {tuple(r[:-1]): r[-1] for r in jobs.as_of_snapshot(spark, odd_dir).select(*UPDATE_KEY, "cumulative").collect()}
    for source in (i.confirmed, i.deaths):
        own = long_values(source, i.aliases, "n").groupBy(F.lit(source.name), *LOCATION, "date").agg(F.max("n"))
        for row in own.collect():
            known.setdefault(tuple(row[:-1]), row[-1])
    rows = then.select(*UPDATE_KEY, "cumulative").collect()
    assert len(rows) == len(known) and {tuple(r[:-1]): r[-1] for r in rows} == known
