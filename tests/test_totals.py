"""Bridged gaps, changes between publications and cases nearby, against plain Python over the feeds."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from tallyframe.operators.reports import nearby_cases, reproduction_number
from tallyframe.operators.series import build_clean_table
from tallyframe.plans import jobs
from tests.helpers import aliases, feed


def cell_count(cell):
    return None if cell in (None, "", "NA", "NaN") else int(cell.removesuffix(".0"))


def plain_feed(feed, names) -> tuple[list[dt.date], dict[tuple, list[list]]]:
    """Days in order, and the rows' counts by cleaned location."""
    days = sorted(feed.days, key=lambda d: d.date)
    number = lambda text: None if text in (None, "", "NA", "NaN") else float(text)
    rows = defaultdict(list)
    for row in feed.frame.collect():
        province, country, lat, lon = row[:4]
        key = (province if province is not None else "Unspecified", names.get(country, country), number(lat), number(lon))
        rows[key].append([cell_count(row[d.header]) for d in days])
    return [d.date for d in days], rows


def total_on(rows: list[list], day: int) -> int:
    for i in range(day, -1, -1):
        counts = [row[i] for row in rows if row[i] is not None]
        if counts:
            return max(counts)
    return 0


def test_gaps_are_bridged_within_each_row(spark):
    headers = [f"d_1_{i}_21" for i in range(1, 7)]
    confirmed = feed(spark, "confirmed", headers, [("p", "A", 1, 1, None, 5, "NA", "", 9, None), ("q", "B", 1, 1, *[None] * 6)])
    deaths = feed(spark, "deaths", headers, [("p", "A", 1, 1, 0, 1, 1, None, 2, 2)])
    rows = build_clean_table(confirmed, deaths, aliases(spark), bridge=True).orderBy("country_region", "date").collect()
    assert [r.cumulative_confirmed for r in rows] == [None, 5, 5, 5, 9, 9, *[None] * 6]
    assert [r.new_confirmed for r in rows] == [None, 5, 0, 0, 4, 0, *[None] * 6]
    assert [r.cumulative_deaths for r in rows] == [0, 1, 1, 1, 2, 2, *[None] * 6]


def test_reproduction_number_needs_eleven_days(spark):
    start = dt.date(2021, 1, 1)
    cases = {i: 2 * i - 3 for i in range(40) if i != 20}
    rows = [("A", start + dt.timedelta(days=i), n) for i, n in cases.items()]
    table = spark.createDataFrame(rows, "country_region string, report_date date, new_confirmed long")
    for row in reproduction_number(table).collect():
        i = (row.report_date - start).days
        if all(k in cases for k in range(i - 10, i + 1)):
            recent, earlier = (sum(cases[k] for k in range(last - 6, last + 1)) for last in (i, i - 4))
            assert (row.recent_cases, row.earlier_cases) == (recent, earlier)
            assert row.reproduction_number == (pytest.approx(recent / earlier) if earlier > 0 else None)
        else:
            assert row[2:] == (None, None, None)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_total_changes(spark, request, folder):
    i = jobs.Inputs(spark, request.getfixturevalue(folder))
    names = {r.alias: r.canonical for r in i.aliases.collect()}
    expected = defaultdict(lambda: [0] * 6)
    for old in (i.confirmed, i.deaths):
        old_days, before = plain_feed(old, names)
        new_days, after = plain_feed(i.landed(old.name), names)
        same_day = max(k for k, day in enumerate(new_days) if day <= old_days[-1])
        for key in before.keys() | after.keys():
            row = expected[old.name, key[1]]
            was, then = (total_on(before[key], len(old_days) - 1), total_on(after[key], same_day)) if key in before and key in after else (
                (total_on(before[key], len(old_days) - 1), None) if key in before else (None, total_on(after[key], same_day))
            )
            last = total_on(after[key], len(new_days) - 1) if then is not None else 0
            parts = (was or 0, -was if then is None else 0, then if was is None else 0, then - was if None not in (was, then) else 0, last - (then or 0), last)
            expected[old.name, key[1]] = [a + b for a, b in zip(row, parts)]
    found = {(r.feed, r.country_region): list(r[2:]) for r in jobs.explain_total_change(spark, i.data_dir).collect()}
    assert found == dict(expected)
    assert all(sum(row[:5]) == row[5] for row in found.values())


def test_nearby_cases_against_all_pairs(spark):
    places = [(0.0, 0.0), (0.0, 179.5), (0.5, -179.9), (89.9, 10.0), (89.8, -170.0), (48.0, 2.0), (48.0, 2.0), (49.5, 3.0), (52.0, 9.0), (None, 1.0), (95.0, 1.0)]
    places += [(round(40 + i * 0.37, 2), round(-100 + i * i * 0.11, 2)) for i in range(60)]
    rows = [(f"p{i}", "A", lat, lon, 7 * i - 20) for i, (lat, lon) in enumerate(places)]
    table = spark.createDataFrame(rows, "province_state string, country_region string, latitude double, longitude double, recent_cases long")
    valid = [r for r in rows if r[2] is not None and abs(r[2]) <= 90 and abs(r[3]) <= 180 and r[2:4] != (0.0, 0.0)]

    def distance(a, b):
        one, two, turn = math.radians(a[2]), math.radians(b[2]), math.radians(a[3] - b[3])
        half = math.sin((one - two) / 2) ** 2 + math.cos(one) * math.cos(two) * math.sin(turn / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(half))

    expected = {a[0]: [b[4] for b in valid if b is not a and distance(a, b) <= 250] for a in valid}
    found = {r.province_state: (r.nearby_locations, r.nearby_cases) for r in nearby_cases(table).collect()}
    assert found == {name: (len(cases), sum(cases)) for name, cases in expected.items()}


def test_totals_of_several_days_come_from_one_read(spark):
    from datetime import date

    from tallyframe.operators.series import totals_until

    rows = [("A", "X", "1", "2", "5", "NA", "9.0"), ("A", "X", "1", "2", "7", "6", None), ("B", "X", "1", "3", None, "NA", "junk")]
    one = feed(spark, "confirmed", ["d_1_1_21", "d_1_2_21", "d_1_3_21"], rows)
    totals = totals_until(one, aliases(spark), early=date(2020, 12, 31), middle=date(2021, 1, 2), last=date(2021, 1, 9))
    assert {(r.province_state, r.early, r.middle, r.last) for r in totals.collect()} == {("A", 0, 6, 9), ("B", 0, 0, 0)}
