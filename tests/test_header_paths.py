"""Feeds whose day headers differ: header checks and the long-form join path.

The feeds here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from tallyframe.operators.profiling import validate_headers
from tallyframe.operators.series import build_clean_table
from tests.helpers import aliases, feed


def test_header_checks_report_gaps_order_and_mismatch(spark):
    confirmed = feed(spark, "confirmed", ["d_1_3_20", "d_1_1_20", "d_1_5_20"], [("p", "A", 1, 1, 1, 2, 3)])
    deaths = feed(spark, "deaths", ["d_1_1_20", "d_1_3_20", "d_1_5_20"], [("p", "A", 1, 1, 0, 0, 0)])
    rows = {r.feed: r for r in validate_headers(spark, confirmed, deaths).collect()}
    c, d = rows["confirmed"], rows["deaths"]
    assert (c.first_day, c.last_day, c.day_columns) == (dt.date(2020, 1, 1), dt.date(2020, 1, 5), 3)
    assert c.missing_days == 2 and d.missing_days == 2
    assert not c.ascending and d.ascending
    assert not c.matches_other and not d.matches_other
    assert c.id_columns_ok


def _long(rows, days):
    out = []
    for p, country, lat, lon, *cells in rows:
        for day, cell in zip(days, cells):
            value = None if cell in (None, "", "NA", "NaN") else int(str(cell).removesuffix(".0"))
            out.append(((p or "Unspecified", country, lat, lon, day), value))
    return out


def _brute_clean(c_rows, c_days, d_rows, d_days):
    """Plain-Python statement of the clean table: long values, NULL-safe full join, lags."""
    return _brute_from_long(_long(c_rows, c_days), _long(d_rows, d_days))


def _brute_from_long(c, d):
    merged = []
    for key, cv in c:
        matches = [dv for k, dv in d if k == key]
        merged += [(key, cv, dv) for dv in matches] or [(key, cv, None)]
    for key, dv in d:
        if not any(k == key for k, _ in c):
            merged.append((key, None, dv))

    def order(item):
        (p, country, lat, lon, day), cv, dv = item
        return (day, lat is not None, lat or 0, lon is not None, lon or 0, cv is not None, cv or 0, dv is not None, dv or 0)

    out = []
    series = {}
    for item in merged:
        series.setdefault((item[0][1], item[0][0]), []).append(item)
    for items in series.values():
        prev = None
        for item in sorted(items, key=order):
            key, cv, dv = item
            nc = cv if prev is None or prev[1] is None or cv is None else cv - prev[1]
            nd = dv if prev is None or prev[2] is None or dv is None else dv - prev[2]
            flag = (nc is not None and nc < 0) or (nd is not None and nd < 0)
            out.append((*key, cv, dv, nc, nd, flag))
            prev = item
    return sorted(out, key=repr)


def test_feeds_with_different_days_use_the_long_join(spark):
    c_days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    d_days = [dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 4)]
    c_rows = [
        ("p", "A", 1.0, 2.0, 5, 3, 9),
        (None, "A", None, None, 1, "NA", 4),
        ("q", "B", 0.5, 0.5, "2.0", 2, 1),
        ("q", "B", 0.5, 0.5, "2.0", 2, 1),
    ]
    d_rows = [
        ("p", "A", 1.0, 2.0, 1, 0, 2),
        ("r", "B", 3.0, 3.0, 7, 7, 6),
        ("q", "B", 0.5, 0.5, 0, 1, 1),
    ]
    c = feed(spark, "confirmed", ["d_1_1_20", "d_1_2_20", "d_1_3_20"], c_rows)
    d = feed(spark, "deaths", ["d_1_2_20", "d_1_3_20", "d_1_4_20"], d_rows)
    got = sorted(
        (
            tuple(r)[:5] + (r.cumulative_confirmed, r.cumulative_deaths, r.new_confirmed, r.new_deaths, r.is_data_correction)
            for r in build_clean_table(c, d, aliases(spark)).collect()
        ),
        key=repr,
    )
    assert got == _brute_clean(c_rows, c_days, d_rows, d_days)


def _overlay(values, winners):
    """Winners replace every matching row's value; unmatched winners add a row."""
    keys = {k for k, _ in values}
    out = [(k, winners.get(k, v)) if k in winners else (k, v) for k, v in values]
    out += [(k, v) for k, v in winners.items() if k not in keys]
    return out


def test_restatements_on_feeds_with_different_days(spark):
    from tallyframe.operators.restatements import apply_to_feeds

    c_days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    d_days = [dt.date(2020, 1, 2), dt.date(2020, 1, 3), dt.date(2020, 1, 4)]
    c_rows = [("p", "A", 1.0, 2.0, 5, 3, 9), ("p", "A", 1.0, 2.0, 5, 3, 9), (None, "A", None, None, 1, "NA", 4)]
    d_rows = [("p", "A", 1.0, 2.0, 1, 0, 2), ("r", "B", 3.0, 3.0, 7, 7, 6)]
    c = feed(spark, "confirmed", ["d_1_1_20", "d_1_2_20", "d_1_3_20"], c_rows)
    d = feed(spark, "deaths", ["d_1_2_20", "d_1_3_20", "d_1_4_20"], d_rows)
    # Made-up winning restatements: a replaced value, a withdrawn (NULL) value,
    # a day the feed lacks, and a location no feed has.
    c_win = {
        ("p", "A", 1.0, 2.0, dt.date(2020, 1, 2)): 8,
        ("Unspecified", "A", None, None, dt.date(2020, 1, 3)): None,
        ("p", "A", 1.0, 2.0, dt.date(2020, 1, 9)): 20,
    }
    d_win = {("z", "C", None, 4.0, dt.date(2020, 1, 2)): 3}
    rows = [("confirmed", *k, v) for k, v in c_win.items()] + [("deaths", *k, v) for k, v in d_win.items()]
    winners = spark.createDataFrame(
        rows,
        "feed string, province_state string, country_region string, latitude double, longitude double, "
        "report_date date, cumulative bigint",
    )
    got = sorted(
        (
            tuple(r)[:5] + (r.cumulative_confirmed, r.cumulative_deaths, r.new_confirmed, r.new_deaths, r.is_data_correction)
            for r in apply_to_feeds(c, d, aliases(spark), winners).collect()
        ),
        key=repr,
    )
    expected = _brute_from_long(_overlay(_long(c_rows, c_days), c_win), _overlay(_long(d_rows, d_days), d_win))
    assert got == expected


def test_restatements_written_into_wide_rows(spark):
    from tallyframe.operators.restatements import apply_to_feeds

    headers = ["d_1_1_20", "d_1_2_20", "d_1_3_20"]
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 3)]
    c_rows = [("p", "A", 1.0, 2.0, 5, 3, 9), ("p", "A", 1.0, 2.0, 5, 3, 9), ("q", "A", None, None, 1, 1, 1)]
    d_rows = [("p", "A", 1.0, 2.0, 1, 0, 2), ("s", "A", 4.0, 4.0, 0, 1, 1)]
    c = feed(spark, "confirmed", headers, c_rows)
    d = feed(spark, "deaths", headers, d_rows)
    # Made-up winners: a value on copies, a location only the deaths feed has,
    # a day the feeds lack, and a location neither feed has (both measures).
    c_win = {
        ("p", "A", 1.0, 2.0, days[1]): 4,
        ("s", "A", 4.0, 4.0, days[2]): 6,
        ("q", "A", None, None, dt.date(2020, 2, 1)): 2,
        ("n", "A", None, None, days[0]): 3,
    }
    d_win = {("n", "A", None, None, days[0]): 1, ("q", "A", None, None, days[1]): None}
    rows = [("confirmed", *k, v) for k, v in c_win.items()] + [("deaths", *k, v) for k, v in d_win.items()]
    winners = spark.createDataFrame(
        rows,
        "feed string, province_state string, country_region string, latitude double, longitude double, "
        "report_date date, cumulative bigint",
    )
    got = sorted(
        (
            tuple(r)[:5] + (r.cumulative_confirmed, r.cumulative_deaths, r.new_confirmed, r.new_deaths, r.is_data_correction)
            for r in apply_to_feeds(c, d, aliases(spark), winners).collect()
        ),
        key=repr,
    )
    expected = _brute_from_long(_overlay(_long(c_rows, days), c_win), _overlay(_long(d_rows, days), d_win))
    assert got == expected


def test_restated_days_are_shuffled_once(spark, tmp_path):
    """Series with and without extra rows take their days from one shuffle of the feeds."""
    from tallyframe.operators.restatements import apply_to_feeds, latest_update_values
    from tallyframe.sources.feeds import read_feed

    days = ["d_1_1_21", "d_1_2_21"]
    c = feed(spark, "confirmed", days, [("A", "X", "1", "2", "5", "7"), ("B", "X", "1", "3", "1", "2")])
    d = feed(spark, "deaths", days, [("A", "X", "1", "2", "0", "1")])
    for one in (c, d):
        one.frame.write.parquet(str(tmp_path / one.name))
    c, d = (read_feed(spark, str(tmp_path / one.name), one.name) for one in (c, d))
    messages = spark.createDataFrame(
        [
            (1, "2021-02-01 00:00:00", "confirmed", "A", "X", 1.0, 2.0, "2021-01-02", 9),
            (2, "2021-02-01 00:00:00", "deaths", "A", "X", 1.0, 2.0, "2021-01-05", 3),
            (3, "2021-02-01 00:00:00", "deaths", "B", "X", 1.0, 3.0, "2021-01-01", 1),
        ],
        "update_id bigint, published_at string, feed string, province_state string, country_region string, "
        "latitude double, longitude double, report_date string, cumulative bigint",
    ).selectExpr("* except (published_at, report_date)", "timestamp(published_at) AS published_at", "date(report_date) AS report_date")
    rows = apply_to_feeds(c, d, aliases(spark), latest_update_values(messages, aliases(spark)))
    collected = rows.collect()
    plan = rows._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shuffles = [line for line in plan.splitlines() if "REPARTITION_BY_NUM" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1
    found = {(r.province_state, r.date.day, r.cumulative_confirmed, r.cumulative_deaths, r.new_confirmed) for r in collected}
    assert found == {("A", 1, 5, 0, 5), ("A", 2, 9, 1, 4), ("A", 5, None, 3, None), ("B", 1, 1, 1, 1), ("B", 2, 2, None, 1)}
