"""The clean table, daily tables and reports on small hand-made feeds.

The first cases follow two countries over three days through all tables; the rest
pin the semantics that a naive version gets wrong.  All counts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import quality, reports
from tallyframe.operators.reshape import clean_locations, unpivot_feed
from tallyframe.operators.rollup import country_daily, global_daily, stage_daily
from tallyframe.operators.series import build_clean_table, merge_long, merge_measures, with_daily_changes
from tallyframe.operators.reshape import long_values
from tests.helpers import aliases, feed

H3 = ["d_5_30_21", "d_5_31_21", "d_6_1_21"]
D = [dt.date(2021, 5, 30), dt.date(2021, 5, 31), dt.date(2021, 6, 1)]
RENAMED = [("Burma", "Myanmar")]


@pytest.fixture()
def feeds(spark):
    confirmed = feed(spark, "confirmed", H3, [("North", "Arcadia", 12.5, 44.25, 40, 52, 90), (None, "Burma", 21.0, 96.0, 7, 7, 16)])
    deaths = feed(spark, "deaths", H3, [("North", "Arcadia", 12.5, 44.25, 2, 2, 9), (None, "Burma", 21.0, 96.0, 0, 1, 1)])
    return confirmed, deaths


def test_every_day_becomes_a_row(feeds):
    rows = unpivot_feed(feeds[0]).collect()
    assert sorted((r.country_region, r.date) for r in rows) == [(country, day) for country in ("Arcadia", "Burma") for day in D]


def test_clean_names(spark, feeds):
    rows = clean_locations(feeds[0], aliases(spark, RENAMED)).collect()
    assert {(r.country_region, r.province_state) for r in rows} == {("Arcadia", "North"), ("Myanmar", "Unspecified")}


def test_end_to_end_country_and_global(spark, feeds):
    clean = build_clean_table(*feeds, aliases(spark, RENAMED))
    assert clean.where("is_data_correction or cumulative_deaths > cumulative_confirmed").count() == 0
    table = country_daily(stage_daily(clean))
    country = {(r.country_region, r.report_date): r for r in table.collect()}
    expected = {
        "Arcadia": ([40, 12, 38], [2, 0, 7], [5.0, 3.846, 10.0], [40, 26, 30]),
        "Myanmar": ([7, 0, 9], [0, 1, 0], [0.0, 14.286, 6.25], [7, 3.5, 16 / 3]),
    }
    assert len(country) == 6
    for name, (cases, deaths, rates, averages) in expected.items():
        rows = [country[(name, day)] for day in D]
        assert [r.new_confirmed for r in rows] == cases
        assert [r.new_deaths for r in rows] == deaths
        assert [r.case_fatality_rate_pct for r in rows] == rates
        assert [r.new_confirmed_7day_avg for r in rows] == pytest.approx(averages)
    totals = [tuple(r) for r in global_daily(table).collect()]
    assert totals == [(D[0], 47, 2, 47, 2, 2), (D[1], 59, 3, 12, 1, 2), (D[2], 106, 10, 47, 7, 2)]


def _series(spark, cumulative, deaths=None):
    headers = [f"d_1_{i + 1}_20" for i in range(len(cumulative))]
    c = feed(spark, "confirmed", headers, [("x", "A", None, None, *cumulative)])
    d = feed(spark, "deaths", headers, [("x", "A", None, None, *(deaths or [0] * len(cumulative)))])
    return sorted(build_clean_table(c, d, aliases(spark)).collect(), key=lambda r: r.date), c, d


def test_first_day_uses_the_total(spark):
    rows, _, _ = _series(spark, [31, 44, 44])
    assert [r.new_confirmed for r in rows] == [31, 13, 0]


def test_negative_change_is_flagged(spark):
    rows, _, _ = _series(spark, [62, 81, 77, 77])
    assert [r.new_confirmed for r in rows] == [62, 19, -4, 0]
    assert [r.is_data_correction for r in rows] == [False, False, True, False]


def test_flag_on_either_measure_or_deaths_alone(spark):
    rows, c, d = _series(spark, [10, 7, 9], [1, 1, 1])
    assert [r.is_data_correction for r in rows] == [False, True, False]
    deaths_only = build_clean_table(c, d, aliases(spark), flag_on=("deaths",)).collect()
    assert not any(r.is_data_correction for r in deaths_only)


def test_null_in_series_falls_back_to_total(spark):
    rows, _, _ = _series(spark, [5, "NA", 9])
    assert [r.new_confirmed for r in rows] == [5, None, 9]
    assert not any(r.is_data_correction for r in rows)


def test_null_coordinates_match_each_other(spark):
    c = feed(spark, "confirmed", H3, [("p", "A", None, "", 1, 2, 3)])
    d = feed(spark, "deaths", H3, [("p", "A", "NaN", None, 0, 1, 1)])
    rows = build_clean_table(c, d, aliases(spark)).collect()
    assert len(rows) == 3
    assert all(r.cumulative_confirmed is not None and r.cumulative_deaths is not None for r in rows)


def test_disagreeing_coordinates_give_half_rows(spark):
    c = feed(spark, "confirmed", H3, [("p", "A", 1.0, 2.0, 1, 2, 3)])
    d = feed(spark, "deaths", H3, [("p", "A", 1.5, 2.0, 0, 1, 1)])
    rows = build_clean_table(c, d, aliases(spark)).collect()
    assert len(rows) == 6
    assert sum(r.cumulative_confirmed is None for r in rows) == 3
    assert sum(r.cumulative_deaths is None for r in rows) == 3


def test_one_sided_location_is_zero_after_staging(spark):
    c = feed(spark, "confirmed", H3, [("p", "A", 1.0, 2.0, 1, 2, 3), ("q", "A", 1.0, 2.0, 4, 4, 4)])
    d = feed(spark, "deaths", H3, [("p", "A", 1.0, 2.0, 0, 1, 1)])
    clean = build_clean_table(c, d, aliases(spark))
    q = [r for r in clean.collect() if r.province_state == "q"]
    assert all(r.cumulative_deaths is None for r in q)
    staged = [r for r in stage_daily(clean).collect() if r.province_state == "q"]
    assert all(r.cumulative_deaths == 0 and r.new_deaths == 0 for r in staged)


def test_repeated_keys_multiply(spark):
    c = feed(spark, "confirmed", H3, [("p", "A", 1.0, 2.0, 1, 2, 3), ("p", "A", 1.0, 2.0, 1, 2, 3)])
    d = feed(spark, "deaths", H3, [("p", "A", 1.0, 2.0, 0, 1, 1)] * 3)
    assert build_clean_table(c, d, aliases(spark)).count() == 2 * 3 * 3


def test_wide_and_long_joins_agree(spark, odd_dir):
    from tallyframe.plans.jobs import Inputs
    from tests.compare import normalized

    i = Inputs(spark, odd_dir)
    wide = merge_measures(i.confirmed, i.deaths, i.aliases)
    long = merge_long(
        long_values(i.confirmed, i.aliases, "cumulative_confirmed"),
        long_values(i.deaths, i.aliases, "cumulative_deaths"),
    )
    assert normalized(wide.collect()) == normalized(long.select(*wide.columns).collect())
    a = with_daily_changes(wide).groupBy().agg(F.sum("new_confirmed"), F.count_if("is_data_correction")).collect()
    b = with_daily_changes(long).groupBy().agg(F.sum("new_confirmed"), F.count_if("is_data_correction")).collect()
    assert a == b


def _country_rows(spark, rows):
    schema = (
        "report_date date, country_region string, province_state string, latitude double, longitude double, "
        "cumulative_confirmed bigint, cumulative_deaths bigint, new_confirmed bigint, new_deaths bigint, "
        "is_data_correction boolean"
    )
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("deaths,confirmed,rate", [(1, 64, 1.563), (201, 40000, 0.503), (0, 0, None), (3, 0, None)])
def test_rate_rounds_half_up(spark, deaths, confirmed, rate):
    staged = _country_rows(spark, [(D[0], "A", "p", None, None, confirmed, deaths, 0, 0, False)])
    assert country_daily(staged).collect()[0].case_fatality_rate_pct == rate


def test_average_uses_rows_not_days(spark):
    days = [dt.date(2020, 1, 1), dt.date(2020, 1, 2), dt.date(2020, 1, 20)]
    staged = _country_rows(spark, [(d, "A", "p", None, None, 0, 0, v, 0, False) for d, v in zip(days, [10, 20, 60])])
    rows = country_daily(staged).orderBy("report_date").collect()
    assert [r.new_confirmed_7day_avg for r in rows] == [10, 15, 30]


def test_full_frame_average(spark):
    staged = _country_rows(spark, [(dt.date(2020, 1, i + 1), "A", "p", None, None, 0, 0, i + 1, 0, False) for i in range(8)])
    rows = country_daily(staged).orderBy("report_date").collect()
    assert [r.new_confirmed_7day_avg for r in rows] == [1, 1.5, 2, 2.5, 3, 3.5, 4, 5]


def test_offsetting_provinces_still_flag_the_country(spark):
    staged = _country_rows(
        spark,
        [(D[0], "A", "p", None, None, 10, 5, 0, -2, True), (D[0], "A", "q", None, None, 10, 5, 0, 5, False)],
    )
    row = country_daily(staged).collect()[0]
    assert row.new_deaths == 3 and row.had_data_correction


def test_tied_corrections_take_first_twenty_by_name(spark):
    rows = [(D[0], f"C{i:02d}", "p", None, None, 1, 0, 1, 0, True) for i in range(25)]
    country = country_daily(_country_rows(spark, rows))
    first = reports.first_corrections(country).collect()
    assert [r.country_region for r in first] == [f"C{i:02d}" for i in range(20)]
    assert [r.rank for r in first] == list(range(1, 21))
    summary = reports.correction_summary(country).collect()
    assert {r.countries_flagged for r in summary} == {25}


def test_default_countries_fall_back_to_first_three(spark):
    rows = [(D[0], name, "p", None, None, 1, 0, 1, 0, False) for name in ["Zed", "Alpha", "Mid", "Beta"]]
    country = country_daily(_country_rows(spark, rows))
    assert [r.country_region for r in reports.default_countries(country).collect()] == ["Alpha", "Beta", "Mid"]
    with_us = country_daily(_country_rows(spark, rows + [(D[0], "United States", "p", None, None, 1, 0, 1, 0, False)]))
    assert [r.country_region for r in reports.default_countries(with_us).orderBy("position").collect()] == [
        "United States",
        "United Kingdom",
        "France",
    ]


def test_latest_kpis_empty_table_gives_no_row(spark):
    empty = global_daily(country_daily(_country_rows(spark, [])))
    assert reports.latest_kpis(empty).count() == 0


def test_kpi_thousands_separators(spark):
    staged = _country_rows(spark, [(D[0], "A", "p", None, None, 1234567, 1000, 1, 0, False)])
    kpi = reports.latest_kpis(global_daily(country_daily(staged))).collect()[0]
    assert (kpi.confirmed_text, kpi.deaths_text) == ("1,234,567", "1,000")


def _clean_rows(spark, rows):
    schema = (
        "province_state string, country_region string, latitude double, longitude double, date date, "
        "cumulative_confirmed bigint, cumulative_deaths bigint, new_confirmed bigint, new_deaths bigint, "
        "is_data_correction boolean"
    )
    return spark.createDataFrame(rows, schema)


def _ratio_rows(spark, good, bad):
    rows = [("p", "A", None, None, D[0], 10, 1, 0, 0, False)] * good + [("p", "A", None, None, D[0], 1, 10, 0, 0, False)] * bad
    return _clean_rows(spark, rows)


@pytest.mark.parametrize("good,bad,passes", [(99, 1, False), (100, 1, True), (0, 0, False)])
def test_ratio_boundary(spark, good, bad, passes):
    report = {r.rule: r for r in quality.rule_report(_ratio_rows(spark, good, bad)).collect()}
    assert report["deaths_le_confirmed"].passed is passes


def test_several_failures_reported_together(spark):
    rows = [
        ("p", "A", 91.0, 0.0, D[0], 10, 1, 0, 0, False),
        ("p", "A", 0.0, 180.0, D[0], 10, 1, 0, 0, False),
        ("p", "A", 0.0, 0.0, D[0], 10, -1, 0, 0, False),
        ("p", None, 0.0, 0.0, D[0], 10, 1, 0, 0, False),
    ] + [("p", "A", 0.0, 0.0, D[0], 10, 1, 0, 0, False)] * 300
    clean = _clean_rows(spark, rows)
    report = {r.rule: r.failures for r in quality.rule_report(clean).collect()}
    assert report["range:latitude"] == 1 and report["range:longitude"] == 0
    assert report["min:cumulative_deaths"] == 1 and report["not_null:country_region"] == 1
    with pytest.raises(quality.DataQualityError, match="3 failure cases"):
        quality.enforce(clean)
    assert quality.failure_rows(clean).count() == 3


def test_duplicate_day_counts_once(spark):
    global_ = spark.createDataFrame([(D[0],), (D[0],), (D[1],), (None,), (None,)], "report_date date")
    row = quality.unique_violations(global_, "global_daily", "report_date").collect()[0]
    assert row.violations == 1


def test_conform_schema_flags_lossy_and_missing_columns(spark):
    df = spark.createDataFrame([("p", 1.5, True)], "province_state string, cumulative_confirmed double, extra boolean")
    report = {r.column_name: r for r in quality.conform_report(df).collect()}
    assert report["province_state"].ok and report["province_state"].actual_type == "string"
    assert not report["cumulative_confirmed"].ok
    assert not report["date"].present and report["date"].actual_type is None
    assert "extra" not in report


@pytest.mark.parametrize("block_days", [5, 5000])
def test_block_length_does_not_change_daily_changes(spark, odd_dir, block_days):
    from tallyframe.operators.series import build_clean_table, merge_measures, single_feed_changes, with_daily_changes
    from tallyframe.plans.jobs import Inputs
    from tallyframe.schema import CLEAN_COLUMNS

    i = Inputs(spark, odd_dir)
    whole = with_daily_changes(merge_measures(i.confirmed, i.deaths, i.aliases)).select(*CLEAN_COLUMNS)
    cut = build_clean_table(i.confirmed, i.deaths, i.aliases, block_days=block_days)
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()
    one = single_feed_changes(i.confirmed, i.aliases, block_days=block_days)
    other = single_feed_changes(i.confirmed, i.aliases)
    assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()
