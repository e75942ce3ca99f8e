"""Jobs without reference SQL, checked against brute force over the same tables."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_header
from tallyframe.plans import jobs

MISSING = {"", "NA", "NaN"}


def _kind(cell):
    if cell is None or cell in MISSING:
        return "missing"
    if re.fullmatch(r"-?[0-9]+", cell):
        return "integer"
    if re.fullmatch(r"-?[0-9]+\.0", cell):
        return "float_whole"
    return "other"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_token_profile_matches_python(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    expected = {}
    for feed in ("confirmed", "deaths"):
        table = pq.read_table(os.path.join(data_dir, f"{feed}_feed.parquet"))
        for name in table.column_names[4:]:
            for cell in table.column(name).to_pylist():
                key = (feed, _kind(cell))
                expected[key] = expected.get(key, 0) + 1
    got = {(r.feed, r.kind): r.cells for r in jobs.feed_token_profile(spark, data_dir).collect()}
    assert got == expected


def test_header_checks(spark, small_dir):
    names = pq.read_schema(os.path.join(small_dir, "confirmed_feed.parquet")).names
    dates = [parse_header(n) for n in names[4:]]
    rows = {r.feed: r for r in jobs.validate_feed_headers(spark, small_dir).collect()}
    for feed in ("confirmed", "deaths"):
        r = rows[feed]
        assert r.id_columns_ok and r.ascending and r.matches_other
        assert (r.day_columns, r.first_day, r.last_day) == (len(dates), min(dates), max(dates))
        assert r.missing_days == (max(dates) - min(dates)).days + 1 - len(set(dates))
    headers = jobs.parse_header_dates(spark, small_dir).orderBy("position").collect()
    assert [h.header for h in headers] == names[4:]
    assert [h.date for h in headers] == dates


def test_distinct_locations_within_five_percent(spark, mid_dir):
    clean = jobs.clean_table(spark, mid_dir)
    exact = {
        r.country_region: r.n
        for r in clean.select("country_region", "province_state", "latitude", "longitude")
        .distinct()
        .groupBy("country_region")
        .agg(F.count(F.lit(1)).alias("n"))
        .collect()
    }
    got = {r.country_region: r.locations_estimate for r in jobs.approx_distinct_locations(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    country = jobs.country_daily(spark, mid_dir).select("country_region", "new_confirmed").toPandas()
    got = {r.country_region: r for r in jobs.approx_new_case_quantiles(spark, mid_dir).collect()}
    for name, group in country.groupby("country_region"):
        values = sorted(group.new_confirmed)
        n = len(values)
        for q, value in ((0.5, got[name].p50_new), (0.9, got[name].p90_new)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_update_keys_within_five_percent(spark, mid_dir):
    exact = {r.feed: r.n for r in jobs.latest_update_values(spark, mid_dir).groupBy("feed").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.feed: r.keys_estimate for r in jobs.approx_update_keys(spark, mid_dir).collect()}
    assert got.keys() == exact.keys()
    for feed, n in exact.items():
        assert abs(got[feed] - n) <= 0.05 * n


def test_conform_schema_of_clean_table(spark, small_dir):
    rows = jobs.conform_schema(spark, small_dir).collect()
    assert [r.column_name for r in rows][:2] == ["province_state", "country_region"]
    assert all(r.present and r.ok and r.actual_type == r.required_type for r in rows)


def test_duplicate_deliveries_match_pandas(small_dir, spark):
    pdf = pd.read_parquet(os.path.join(small_dir, "report_updates.parquet"))
    counts = pdf.groupby("update_id").size()
    expected = {k: v for k, v in counts.items() if v > 1}
    got = {r.update_id: r.copies for r in jobs.duplicate_deliveries(spark, small_dir).collect()}
    assert got == expected
