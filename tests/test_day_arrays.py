"""Days stay in arrays until all else is done, so that long rows are neither sorted nor shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallyframe.operators import  reshape, restatements, series
from tallyframe.plans import jobs
from tests.helpers import aliases, feed

DAYS = ["d_1_1_20", "d_1_2_20", "d_1_3_20"]
UPDATES = (
    "update_id string, feed string, province_state string, country_region string, latitude double, longitude double, "
    "report_date date, cumulative long, published_at timestamp"
)


def above_days(df) -> str:
    """The plan's steps that receive rows of single days made from whole arrays of days."""
    above, found = [], ""
    for line in df._jdf.queryExecution().optimizedPlan().toString().splitlines():
        depth = next((i for i, c in enumerate(line) if c.isalpha()), 0)
        above = [(d, text) for d, text in above if d < depth]
        if line[depth:].startswith("Generate posexplode") and "date#" in line.rpartition("[")[2]:
            found += "\n".join(text.split(" ")[0] for _, text in above) + "\n"
        above.append((depth, line[depth:]))
    assert found
    return found


def two_feeds(spark):
    rows = [("p", "A", 1, 1, 5, 8, 7), ("p", "A", 2, 2, 1, 1, 4), ("q", "B", None, None, 3, "NA", 9)]
    return feed(spark, "confirmed", DAYS, rows), feed(spark, "deaths", DAYS, rows)


def test_repeated_locations_keep_every_row_of_a_day(spark):
    c = feed(spark, "confirmed", DAYS, [("p", "A", 1, 1, 5, 2, None), ("p", "A", 1, 1, 3, 8, 9)])
    d = feed(spark, "deaths", DAYS, [("p", "A", 1, 1, 1, 1, 1), ("p", "A", 1, 1, 0, 2, 1)])
    got = series.build_clean_table(c, d, aliases(spark), block_days=2)
    whole = series.with_daily_changes(series.merge_measures(c, d, aliases(spark))).select(*got.columns)
    assert got.count() == 12 and got.exceptAll(whole).isEmpty() and whole.exceptAll(got).isEmpty()


def test_history_orders_only_restated_days(spark):
    history = restatements.count_history(two_feeds(spark), spark.createDataFrame([], UPDATES), aliases(spark))
    assert "Window" not in above_days(history)
    assert history.count() == 18


def test_latest_shares_read_one_day(spark, small_dir):
    leaves = jobs.province_share_latest(spark, small_dir)._jdf.queryExecution().sparkPlan().collectLeaves()
    assert max(leaves.apply(i).output().size() for i in range(leaves.size())) <= 5


def test_series_of_a_country_share_few_tasks(spark):
    rows = [(f"p{i}", "A", i % 90, i % 90, i, i + 1, i + 2) for i in range(200)]
    c, d = feed(spark, "confirmed", DAYS, rows), feed(spark, "deaths", DAYS, rows)
    wide = [reshape.clean_wide(f, aliases(spark)) for f in (c, d)]
    days = series.changes_from_wide(*wide, c.days, 64).select("date", F.spark_partition_id().alias("task")).distinct().groupBy("date").count()
    # Each task has one partial sum of the country's day to shuffle.
    assert all(1 < day["count"] <= 16 for day in days.collect())
