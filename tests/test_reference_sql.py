"""Every job against its reference SQL, on the small tables and the odd ones.

The odd tables carry NULLs, repeated rows and repeated keys, so they exercise
NULL-safe joins, row multiplication and the missing-count fallbacks.
"""

from __future__ import annotations

import pytest

from tallyframe.operators.quality import DataQualityError, rule_report
from tallyframe.plans import jobs
from tallyframe.plans.reference_sql import reference_queries
from tests.compare import assert_same_rows

NAMES = sorted(reference_queries())


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert_same_rows(df, reference_queries()[name], small_dir)


@pytest.mark.parametrize("name", NAMES)
def test_odd_tables(spark, odd_dir, name):
    if name == "daily_refresh":
        gate = rule_report(jobs.clean_table(spark, odd_dir)).collect()
        if not all(r["passed"] for r in gate):
            with pytest.raises(DataQualityError):
                jobs.daily_refresh(spark, odd_dir)
            return
    if name == "quality_gate":
        # The load must stop on these tables; what is reported still has to be right.
        with pytest.raises(DataQualityError):
            jobs.quality_gate(spark, odd_dir)
        df = rule_report(jobs.clean_table(spark, odd_dir))
    else:
        df = getattr(jobs, name)(spark, odd_dir)
    assert_same_rows(df, reference_queries()[name], odd_dir)
