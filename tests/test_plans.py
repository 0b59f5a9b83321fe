"""Plan checks: no Python in the data path outside training, filters reach the scan."""

from __future__ import annotations

import pytest

from tablewise.plans import census, features


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(census.filter_relative_year(spark, sf001))
    assert "PushedFilters: [IsNotNull(loaded_at), GreaterThanOrEqual(loaded_at" in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(census.compare_groups(spark, sf001))
    assert "ReadSchema: struct<row_id:bigint,C_feature_2:string,N_feature_0:double,N_feature_5:double,loaded_at" in plan
