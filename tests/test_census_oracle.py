"""Census, catalog, evaluation and question jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from oracle import assert_same, duck
from tablewise.plans import catalog, census, evaluation, features


@pytest.mark.parametrize(
    "job,sql",
    [(census.profile_census, census.PROFILE_COLUMNS_SQL), (evaluation.task_losses, evaluation.TASK_LOSSES_SQL),
     (catalog.fit_census_stats, catalog.FIT_COLUMN_STATS_SQL), (census.rank_by_metric, census.RANK_BY_METRIC_SQL)],
    ids=["profile", "losses", "stats", "rank"],
)
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    """The small copy with NULLs, repeated rows and repeated keys."""
    assert_same(job(spark, odd), duck(odd), sql)
