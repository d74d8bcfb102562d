"""Check that each job with a SQL definition returns the same result as that query."""

from ripplekit.catalog import discover_jobs, get_sql_definition
from tests.support import JobCase, assert_same_rows, with_cases

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_sql_definition(job)
}

# These jobs need at least 100 shuffles. Their own tests run them on the "odd" edge-case dataset with fewer iterations.
LONG_RUNNING_JOBS = {
    "hits_run",
    "monthly_transfer_leaders",
    "nation_trade_pagerank",
    "pagerank_run",
    "risk_full_run",
    "trade_graph_hits",
    "user_device_hits",
}


@with_cases(
    [JobCase(job, "sample") for job in JOBS_WITH_SQL.values()]
    + [
        JobCase(job, "odd")
        for name, job in JOBS_WITH_SQL.items()
        if name not in LONG_RUNNING_JOBS
    ]
)
def test_job_matches_sql_definition(case):
    expected_columns, expected_rows = case.tables.sql(get_sql_definition(case.job))
    assert case.columns == expected_columns
    assert_same_rows(case.rows, expected_rows)
