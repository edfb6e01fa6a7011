"""Physical plans: no Python evaluation, one scan per shared pass, broadcast lookups."""

from request_rows import data_dir
from logtally.plans import  rollup_jobs, stats_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_stats_single_scan_no_python(spark):
    plan = _plan(stats_jobs.daily_stats(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "Expand" in plan


def test_rollup_single_scan(spark):
    plan = _plan(rollup_jobs.daily_rollup_exact(spark, data_dir("sf0.001")))
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark):
    plan = _plan(stats_jobs.daily_stats(spark, data_dir("sf0.001")))
    assert "PushedFilters: [Or(In(request_path" in plan
    assert "response_bytes" not in plan
