"""The request logs as a SQL table, on made-up requests."""

from request_rows import make_requests

from logtally.plans import request_jobs
from logtally.session import run_dir


def test_access_log_view(spark):
    folder = run_dir(spark, "test-access-log")
    make_requests(spark, [
        {"timestamp": "2025-03-01 10:20:30", "response_status": "404"},
        {"timestamp": "2025-03-01", "response_status": "70000"},
        {"timestamp": "2025-02-30 10:20:30", "response_status": "-1"}]).write.parquet(
        f"{folder}/requests.parquet")
    request_jobs.access_log_view(spark, folder, "test_logs")
    rows = spark.sql("SELECT timestamp, CAST(event_time AS STRING), status_code FROM test_logs").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([
        ("2025-03-01 10:20:30", "2025-03-01 10:20:30", 404), ("2025-03-01", None, None),
        ("2025-02-30 10:20:30", None, None)], key=repr)
