"""Release series over seven days and their cut-off, on made-up requests."""

from request_rows import as_set, make_requests

from logtally.operators.adoption import (client_days, dated_commands, series_cutoff,
                                         version_adoption)


def _agent(ruby):
    return f"bundler/2.5.1 rubygems/3.5.1 ruby/{ruby} (x86_64-linux) command/install 0123456789abcdef"


def _row(day, client, ruby):
    return {"timestamp": f"{day} 10:00:00", "client_ip": client, "user_agent": _agent(ruby)}


ROWS = [_row("2025-03-01", "192.0.2.1", "3.4.1"), _row("2025-03-01", "192.0.2.1", "3.4.1"),
        _row("2025-03-03", "192.0.2.1", "3.4.0.dev"), _row("2025-03-02", "192.0.2.2", "3.10.2"),
        _row("2025-03-12", "192.0.2.2", "3.4.1"), _row("2025-03-12", "bad", "3.4.1"),
        _row("2025-02-30", "192.0.2.9", "3.4.1"), _row("2025-03-12", "192.0.2.3", "head")]


def test_version_adoption(spark):
    commands = dated_commands(make_requests(spark, ROWS))
    assert as_set(commands.where("error IS NOT NULL"), "client_ip", "error") == {
        ("bad", "invalid_client"), ("192.0.2.9", "invalid_date")}
    got = {(r["day"][8:], r["series"]): (r["commands"], r["clients"], r["share"])
           for r in version_adoption(client_days(commands)).where("field = 'ruby'").collect()}
    assert got == {
        ("01", "3.4"): (2, 1, 1.0),
        **{(f"{d:02}", "3.4"): (3 if d > 2 else 2, 1, 0.5) for d in range(2, 8)},
        **{(f"{d:02}", "3.10"): (1, 1, 0.5) for d in range(2, 9)},
        ("08", "3.4"): (1, 1, 0.5), ("09", "3.4"): (1, 1, 1.0), ("12", "3.4"): (1, 1, 1.0)}
    assert version_adoption(client_days(commands.limit(0))).count() == 0


def test_adoption_keeps_one_row_per_client_and_day(spark):
    """The windows are sums of starts and ends, not joins with the days."""
    plan = version_adoption(client_days(dated_commands(make_requests(spark, ROWS))))
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("Join") == 1 and "Inner, (isnotnull" not in text


def test_series_cutoff(spark):
    got = {tuple(r) for r in series_cutoff(make_requests(spark, ROWS + [
        _row("2025-03-09", "192.0.2.4", "03.09.1"), _row("2025-03-09", "192.0.2.5", "2.7.1")])).collect()}
    assert got == {("2025-02", "3.4", 1, 1, 1.0), ("2025-03", "2.7", 1, 1, 0.25),
                   ("2025-03", "3.4", 1, 2, 0.5), ("2025-03", "3.9", 1, 3, 0.75),
                   ("2025-03", "3.10", 1, 4, 1.0)}
