import json

from request_rows import make_requests
from logtally.operators import stats as st
from logtally.sinks.writers import stats_document

ID = "0123456789abcdef"
BUNDLER = f"bundler/1.16.1 rubygems/2.7.6 ruby/2.4.1 (x86_64-pc-linux-gnu) command/install {ID}"
RUBYGEMS = "Ruby, RubyGems/2.6.11 x86_64-linux Ruby/2.4.1 (2017-03-22 patchlevel 111)"

# Invented requests; addresses come from documentation ranges.
BASE = [
    {"user_agent": BUNDLER, "request_path": "/versions", "client_ip": "192.0.2.1"},
    {"user_agent": RUBYGEMS, "request_path": "/api/v1/dependencies", "client_ip": "192.0.2.2"},
    {"user_agent": RUBYGEMS, "request_path": "/api/v1/dependencies", "request_query": "gems=rack",
     "client_ip": "192.0.2.3"},
    {"user_agent": BUNDLER, "request_path": "/info/rack", "client_ip": "192.0.2.4"},
    {"user_agent": BUNDLER, "request_path": "/VERSIONS", "client_ip": "192.0.2.4"},
]


def _stats(df, **kw):
    return {(r[0], r["field"], r["value"]): (r["total"], r["unique"])
            for r in st.daily_stats(df, **kw).collect()}


def test_two_commands(spark):
    got = _stats(make_requests(spark, BASE))
    day = "2025-03-01"
    assert got[(day, "tls_cipher", "TLS_TEST_CIPHER")] == (2, 2)
    assert got[(day, "rubygems", "2.7.6")] == (1, 1)
    assert got[(day, "rubygems", "2.6.11")] == (1, 1)
    assert got[(day, "bundler", "1.16.1")] == (1, 1)
    assert got[(day, "ruby", "2.4.1")] == (2, 2)
    assert got[(day, "platform", "x86_64-pc-linux-gnu")] == (1, 1)
    assert got[(day, "platform", "x86_64-linux")] == (1, 1)
    assert not [k for k in got if k[1] in ("server_region", "ci", "gemstash")]


def test_doubling_doubles_total_only(spark):
    once = _stats(make_requests(spark, BASE))
    twice = _stats(make_requests(spark, BASE + BASE))
    assert set(once) == set(twice)
    for k, (total, unique) in once.items():
        assert twice[k] == (2 * total, unique)


def test_clients_and_quarantine(spark):
    rows = [
        {"client_ip": "2001:db8::7"}, {"client_ip": "2001:0DB8:0:0:0:0:0:7"},
        {"client_ip": None}, {"client_ip": None, "source_file": "other"},
        {"client_ip": "", "tls_cipher": ""}, {"client_ip": "010.1.1.1"},
        {"timestamp": "2025-03-0"},
        {"client_ip": "unknown", "request_path": "/info/x"},
        {"timestamp": "2025-03-01 23:59:59", "client_ip": "192.0.2.9", "tls_cipher": ""},
        {"timestamp": "2025-03-02 00:00:01", "client_ip": "192.0.2.9", "tls_cipher": ""},
    ]
    got = _stats(make_requests(spark, rows))
    assert got[("2025-03-01", "tls_cipher", "TLS_TEST_CIPHER")] == (4, 2)
    assert got[("2025-03-01", "tls_cipher", "")] == (1, 1)
    assert got[("2025-03-02", "tls_cipher", "")] == (1, 1)
    bad = {r["error"] for r in st.quarantined(st.stat_commands(make_requests(spark, rows)))
           .collect()}
    assert bad == {"invalid_client", "short_timestamp"}
    hourly = {(r["hour"], r["field"], r["value"]) for r in
              st.daily_stats(make_requests(spark, rows), grain="hour").collect()}
    assert ("2025-03-01 23", "tls_cipher", "") in hourly


def test_per_file_and_merge(spark):
    rows = [dict(r, source_file=f"obj{i % 2}") for i, r in enumerate(BASE * 3)]
    df = make_requests(spark, rows)
    per_file = st.daily_stats(df, per_file=True)
    whole = _stats(df)
    summed = {}
    for r in per_file.collect():
        k = (r["day"], r["field"], r["value"])
        summed[k] = summed.get(k, 0) + r["total"]
    assert summed == {k: v[0] for k, v in whole.items()}
    partials = st.client_stats_partials(df)
    assert "client_key" not in partials.columns and "client_ip" not in partials.columns
    merged = {(r["day"], r["field"], r["value"]): (r["total"], r["unique"])
              for r in st.merge_stats(partials).collect()}
    assert merged == whole
    # Merging in two groups gives the same rows.
    halves = partials.filter("source_file = 'obj0'").unionByName(
        partials.filter("source_file = 'obj1'"))
    assert {(r["day"], r["field"], r["value"]): (r["total"], r["unique"])
            for r in st.merge_stats(halves).collect()} == whole


def test_approx_within_bounds(spark):
    rows = [{"client_ip": f"10.0.{i // 250}.{i % 250}"} for i in range(3000)]
    approx = st.daily_stats_approx(make_requests(spark, rows)).collect()
    assert len(approx) == 1
    r = approx[0]
    assert r["total"] == 3000 and abs(r["unique"] - 3000) <= 150


def test_report_has_all_fields(spark):
    report = st.stats_report(st.daily_stats(make_requests(spark, BASE))).collect()
    assert len(report) == 1
    doc = json.loads(report[0]["stats"])
    assert list(doc) == st.REPORT_FIELDS
    assert doc["server_region"] == {} and doc["ci"] == {}
    assert doc["ruby"]["2.4.1"] == {"total": 2, "unique": 2}
    nested = stats_document(st.daily_stats(make_requests(spark, BASE))).collect()[0]["stats"]
    assert list(nested) == ["2025-03-01"]


def test_family_and_generic_counts(spark):
    rows = BASE + [{"user_agent": "curl/8", "client_ip": "192.0.2.50"},
                   {"user_agent": "curl/8", "client_ip": "192.0.2.50"},
                   {"user_agent": "Curl/8", "client_ip": None},
                   {"user_agent": "/probe"}, {"user_agent": ""}]
    df = make_requests(spark, rows)
    fam = {r["family"]: (r["requests"], r["commands"]) for r in st.agent_family_daily(df).collect()}
    assert fam["bundler"] == (3, 1) and fam["rubygems"] == (2, 1)
    assert fam["generic"] == (3, 3) and fam["none"] == (2, 2)
    gen = {(r["agent_name"], r["agent_version"]): (r["requests"], r["clients"])
           for r in st.generic_agent_counts(df).collect()}
    assert gen[("curl", "8")] == (2, 1) and gen[("Curl", "8")] == (1, 1)


def test_conform_drops_null_columns(spark):
    from logtally.operators.filters import LOG_COLUMNS, conform_columns
    rows = [{"client_latitude": None, "client_longitude": None, "tls": None},
            {"client_latitude": None, "client_longitude": "1.0", "tls": None}]
    out = conform_columns(make_requests(spark, rows))
    expected = [c for c in LOG_COLUMNS if c not in ("client_latitude", "tls")]
    assert out.columns == expected
    assert dict(out.dtypes)["cache_lastuse"] == "double"
    assert out.count() == 2
