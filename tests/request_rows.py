"""Made-up request rows and table folders for the tests."""

import os

REQUEST_COLUMNS = [
    ("source_file", "string"), ("timestamp", "string"), ("time_elapsed", "bigint"),
    ("client_ip", "string"), ("client_continent", "string"), ("client_country", "string"),
    ("client_region", "string"), ("client_city", "string"), ("client_latitude", "string"),
    ("client_longitude", "string"), ("client_timezone", "string"),
    ("client_connection", "string"), ("request", "string"), ("request_host", "string"),
    ("request_path", "string"), ("request_query", "string"), ("request_bytes", "bigint"),
    ("user_agent", "string"), ("http2", "boolean"), ("tls", "boolean"),
    ("tls_version", "string"), ("tls_cipher", "string"), ("response_status", "string"),
    ("response_text", "string"), ("response_bytes", "bigint"), ("response_cache", "string"),
    ("cache_state", "string"), ("cache_lastuse", "double"), ("cache_hits", "bigint"),
    ("server_region", "string"), ("server_datacenter", "string"), ("gem", "string"),
    ("version", "string"), ("platform", "string"),
]
REQUEST_SCHEMA = ", ".join(f"{n} {t}" for n, t in REQUEST_COLUMNS)

# Values made up for the test rows; the address comes from a documentation range.
DEFAULTS = {
    "source_file": "fastly_json/2025/03/01/2025-03-01T10:00:00.000-aaaa.log.gz",
    "timestamp": "2025-03-01 10:00:00", "time_elapsed": 12, "client_ip": "192.0.2.1",
    "client_continent": "SA", "client_country": "Chile", "client_region": "VS",
    "client_city": "valparaiso", "client_latitude": "-33.05", "client_longitude": "-71.61",
    "client_timezone": "-400", "client_connection": "mobile", "request": "GET",
    "request_host": "index.registry.example", "request_path": "/versions", "request_query": "",
    "request_bytes": 517, "user_agent": "curl/8.4.0", "http2": False, "tls": True,
    "tls_version": "TLSv1.2", "tls_cipher": "TLS_TEST_CIPHER", "response_status": "200",
    "response_text": "Fine", "response_bytes": 2048, "response_cache": "PASS",
    "cache_state": "PASS", "cache_lastuse": 0.25, "cache_hits": 0,
    "server_region": "Test-Region", "server_datacenter": "TST", "gem": None, "version": None,
    "platform": None,
}


def data_dir(scale: str) -> str:
    """A table folder under the test-data root named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_requests(spark, rows):
    """A requests-shaped DataFrame from dicts that override the defaults."""
    names = [n for n, _ in REQUEST_COLUMNS]
    data = [tuple({**DEFAULTS, **r}[n] for n in names) for r in rows]
    return spark.createDataFrame(data, REQUEST_SCHEMA)


def as_set(df, *cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}
