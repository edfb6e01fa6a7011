import pytest

from request_rows import as_set, make_requests

# (full_name, status, headers, expected outcome, expected (gem, version, platform))
CASES = [
    ("multi_xml-0.6.0", "200", (None, None, None), "split", ("multi_xml", "0.6.0", "ruby")),
    ("diff-lcs-1.3", "200", (None, None, None), "catalog", ("diff-lcs", "1.3", "ruby")),
    ("ffi-1.9.0-x64-mingw32", "200", (None, None, None), "catalog",
     ("ffi", "1.9.0", "x64-mingw32")),
    ("a-b-1.0", "200", ("a-b", "1.0", "ruby"), "headers", ("a-b", "1.0", "ruby")),
    ("x-y-2.0", "200", ("other", "9", "java"), "headers", ("other", "9", "java")),
    ("a-b-2.0", "304", (None, None, None), "not_modified_unknown", None),
    ("z-z-1.0", "200", (None, None, None), "unsplittable", None),
    ("q-r-1.0", "200", ("", "", ""), "unknown_name", None),
    ("a-1.0", "200", ("a", None, None), "partial_headers", None),
    ("a-1.0", "200", ("a", "1.0", ""), "partial_headers", None),
    ("né-é-1.0", "200", (None, None, None), "catalog", ("né-é", "1.0", "ruby")),
]
CATALOG = [("diff-lcs-1.3", 8, 3), ("ffi-1.9.0-x64-mingw32", 3, 5), ("z-z-1.0", 0, 0),
           ("z-z-1.0", 0, 0), ("né-é-1.0", 6, 3)]


def _rows(spark, extra=()):
    rows = []
    for i, (name, status, (g, v, p), _, _) in enumerate(CASES):
        rows.append({"request_path": f"/gems/{name}.gem", "response_status": status,
                     "gem": g, "version": v, "platform": p, "timestamp": f"2025-03-01 10:00:{i:02d}"})
    rows += list(extra)
    return make_requests(spark, rows)


def test_unknown_agents_with_generic(spark):
    from logtally.operators.filters import unknown_user_agents
    # Made-up agents for the test.
    rows = [{"user_agent": a} for a in ["", "/x", "curl/8", "Ruby, Gems 1.0",
                                        "bundler/2 broken"]]
    df = make_requests(spark, rows)
    assert as_set(unknown_user_agents(df), "user_agent") == {("",), ("/x",)}
    assert as_set(unknown_user_agents(df, include_generic=True), "user_agent") == {
        ("",), ("/x",), ("curl/8",), ("bundler/2 broken",)}
