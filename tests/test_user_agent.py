from logtally.operators.enrich import with_agent_fields, with_rollup_fields, with_histogram_fields

ID = "0123456789abcdef"
# Invented agents in the shapes the registry's clients send.
AGENTS = {
    0: f"bundler/2.4.10 rubygems/3.4.10 ruby/3.2.2 (x86_64-pc-linux-gnu) command/install options/jobs,path {ID}",
    1: f"bundler/2.5.3 rubygems/3.5.3 ruby/3.3.0 (arm64-apple-darwin23) command/update options/frozen ci/github,ci {ID}",
    2: f"bundler/2.3.7 rubygems/3.3.7 ruby/3.1.4 (universal-java-17) command/install jruby/9.4.5.0 options/retry {ID}",
    3: f"bundler/2.4.10 rubygems/3.4.10 ruby/3.2.2 (x86_64-w64-mingw32) command/install options/ {ID} Gemstash/2.7.1",
    4: f"bundler/2.5.3 rubygems/3.5.3 ruby/3.2.2 (x86_64-unknown-freebsd13) command/exec truffleruby/23.1.1 ci/jenkins {ID}",
    5: "Ruby, RubyGems/3.4.10 x86_64-linux Ruby/3.2.2 (2023-03-30 patchlevel 53)",
    6: "RubyGems/3.5.3 x64-mingw-ucrt Ruby/3.3.0 (2023-12-25 patchlevel 0) Gemstash/2.7.1",
    7: "Ruby, RubyGems/3.3.7 universal-java-17 Ruby/3.1.4 (2023-11-02 patchlevel 0) jruby",
    8: "Ruby, Gems 1.2.0",
    9: "curl/8.4.0",
    10: "bundler/2.4.10 truncated",
    11: "",
    12: "/probe",
    13: " leading-space",
    14: f"bundler/2.4.10 rubygems/3.4.10 ruby/3.2.2 (x86_64-linux) command/install rbx/3.105 {ID}",
    15: f"bundler/2.4.10 rubygems/3.4.10 ruby/3.2.2 (x86_64-linux) command/ {ID}",
    16: "Ruby, RubyGems/3.4.10 x86_64-linux Ruby/3.2.2 (2023-03-30 patchlevel 53) rbx",
    17: "Ruby",
    18: "Ruby, RubyGems/3.4.10 x86_64-linux Ruby/3.2.2 (build) truffleruby",
}


def _fields(spark, fn, **kw):
    df = spark.createDataFrame([(k, v) for k, v in AGENTS.items()], "id int, user_agent string")
    return {r["id"]: r.asDict() for r in fn(df, **kw).collect()}


def test_current_grammar(spark):
    f = _fields(spark, with_agent_fields)
    assert f[0]["family"] == "bundler" and f[0]["options"] == "jobs,path" and f[0]["ci"] is None
    assert f[0]["platform"] == "x86_64-pc-linux-gnu" and f[0]["command"] == "install"
    assert f[1]["ci"] == "github,ci" and f[1]["options"] == "frozen"
    assert f[2]["jruby"] == "9.4.5.0" and f[2]["options"] == "retry"
    assert f[3]["options"] == "" and f[3]["gemstash"] is None
    assert f[4]["truffleruby"] == "23.1.1" and f[4]["options"] is None and f[4]["ci"] == "jenkins"
    assert (f[5]["family"], f[5]["rubygems"], f[5]["platform"], f[5]["ruby"]) == (
        "rubygems", "3.4.10", "x86_64-linux", "3.2.2")
    assert f[5]["bundler"] is None and f[5]["agent_version"] == "3.4.10"
    assert f[6]["gemstash"] == "2.7.1" and f[6]["platform"] == "x64-mingw-ucrt"
    assert f[7]["family"] == "rubygems" and f[7]["jruby"] is None
    assert (f[8]["family"], f[8]["agent_name"], f[8]["agent_version"]) == ("gems", "gems", "1.2.0")
    assert (f[9]["family"], f[9]["agent_name"], f[9]["agent_version"]) == ("generic", "curl", "8.4.0")
    assert (f[10]["family"], f[10]["agent_name"], f[10]["bundler"]) == ("generic", "bundler", None)
    for k in (11, 12, 13):
        assert f[k]["family"] is None and f[k]["agent_name"] is None
    assert f[14]["command"] == "install rbx/3.105"
    assert f[15]["command"] == ""
    assert f[16]["family"] == "rubygems"
    assert (f[17]["family"], f[17]["agent_name"], f[17]["agent_version"]) == ("generic", "Ruby", None)


def test_gemstash_fix(spark):
    f = _fields(spark, with_agent_fields, gemstash_fix=True)
    assert f[3]["gemstash"] == "2.7.1"
    assert f[6]["gemstash"] == "2.7.1"
    assert f[0]["gemstash"] is None


def test_rollup_grammar(spark):
    f = _fields(spark, with_rollup_fields)
    assert f[0]["bundler_options"] == "jobs,path" and f[0]["ci"] is None
    assert f[0]["bundler_command_uid"] == ID
    # Greedy options swallow a following ci part.
    assert f[1]["bundler_options"] == "frozen ci/github,ci" and f[1]["ci"] is None
    assert f[3]["bundler_options"] is None
    assert f[4]["ci"] == "jenkins"
    assert f[5]["ruby_build"] == "2023-03-30 patchlevel 53" and f[5]["platform"] == "x86_64-linux"
    assert f[6]["gemstash"] == "2.7.1"
    assert f[16]["rubygems"] is None  # ends in " rbx"
    assert f[18]["rubygems"] is None  # " truffleruby" is not accepted
    assert f[9]["bundler"] is None and f[9]["rubygems"] is None


def test_histogram_grammar(spark):
    f = _fields(spark, with_histogram_fields)
    assert f[0]["_histogram_ok"] and (f[0]["cpu"], f[0]["vendor"], f[0]["os"]) == (
        "x86_64", "pc", "linux-gnu")
    assert f[0]["options"] == "jobs,path" and f[0]["extra"] is None
    assert f[1]["ci"] == "github,ci" and f[1]["options"] == "frozen"
    assert f[2]["jruby"] == "9.4.5.0"
    assert f[3]["extra"] == "Gemstash/2.7.1"
    assert not f[9]["_histogram_ok"] and not f[5]["_histogram_ok"]
