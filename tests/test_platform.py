from pyspark.sql import functions as F

from logtally.operators.enrich import with_platform

# (text, (cpu, os, version) or None, label)
CASES = [
    ("jruby", (None, "java", None), "java"),
    ("java", (None, "java", None), "java"),
    ("i686-darwin8.4.1", ("x86", "darwin", "8"), "x86-darwin-8"),
    ("x64-mingw-ucrt", ("x64", "mingw", "ucrt"), "x64-mingw-ucrt"),
    ("i386-mswin32_80", ("x86", "mswin32", "80"), "x86-mswin32-80"),
    ("i386-mswin32-80", ("x86", "mswin32", "80"), "x86-mswin32-80"),
    ("mswin32", ("x86", "mswin32", None), "x86-mswin32"),
    ("mswin64", (None, "mswin64", None), "mswin64"),
    ("x86_64-linux-musl", ("x86_64", "linux", "musl"), "x86_64-linux-musl"),
    ("x86_64-linux", ("x86_64", "linux", None), "x86_64-linux"),
    ("wasm32-wasip1", ("wasm32", "wasi", None), "wasm32-wasi"),
    ("darwin0---", (None, "darwin", "0"), "darwin0"),
    ("x86_64-pc-linux-gnu", ("x86_64", "unknown", None), "x86_64-unknown"),
    ("arm64-apple-darwin23", ("arm64", "darwin", "23"), "arm64-darwin-23"),
    ("universal-java-17", ("universal", "java", "17"), "universal-java-17"),
    ("universal-dotnet2.0", ("universal", "dotnet", "2.0"), "universal-dotnet-2.0"),
    ("universal-dotnet", ("universal", "dotnet", None), "universal-dotnet"),
    ("powerpc-aix5.3.0.0", ("powerpc", "aix", "5"), "powerpc-aix-5"),
    ("sparc-solaris2.10", ("sparc", "solaris", "2.10"), "sparc-solaris-2.10"),
    ("i386-cygwin", ("x86", "cygwin", None), "x86-cygwin"),
    ("universal-macruby", ("universal", "macruby", None), "universal-macruby"),
    ("x86-java1.6", ("x86", "java", "1.6"), "x86-java-1.6"),
    ("i386-mingw32", ("x86", "mingw32", None), "x86-mingw32"),
    ("x86_64-openbsd6.4", ("x86_64", "openbsd", "6.4"), "x86_64-openbsd-6.4"),
    ("arm-linux-eabi", ("arm", "linux", "eabi"), "arm-linux-eabi"),
    ("x86_64-netbsdelf", ("x86_64", "netbsdelf", None), "x86_64-netbsdelf"),
    ("x86_64-dalvik9", ("x86_64", "dalvik", "9"), "x86_64-dalvik-9"),
    ("weird-thing", ("weird", "unknown", None), "weird-unknown"),
    ("", None, None),
    ("-linux", None, None),
]


def test_platforms(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in CASES], "text string")
    out = with_platform(df, "text", "p", label_col="label").collect()
    got = {r["text"]: (tuple(r["p"]) if r["p"] is not None else None, r["label"]) for r in out}
    for text, triple, label in CASES:
        assert got[text] == (triple, label), text


def test_label_round_trip(spark):
    texts = [t for t, triple, _ in CASES if triple is not None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    once = with_platform(df, "text", "p", label_col="label")
    twice = with_platform(once.select(F.col("p").alias("p1"), "label"), "label", "p2")
    for r in twice.collect():
        assert r["p1"] == r["p2"], r["label"]
