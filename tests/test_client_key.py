from logtally.operators.enrich import with_client_key

CASES = [
    (None, "0.0.0.0"),
    ("192.0.2.7", "192.0.2.7"),
    ("0.0.0.0", "0.0.0.0"),
    ("255.255.255.255", "255.255.255.255"),
    ("256.1.1.1", None),
    ("010.0.0.1", None),
    ("10.0.0", None),
    (" 10.0.0.1", None),
    ("10.0.0.1 ", None),
    ("unknown", None),
    ("", None),
    ("2001:db8::1", "2001:0db8:0000:0000:0000:0000:0000:0001"),
    ("2001:0DB8:0:0:0:0:0:1", "2001:0db8:0000:0000:0000:0000:0000:0001"),
    ("2001:DB8::A:1", "2001:0db8:0000:0000:0000:0000:000a:0001"),
    ("::", "0000:0000:0000:0000:0000:0000:0000:0000"),
    ("::1", "0000:0000:0000:0000:0000:0000:0000:0001"),
    ("1::", "0001:0000:0000:0000:0000:0000:0000:0000"),
    ("::ffff:192.0.2.1", "0000:0000:0000:0000:0000:ffff:c000:0201"),
    ("::192.0.2.1", "0000:0000:0000:0000:0000:0000:c000:0201"),
    ("1:2:3:4:5:6:192.0.2.1", "0001:0002:0003:0004:0005:0006:c000:0201"),
    ("1:2:3:4:5:6:7::", "0001:0002:0003:0004:0005:0006:0007:0000"),
    ("::2:3:4:5:6:7:8", "0000:0002:0003:0004:0005:0006:0007:0008"),
    ("1::2:3:4:5:6:7:8", None),
    ("1:2:3:4:5:6:7:8:9", None),
    ("1:2:3:4:5:6:7", None),
    ("12345::", None),
    ("1::2::3", None),
    (":::", None),
    ("1.2.3.4::", None),
    ("::01.2.3.4", None),
    ("1:2:3:4:5:6:7:1.2.3.4", None),
    ("fe80::1%eth0", None),
    ("2001:db8::g", None),
]


def test_client_keys(spark):
    df = spark.createDataFrame([(ip,) for ip, _ in CASES], "client_ip string")
    got = {r["client_ip"]: (r["client_key"], r["valid"]) for r in with_client_key(df).collect()}
    for ip, expected in CASES:
        assert got[ip] == (expected, expected is not None), ip


def test_mapped_address_differs_from_plain(spark):
    df = spark.createDataFrame([("::ffff:10.0.0.1",), ("10.0.0.1",)], "client_ip string")
    keys = [r["client_key"] for r in with_client_key(df).collect()]
    assert len(set(keys)) == 2
