import ipaddress
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendmap.functions import ip as ipf
from spendmap.functions.sql_functions import register_ip_functions

_DOTTED = re.compile(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}")


def expected_ip(text):
    """The address rules stated directly in Python."""
    if text is None or not _DOTTED.fullmatch(text) or not text.isascii():
        return None
    parts = [int(p) for p in text.split(".")]
    if any(p > 255 for p in parts):
        return None
    return parts[0] * 2**24 + parts[1] * 2**16 + parts[2] * 2**8 + parts[3]


def expected_cidr(text):
    if text is None or "/" not in text:
        return None
    addr, _, plen = text.partition("/")
    num = expected_ip(addr)
    if num is None or not re.fullmatch(r"[0-9]{1,2}", plen) or int(plen) > 32:
        return None
    p = int(plen)
    size = 2 ** (32 - p)
    lo = num - num % size
    return p, lo, lo + size - 1


octet = st.one_of(
    st.integers(0, 300).map(str),
    st.integers(0, 255).map(lambda n: f"{n:03d}"),
    st.sampled_from(["", "a", "-1", "+1", " 1", "1 ", "0x1", "٣", "１"]),
)
address = st.one_of(
    st.lists(octet, min_size=1, max_size=6).map(".".join),
    st.text(alphabet="0123456789.:/ abx", max_size=20),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(address, min_size=50, max_size=200))
def test_ipv4_to_long_matches_rules(spark, texts):
    texts = texts + ["1.2.3.4\n", "255.255.255.255", "0.0.0.0", "256.1.1.1", None]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = [r.n for r in df.select(ipf.ipv4_to_long("ip").alias("n")).collect()]
    assert got == [expected_ip(t) for t in texts]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(address, st.integers(0, 40)), min_size=20, max_size=100))
def test_cidr_ranges_match_rules(spark, pairs):
    texts = [f"{a}/{p}" for a, p in pairs] + ["10.0.0.0/8", "10.0.0.0/08", "1.2.3.4/32", "1.2.3.4/", "1.2.3.4"]
    df = spark.createDataFrame([(t,) for t in texts], "network string")
    got = [
        (r.prefix_len, r.range_lo, r.range_hi) if r.prefix_len is not None else None
        for r in ipf.with_cidr_range(df).collect()
    ]
    assert got == [expected_cidr(t) for t in texts]


def test_cidr_matches_ipaddress_module(spark):
    rng = random.Random(7)
    nets = [f"{rng.randrange(2**32) >> 8 << 8 >> 24}.{rng.randrange(256)}.{rng.randrange(256)}.{rng.randrange(256)}/{rng.randrange(33)}" for _ in range(300)]
    df = spark.createDataFrame([(n,) for n in nets], "network string")
    for row in ipf.with_cidr_range(df).collect():
        net = ipaddress.ip_network(row.network, strict=False)
        assert row.range_lo == int(net.network_address)
        assert row.range_hi == int(net.broadcast_address)


def test_sql_functions_agree_with_dataframe_form(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        a = rng.randrange(2**32)
        p = rng.randrange(33)
        ip = str(ipaddress.ip_address(a)) if rng.random() < 0.9 else rng.choice(["x", "1.2.3", "300.1.1.1", None])
        base = a if rng.random() < 0.5 else rng.randrange(2**32)
        rows.append((ip, f"{ipaddress.ip_address(base)}/{p}"))
    rows += [("10.0.0.0", "10.0.0.0/24"), ("10.0.0.255", "10.0.0.0/24"), ("10.0.0.1", "10.0.0.0/31")]
    df = spark.createDataFrame(rows, "ip string, network string")
    register_ip_functions(spark)
    df.createOrReplaceTempView("ip_pairs_test")
    via_sql = spark.sql("SELECT ip_in_subnet(ip, network) AS s, ip_in_subnet_inclusive(ip, network) AS i FROM ip_pairs_test").collect()
    via_df = df.select(
        ipf.ip_in_subnet("ip", "network").alias("s"), ipf.ip_in_subnet("ip", "network", True).alias("i")
    ).collect()
    assert via_sql == via_df
    for (ip, network), row in zip(rows, via_df):
        n = expected_ip(ip)
        c = expected_cidr(network)
        assert row.s == (n is not None and c is not None and c[1] < n < c[2])
        assert row.i == (n is not None and c is not None and c[1] <= n <= c[2])
