"""Addresses read by value, and where actors work from."""

import datetime as dt
import ipaddress
import random

from pyspark.sql import functions as F

from auditlens.functions.addresses import address_key, in_networks
from auditlens.operators.addresses import concurrent_addresses, outside_allowed_networks
from tests.rows import event, frame

ODD = [
    "", " ", ":", "::", ":::", "1::2::3", "::1", "1::", "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
    "1:2:3:4::5:6:7:8", "1:2:3:4:5:6:7", "1:2:3:4:5:6:7:8:9", ":1:2:3:4:5:6:7", "1:2:3:4:5:6:7:", "12345::", "g::1",
    "::ffff:10.1.2.3", "::FFFF:0a01:0203", "0:0:0:0:0:ffff:a01:203", "::10.1.2.3", "1:2:3:4:5:6:10.1.2.3", "1:2:3:4:5:6:7:10.1.2.3",
    "10.1.2.3:80", "::10.1.2.3:1", "10.1.2", "10.1.2.256", "10.1.2.03", "10.1.2.3.4", " 10.1.2.3 ", "10. 1.2.3", "unknown", "10.1.2.3\n",
    "2001:DB8::7fff:ffff", "2001:db8::8000:0", "2001:0db8:0000::1", "::ffff:10.1.2.300", "١.2.3.4",
]
NETWORKS = ["10.0.0.0/8", "2001:db8::/97", "::ffff:192.0.2.0/120", "::/127"]


def _parsed(text):
    try:
        found = ipaddress.ip_address(text.strip(" "))
    except ValueError:
        return None
    return getattr(found, "ipv4_mapped", None) or found


def test_addresses_read_as_the_standard_library_reads_them(spark):
    rng = random.Random(5)
    texts = list(ODD)
    for _ in range(400):
        value = ipaddress.IPv6Address(rng.getrandbits(128) & rng.getrandbits(128) & ~(rng.choice([0, 0xFFFF, 2**64 - 1]) << 32))
        texts += [str(value), value.exploded.upper(), str(ipaddress.IPv4Address(rng.getrandbits(32)))]
    networks = [ipaddress.ip_network(n) for n in ["10.0.0.0/8", "2001:db8::/97", "192.0.2.0/24", "::/127"]]
    rows = spark.createDataFrame([(t,) for t in [*texts, "192.0.2.7", "::ffff:c000:207"]], "text string")
    key = address_key(F.col("text"))
    for row in rows.select("text", key.alias("key"), in_networks(key, NETWORKS).alias("inside")).collect():
        address = _parsed(row.text)
        expected = address and f"{address.version}{int(address):0{address.max_prefixlen // 4}x}"
        assert row.key == expected, row
        assert row.inside == any(address in n for n in networks if address), row


def test_work_from_outside_the_allowed_networks(spark):
    at = "2024-01-01 10:00:00"
    rows = [
        event(at, ip="10.1.1.1"),
        event(at, ip="::ffff:10.1.1.1"),
        event(at, ip=None),
        event(at, ip=""),
        event(at, ip="192.0.2.1 ", status=403, event_id="copy"),
        event(at, ip="192.0.2.1 ", status=403, event_id="copy"),
        event("2024-01-02 10:00:00", ip="192.0.2.1 ", status=None),
        event(at, ip="proxy", email=None),
    ]
    found = outside_allowed_networks(frame(spark, rows), ["10.0.0.0/8"]).collect()
    assert {tuple(r) for r in found} == {
        ("a@x", "192.0.2.1 ", True, 2, 1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 2, 10)),
        (None, "proxy", False, 1, 0, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10)),
    }
    assert outside_allowed_networks(frame(spark, rows), []).count() == 4


def test_stays_at_several_addresses_overlap(spark):
    times = lambda email, ip, *minutes: [
        event(f"2024-01-01 {10 + m // 60}:{m % 60:02d}:00", email=email, ip=ip) for m in minutes
    ]
    rows = (
        times("both", "a", 0, 30, 60, 90, 90) + times("both", "b", 50, 70) + times("both", "c", 70, 101)
        + times("touch", "a", 0, 10) + times("touch", "b", 10)
        + times("apart", "a", 0, 31) + times("apart", "b", 15)
    )
    found = {r.email: tuple(r)[1:] for r in concurrent_addresses(frame(spark, rows)).collect()}
    assert found == {
        "both": (3, dt.datetime(2024, 1, 1, 11, 10), 1200.0),
        "touch": (2, dt.datetime(2024, 1, 1, 10, 10), 0.0),
    }
    assert {r.email for r in concurrent_addresses(frame(spark, rows), minutes=0).collect()} == {"both", "touch"}
    assert concurrent_addresses(frame(spark, [])).count() == 0
