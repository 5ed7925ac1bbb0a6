"""Network addresses compared by value, whatever their spelling.

``address_key`` turns an address text into a key of fixed width that sorts like the address:
``4`` and 8 hex digits for IPv4, ``6`` and 32 for IPv6. A network is then a range of keys.
All of it is made of Spark's own expressions.
"""

from __future__ import annotations

import ipaddress
from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_GROUPS = r"(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4})*)?"
# IPv6 addresses that stand for an IPv4 address start with these digits.
_MAPPED = "0" * 20 + "ffff"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ipv4_digits(text: Column) -> Column:
    octets = F.split(text, r"\.")
    return F.lower(F.concat(*(F.lpad(F.hex(F.get(octets, F.lit(i)).try_cast("bigint")), 2, "0") for i in range(4))))


def _group_digits(text: Column) -> Column:
    """Colon-separated groups as four hex digits each."""
    padded = F.regexp_replace(text, "[0-9a-f]+", "000$0")
    return F.regexp_replace(padded, "[0-9a-f]*([0-9a-f]{4})(?::|$)", "$1")


def _ipv6_digits(text: Column) -> Column:
    """The 32 hex digits of an IPv6 address, NULL for other text."""
    tail = _ipv4_digits(F.regexp_extract(text, rf":({_IPV4})\z", 1))
    head = F.regexp_extract(text, rf"^(.*:){_IPV4}\z", 1)
    spelt_out = F.concat(head, F.substring(tail, 1, 4), F.lit(":"), F.substring(tail, 5, 4))
    return _once(F.when(text.contains("."), spelt_out).otherwise(text), _groups_in_full)


def _groups_in_full(text: Column) -> Column:
    shortened = text.contains("::")
    left = _group_digits(F.substring_index(text, "::", 1))
    right = F.when(shortened, _group_digits(F.substring_index(text, "::", -1))).otherwise("")
    digits = F.length(left) + F.length(right)
    whole = text.rlike(rf"^{_GROUPS}(?:::{_GROUPS})?\z") & F.when(shortened, digits <= 28).otherwise(digits == 32)
    return F.when(whole, F.concat(left, F.repeat(F.lit("0"), F.lit(32) - digits), right))


def address_key(text: Column) -> Column:
    """The address in ``text`` as a sortable key; NULL if the text is no address.

    Letter case, shortened zeros and surrounding spaces make no difference, and an
    IPv4-mapped IPv6 address gets the key of its IPv4 address. Text with a zone
    (``fe80::1%eth0``) or a port is no address.
    """
    short = lambda digits: F.concat(F.lit("4"), F.substring(digits, 25, 8))
    from_ipv6 = lambda digits: F.when(digits.startswith(_MAPPED), short(digits)).otherwise(F.concat(F.lit("6"), digits))
    return _once(
        F.lower(F.trim(text)),
        lambda t: F.when(t.rlike(rf"^{_IPV4}\z"), F.concat(F.lit("4"), _ipv4_digits(t))).when(
            t.contains(":"), _once(_ipv6_digits(t), from_ipv6)
        ),
    )


def network_range(network: str) -> tuple[str, str]:
    """The first and last address key of a network in CIDR form."""
    parsed = ipaddress.ip_network(network)
    ends = [f"{int(a):0{a.max_prefixlen // 4}x}" for a in (parsed.network_address, parsed.broadcast_address)]
    if parsed.version == 6 and all(e.startswith(_MAPPED) for e in ends):
        return "4" + ends[0][24:], "4" + ends[1][24:]
    return f"{parsed.version}{ends[0]}", f"{parsed.version}{ends[1]}"


def in_networks(key: Column, networks: Iterable[str]) -> Column:
    """Whether an address key lies in one of the networks; false for a NULL key."""
    ranges = [network_range(n) for n in networks]
    # As an array element the key is worked out once, not once for each range.
    inside = F.exists(F.array(key), lambda k: reduce(or_, (k.between(*r) for r in ranges), F.lit(False)))
    return F.coalesce(inside, F.lit(False))
