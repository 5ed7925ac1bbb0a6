"""Sketch-based summaries against exact answers, and actor clustering against union-find."""

import math

from pyspark.sql import functions as F
from auditlens.operators import components
from auditlens.operators.summaries import top_actors
from auditlens.plans.tables import audit_log
from tests.rows import event, frame


def test_components_match_union_find(spark, sf001):
    log = audit_log(spark, sf001)
    edges = components.actor_address_edges(log).collect()
    actors = {r.email for r in log.select(F.col("user_identity.email").alias("email")).collect() if r.email}
    per_ip = {}
    for r in edges:
        per_ip.setdefault(r.ip, set()).add(r.email)
    parent = {a: a for a in actors}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in per_ip.values():
        if len(members) <= components.DEFAULT_MAX_ACTORS:
            first, *rest = sorted(members)
            for other in rest:
                a, b = find(first), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    groups = {}
    for a in actors:
        groups.setdefault(find(a), []).append(a)
    expected = {a: (min(g), len(g)) for g in groups.values() for a in g}
    got = {r.email: (r.component, r.size) for r in components.actor_ip_components(log).collect()}
    assert got == expected


def test_gateways_link_nothing(spark):
    rows = [event("2024-01-15 10:00:00", email=f"u{i}", ip="gateway") for i in range(4)]
    rows += [event("2024-01-15 10:00:00", email="u0", ip="home"), event("2024-01-15 10:00:00", email="u1", ip="home")]
    rows += [event("2024-01-15 10:00:00", email="", ip="home"), event("2024-01-15 10:00:00", email="u3", ip="")]
    got = {r.email: (r.component, r.size) for r in components.actor_ip_components(frame(spark, rows), max_actors=3).collect()}
    assert got == {"u0": ("u0", 2), "u1": ("u0", 2), "u2": ("u2", 1), "u3": ("u3", 1)}


def test_a_robot_with_many_addresses_joins_its_neighbours(spark):
    rows = [event("2024-01-15 10:00:00", email="robot", ip=f"10.0.{i // 250}.{i % 250}") for i in range(600)]
    rows += [event("2024-01-15 10:00:00", email=f"u{i}", ip=f"10.0.0.{i}") for i in range(20)]
    rows += [event("2024-01-15 10:00:00", email="alone", ip="10.9.9.9")]
    got = {(r.email, r.component, r.size) for r in components.actor_ip_components(frame(spark, rows)).collect()}
    assert got == {("alone", "alone", 1), ("robot", "robot", 21), *((f"u{i}", "robot", 21) for i in range(20))}


def test_actors_tied_at_the_edge_all_rank(spark):
    events = {"a": 5, "b": 4, "c": 4, "d": 3, "e": 3, "f": 3, "g": 1}
    rows = [event("2024-01-15 10:00:00", email=e) for e, n in events.items() for _ in range(n)]
    ranks = {"a": 1, "b": 2, "c": 2, "d": 4, "e": 4, "f": 4, "g": 7}
    for k in range(1, 8):
        got = [tuple(r) for r in top_actors(frame(spark, rows), k).collect()]
        assert got == [(e, events[e], r) for e, r in ranks.items() if r <= k]
