"""Connected components and dominance counts against brute force on small random inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.operators.dominance import later_but_earlier_counts
from tessera.operators.graph import connected_components
from tessera.plans.pipeline import SalesMart


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: min(g) for g in groups.values() for x in g}


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    edges = [(f"n{rnd.randint(0, 60):02d}", f"n{rnd.randint(0, 60):02d}") for _ in range(70)]
    edges += [(f"c{i:02d}", f"c{i + 1:02d}") for i in range(25)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    want = {k: v for k, v in _union_find(edges).items() if any(k in e and e[0] != e[1] for e in edges)}
    assert got == want


def test_dominance_counts_match_pairs(spark):
    rnd = random.Random(9)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [(i, base + dt.timedelta(hours=rnd.randint(0, 300)), (base + dt.timedelta(days=rnd.randint(0, 40))).date())
            for i in range(400)]
    odd = [(400, None, rows[0][2]), (401, rows[0][1], None), (402, None, None)]
    df = spark.createDataFrame(rows + odd, "id bigint, t timestamp, d date")
    got = {r["id"]: r["count"] for r in later_but_earlier_counts(df, "id", "t", "d").collect()}
    want = {i: sum(1 for j, t2, d2 in rows if t2 < t and d2 > d) for i, t, d in rows}
    assert got == want | {400: 0, 401: 0, 402: 0}
    same_time = df.where("id < 5").withColumn("t", F.lit(base))
    assert {r["count"] for r in later_but_earlier_counts(same_time, "id", "t", "d").collect()} == {0}
    assert later_but_earlier_counts(df.where("id < 0"), "id", "t", "d").count() == 0


def test_hub_components_match_union_find(spark):
    from tessera.operators.graph import hub_components

    rnd = random.Random(21)
    memberships = [(f"m{rnd.randint(0, 80):02d}", f"h{rnd.randint(0, 40):02d}") for _ in range(90)]
    memberships += [(f"lonely{i}", None) for i in range(3)]
    got = {r["member"]: r["component"] for r in hub_components(
        spark.createDataFrame(memberships, "member string, hub string")).collect()}
    uf = _union_find([(m, "hub:" + h) for m, h in memberships if h is not None])
    members = sorted({m for m, _ in memberships})
    for a in members:
        for b in members:
            same = a in uf and b in uf and uf[a] == uf[b]
            assert (got[a] == got[b]) == (same or a == b), (a, b)
