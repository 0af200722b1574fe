"""Approximate queries stay within their stated error of the exact answer, the
audit sample is reproducible and proportionate, and pincode components agree
with a brute-force union-find."""

import math
import random
from collections import Counter, defaultdict

import pytest

from compare import data_root, duck
from parcelrev.operators.components import connected_components
from parcelrev.plans import approximate, steps
from parcelrev.plans.oracle import ELIGIBLE

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("sf", SCALES)
def test_distinct_sellers_within_five_percent(spark, sf):
    root = data_root(sf)
    got = {r[0]: r[1] for r in approximate.approx_distinct_sellers_daily(spark, root).collect()}
    _, exact = duck(root, """
        SELECT CAST(received_at_origin_facility_datetime AS DATE), count(DISTINCT seller_id)
        FROM shipments WHERE seller_id IS NOT NULL AND received_at_origin_facility_datetime IS NOT NULL
        GROUP BY 1""")
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n, (day, got[day], n)


@pytest.mark.parametrize("sf", SCALES)
def test_sla_quantiles_rank_within_one_percent(spark, sf):
    root = data_root(sf)
    got = approximate.approx_sla_quantiles_by_zone(spark, root).collect()
    rows = steps.pricing_zone(spark, root).where("sla IS NOT NULL").select("pricing_zone", "sla").collect()
    by_zone = defaultdict(list)
    for zone, sla in rows:
        by_zone[zone].append(sla)
    assert {r.pricing_zone for r in got} == set(by_zone)
    for r in got:
        values = sorted(by_zone[r.pricing_zone])
        n = len(values)
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            first = values.index(v) + 1
            last = n - values[::-1].index(v)
            target = q * n
            assert first - 0.01 * n <= target + 1e-9 and last + 0.01 * n >= target - 1e-9, (q, v)


@pytest.mark.parametrize("sf", SCALES)
def test_top_hubs_bounds(spark, sf):
    root = data_root(sf)
    got = {r.hub_id: r.events_estimate for r in approximate.approx_top_hubs(spark, root).collect()}
    _, exact = duck(root, """
        SELECT hub_id, count(DISTINCT event_id) FROM shipment_events
        WHERE hub_id IS NOT NULL GROUP BY hub_id""")
    total = sum(n for _, n in exact)
    counts = dict(exact)
    for hub, n in exact:
        if n >= 0.01 * total:
            assert hub in got
        if n < 0.005 * total:
            assert hub not in got
    for hub, est in got.items():
        assert abs(est - counts[hub]) <= 0.001 * total


def test_stratified_sample_is_reproducible_and_proportionate(spark):
    root = data_root("sf0.1")
    fact = steps.revenue_fact(spark, root)
    strata = Counter(r.lzn for r in fact.select("lzn").collect())
    first = approximate.stratified_fact_sample(spark, root).collect()
    again = approximate.stratified_fact_sample(spark, root).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, again), key=repr)
    keys = [tuple(r) for r in first]
    assert len(keys) == len(set(keys))
    kept = Counter(r.lzn for r in first)
    for zone, n in strata.items():
        expected = 0.01 * n
        assert abs(kept.get(zone, 0) - expected) <= 3 * math.sqrt(expected) + 1, (zone, kept.get(zone), n)
    other = approximate.stratified_fact_sample(spark, root, seed=8).collect()
    assert sorted(map(tuple, other), key=repr) != sorted(keys, key=repr)


def _union_find_components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("sf", SCALES)
def test_components_match_union_find(spark, sf):
    root = data_root(sf)
    _, rows = duck(root, f"SELECT source_address_pincode, destination_address_pincode FROM ({ELIGIBLE})")
    nodes = {p for row in rows for p in row if p is not None}
    edges = [(a, b) for a, b in rows if a is not None and b is not None]
    expected = _union_find_components(edges, nodes)
    got = {r.pincode: (r.component, r.component_size)
           for r in approximate.pincode_lane_components(spark, root).collect()}
    assert got == expected


def test_components_on_built_graph(spark):
    """A long path with scrambled names, a star, a self-link, repeats and NULL ends."""
    rng = random.Random(5)
    names = [f"n{i:03d}" for i in range(120)]
    rng.shuffle(names)
    path = names[:80]
    edges = list(zip(path, path[1:]))
    edges += [(names[80], leaf) for leaf in names[81:100]]
    edges += [(names[100], names[100]), (names[101], names[102]), (names[102], names[101])]
    edges += edges[:10]
    rows = edges + [(names[103], None), (None, names[104]), (None, None)]
    got = {r.node: (r.component, r.component_size)
           for r in connected_components(spark.createDataFrame(rows, "src string, dst string")).collect()}
    linked = {n for e in edges for n in e}
    assert got == _union_find_components(edges, linked)
