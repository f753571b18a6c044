"""Joins by distance against all pairs, with thousands of reports at one address. All reports are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from blotter.operators import nearby
from blotter.operators.components import connected_components
from blotter.plans import places


def metres(a, b) -> float:
    (lat, lon), (other_lat, other_lon) = [tuple(map(math.radians, p)) for p in (a, b)]
    h = math.sin((other_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    return 2 * nearby.EARTH_RADIUS * math.asin(min(1.0, math.sqrt(h)))


def plain_series(events) -> dict[int, tuple[int, int]]:
    group = {e[0]: e[0] for e in events}

    def root(i):
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for n, (i, t, *p) in enumerate(events):
        for j, u, *q in events[:n]:
            if abs((t - u).total_seconds()) <= 14 * 86400 and metres(p, q) <= 400:
                low, high = sorted((root(i), root(j)))
                group[high] = low
    members: dict[int, list[int]] = {}
    for i in group:
        members.setdefault(root(i), []).append(i)
    return {i: (low, len(ids)) for low, ids in members.items() if len(ids) > 1 for i in ids}


@pytest.mark.parametrize("middle", [(41.9, -87.6), (0.0, 180.0), (89.999, 10.0)], ids=["city", "date line", "pole"])
def test_series_equal_all_pairs(spark, monkeypatch, middle):
    """A third of the events share one address, and crowded cells are split."""
    monkeypatch.setattr(nearby, "CROWD", 20)
    made, start = random.Random(8), dt.datetime(2015, 1, 1)
    events = []
    for i in made.sample(range(10_000), 900):
        spot = middle if i % 3 == 0 else (min(90.0, middle[0] + made.uniform(-1, 1) * 0.03), middle[1] + made.uniform(-1, 1) * 0.03)
        lon = (spot[1] + 180) % 360 - 180
        events.append((i, start + dt.timedelta(seconds=made.randrange(2000 * 86400)), spot[0], lon))
    frame = spark.createDataFrame(events, "report_id bigint, occurred timestamp_ntz, latitude double, longitude double")
    found = {r["report_id"]: (r["series_id"], r["n_reports"]) for r in places.linked_series(frame).collect()}
    assert found == plain_series(events)


def test_limits_of_a_link_are_included(spark):
    start, north = dt.datetime(2020, 3, 1), math.degrees(399.999 / nearby.EARTH_RADIUS)
    events = [(1, start, 10.0, 20.0), (2, start + dt.timedelta(days=14), 10.0 + north, 20.0),
              (3, start + dt.timedelta(days=28, seconds=1), 10.0 + north, 20.0)]
    frame = spark.createDataFrame(events, "report_id bigint, occurred timestamp_ntz, latitude double, longitude double")
    assert sorted(map(tuple, places.linked_series(frame).collect())) == [(1, 1, 2), (2, 1, 2)]
    assert places.linked_series(frame.where("false")).count() == 0


def test_components_with_hubs(spark):
    """Nodes with many neighbours, a chain, a loop and repeated edges."""
    edges = [(7, i) for i in range(100, 160)] + [(i, i + 1) for i in range(159, 260, 2)] + [(300, 301), (301, 302), (5, 5), (160, 159)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    group = {n: n for e in edges if e[0] != e[1] for n in e}
    for _ in group:
        for a, b in edges:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert found == group


def test_nearest_places_in_crowds_and_far_away(spark):
    """A dense crowd, some far places, ties, and positions inside, beside and far from all of them."""
    made = random.Random(3)
    spots = [(float(i % 60), float(i // 60)) for i in range(3600)] + [(made.uniform(-9e5, 9e5), made.uniform(-9e5, 9e5)) for _ in range(200)]
    wanted = [(made.uniform(-5, 65), made.uniform(-5, 65)) for _ in range(300)] + [(0.5, 0.5), (3.0, 4.0), (2e7, -3e6), (-8e5, 7e5)]
    frame = spark.createDataFrame([(x, y, i) for i, (x, y) in enumerate(spots)], "x double, y double, what bigint")
    positions = spark.createDataFrame(wanted + wanted[:9], "x double, y double")
    found = {(r["x"], r["y"]): (r["distance"], r["what"]) for r in places.nearest_places(positions, frame).collect()}
    plain = {(x, y): min((math.sqrt((a - x) ** 2 + (b - y) ** 2), i) for i, (a, b) in enumerate(spots)) for x, y in wanted}
    assert {k: w for k, (_, w) in found.items()} == {k: w for k, (_, w) in plain.items()}
    assert all(math.isclose(found[k][0], d, rel_tol=1e-12) for k, (d, _) in plain.items())
    search, _ = places.cells_to_search(positions.distinct(), frame)
    assert search.count() * places.FEW < 400 * len(wanted)  # of 3,800 places each
    assert [r["what"] for r in places.nearest_places(positions.limit(1), frame.where("false")).collect()] == [None]
