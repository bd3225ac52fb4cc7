"""Delivery zones against a comparison of all places, on places made up for the test."""

import math
import random

from sokoflow.operators.delivery_zones import EARTH_KM, delivery_zones, valid_places


def distance(a, b):
    (p, q), (r, s) = (map(math.radians, a), map(math.radians, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * EARTH_KM * math.asin(min(1, math.sqrt(h)))


def zones_by_all_pairs(places, radius, least):
    near = {s: [t for t in places if distance(places[s], places[t]) <= radius] for s in places}
    core = {s for s in places if len(near[s]) >= least}
    zone = {}
    for s in sorted(core):
        waiting = [s] if s not in zone else []
        while waiting:
            t = waiting.pop()
            if t not in zone:
                zone[t] = s
                waiting.extend(set(near[t]) & core)
    for s in places.keys() - core:
        if close := [(round(distance(places[s], places[t]), 9), t) for t in near[s] if t in core]:
            zone[s] = zone[min(close)[1]]
    sizes = {z: list(zone.values()).count(z) for z in zone.values()}
    return sorted((s, s in core, zone.get(s), sizes.get(zone.get(s))) for s in places)


def test_zones_equal_a_comparison_of_all_places(spark):
    rng = random.Random(8)
    centres = [(-1.28, 36.82), (-1.30, 36.84), (0.0, 179.999), (0.003, -179.998), (89.99, 20.0), (89.99, -150.0)]
    spread = lambda c: (c[0] + rng.gauss(0, 0.008), (c[1] + rng.gauss(0, 0.008) + 180) % 360 - 180)
    spots = [(min(lat, 90.0), lon) for lat, lon in (spread(rng.choice(centres)) for _ in range(420))]
    spots += [(-1.5, 36.5)] * 6 + [(-1.5, 36.508)] + [(10.0, 10.0)] * 4  # repeated coordinates
    places = {i: s for i, s in enumerate(spots, 1)}
    table = spark.createDataFrame([(i, *s) for i, s in places.items()], "seq long, lat double, lon double")
    assert sorted(tuple(r) for r in delivery_zones(table).collect()) == zones_by_all_pairs(places, 1.0, 5)


def test_only_numbers_on_the_globe_are_places(spark):
    given = [("1", " 2.5 "), ("+.5", "-180"), ("90.1", "0"), ("1e1", "0"), ("NaN", "0"), ("", "0"), (None, "0"), ("1", "181"), ("1d", "1")]
    table = spark.createDataFrame([(i, *g) for i, g in enumerate(given)], "seq long, lat string, lon string")
    assert sorted(tuple(r) for r in valid_places(table).collect()) == [(0, 1.0, 2.5), (1, 0.5, -180.0)]
    assert delivery_zones(valid_places(table.limit(0))).collect() == []
