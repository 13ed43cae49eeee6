"""Map tiles: sums and labels on every level, and how their rows are shuffled."""

from __future__ import annotations

import math
import random

import pytest

from linework.operators import tiles
from tests.test_plan_shapes import _between, plan_of

SCHEMA = "countryCode string, cityName string, population bigint, latitude float, longitude float"


def _expected(places: list[tuple], max_zoom: int) -> list[tuple]:
    groups = {}
    for code, name, population, lat, lon in set(places):
        if lat is None or lon is None or not (-tiles.MAX_LATITUDE <= lat <= tiles.MAX_LATITUDE and -180 <= lon <= 180):
            continue
        for zoom in range(max_zoom + 1):
            x = math.floor((0 if lon == 180 else lon + 180) / 360 * 2**zoom)
            y = math.floor((1 - math.asinh(math.tan(math.radians(lat))) / math.pi) / 2 * 2**zoom)
            groups.setdefault((zoom, x, y), []).append((population, code, name))
    out = []
    for tile, cities in groups.items():
        known = [p for p, _, _ in cities if p is not None]
        _, code, name = min(cities, key=lambda c: (c[0] is None, -(c[0] or 0), c[1], c[2]))
        out.append((*tile, len(cities), sum(known) if known else None, code, name))
    return sorted(out, key=lambda r: r[:3])


@pytest.mark.parametrize("max_zoom", [0, 6, 7, 12, 16])
def test_tiles_of_every_level(spark, max_zoom):
    rng = random.Random(5)
    # Quarters of a degree are exact in 32 bits.
    places = [
        (rng.choice("ab"), f"c{i % 70}", rng.choice([None, 0, 5, 10**12, i]), rng.randrange(-340, 341) / 4, rng.randrange(-720, 721) / 4)
        for i in range(300)
    ]
    places += [("a", f"crowd{i}", i % 9, 10.25, 20.25) for i in range(100)]
    places += places[:40]
    places += [("a", "east", 1, 0.25, 180.0), ("a", "off", 1, 85.25, 0.25), ("a", "nowhere", 1, None, 1.0), ("a", "nan", 1, float("nan"), 1.0)]
    got = tiles.map_tiles(spark.createDataFrame(places, SCHEMA), max_zoom)
    assert [t for _, t in got.dtypes] == ["int", "int", "int", "bigint", "bigint", "string", "string"]
    assert sorted((tuple(r) for r in got.collect()), key=lambda r: r[:3]) == _expected(places, max_zoom)


def test_levels_are_summed_without_a_shuffle_of_each(spark):
    places = spark.createDataFrame([("a", f"c{i}", i, i / 8, i / 4) for i in range(500)], SCHEMA)
    got = tiles.map_tiles(places)
    plan = plan_of(got)
    assert not any("Exchange" in row for row in _between(plan, "SortAggregate", "Generate explode"))
    got.collect()
    assert plan_of(got).split("Initial Plan")[0].count("ReusedExchange") == 1  # places are read and summed once
