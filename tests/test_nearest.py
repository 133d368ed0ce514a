"""The nearest zip code against a comparison with every donor."""

import re

import numpy as np
import pytest

from burrow.plans import locations
from burrow.sources.tables import read_table

NAN = float("nan")
# made-up places: date line, poles, far from everything, equally near, unusable
MADE_UP = [
    (1, "11111", 10.0, 179.9999), (2, "22222", 10.0, -179.9), (3, None, 10.0, -179.9999), (4, "", 89.9999, 10.0),
    (5, "33333", 89.9999, -170.0), (6, "44444", 89.9, 10.0), (7, "00000", -89.0, 50.0), (8, "66666", 40.0, -73.0),
    (9, "55555", 40.0, -73.002), (10, None, 40.0, -73.001), (11, None, None, 1.0), (12, None, NAN, 1.0),
    (13, None, 91.0, 1.0), (14, "77777\n", 40.0, -73.001), (15, "", 40.0, -73.0), (16, "88888", NAN, 3.0),
    (17, None, -10.0, 0.0001), (18, None, -90.0, 7.0), (19, "12345", 40.0, -73.0),
]


def distances(lat, lon, lats, lons):
    lat, lon, lats, lons = map(np.radians, (lat, lon, lats, lons))
    dot = np.sin(lat) * np.sin(lats) + np.cos(lat) * np.cos(lats) * np.cos(lons - lon)
    up = np.cos(lat) * np.sin(lats) - np.sin(lat) * np.cos(lats) * np.cos(lons - lon)
    return 6371008.8 * np.arctan2(np.hypot(np.cos(lats) * np.sin(lons - lon), up), dot)


def expected(rows):
    fits = lambda r: r[2] is not None and r[3] is not None and -90 <= r[2] <= 90 and -180 <= r[3] <= 180
    donors = [r for r in rows if re.fullmatch("[0-9]{5}", r[1] or "") and r[1] != "00000" and fits(r)]
    lats, lons = (np.array([r[i] for r in donors]) for i in (2, 3))
    out = {}
    for r in rows:
        if r[1] in (None, "", "00000"):
            out[r[0]] = (None, None)
            if fits(r) and donors:
                m = distances(r[2], r[3], lats, lons)
                out[r[0]] = (min(donors[i][1] for i in np.flatnonzero(m <= m.min() + 0.001)), m.min())
    return out


def check(table):
    rows = [tuple(r) for r in table.select("id", "zip_code", "latitude", "longitude").collect()]
    got = [tuple(r) for r in locations.recovered_zip_codes(table).collect()]
    want = expected(rows)
    assert sorted(r[0] for r in got) == sorted(want)
    for key, zip_code, metres in got:
        assert zip_code == want[key][0] and metres == (
            None if want[key][1] is None else pytest.approx(want[key][1], abs=1e-5)), key


def made_up(spark, rows):
    return spark.createDataFrame(rows, "id long, zip_code string, latitude double, longitude double")


def test_made_up_places(spark):
    check(made_up(spark, MADE_UP))
    check(made_up(spark, [r for r in MADE_UP if not r[1]]))


def test_random_places(spark):
    rng = np.random.default_rng(1)
    spread = rng.choice([0.001, 0.1, 5, 60], 600)
    check(made_up(spark, [
        (i, None if i % 3 == 0 else f"{rng.integers(1, 99999):05d}", float(np.clip(30 + s * rng.normal(), -90, 90)),
         float((s * rng.normal() + 360) % 360 - 180)) for i, s in enumerate(spread)]))


def test_stored_inspections(spark, small_dir):
    check(read_table(spark, small_dir, "inspections"))
