"""The nearest place to every point, against trying all of them."""

import math
import random

import pytest

from precinct.operators import nearest as N
from precinct.plans import incidents as I


@pytest.mark.parametrize("boxes", [N.BROADCAST_BOXES, 0])
def test_nearest_of_crowded_and_lone_places(spark, monkeypatch, boxes):
    monkeypatch.setattr(N, "BROADCAST_BOXES", boxes)
    rng = random.Random(8)
    # Made-up places: a dense crowd, a few lone ones, a repeated one and incomplete ones.
    places = [(rng.gauss(0, 1e-4), rng.gauss(0, 1e-4)) for _ in range(300)] + [(rng.uniform(-5, 5), rng.uniform(-5, 5)) for _ in range(20)]
    points = [(rng.uniform(-8, 8), rng.uniform(-8, 8)) for _ in range(150)] + [(rng.gauss(0, 1e-4), rng.gauss(0, 1e-4)) for _ in range(50)]
    points += [places[0], points[0]]
    odd = [(None, 1.0), (1.0, None), (math.nan, 1.0)]
    schema = "x double, y double"
    rows = N.nearest_places(spark.createDataFrame(points + odd, schema), spark.createDataFrame(places + [places[3]] + odd, schema), "x", "y").collect()
    assert {(r.x, r.y) for r in rows} == set(points) and len(rows) == len(set(points))
    for r in rows:
        least = min(math.dist((r.x, r.y), p) for p in places)
        assert math.isclose(r.distance, least, rel_tol=1e-12) and (r.near_x, r.near_y) in places
        assert math.isclose(math.dist((r.x, r.y), (r.near_x, r.near_y)), least, rel_tol=1e-12)


def test_one_place_and_none(spark):
    points = spark.createDataFrame([(3.0, 4.0)], "x double, y double")
    one = spark.createDataFrame([(0.0, 0.0)], "x double, y double")
    assert [tuple(r) for r in N.nearest_places(points, one, "x", "y").collect()] == [(3.0, 4.0, 5.0, 0.0, 0.0)]
    assert N.nearest_places(points, one.limit(0), "x", "y").count() == 0


def test_complaints_and_cameras(spark, small):
    cameras = [(r.Latitude, r.Longitude) for r in I.camera_density(spark, small).collect()]
    rows = I.complaint_camera_distance(spark, small).collect()
    assert len(rows) == I.complaints_in_districts(spark, small).count() > 500
    for r in rows:
        assert math.isclose(r.distance, min(math.dist((r.Latitude, r.Longitude), c) for c in cameras), rel_tol=1e-12)
        assert (r.camera_latitude, r.camera_longitude) in cameras
