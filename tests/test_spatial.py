import math
import random
from collections import Counter
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from brute_geometry import point_in_polygons, rings_from_geojson, rings_from_wkt, shape_from_wkt, shapes_intersect
from precinct.functions import geometry as G
from precinct.operators import spatial as S
from precinct.plans import incidents as I


def _box(polys):
    xs = [x for p in polys for r in p for x, _ in r]
    ys = [y for p in polys for r in p for _, y in r]
    return min(xs), min(ys), max(xs), max(ys)


def _in_box(p, box):
    return box[0] <= p[0] <= box[2] and box[1] <= p[1] <= box[3]


def _nyc_zones(base):
    con = duckdb.connect()
    return [(d, rings_from_geojson(t, c)) for d, t, c in con.execute(
        f"SELECT properties.BoroCD, geometry.type, geometry.coordinates FROM '{base}/nyc_districts.parquet'").fetchall()]


def _brute_point_pairs(base, table, key, date_col):
    zones = [(d, polys, _box(polys)) for d, polys in _nyc_zones(base)]
    con = duckdb.connect()
    where = "Latitude IS NOT NULL AND Longitude IS NOT NULL"
    if date_col:
        where += (f" AND (try_strptime({date_col}, '%m/%d/%Y') IS NULL"
                  f" OR year(try_strptime({date_col}, '%m/%d/%Y')) <> 1025)")
    rows = con.execute(f"SELECT {key}, Longitude, Latitude FROM '{base}/{table}.parquet' WHERE {where}").fetchall()
    out = Counter()
    for k, x, y in rows:
        p = (Fraction(x), Fraction(y))
        for d, polys, box in zones:
            if _in_box(p, box) and point_in_polygons(p, polys):
                out[(k, d)] += 1
    return out


@pytest.mark.parametrize("which", ["small", "medium", "odd"])
def test_complaint_pairs_match_brute_force(spark, which, request):
    base = request.getfixturevalue(which)
    got = Counter((r.CMPLNT_NUM, r.District) for r in I.complaints_in_districts(spark, base).collect())
    assert got == _brute_point_pairs(base, "complaints", "CMPLNT_NUM", "CMPLNT_FR_DT")


def test_arrest_pairs_match_brute_force(spark, small):
    medium = small
    got = Counter((r.ARREST_KEY, r.District) for r in I.arrests_in_districts(spark, medium).collect())
    assert got == _brute_point_pairs(medium, "arrests", "ARREST_KEY", "ARREST_DATE")


def test_chicago_pairs_match_brute_force(spark, medium):
    con = duckdb.connect()
    zones = [(n, rings_from_wkt(w)) for n, w in con.execute(
        f"SELECT DIST_NUM, the_geom FROM '{medium}/chicago_districts.parquet'").fetchall()]
    want = Counter()
    for k, x, y in con.execute(f"SELECT ID, Longitude, Latitude FROM '{medium}/chicago_crimes.parquet' "
                               "WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL").fetchall():
        for n, polys in zones:
            if point_in_polygons((Fraction(x), Fraction(y)), polys):
                want[(k, n)] += 1
    got = Counter((r.ID, r.DIST_NUM) for r in I.chicago_crimes_in_districts(spark, medium).collect())
    assert got == want


def test_shuffled_salted_join_equals_broadcast(spark, medium, monkeypatch):
    grid = I.nyc_grid(spark, medium)
    pts = spark.read.parquet(f"{medium}/complaints.parquet").select("CMPLNT_NUM", "Latitude", "Longitude")
    a = Counter(map(tuple, S.join_points_to_zones(pts, grid, "Longitude", "Latitude").select("CMPLNT_NUM", "District").collect()))
    monkeypatch.setattr(S, "BROADCAST_BYTES", -1)
    b = Counter(map(tuple, S.join_points_to_zones(pts, grid, "Longitude", "Latitude").select("CMPLNT_NUM", "District").collect()))
    assert a == b and sum(a.values()) > 0


@pytest.mark.parametrize("cell", [0.001, 0.01, 0.3])
def test_cell_size_does_not_change_result(spark, small, cell):
    zones = spark.read.parquet(f"{small}/nyc_districts.parquet").select(
        F.col("properties.BoroCD").alias("District"), G.geojson_to_geometry(F.col("geometry.type"), F.col("geometry.coordinates")).alias("geom"))
    grid = S.zone_grid(zones, "geom", ["District"], cell_size=cell)
    pts = spark.read.parquet(f"{small}/complaints.parquet").select("CMPLNT_NUM", "Latitude", "Longitude")
    got = Counter(map(tuple, S.join_points_to_zones(pts, grid, "Longitude", "Latitude").select("CMPLNT_NUM", "District").collect()))
    want = Counter()
    for (k, d), n in _brute_point_pairs(small, "complaints", "CMPLNT_NUM", None).items():
        want[(k, d)] = n
    assert got == want


def test_hand_built_boundaries(spark):
    # Made-up shapes: a square with a square hole, a neighbour sharing an edge.
    zones = spark.createDataFrame([
        (1, "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 3 1, 3 3, 1 3, 1 1))"),
        (2, "POLYGON ((4 0, 8 0, 8 4, 4 4, 4 0))"),
        (3, "MULTIPOLYGON (((1 1, 3 1, 3 3, 1 3, 1 1)), ((10 10, 11 10, 11 11, 10 10)))"),
    ], "z int, wkt string").select("z", G.wkt_to_geometry(F.col("wkt")).alias("geom"))
    pts = spark.createDataFrame([
        ("inside", 0.5, 0.5), ("hole", 2.0, 2.0), ("shared_edge", 4.0, 2.0), ("vertex", 4.0, 4.0),
        ("hole_edge", 1.0, 2.0), ("outside", -1.0, 2.0), ("second_part", 10.5, 10.2), ("slanted_edge", 10.5, 10.5),
    ], "name string, x double, y double")
    grid = S.zone_grid(zones, "geom", ["z"], cell_size=0.7)
    got = sorted(map(tuple, S.join_points_to_zones(pts, grid, "x", "y").select("name", "z").collect()))
    assert got == sorted([("inside", 1), ("hole", 3), ("shared_edge", 1), ("shared_edge", 2), ("vertex", 1), ("vertex", 2),
                          ("hole_edge", 1), ("hole_edge", 3), ("second_part", 3), ("slanted_edge", 3)])


def test_wkt_validity(spark):
    # Made-up WKT strings, valid and broken.
    texts = ["POINT (1 2)", " polygon((0 0, 1 0, 1 1, 0 0)) ", "MULTIPOLYGON EMPTY", "POINT EMPTY", "N/A", "0", "",
             None, "LINESTRING (0 0, 1 1)", "POLYGON ((0 0, 1 0))", "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(G.wkt_to_geometry(F.col("t")).alias("g"))
    got = [(r.g.kind if r.g else None) for r in df.collect()]
    assert got == ["POINT", "POLYGON", None, None, None, None, None, None, "LINESTRING", None, "MULTIPOLYGON"]


def test_wkt_numbers_and_trailing_text(spark):
    # Made-up points written in every allowed way, then texts with something after the geometry.
    good = {"POINT (.5 .6)": (0.5, 0.6), "POINT (1. 2.)": (1.0, 2.0), "POINT (+1 2)": (1.0, 2.0), "POINT(-.5 +.25)": (-0.5, 0.25),
            "POINT (1e2 -1.5E-1)": (100.0, -0.15), "POINT (1.e1 2)": (10.0, 2.0)}
    bad = ["POINT(1 2) junk", "POINT (1 2) (3 4)", "POINT (1 2)))", "POINT (1 2), (3 4)", "POLYGON ((0 0, 1 0, 1 1, 0 0)) x"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", G.wkt_to_geometry(F.col("t")).alias("g")).collect()
    assert {r.t: (r.g.xmin, r.g.ymin) for r in rows if r.g} == good


def test_wkt_round_trip(spark):
    texts = ["POLYGON ((0 0, 1.5 0, 1.5 1, 0 0), (0.2 0.1, 0.3 0.1, 0.3 0.2, 0.2 0.1))",
             "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0)), ((5 5, 6 5, 6 6, 5 5)))", "POINT (-73.5 40.25)"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    back = df.select(G.geometry_to_wkt(G.wkt_to_geometry(F.col("t"))).alias("w")).collect()
    assert [r.w for r in back] == texts


def _seg_dist(p, a, b):
    import math
    (px, py), (ax, ay), (bx, by) = p, a, b
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((px - ax) * dx + (py - ay) * dy) / l2))
    return math.hypot(px - (ax + t * dx), py - (ay + t * dy))


@pytest.mark.parametrize("dist", [0.0, 0.35, 1.2])
def test_distance_join_matches_brute_force(spark, dist):
    import random
    rnd = random.Random(9)
    # Made-up squares and a triangle, and random points around them.
    shapes_txt = [(1, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"), (2, "POLYGON ((3 0, 5 0, 4 3, 3 0))"),
                  (3, "POLYGON ((6 6, 7 6, 7 7, 6 7, 6 6))")]
    pts = [(i, rnd.uniform(-1.5, 8.5), rnd.uniform(-1.5, 8.5)) for i in range(400)] + [(1000, 2.0, 1.0), (1001, 3.5, 1.5)]
    sh = spark.createDataFrame(shapes_txt, "sid int, wkt string").select("sid", G.wkt_to_geometry(F.col("wkt")).alias("g"))
    pdf = spark.createDataFrame(pts, "pid int, x double, y double")
    got = {(r.pid, r.sid): r.distance for r in S.join_points_within_distance(pdf, sh, "g", ["sid"], "x", "y", dist).collect()}
    want = {}
    for sid, w in shapes_txt:
        ring = [(float(a), float(b)) for a, b in (v.split() for v in w[10:-2].split(", "))]
        polys = rings_from_wkt(w)
        for pid, x, y in pts:
            inside = point_in_polygons((Fraction(x), Fraction(y)), polys)
            dd = 0.0 if inside else min(_seg_dist((x, y), ring[i], ring[(i + 1) % len(ring)]) for i in range(len(ring)))
            if dd <= dist:
                want[(pid, sid)] = dd
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_shuffled_shape_and_distance_joins_equal_broadcast(spark, medium, monkeypatch):
    small = medium
    grid = I.nyc_grid(spark, small)
    b = spark.read.parquet(f"{small}/buildings.parquet").select("BIN", G.wkt_to_geometry(F.col("the_geom")).alias("g"))
    pts = spark.read.parquet(f"{small}/complaints.parquet").select("CMPLNT_NUM", "Latitude", "Longitude")
    fp = spark.read.parquet(f"{small}/footprints.parquet").select("id", G.wkt_to_geometry(F.col("geometry")).alias("g"))

    def run():
        shapes_ = Counter(map(tuple, S.join_shapes_to_zones(b, "g", grid, ["id"]).select("BIN", "District").collect()))
        near = Counter(map(tuple, S.join_points_within_distance(pts, fp, "g", ["id"], "Longitude", "Latitude", 0.003)
                           .select("CMPLNT_NUM", "id").collect()))
        return shapes_, near

    a = run()
    monkeypatch.setattr(S, "BROADCAST_BYTES", -1)
    assert run() == a and sum(a[0].values()) > 0 and sum(a[1].values()) > 0


def test_large_shapes_match_brute_force(spark, small):
    # Made-up shapes spanning many grid cells: long lines, a polygon around districts, a point.
    texts = [
        (1, "LINESTRING (-74.3 40.55, -73.6 40.95)"),
        (2, "LINESTRING (-74.1875 40.5, -74.1875 41.0)"),
        (3, "POLYGON ((-74.3 40.45, -73.6 40.45, -73.6 41.0, -74.3 41.0, -74.3 40.45))"),
        (4, "POLYGON ((-74.0 40.7, -73.9 40.7, -73.95 40.8, -74.0 40.7), (-73.97 40.72, -73.93 40.72, -73.95 40.75, -73.97 40.72))"),
        (5, "MULTIPOLYGON (((-74.2 40.6, -74.19 40.6, -74.19 40.61, -74.2 40.6)), ((-73.8 40.9, -73.7 40.9, -73.7 40.95, -73.8 40.9)))"),
        (6, "POINT (-74.1875 40.5625)"),
    ]
    grid = I.nyc_grid(spark, small)
    df = spark.createDataFrame(texts, "sid int, wkt string").select("sid", G.wkt_to_geometry(F.col("wkt")).alias("g"))
    got = Counter(map(tuple, S.join_shapes_to_zones(df, "g", grid, ["id"]).select("sid", "District").collect()))
    want = Counter()
    for sid, w in texts:
        shape = shape_from_wkt(w)
        for d, polys in _nyc_zones(small):
            if shapes_intersect(shape, polys):
                want[(sid, d)] += 1
    assert got == want


def test_distance_zero_keeps_lines_and_points(spark):
    # Made-up shapes: a square, a line and a point; points on and off them.
    sh = spark.createDataFrame([(1, "POLYGON ((0 0, 2 0, 2 2, 0 2, 0 0))"), (2, "LINESTRING (3 0, 5 2)"), (3, "POINT (7 7)")],
                               "sid int, wkt string").select("sid", G.wkt_to_geometry(F.col("wkt")).alias("g"))
    pts = spark.createDataFrame([(1, 1.0, 1.0), (2, 4.0, 1.0), (3, 7.0, 7.0), (4, 4.0, 1.5), (5, 2.0, 2.0)],
                                "pid int, x double, y double")
    got = sorted(map(tuple, S.join_points_within_distance(pts, sh, "g", ["sid"], "x", "y", 0.0)
                     .select("pid", "sid", "distance").collect()))
    assert got == [(1, 1, 0.0), (2, 2, 0.0), (3, 3, 0.0), (5, 1, 0.0)]


def test_huge_shapes_leave_the_others_alone(spark):
    # Made-up boxes in a city, and one the size of the world.
    rng = random.Random(12)
    boxes = [(k, rng.uniform(0, 1), rng.uniform(0, 1), 0.002) for k in range(3000)] + [(9999, -180.0, -90.0, 360.0)]
    points = [(k, rng.uniform(0, 1), rng.uniform(0, 1)) for k in range(400)]
    wkt = [(k, f"POLYGON (({x} {y}, {x + w} {y}, {x + w} {y + w}, {x} {y + w}, {x} {y}))") for k, x, y, w in boxes]
    shapes = spark.createDataFrame(wkt, "id int, w string").select("id", G.wkt_to_geometry(F.col("w")).alias("g"))
    table = spark.createDataFrame(points, "p int, x double, y double")
    for d in (0.0, 0.003):
        def apart(k, px, py, x, y, w):
            return math.hypot(max(x - px, 0, px - x - w), max(y - py, 0, py - y - w))
        want = {(p, k) for p, px, py in points for k, x, y, w in boxes if apart(k, px, py, x, y, w) <= d}
        got = S.join_points_within_distance(table, shapes, "g", ["id"], "x", "y", d)
        assert {(r.p, r.id) for r in got.collect()} == want and len(want) > 400
    zones = S.zone_grid(shapes.where("id < 50"), "g", ["id"])
    world = shapes.where("id = 9999").withColumnRenamed("id", "s")
    assert S.join_shapes_to_zones(world, "g", zones, ["id"]).count() == 50


def _ring_text(points):
    return ", ".join(f"{x} {y}" for x, y in [*points, points[0]])


def test_huge_zones_leave_the_cells_of_others_alone(spark, monkeypatch):
    # Made-up boxes in a city, one the size of the world and one the size of a country.
    boxes = [(i * 60 + j, i / 60, j / 60, 0.016) for i in range(60) for j in range(60)] + [(9998, -20.0, -20.0, 30.0), (9999, -180.0, -90.0, 360.0)]
    wkt = [(k, f"POLYGON (({_ring_text([(x, y), (x + w, y), (x + w, y + w), (x, y + w)])}))") for k, x, y, w in boxes]
    zones = spark.createDataFrame(wkt, "id int, w string").select("id", G.wkt_to_geometry(F.col("w")).alias("g"))
    grid = S.zone_grid(zones, "g", ["id"])
    assert grid.point_cells().groupBy("_level", "_cx", "_cy").count().agg(F.max("count")).first()[0] <= 4
    rng = random.Random(4)
    points = [(k, rng.uniform(0, 1), rng.uniform(0, 1)) for k in range(300)] + [(300, 5.0, 5.0), (301, 100.0, 80.0)]
    table = spark.createDataFrame(points, "p int, x double, y double")
    want = {(p, k) for p, px, py in points for k, x, y, w in boxes if x <= px <= x + w and y <= py <= y + w}
    lines = spark.createDataFrame([(1, "LINESTRING (0.001 0.002, 0.9 0.002)"), (2, "POINT (0.5001 0.5001)"), (3, "LINESTRING (40 40, 41 40)")],
                                  "s int, w string").select("s", G.wkt_to_geometry(F.col("w")).alias("g"))
    across = {(1, k) for k, x, y, w in boxes if y <= 0.002 <= y + w and x <= 0.9 and x + w >= 0.001}
    met = across | {(2, k) for k, x, y, w in boxes if x <= 0.5001 <= x + w and y <= 0.5001 <= y + w} | {(3, 9999)}
    for limit in (S.BROADCAST_BYTES, -1):
        monkeypatch.setattr(S, "BROADCAST_BYTES", limit)
        assert sorted((r.p, r.id) for r in S.join_points_to_zones(table, grid, "x", "y").collect()) == sorted(want)
        held = S.zones_at_points(table, grid, "x", "y").collect()
        assert sorted((r.p, z.id) for r in held for z in r.zones) == sorted(want) and len(held) == len(points)
        assert sorted((r.s, r.id) for r in S.join_shapes_to_zones(lines, "g", grid, ["id"]).collect()) == sorted(met)


def test_outlines_of_many_points(spark):
    # Made-up circles of 10,000 points: one inside the zone, one around it, one across it and one apart from it.
    def circle(x, y, r, n=10_000):
        return [(x + r * math.cos(2 * math.pi * i / n), y + r * math.sin(2 * math.pi * i / n)) for i in range(n)]

    def table(rows, key):
        text = [(k, f"POLYGON (({_ring_text(circle(*c))}))") for k, c in rows]
        return S.write_checkpoint(spark.createDataFrame(text, f"{key} string, w string").select(key, G.wkt_to_geometry(F.col("w")).alias("g")), key)

    grid = S.zone_grid(table([("zone", (0.0, 0.0, 1.0))], "z"), "g", ["z"])
    shapes_ = table([("inside", (0, 0, 0.999)), ("around", (0, 0, 1.001)), ("across", (1, 0, 1.0)), ("apart", (1.5, 1.5, 1.1))], "s")
    assert sorted(r.s for r in S.join_shapes_to_zones(shapes_, "g", grid, ["z"]).collect()) == ["across", "around", "inside"]


def test_distance_is_worked_out_once(spark, capsys):
    points = spark.createDataFrame([(0.0, 0.0), (3.0, 0.5)], "x double, y double")
    square = spark.createDataFrame([(1, "POLYGON ((1 0, 2 0, 2 1, 1 1, 1 0))")], "id int, wkt string")
    near = S.join_points_within_distance(points, square.withColumn("g", G.wkt_to_geometry(F.col("wkt"))), "g", ["id"], "x", "y", 1.0)
    near.explain(True)
    assert capsys.readouterr().out.split("Physical Plan")[1].count("SQRT(") == 1
    assert sorted((r.x, r.id, r.distance) for r in near.collect()) == [(0.0, 1, 1.0), (3.0, 1, 1.0)]
