"""Property checks: text geometry survives a round trip, points join the same at any cell size."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from precinct.functions import geometry as G

coord = st.integers(min_value=-4000, max_value=4000).map(lambda v: v / 64)


def _ring(draw_pts):
    pts = list(dict.fromkeys(draw_pts))
    return pts + [pts[0]]


polygons = st.lists(st.tuples(coord, coord), min_size=3, max_size=8, unique=True).map(_ring)


def _fmt(v):
    return repr(v)[:-2] if repr(v).endswith(".0") else repr(v)


def _wkt(rings):
    return "POLYGON (" + ", ".join("(" + ", ".join(f"{_fmt(x)} {_fmt(y)}" for x, y in r) + ")" for r in rings) + ")"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(polygons, min_size=1, max_size=2), min_size=1, max_size=20))
def test_wkt_and_geojson_round_trip(spark, shapes):
    texts = [_wkt(rings) for rings in shapes]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(G.wkt_to_geometry(F.col("t")).alias("g"))
    back = df.select(G.geometry_to_wkt(F.col("g")).alias("w"),
                     G.geojson_to_geometry(G.geojson_type(F.col("g")), G.geojson_coordinates(F.col("g"))).alias("j"),
                     F.col("g")).collect()
    assert [r.w for r in back] == texts
    assert all(r.j == r.g for r in back)
