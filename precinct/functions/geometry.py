"""Planar geometry as plain Spark columns.

A geometry is a struct

    kind  string                                 POINT, LINESTRING, POLYGON or a MULTI form
    parts array<array<array<array<double>>>>     part > ring or path > vertex > [x, y]
    xmin, ymin, xmax, ymax double                bounding box

Ring 0 of a polygon part is its shell, later rings are holes. Everything here is built
from Spark's own expressions (regular expressions, ``from_json`` and higher-order
functions), so it runs inside the JVM with no Python round trip per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AREAL_KINDS = ("POLYGON", "MULTIPOLYGON")

_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"
_PAIR = rf"({_NUM})\s+({_NUM})"

_VERTEX = "array<double>"
_PATH = f"array<{_VERTEX}>"
_RINGS = f"array<{_PATH}>"
_POLYS = f"array<{_RINGS}>"


def _vertices(parts: Column) -> Column:
    return F.flatten(F.flatten(parts))


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Spark would otherwise re-evaluate a sub-expression at every place it is used; this
    keeps each parse step to a single evaluation per row.
    """
    return F.transform(F.array(value), body)[0]


def _bbox_struct(kind: Column, parts: Column) -> Column:
    def build(verts):
        xs = F.transform(verts, lambda v: v[0])
        ys = F.transform(verts, lambda v: v[1])
        return let(F.struct(xs.alias("x"), ys.alias("y")), lambda c: F.struct(
            kind.alias("kind"),
            parts.alias("parts"),
            F.array_min(c.x).alias("xmin"),
            F.array_min(c.y).alias("ymin"),
            F.array_max(c.x).alias("xmax"),
            F.array_max(c.y).alias("ymax"),
        ))

    return let(_vertices(parts), build)


def _well_formed(kind: Column, parts: Column) -> Column:
    """True when every part, ring and vertex is present and sized for its kind."""
    verts = _vertices(parts)
    min_len = (
        F.when(kind.isin(*AREAL_KINDS), F.lit(4))
        .when(kind.isin("LINESTRING", "MULTILINESTRING"), F.lit(2))
        .otherwise(F.lit(1))
    )
    return (
        parts.isNotNull()
        & (F.size(parts) > 0)
        & F.forall(parts, lambda p: p.isNotNull() & (F.size(p) > 0))
        & F.forall(F.flatten(parts), lambda r: r.isNotNull() & (F.size(r) >= min_len))
        & F.forall(
            verts,
            lambda v: v.isNotNull() & (F.size(v) == 2) & v[0].isNotNull() & v[1].isNotNull()
            & ~F.isnan(v[0]) & ~F.isnan(v[1]),
        )
    )


def _from_json_parts(kind: Column, body_json: Column) -> Column:
    """Nest a JSON coordinate text as parts for the given upper-case kind; null if more text follows it."""
    def only(schema: str) -> Column:
        # The reader stops after the first value; a null behind it shows whether it got that far.
        whole = F.from_json(F.concat(F.lit("["), body_json, F.lit(",null]")), f"array<{schema}>")
        return let(whole, lambda values: F.when(F.size(values) == 2, values[0]))

    point = path = only(_PATH)
    rings = only(_RINGS)
    polys = only(_POLYS)
    return (
        F.when((kind == "POINT") & (F.size(point) == 1), F.array(F.array(point)))
        .when(kind == "LINESTRING", F.array(F.array(path)))
        .when(kind == "POLYGON", F.array(rings))
        .when(kind == "MULTIPOLYGON", polys)
        .when(kind == "MULTILINESTRING", F.transform(rings, lambda p: F.array(p)))
        .when(
            kind == "MULTIPOINT",
            F.coalesce(
                F.transform(rings, lambda p: F.array(p)),
                F.transform(path, lambda v: F.array(F.array(v))),
            ),
        )
    )


def wkt_to_geometry(wkt: Column) -> Column:
    """Parse WKT text; null when the text is not usable, non-empty 2-D geometry.

    The type word may be in any case and surrounding white space is allowed.
    Null, blank, bare numbers, ``EMPTY`` and malformed coordinate lists give null.
    """
    def split(text):
        kind = F.upper(F.regexp_extract(text, r"^([A-Za-z]+)\s*\(", 1))
        body = F.regexp_replace(text, r"^[A-Za-z]+\s*", "")
        pairs = F.regexp_replace(F.translate(body, "()", "[]"), _PAIR, "[$1,$2]")
        # JSON wants digits on both sides of a point and no plus sign.
        plain = F.regexp_replace(F.regexp_replace(F.regexp_replace(
            pairs, r"([\[,])\+", "$1"), r"([\[,]-?)\.", "$10."), r"\.([\],eE])", ".0$1")
        body_json = F.when(pairs.rlike(r"[\[,][+-]?\.|[\[,]\+|\.[\],eE]"), plain).otherwise(pairs)
        return F.struct(kind.alias("k"), body_json.alias("j"))

    def parse(kj):
        known = kj.k.isin("POINT", "LINESTRING", "POLYGON", "MULTIPOINT", "MULTILINESTRING", "MULTIPOLYGON")
        return F.when(known, let(_from_json_parts(kj.k, kj.j), lambda parts: F.when(
            _well_formed(kj.k, parts), _bbox_struct(kj.k, parts))))

    text = F.trim(wkt.cast("string"), F.lit(" \t\r\n\f\u000b"))
    return let(let(text, split), parse)


def geojson_to_geometry(geom_type: Column, coordinates: Column) -> Column:
    """Geometry from a GeoJSON ``type`` and its ``coordinates`` JSON text."""
    def parse(kind):
        text = F.when(kind == "POINT", F.concat(F.lit("["), coordinates, F.lit("]"))).otherwise(coordinates)
        return let(_from_json_parts(kind, text),
                   lambda parts: F.when(_well_formed(kind, parts), _bbox_struct(kind, parts)))

    return let(F.upper(F.trim(geom_type)), parse)


def point_geometry(x: Column, y: Column) -> Column:
    """POINT geometry from two double columns; null if either is null."""
    return F.when(
        x.isNotNull() & y.isNotNull(),
        _bbox_struct(F.lit("POINT"), F.array(F.array(F.array(x.cast("double"), y.cast("double"))))),
    )


def _fmt(v: Column) -> Column:
    return F.regexp_replace(v.cast("string"), r"\.0$", "")


def geometry_to_wkt(geom: Column) -> Column:
    """WKT text for a geometry, vertices in stored order."""
    def path(r):
        return F.array_join(F.transform(r, lambda v: F.concat_ws(" ", _fmt(v[0]), _fmt(v[1]))), ", ")

    def wrap(c):
        return F.concat(F.lit("("), c, F.lit(")"))

    def rings(p):
        return wrap(F.array_join(F.transform(p, lambda r: wrap(path(r))), ", "))

    k = geom.kind
    parts = geom.parts
    body = (
        F.when(k == "POINT", wrap(path(parts[0][0])))
        .when(k == "LINESTRING", wrap(path(parts[0][0])))
        .when(k == "POLYGON", rings(parts[0]))
        .when(k == "MULTIPOINT", wrap(F.array_join(F.transform(parts, lambda p: wrap(path(p[0]))), ", ")))
        .when(k == "MULTILINESTRING", wrap(F.array_join(F.transform(parts, lambda p: wrap(path(p[0]))), ", ")))
        .when(k == "MULTIPOLYGON", wrap(F.array_join(F.transform(parts, rings), ", ")))
    )
    return F.when(geom.isNotNull(), F.concat(k, F.lit(" "), body))


def geojson_coordinates(geom: Column) -> Column:
    """GeoJSON ``coordinates`` JSON text of a geometry."""
    parts = geom.parts
    k = geom.kind
    return (
        F.when(k == "POINT", F.to_json(parts[0][0][0]))
        .when(k == "LINESTRING", F.to_json(parts[0][0]))
        .when(k == "POLYGON", F.to_json(parts[0]))
        .when(k == "MULTIPOINT", F.to_json(F.transform(parts, lambda p: p[0][0])))
        .when(k == "MULTILINESTRING", F.to_json(F.transform(parts, lambda p: p[0])))
        .when(k == "MULTIPOLYGON", F.to_json(parts))
    )


def geojson_type(geom: Column) -> Column:
    """GeoJSON type name (``MultiPolygon`` style) of a geometry kind."""
    k = geom.kind
    return (
        F.when(k == "POINT", "Point").when(k == "LINESTRING", "LineString").when(k == "POLYGON", "Polygon")
        .when(k == "MULTIPOINT", "MultiPoint").when(k == "MULTILINESTRING", "MultiLineString")
        .when(k == "MULTIPOLYGON", "MultiPolygon")
    )


def n_parts(geom: Column) -> Column:
    """Number of parts (polygons, paths or points); null for no geometry."""
    return F.when(geom.isNotNull(), F.size(geom.parts))


def n_rings(geom: Column) -> Column:
    """Number of rings or paths, holes included; null for no geometry."""
    return F.when(geom.isNotNull(), F.size(F.flatten(geom.parts)))


def n_vertices(geom: Column) -> Column:
    """Number of coordinate pairs, closing repeats included; null for no geometry."""
    return F.when(geom.isNotNull(), F.size(_vertices(geom.parts)))


def _ring_signed_area2(r: Column) -> Column:
    n = F.size(r)
    return F.aggregate(
        F.sequence(F.lit(0), n - 1),
        F.lit(0.0),
        lambda acc, i: acc + r[i][0] * r[F.pmod(i + 1, n)][1] - r[F.pmod(i + 1, n)][0] * r[i][1],
    )


def area(geom: Column) -> Column:
    """Planar area: shells minus holes, parts added; 0 for points and lines."""
    def part_area(p):
        return F.aggregate(
            F.sequence(F.lit(0), F.size(p) - 1),
            F.lit(0.0),
            lambda acc, i: acc + F.when(i == 0, 1.0).otherwise(-1.0) * F.abs(_ring_signed_area2(p[i])) / 2.0,
        )

    return F.when(
        geom.kind.isin(*AREAL_KINDS),
        F.aggregate(geom.parts, F.lit(0.0), lambda acc, p: acc + part_area(p)),
    ).when(geom.isNotNull(), F.lit(0.0))


def _edge(a: Column, b: Column) -> Column:
    return F.struct(a[0].alias("x1"), a[1].alias("y1"), b[0].alias("x2"), b[1].alias("y2"))


def edges(geom: Column) -> Column:
    """All boundary segments as ``array<struct<x1,y1,x2,y2>>``.

    Rings are closed by index, so an unclosed ring still gets its closing edge; points
    become zero-length segments so the same tests apply to every kind.
    """
    rings = F.flatten(geom.parts)
    areal = F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.size(r) - 1), lambda i: _edge(r[i], r[F.pmod(i + 1, F.size(r))])
            ),
        )
    )
    lines = F.flatten(
        F.transform(
            rings,
            lambda r: F.transform(
                F.sequence(F.lit(0), F.greatest(F.size(r) - 2, F.lit(0))),
                lambda i: _edge(r[i], r[F.least(i + 1, F.size(r) - 1)]),
            ),
        )
    )
    points = F.transform(_vertices(geom.parts), lambda v: _edge(v, v))
    k = geom.kind
    return (
        F.when(k.isin(*AREAL_KINDS), areal)
        .when(k.isin("LINESTRING", "MULTILINESTRING"), lines)
        .otherwise(points)
    )


def _cross(px: Column, py: Column, e: Column) -> Column:
    return (e.x2 - e.x1) * (py - e.y1) - (e.y2 - e.y1) * (px - e.x1)


def _on_segment(px: Column, py: Column, e: Column) -> Column:
    return (
        (_cross(px, py, e) == 0)
        & px.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2))
        & py.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2))
    )


def point_in_edges(px: Column, py: Column, edge_list: Column) -> Column:
    """Closed point-in-polygon test against a polygon's boundary segments.

    True on the boundary; otherwise the even-odd count of segments crossed by a ray
    towards +x decides, so holes and multi-part shapes need no special case. No
    division is used, so it is safe with ANSI arithmetic.
    """
    on_edge = F.exists(edge_list, lambda e: _on_segment(px, py, e))
    crossings = F.size(
        F.filter(
            edge_list,
            lambda e: ((e.y1 > py) != (e.y2 > py)) & (_cross(px, py, e) * (e.y2 - e.y1) > 0),
        )
    )
    return on_edge | (F.pmod(crossings, F.lit(2)) == 1)


def _orient(ax, ay, bx, by, cx, cy) -> Column:
    return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))


def segments_intersect(a: Column, b: Column) -> Column:
    """Closed segment intersection, touching and collinear overlap included."""
    boxes = (
        (F.greatest(a.x1, a.x2) >= F.least(b.x1, b.x2))
        & (F.greatest(b.x1, b.x2) >= F.least(a.x1, a.x2))
        & (F.greatest(a.y1, a.y2) >= F.least(b.y1, b.y2))
        & (F.greatest(b.y1, b.y2) >= F.least(a.y1, a.y2))
    )
    o1 = _orient(a.x1, a.y1, a.x2, a.y2, b.x1, b.y1)
    o2 = _orient(a.x1, a.y1, a.x2, a.y2, b.x2, b.y2)
    o3 = _orient(b.x1, b.y1, b.x2, b.y2, a.x1, a.y1)
    o4 = _orient(b.x1, b.y1, b.x2, b.y2, a.x2, a.y2)
    return boxes & (o1 * o2 <= 0) & (o3 * o4 <= 0)


def segment_meets_box(e: Column, x0, y0, x1, y1) -> Column:
    """Exact test of a closed segment against a closed axis-aligned box.

    Separating axes: the two box axes (bounding-box overlap) and the segment's normal
    (the four corners are not all strictly on one side of the segment's line).
    """
    overlap = (
        (F.greatest(e.x1, e.x2) >= x0) & (F.least(e.x1, e.x2) <= x1)
        & (F.greatest(e.y1, e.y2) >= y0) & (F.least(e.y1, e.y2) <= y1)
    )
    sides = [_orient(e.x1, e.y1, e.x2, e.y2, cx, cy) for cx, cy in ((x0, y0), (x1, y0), (x0, y1), (x1, y1))]
    all_pos = sides[0] > 0
    all_neg = sides[0] < 0
    for o in sides[1:]:
        all_pos = all_pos & (o > 0)
        all_neg = all_neg & (o < 0)
    return overlap & ~all_pos & ~all_neg


def edges_in_box(edge_list: Column, xmin, ymin, xmax, ymax) -> Column:
    """Segments whose bounding box meets the given box."""
    return F.filter(
        edge_list,
        lambda e: (F.greatest(e.x1, e.x2) >= xmin) & (F.least(e.x1, e.x2) <= xmax)
        & (F.greatest(e.y1, e.y2) >= ymin) & (F.least(e.y1, e.y2) <= ymax),
    )


def intersects(a: Column, a_edges: Column, b: Column, b_edges: Column) -> Column:
    """True when two geometries share at least one point, boundaries included.

    Either some boundary segments meet, or (with no crossing) one shape lies inside the
    other, which one vertex per part decides.
    """
    b_near = edges_in_box(b_edges, a.xmin, a.ymin, a.xmax, a.ymax)
    a_near = edges_in_box(a_edges, b.xmin, b.ymin, b.xmax, b.ymax)
    edge_hit = F.exists(a_near, lambda ea: F.exists(b_near, lambda eb: segments_intersect(ea, eb)))
    a_in_b = b.kind.isin(*AREAL_KINDS) & F.exists(
        a.parts, lambda p: point_in_edges(p[0][0][0], p[0][0][1], b_edges)
    )
    b_in_a = a.kind.isin(*AREAL_KINDS) & F.exists(
        b.parts, lambda p: point_in_edges(p[0][0][0], p[0][0][1], a_edges)
    )
    return edge_hit | a_in_b | b_in_a


def point_segment_distance(px: Column, py: Column, e: Column) -> Column:
    """Planar distance from a point to a closed segment (zero-length segments included)."""
    dx, dy = e.x2 - e.x1, e.y2 - e.y1
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0),
                                                         ((px - e.x1) * dx + (py - e.y1) * dy) / F.when(len2 > 0, len2))))

    def apart(t):
        return let(px - (e.x1 + t * dx), lambda x: let(py - (e.y1 + t * dy), lambda y: F.sqrt(x * x + y * y)))

    return let(F.coalesce(t, F.lit(0.0)), apart)


def distance_to_shape(px: Column, py: Column, geom: Column, edge_list: Column) -> Column:
    """Planar minimum distance from a point to a geometry; 0 inside or on a polygon."""
    nearest = F.array_min(F.transform(edge_list, lambda e: point_segment_distance(px, py, e)))
    inside = geom.kind.isin(*AREAL_KINDS) & point_in_edges(px, py, edge_list)
    return F.when(inside, F.lit(0.0)).otherwise(nearest)
