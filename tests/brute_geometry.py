"""Slow, obviously-correct geometry used as an independent oracle in tests.

Coordinates are turned into exact fractions, so boundary cases are decided exactly.
"""

from __future__ import annotations

import json
import re
from fractions import Fraction


def _frac(v) -> Fraction:
    return Fraction(str(v)) if not isinstance(v, float) else Fraction(v)


def rings_from_geojson(gtype: str, coords: str) -> list[list[list[tuple]]]:
    data = json.loads(coords)
    polys = [data] if gtype.lower() == "polygon" else data
    return [[[(_frac(x), _frac(y)) for x, y in ring] for ring in poly] for poly in polys]


_NUM = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?"


def rings_from_wkt(text: str):
    """Polygons of a POLYGON or MULTIPOLYGON WKT as exact rings, or None."""
    if text is None:
        return None
    t = text.strip()
    m = re.match(r"^([A-Za-z]+)\s*(\(.*\))\s*$", t, re.S)
    if not m:
        return None
    kind = m.group(1).upper()
    body = re.sub(rf"({_NUM})\s+({_NUM})", r"[\1,\2]", m.group(2).replace("(", "[").replace(")", "]"))
    try:
        data = json.loads(body)
    except ValueError:
        return None
    if kind == "POLYGON":
        data = [data]
    elif kind != "MULTIPOLYGON":
        return None
    return [[[(_frac(x), _frac(y)) for x, y in ring] for ring in poly] for poly in data]


def _on_segment(p, a, b) -> bool:
    (px, py), (ax, ay), (bx, by) = p, a, b
    cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by)


def point_in_polygons(p, polys) -> bool:
    """Closed test: inside a shell and outside its holes, or on any boundary."""
    px, py = p
    for poly in polys:
        for ring in poly:
            n = len(ring)
            for i in range(n):
                if _on_segment(p, ring[i], ring[(i + 1) % n]):
                    return True
    for poly in polys:
        inside = False
        for ring in poly:
            n = len(ring)
            for i in range(n):
                (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
                if (y1 > py) != (y2 > py):
                    xint = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                    if px < xint:
                        inside = not inside
        if inside:
            return True
    return False


def shape_from_wkt(text: str):
    """(kind, parts) with exact vertices for any 2-D WKT accepted by the library, or None."""
    if text is None:
        return None
    t = text.strip()
    m = re.match(r"^([A-Za-z]+)\s*(\(.*\))\s*$", t, re.S)
    if not m:
        return None
    kind = m.group(1).upper()
    body = re.sub(rf"({_NUM})\s+({_NUM})", r"[\1,\2]", m.group(2).replace("(", "[").replace(")", "]"))
    try:
        data = json.loads(body)
    except ValueError:
        return None
    def conv(ring):
        return [(_frac(x), _frac(y)) for x, y in ring]

    if kind == "POINT":
        return kind, [[conv(data)]]
    if kind == "POLYGON":
        return kind, [[conv(r) for r in data]]
    if kind == "MULTIPOLYGON":
        return kind, [[conv(r) for r in p] for p in data]
    if kind == "LINESTRING":
        return kind, [[conv(data)]]
    return None


def _segments(kind, parts):
    for p in parts:
        for ring in p:
            n = len(ring)
            if kind in ("POLYGON", "MULTIPOLYGON"):
                for i in range(n):
                    yield ring[i], ring[(i + 1) % n]
            elif n == 1:
                yield ring[0], ring[0]
            else:
                for i in range(n - 1):
                    yield ring[i], ring[i + 1]


def _orient(a, b, c):
    v = (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])
    return (v > 0) - (v < 0)


def _seg_hit(a1, a2, b1, b2) -> bool:
    if max(a1[0], a2[0]) < min(b1[0], b2[0]) or max(b1[0], b2[0]) < min(a1[0], a2[0]):
        return False
    if max(a1[1], a2[1]) < min(b1[1], b2[1]) or max(b1[1], b2[1]) < min(a1[1], a2[1]):
        return False
    return _orient(a1, a2, b1) * _orient(a1, a2, b2) <= 0 and _orient(b1, b2, a1) * _orient(b1, b2, a2) <= 0


def shapes_intersect(a, b) -> bool:
    """Closed intersection of a shape (kind, parts) with polygons ``b`` (list of polygons)."""
    kind, parts = a
    b_shape = ("MULTIPOLYGON", b)
    for s1 in _segments(kind, parts):
        for s2 in _segments(*b_shape):
            if _seg_hit(*s1, *s2):
                return True
    if any(point_in_polygons(p[0][0], b) for p in parts):
        return True
    if kind in ("POLYGON", "MULTIPOLYGON"):
        return any(point_in_polygons(p[0][0], parts) for p in b)
    return False
