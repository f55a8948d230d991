"""Spatial joins as grid-cell equi-joins.

Spark has no spatial predicate join: a bare point-in-polygon condition plans as a
nested loop. Here each side is mapped to the cells of a uniform grid and the sides are
joined on the cell, which Spark runs as a broadcast or shuffled hash join; an exact
test then refines the candidates (filter and refine, after Patel and DeWitt, 1996).

* Points fall in exactly one cell, so point joins need no de-duplication. Each zone
  cell keeps only the zone edges that can matter inside that cell: edges in the cell's
  horizontal band that reach its left side or beyond (a ray cast to +x can cross only
  those), so a detailed polygon is not copied whole into every cell.
* Shapes of several cells are cut up in the same way, so that only edges that share a
  cell are compared. Such a pair may meet in many cells; its keys are made distinct
  before the shape's own columns come back.
* Zones far larger than most lie on coarser grids of their own, so one of them neither
  makes the cells of the others coarse nor fills a grid of fine ones.

The zone side is broadcast only when a statistics job over it proves its cell/edge
volume small; otherwise both sides shuffle on the cell key, and the zone cells are
replicated over a few salt values so a crowded cell is split over several tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.functions import geometry as G
from precinct.storage import write_checkpoint

BROADCAST_BYTES = 32 * 1024 * 1024
BROADCAST_ZONES = 200_000
DEFAULT_SALT = 8
TARGET_CELLS = 100_000
#: How much coarser each next grid is.
LEVEL_FACTOR = 4
#: The most cells a side that a zone spans on its own grid.
MOST_CELLS = 256
#: The most cells a side that a shape to be joined is cut into.
SHAPE_CELLS = 64
_CELL = ["_level", "_cx", "_cy"]
_EPS = 1e-9


def memory_bytes(rows: DataFrame, *edges: str) -> int:
    """About how much ``rows`` take in memory: 200 bytes each and 48 for each of their ``edges``."""
    return int(rows.agg(F.sum(F.lit(200) + F.lit(48) * sum(map(F.size, edges)))).first()[0] or 0)


def _cells_between(low: Column, high: Column, size: Column) -> Column:
    """Numbers of the cells from ``low`` to ``high``; none if they are the wrong way round."""
    first, last = F.floor(low / size), F.floor(high / size)
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))


def _size_at(cell_size: float, level: Column) -> Column:
    """Side of a cell on the grid of ``level``."""
    return F.lit(cell_size) * F.pow(F.lit(float(LEVEL_FACTOR)), level)


def _level_of(extent: Column, cell_size: float, most_cells: int) -> Column:
    """The finest grid on which ``extent`` spans no more than ``most_cells`` cells."""
    spans = F.log(extent / F.lit(most_cells * cell_size)) / F.lit(math.log(LEVEL_FACTOR))
    return F.greatest(F.lit(0), F.ceil(spans)).cast("int")


def _cut_by_cell(shapes: DataFrame, cell_size: float, extent: tuple[float, float, float, float]) -> DataFrame:
    """One row per shape and cell that it touches or covers, within ``extent``.

    ``shapes`` has ``_geom``, ``_edges`` and the ``_level`` of the grid to use. A cell that no
    edge touches (closed box) lies wholly inside or wholly outside a shape; its centre
    decides, outside cells are dropped and inside cells are flagged ``_interior``. Others
    have ``_here``, the edges touching them, and ``_cell_edges``, those that a ray cast to +x
    from inside the cell can cross. ``_starts`` are the first vertices of parts in the cell.
    Edges are cut by grid row first, then by cell, so no cell looks through a whole outline.
    """
    g, s = F.col("_geom"), _size_at(cell_size, F.col("_level"))
    left, low, right, high = map(F.lit, extent)
    pad = F.lit(_EPS) * F.greatest(s, F.lit(1.0))
    kept = [c for c in shapes.columns if c not in ("_geom", "_edges")]
    y0, y1 = F.col("_cy") * s, (F.col("_cy") + 1) * s
    rows = shapes.select(
        *kept, "_edges", g.kind.isin(*G.AREAL_KINDS).alias("_areal"), F.transform(g.parts, lambda p: p[0][0]).alias("_firsts"),
        _cells_between(F.greatest(g.xmin, left), F.least(g.xmax, right), s).alias("_xs"),
        F.explode(_cells_between(F.greatest(g.ymin, low), F.least(g.ymax, high), s)).alias("_cy"))
    in_row = F.filter("_edges", lambda e: (F.greatest(e.y1, e.y2) >= y0 - pad) & (F.least(e.y1, e.y2) <= y1 + pad))
    cells = (rows.select(*kept, "_areal", "_firsts", "_xs", "_cy", in_row.alias("_row"))
             .select(*kept, "_areal", "_firsts", "_cy", "_row", F.explode("_xs").alias("_cx")))

    x0, x1 = F.col("_cx") * s, (F.col("_cx") + 1) * s
    here = F.filter("_row", lambda e: G.segment_meets_box(e, x0 - pad, y0 - pad, x1 + pad, y1 + pad))
    covered = F.col("_areal") & G.point_in_edges(x0 + s / 2, y0 + s / 2, F.col("_row"))
    ahead = F.filter("_row", lambda e: F.greatest(e.x1, e.x2) >= x0 - pad)
    starts = F.filter("_firsts", lambda p: (F.floor(p[0] / s) == F.col("_cx")) & (F.floor(p[1] / s) == F.col("_cy")))
    cells = cells.withColumn("_here", here).withColumn("_interior", F.size("_here") == 0).where(~F.col("_interior") | covered)
    # No edge touches an interior cell, so its own list is the empty one.
    return cells.select(*kept, "_cx", "_cy", "_areal", "_interior", "_here", starts.alias("_starts"),
                        F.when(F.col("_interior"), F.col("_here")).otherwise(ahead).alias("_cell_edges"))


@dataclass
class ZoneGrid:
    """A zone table laid out on a grid, ready for point or shape joins."""

    zones: DataFrame          # zone columns plus ``_geom``, ``_edges`` and ``_level``
    cell_size: float
    zone_count: int
    salt: int = DEFAULT_SALT
    extent: tuple[float, float, float, float] = (-math.inf, -math.inf, math.inf, math.inf)
    levels: tuple[int, ...] = (0,)
    _cells: DataFrame | None = None
    _cell_bytes: int | None = None

    @property
    def cell_bytes(self) -> int:
        """Size of the materialised cell table in memory, from its rows and their edges."""
        if self._cell_bytes is None:
            self._cell_bytes = memory_bytes(self.cells(), "_cell_edges", "_here")
        return self._cell_bytes

    @property
    def broadcast(self) -> bool:
        """Broadcast the zone side only when its materialised cell table is proven small."""
        return self.zone_count <= BROADCAST_ZONES and self.cell_bytes <= BROADCAST_BYTES

    def cells(self) -> DataFrame:
        """The zones cut by grid cell, built once per grid and kept as a checkpoint."""
        if self._cells is None:
            self._cells = write_checkpoint(_cut_by_cell(self.zones, self.cell_size, self.extent).drop("_areal"), "zone_cells")
        return self._cells

    def point_cells(self) -> DataFrame:
        """The part of the cell table that points need."""
        return self.cells().drop("_here", "_starts")

    def at_levels(self, rows: DataFrame) -> DataFrame:
        """``rows`` once for every ``_level`` that has zones; most grids have a single one."""
        if len(self.levels) == 1:
            return rows.withColumn("_level", F.lit(self.levels[0]))
        return rows.withColumn("_level", F.explode(F.array(*map(F.lit, self.levels))))

    def with_cell(self, rows: DataFrame, x: Column, y: Column) -> DataFrame:
        """``rows`` with the cell of the point ``x, y`` on the grid of their ``_level``."""
        s = _size_at(self.cell_size, F.col("_level"))
        return rows.withColumns({"_cx": F.floor(x / s), "_cy": F.floor(y / s)})


def zone_grid(zones: DataFrame, geom: str, keep: list[str], cell_size: float | None = None,
              salt: int = DEFAULT_SALT) -> ZoneGrid:
    """Prepare areal zones (polygons, multi-polygons) for grid joins.

    One small statistics job over the zone table picks the cell size; the size of the
    materialised cell table then decides broadcasting. A zone of median extent
    spans ``k`` cells a side, with ``k`` up to 16 while the zones are few (fine cells make
    most cells interior, so most points need no exact test) and falling towards 1 as
    the zone count grows, so the cell table stays near ``TARGET_CELLS`` rows. A zone that
    would span more than ``MOST_CELLS`` cells a side lies on a coarser grid.
    """
    z = (
        zones.where(F.col(geom).isNotNull() & F.col(geom).kind.isin(*G.AREAL_KINDS))
        .select(*[F.col(c) for c in keep], F.col(geom).alias("_geom"))
        .withColumn("_edges", G.edges(F.col("_geom")))
    )
    ext = F.greatest(F.col("_geom.xmax") - F.col("_geom.xmin"), F.col("_geom.ymax") - F.col("_geom.ymin"))
    stats = z.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(ext, 0.5).alias("median_ext"),
        F.max(ext).alias("max_ext"),
        *(F.min(f"_geom.{c}").alias(c) for c in ("xmin", "ymin")), *(F.max(f"_geom.{c}").alias(c) for c in ("xmax", "ymax")),
    ).first()
    n = int(stats["n"] or 0)
    max_ext = float(stats["max_ext"] or 0.0)
    if cell_size is None:
        median_ext = float(stats["median_ext"] or 0.0)
        k = min(16.0, max(1.0, math.sqrt(TARGET_CELLS / max(n, 1))))
        cell_size = median_ext / k or max_ext / MOST_CELLS
        if not cell_size or not math.isfinite(cell_size):
            cell_size = 1e-3
    extent = tuple(stats[c] for c in ("xmin", "ymin", "xmax", "ymax")) if n else (0.0, 0.0, 0.0, 0.0)
    z = z.withColumn("_level", _level_of(ext, float(cell_size), MOST_CELLS))
    levels = (0,)
    if max_ext > MOST_CELLS * cell_size:
        levels = tuple(sorted(r[0] for r in z.select("_level").distinct().collect()))
    return ZoneGrid(zones=z, cell_size=float(cell_size), zone_count=n, salt=salt, extent=extent, levels=levels)


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str], salt: int, how: str = "inner") -> DataFrame:
    """Shuffled equi-join that spreads each key of ``left`` over ``salt`` tasks.

    Each left row takes a salt from a hash of its own values (deterministic, so a retried
    task sends every row where it went before) and the right side is copied once per
    salt value, so every left row still meets all of its partners.
    """
    hashable = [F.col(f"`{f.name}`") for f in left.schema.fields if not isinstance(f.dataType, T.MapType)]
    left = left.withColumn("_salt", F.pmod(F.xxhash64(*hashable), F.lit(salt)).cast("int"))
    right = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return left.join(right, keys + ["_salt"], how).drop("_salt")


def join_points_to_zones(points: DataFrame, grid: ZoneGrid, x: str, y: str) -> DataFrame:
    """Inner join of points to every zone containing them or having them on its boundary.

    Rows with a null coordinate are dropped; a point on a shared border or vertex pairs
    with each zone it touches; a point inside a hole pairs only with what fills it.
    Output: the point's columns followed by the zone's kept columns.
    """
    px, py = F.col(x), F.col(y)
    pts = points.where(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py))
    joined = _join_cells(grid.with_cell(grid.at_levels(pts), px, py), grid.point_cells(), grid)
    hit = F.when(F.col("_interior"), F.lit(True)).otherwise(G.point_in_edges(px, py, F.col("_cell_edges")))
    return joined.where(hit).drop(*_CELL, "_cell_edges", "_interior")


def _join_cells(rows: DataFrame, cells: DataFrame, grid: ZoneGrid, how: str = "inner", keys: list[str] = _CELL) -> DataFrame:
    if grid.broadcast:
        return rows.join(F.broadcast(cells), keys, how)
    return _salted_join(rows, cells, keys, grid.salt, how)


def zones_at_points(points: DataFrame, grid: ZoneGrid, x: str, y: str, out: str = "zones") -> DataFrame:
    """Every point with the array ``out`` of the zones that hold it or have it on their boundary.

    Each grid cell is one row with all its zones, so a point meets one row and no later
    shuffle is needed to bring its zones together. A point in no zone, or without
    coordinates, has an empty array.
    """
    cells = grid.point_cells()
    kept = [c for c in cells.columns if c not in (*_CELL, "_interior", "_cell_edges")]
    by_cell = cells.groupBy(*_CELL).agg(F.collect_list(F.struct(*kept, "_interior", "_cell_edges")).alias("_near"))
    holding = F.filter("_near", lambda z: z["_interior"] | G.point_in_edges(F.col(x), F.col(y), z["_cell_edges"]))
    zones = F.coalesce(F.transform(holding, lambda z: F.struct(*(z[c].alias(c) for c in kept))), F.array())
    found = points
    for i, level in enumerate(grid.levels):
        located = grid.with_cell(found.withColumn("_level", F.lit(level)), F.col(x), F.col(y))
        joined = _join_cells(located, by_cell, grid, "left")
        found = joined.withColumn(out, F.concat(out, zones) if i else zones).drop(*_CELL, "_near")
    return found


def join_shapes_to_zones(shapes: DataFrame, geom: str, grid: ZoneGrid, zone_key: list[str]) -> DataFrame:
    """Inner join of any geometries to every zone they share at least one point with.

    A shape whose bounding box lies in one grid cell (the usual case for buildings and
    landmarks against districts) meets exactly one cell row per zone: in an interior
    cell it matches outright, in a boundary cell only that cell's zone edges are
    tested. Larger shapes are cut by cell like the zones. ``zone_key`` must identify a zone
    uniquely. Output: the shape's columns followed by the zone's kept columns.
    """
    s = F.lit(grid.cell_size)
    g = F.col(geom)
    single = (F.floor(g.xmin / s) == F.floor(g.xmax / s)) & (F.floor(g.ymin / s) == F.floor(g.ymax / s))
    # Parsed once and kept, so both paths read the parsed shapes, and the numbers given to them stay.
    base = write_checkpoint(shapes.where(g.isNotNull()).withColumns({"_single": single, "_sid": F.monotonically_increasing_id()}),
                            "parsed_shapes")
    small = _small_shapes_to_zones(base.where("_single").drop("_single", "_sid"), geom, grid)
    large = _large_shapes_to_zones(base.where(~F.col("_single")).drop("_single"), geom, grid, zone_key)
    return small.unionByName(large)


def _small_shapes_to_zones(shapes: DataFrame, geom: str, grid: ZoneGrid) -> DataFrame:
    g = F.col(geom)
    sh = grid.with_cell(grid.at_levels(shapes.withColumn("_sedges", G.edges(g))), g.xmin, g.ymin)
    cand = _join_cells(sh, grid.cells().drop("_starts"), grid)
    edge_hit = F.exists("_sedges", lambda a: F.exists("_here", lambda b: G.segments_intersect(a, b)))
    shape_in_zone = F.exists(g.parts, lambda p: G.point_in_edges(p[0][0][0], p[0][0][1], F.col("_cell_edges")))
    zone_in_shape = g.kind.isin(*G.AREAL_KINDS) & F.exists("_here", lambda e: G.point_in_edges(e.x1, e.y1, F.col("_sedges")))
    hit = F.when(F.col("_interior"), F.lit(True)).otherwise(edge_hit | shape_in_zone | zone_in_shape)
    return cand.where(hit).drop(*_CELL, "_cell_edges", "_here", "_interior", "_sedges")


def _crossing(a: str, b: str, x0: Column, y0: Column, s: Column) -> Column:
    """Whether edges of ``a`` and ``b`` meet in the cell of side ``s`` at ``x0, y0``.

    Long lists are cut into 16 strips across and then along, so few edges are left to compare.
    """
    strips = F.sequence(F.lit(0), F.when(F.size(a) * F.size(b).cast("long") > 4096, 15).otherwise(0))
    width = s / F.size(strips)

    def cut(groups: Column, low: Column, start: str, end: str) -> Column:
        def strip(edges: Column, i: Column) -> Column:
            first = low + i * width - width * _EPS
            last = low + (i + 1) * width + width * _EPS
            return F.filter(edges, lambda e: (F.greatest(e[start], e[end]) >= first) & (F.least(e[start], e[end]) <= last))
        return F.flatten(F.transform(groups, lambda g: F.transform(
            strips, lambda i: F.struct(strip(g["a"], i).alias("a"), strip(g["b"], i).alias("b")))))

    whole = F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")))
    groups = cut(cut(whole, y0, "y1", "y2"), x0, "x1", "x2")
    return F.exists(groups, lambda g: F.exists(g["a"], lambda e: F.exists(g["b"], lambda f: G.segments_intersect(e, f))))


def _large_shapes_to_zones(shapes: DataFrame, geom: str, grid: ZoneGrid, zone_key: list[str]) -> DataFrame:
    """Shapes of several cells and the zones they meet.

    A shape is cut on a grid coarse enough for its size, and each of its cells meets the zones'
    cells within it. Shape and zone meet if, in some zone cell, one covers it where the other
    is, two of their edges cross, or a part of one starts inside the other.
    """
    g = F.col("_geom")
    left, low, right, high = map(F.lit, grid.extent)
    seen = F.greatest(F.least(g.xmax, right) - F.greatest(g.xmin, left), F.least(g.ymax, high) - F.greatest(g.ymin, low))
    outlines = (shapes.select("_sid", F.col(geom).alias("_geom")).withColumn("_edges", G.edges(g))
                .withColumn("_shape_level", _level_of(seen, grid.cell_size, SHAPE_CELLS)))
    levels = sorted(r[0] for r in outlines.select("_shape_level").distinct().collect()) or [0]
    shared = F.greatest("_level", "_shape_level")
    cut = _cut_by_cell(grid.at_levels(outlines).withColumns({"_zone_level": F.col("_level"), "_level": shared}), grid.cell_size, grid.extent)
    own = {c: f"_shape{c}" for c in ("_cx", "_cy", "_areal", "_interior", "_here", "_starts", "_cell_edges")}
    cut = cut.drop("_level").withColumnsRenamed(own | {"_zone_level": "_level"})
    cells = grid.cells().withColumn("_shape_level", F.explode(F.array(*map(F.lit, levels))))
    times = F.pow(F.lit(float(LEVEL_FACTOR)), shared - F.col("_level"))
    cells = cells.withColumns({"_shape_cx": F.floor(F.col("_cx") / times), "_shape_cy": F.floor(F.col("_cy") / times)})
    cand = _join_cells(cut, cells, grid, keys=["_level", "_shape_level", "_shape_cx", "_shape_cy"])

    s = _size_at(grid.cell_size, F.col("_level"))
    x0, y0, x1, y1 = F.col("_cx") * s, F.col("_cy") * s, (F.col("_cx") + 1) * s, (F.col("_cy") + 1) * s
    shape_in_cell = (F.exists("_shape_here", lambda e: G.segment_meets_box(e, x0, y0, x1, y1))
                     | (F.col("_shape_areal") & G.point_in_edges(x0 + s / 2, y0 + s / 2, F.col("_shape_cell_edges"))))
    starts_in_zone = F.exists("_shape_starts", lambda p: (F.floor(p[0] / s) == F.col("_cx")) & (F.floor(p[1] / s) == F.col("_cy"))
                              & G.point_in_edges(p[0], p[1], F.col("_cell_edges")))
    zone_starts_in = F.col("_shape_areal") & F.exists("_starts", lambda p: G.point_in_edges(p[0], p[1], F.col("_shape_cell_edges")))
    hit = (F.when(F.col("_shape_interior"), F.lit(True)).when(F.col("_interior"), shape_in_cell)
           .otherwise(starts_in_zone | zone_starts_in | _crossing("_shape_here", "_here", x0, y0, s)))
    met = cand.where(hit).drop(*_CELL, "_shape_level", *own, *own.values()).dropDuplicates(["_sid", *zone_key])
    return shapes.join(met, "_sid").drop("_sid")


def join_points_within_distance(points: DataFrame, shapes: DataFrame, geom: str, keep: list[str], x: str, y: str,
                                max_distance: float = 0.0, cell_size: float | None = None) -> DataFrame:
    """Pairs of points and shapes no farther apart than ``max_distance`` (planar), with ``distance``.

    At distance 0 this is the closed point-in-shape join above (interior cells need no
    test). Otherwise each shape's bounding box, grown by the distance, is laid out on
    the grid; each point meets its one cell, so a pair is found at most once, and the
    exact distance to the shape's edges decides. Neither side is broadcast unless the
    shapes' cell table is proven small; both sides may be large.
    """
    if max_distance <= 0:
        # One grid serves areal shapes of ordinary size; far larger ones would make its cells coarse for all.
        box = F.col(geom)
        extent = F.greatest(box.xmax - box.xmin, box.ymax - box.ymin)
        usual = float(shapes.agg(F.percentile_approx(extent, 0.5)).first()[0] or 0.0)
        areal = box.kind.isin(*G.AREAL_KINDS) & (extent <= 64 * usual)
        grid = zone_grid(shapes.where(areal), geom, keep, cell_size)
        inside = join_points_to_zones(points, grid, x, y).withColumn("distance", F.lit(0.0))
        others = shapes.where(F.col(geom).isNotNull() & ~areal)
        if others.limit(1).count() == 0:
            return inside
        return inside.unionByName(_points_near_shapes(points, others, geom, keep, x, y, 0.0, cell_size))
    return _points_near_shapes(points, shapes, geom, keep, x, y, float(max_distance), cell_size)


def _points_near_shapes(points: DataFrame, shapes: DataFrame, geom: str, keep: list[str], x: str, y: str,
                        d: float, cell_size: float | None) -> DataFrame:
    sh = (shapes.where(F.col(geom).isNotNull())
          .select(*[F.col(c) for c in keep], F.col(geom).alias("_geom"))
          .withColumn("_edges", G.edges(F.col("_geom"))))
    g = F.col("_geom")
    ext = F.greatest(g.xmax - g.xmin, g.ymax - g.ymin) + 2 * d
    if cell_size is None:
        cell_size = float(sh.agg(F.percentile_approx(ext, 0.5)).first()[0] or d) or 1e-3
    # Larger shapes lie on coarser grids, where each still touches four cells at most, so one
    # huge shape changes neither the cells of the others nor their number.
    level = F.greatest(F.lit(0), F.ceil(F.log(ext / F.lit(cell_size)) / F.lit(math.log(LEVEL_FACTOR)))).cast("int")
    sh = sh.withColumn("_level", F.when(ext > 0, level).otherwise(0))
    s = _size_at(cell_size, F.col("_level"))
    cells = (sh.select("*", F.explode(F.sequence(F.floor((g.xmin - d) / s), F.floor((g.xmax + d) / s))).alias("_cx"))
             .select("*", F.explode(F.sequence(F.floor((g.ymin - d) / s), F.floor((g.ymax + d) / s))).alias("_cy")))
    cells = write_checkpoint(cells, "distance_cells")
    levels = sorted(r[0] for r in cells.select("_level").distinct().collect())
    px, py = F.col(x), F.col(y)
    pts = (points.where(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py))
           .withColumn("_level", F.explode(F.array(*map(F.lit, levels)).cast("array<int>")))
           .withColumn("_cx", F.floor(px / s)).withColumn("_cy", F.floor(py / s)))
    if memory_bytes(cells, "_edges") <= BROADCAST_BYTES:
        cand = pts.join(F.broadcast(cells), _CELL)
    else:
        cand = _salted_join(pts, cells, _CELL, DEFAULT_SALT)
    near = cand.where((px >= g.xmin - d) & (px <= g.xmax + d) & (py >= g.ymin - d) & (py <= g.ymax + d))
    # A filter on a plain column would work the distance out once to compare it and again to return it.
    within = F.filter(F.array(G.distance_to_shape(px, py, g, F.col("_edges"))), lambda distance: distance <= d)
    return near.withColumn("distance", F.explode(within)).drop(*_CELL, "_geom", "_edges")
