"""The nearest place to every point, however far it is.

A distance join needs a limit and a cross join is out of the question. Here the places lie in
a tree of boxes, four a side within each larger one, and the points in tiles that are small
where places are many. All tiles go down the tree together: at each level a tile keeps the
boxes that may hold the nearest place of one of its points, that is, those no farther away at
their near side than some other box is at its far side (branch and bound, after Roussopoulos,
Kelley and Vincent, 1995). Each point is then measured against the few places left to its tile.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from precinct.storage import write_checkpoint

#: Most levels of the tree; the lowest boxes are then 1/262,144 of the places' extent wide.
DEPTH = 9
ACROSS = 4 ** DEPTH
#: Boxes with more places than this are divided.
CROWD = 8
#: Most boxes of a level to broadcast, about 100 bytes each.
BROADCAST_BOXES = 200_000
#: Most tiles to broadcast with their places, about 1 KB each.
BROADCAST_TILES = 20_000
_BOX = ["xmin", "ymin", "xmax", "ymax"]


def _step(value: Column, low: float | None, side: float | None, across: Column | int) -> Column:
    """Number of the tile that holds ``value``, with ``across`` tiles in ``side``."""
    return F.floor((value - F.lit(low or 0.0)) / F.lit(side or 1.0) * across)


def _node(sx: Column, sy: Column, level: Column) -> Column:
    """The box of ``level`` around the lowest tile ``sx, sy``."""
    times = F.pow(F.lit(4.0), F.lit(DEPTH) - level)
    return F.floor(sx / times) * ACROSS + F.floor(sy / times)


@dataclass
class BoxTree:
    """Boxes of places by ``level``, with ``node``, ``parent`` and the number ``n`` of places; the places are the last level."""

    boxes: DataFrame
    sizes: dict[int, int]
    corner: tuple[float | None, float | None]
    side: float | None

    @property
    def last(self) -> int:
        return max(self.sizes, default=1)

    def at(self, level: int, *columns: str, where: str = "true") -> DataFrame:
        """The boxes of ``level``, to be broadcast if they are few."""
        found = self.boxes.where((F.col("level") == level) & F.expr(where)).select(*columns)
        return F.broadcast(found) if self.sizes.get(level, 0) <= BROADCAST_BOXES else found


def _box_tree(places: DataFrame, x: str, y: str) -> BoxTree:
    """The tree of ``places``, as deep as it takes to have no more than ``CROWD`` of them in a lowest box."""
    spots = places.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        "x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)").distinct()
    low_x, low_y, side = spots.agg(F.min("x"), F.min("y"), F.greatest(F.max("x") - F.min("x"), F.max("y") - F.min("y"))).first()
    spots = write_checkpoint(spots.select("x", "y", *(F.least(_step(F.col(c), low, side, ACROSS), F.lit(ACROSS - 1)).alias(f"s{c}")
                                                      for c, low in (("x", low_x), ("y", low_y)))), "places")

    def node(level: Column) -> Column:
        return _node(F.col("sx"), F.col("sy"), level)

    level = F.col("level")
    boxes = write_checkpoint(
        spots.select("*", F.explode(F.sequence(F.lit(1), F.lit(DEPTH))).alias("level"))
        .groupBy("level", node(level).alias("node"), node(level - 1).alias("parent"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("x").alias("xmin"), F.min("y").alias("ymin"), F.max("x").alias("xmax"), F.max("y").alias("ymax")),
        "place_boxes")
    depth = min(DEPTH, 1 + (boxes.where(F.col("n") > CROWD).agg(F.max("level")).first()[0] or 0))
    leaves = spots.select(F.lit(depth + 1).alias("level"), F.lit(0).cast("long").alias("node"), node(F.lit(depth)).alias("parent"),
                          F.lit(1).cast("long").alias("n"), F.col("x").alias("xmin"), F.col("y").alias("ymin"), F.col("x").alias("xmax"), F.col("y").alias("ymax"))
    tree = boxes.where(level <= depth).unionByName(leaves)
    return BoxTree(tree, {r[0]: r[1] for r in tree.groupBy("level").count().collect()}, (low_x, low_y), side)


def _tiled(spots: DataFrame, tree: BoxTree, x: str, y: str) -> DataFrame:
    """``spots`` with the tile each lies in, the smaller the more places are around."""
    values = {"sx": (F.col(x), tree.corner[0]), "sy": (F.col(y), tree.corner[1])}
    spots = spots.withColumns({c: F.greatest(F.lit(0), F.least(_step(v, low, tree.side, ACROSS), F.lit(ACROSS - 1)))
                               for c, (v, low) in values.items()}).withColumn("tile_level", F.lit(1))
    for level in range(1, tree.last - 1):
        crowded = tree.at(level, "node", where=f"n > {CROWD}")
        spots = spots.withColumn("node", _node(F.col("sx"), F.col("sy"), F.lit(level))).join(
            crowded.withColumn("crowded", F.lit(True)), "node", "left")
        spots = spots.withColumn("tile_level", F.when(F.col("crowded"), level + 1).otherwise(F.col("tile_level"))).drop("node", "crowded")
    across = F.pow(F.lit(4.0), F.col("tile_level"))
    tiles = {f"tile_{c}": _step(v, low, tree.side, across) for c, (v, low) in values.items()}
    return write_checkpoint(spots.select(x, y, "tile_level", *(v.alias(c) for c, v in tiles.items())), "tiled_points")


def nearest_places(points: DataFrame, places: DataFrame, x: str, y: str) -> DataFrame:
    """Each distinct point ``x, y`` with the planar ``distance`` to its nearest place and that place's ``near_x, near_y``.

    Both tables have the columns ``x`` and ``y``. Of places equally near, the one with the smallest
    coordinates is named. Points without coordinates are left out, and so are all if there is no place.
    """
    tree = _box_tree(places, x, y)
    px, py, zero = F.col(x), F.col(y), F.lit(0.0)
    spots = _tiled(points.where(px.isNotNull() & py.isNotNull() & ~F.isnan(px) & ~F.isnan(py)).select(x, y).distinct(), tree, x, y)
    tile, extent = ["tile_level", "tile_sx", "tile_sy"], ["west", "south", "east", "north"]
    found = (spots.groupBy(*tile).agg(F.min(x).alias("west"), F.min(y).alias("south"), F.max(x).alias("east"), F.max(y).alias("north"))
             .withColumn("kept", F.array(F.lit(0).cast("long"))))
    near_x = F.greatest(F.col("xmin") - F.col("east"), F.col("west") - F.col("xmax"), zero)
    near_y = F.greatest(F.col("ymin") - F.col("north"), F.col("south") - F.col("ymax"), zero)
    far_x = F.greatest(F.col("east") - F.col("xmin"), F.col("xmax") - F.col("west"))
    far_y = F.greatest(F.col("north") - F.col("ymin"), F.col("ymax") - F.col("south"))
    for level in range(1, tree.last + 1):
        held = ["xmin", "ymin"] if level == tree.last else ["node"]
        met = found.select(*tile, *extent, F.explode("kept").alias("parent")).join(tree.at(level, "parent", "node", *_BOX), "parent")
        bounds = met.groupBy(*tile, *extent).agg(
            F.min(far_x * far_x + far_y * far_y).alias("within"),
            F.collect_list(F.struct((near_x * near_x + near_y * near_y).alias("d"), F.struct(*held).alias("held"))).alias("met"))
        kept = F.filter("met", lambda b: b["d"] <= F.col("within"))["held"]
        found = bounds.select(*tile, *extent, (kept if level == tree.last else kept["node"]).alias("kept"))
    found = write_checkpoint(found.select(*tile, "kept"), "places_by_tile")

    def measured(place: Column) -> Column:
        dx, dy = px - place["xmin"], py - place["ymin"]
        return F.struct((dx * dx + dy * dy).alias("d"), place["xmin"].alias("x"), place["ymin"].alias("y"))

    best = spots.join(F.broadcast(found) if found.count() <= BROADCAST_TILES else found, tile).select(
        x, y, F.array_min(F.transform("kept", measured)).alias("best"))
    return best.select(x, y, F.sqrt("best.d").alias("distance"), F.col("best.x").alias("near_x"), F.col("best.y").alias("near_y"))
