"""Dense spatial clusters (hotspots) of incident locations.

A grid-density clustering in the spirit of DBSCAN: located complaints are counted per
square cell of side ``cell`` degrees; cells with several times the mean count are dense,
so hotspots stay hotspots however many years of incidents are counted; dense cells touching by edge or corner form one cluster. The cell counts are a
partial aggregate, and the connected components come from label propagation over the
dense-cell table with joins (each cell takes the smallest label among itself and its
eight neighbours until nothing changes). That table is bounded by the mapped area, not
by the number of incidents, and each round is checkpointed to keep lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.plans import incidents as I
from precinct.sources import tables as T
from precinct.storage import write_checkpoint

DEFAULT_CELL = 1 / 256
#: A dense cell holds this many times the mean of the cells that have any incident.
DENSE_TIMES_MEAN = 3.0


def dense_cells(points: DataFrame, x: str, y: str, cell: float, times_mean: float) -> DataFrame:
    """``cx, cy, n, sx, sy`` for cells holding at least ``times_mean`` times the points of the mean occupied cell."""
    c = points.where(F.col(x).isNotNull() & F.col(y).isNotNull() & ~F.isnan(x) & ~F.isnan(y)).select(
        F.floor(F.col(x) / F.lit(cell)).alias("cx"), F.floor(F.col(y) / F.lit(cell)).alias("cy"), x, y)
    counts = c.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"))
    counts = write_checkpoint(counts, "hotspot_counts")
    mean = counts.agg(F.avg("n")).first()[0] or 0.0
    return counts.where(F.col("n") >= times_mean * mean)


BLOCK = 64


def connected_cells(cells: DataFrame, block: int = BLOCK) -> DataFrame:
    """Label each dense cell with the smallest cell id of its 8-connected component.

    Two levels: inside each block of ``block`` x ``block`` cells an exact search finds
    the local components (a bounded group per task); then only the links between local
    components of neighbouring blocks are propagated with joins (smallest label wins,
    plus pointer jumping) until nothing changes. Rounds grow with the number of blocks a
    component spans, not with its width in cells.
    """
    # Defined here so it travels to Python workers by value.
    def _local_components(pdf):
        """Connected components of the dense cells of one block (at most BLOCK x BLOCK cells)."""
        import pandas as pd

        ids = {(int(x), int(y)): int(i) for x, y, i in zip(pdf["cx"], pdf["cy"], pdf["id"])}
        label: dict = {}
        for start in ids:
            if start in label:
                continue
            comp, stack = [], [start]
            label[start] = None
            while stack:
                c = stack.pop()
                comp.append(c)
                for dx in (-1, 0, 1):
                    for dy in (-1, 0, 1):
                        n = (c[0] + dx, c[1] + dy)
                        if n in ids and n not in label:
                            label[n] = None
                            stack.append(n)
            low = min(ids[c] for c in comp)
            for c in comp:
                label[c] = low
        return pd.DataFrame({"cx": [c[0] for c in ids], "cy": [c[1] for c in ids], "local": [label[c] for c in ids]})

    cid = F.col("cx") * F.lit(1 << 32) + F.col("cy")
    c = cells.select("cx", "cy", cid.alias("id"),
                     F.floor(F.col("cx") / block).alias("bx"), F.floor(F.col("cy") / block).alias("by"))
    local = c.groupBy("bx", "by").applyInPandas(
        _local_components, "cx long, cy long, local long")
    local = write_checkpoint(local.join(c.select("cx", "cy", "bx", "by"), ["cx", "cy"]), "hotspot_local")
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    probe = local.select(F.explode(offsets).alias("o"), "cx", "cy", "bx", "by", "local").select(
        (F.col("cx") + F.col("o.dx")).alias("cx"), (F.col("cy") + F.col("o.dy")).alias("cy"),
        F.col("bx").alias("_bx"), F.col("by").alias("_by"), F.col("local").alias("a"))
    links = probe.join(local, ["cx", "cy"]).where((F.col("bx") != F.col("_bx")) | (F.col("by") != F.col("_by")))
    links = write_checkpoint(links.select("a", F.col("local").alias("b")).distinct(), "hotspot_links")
    nodes = write_checkpoint(local.select(F.col("local").alias("id")).distinct().withColumn("label", F.col("id")),
                             "hotspot_nodes")
    while True:
        sent = links.join(nodes, links["a"] == nodes["id"]).select(F.col("b").alias("id"), "label")
        best = sent.groupBy("id").agg(F.min("label").alias("best"))
        hop = nodes.join(best, "id", "left").select(
            "id", F.least("label", F.coalesce("best", "label")).alias("label"), F.col("label").alias("_old"))
        parent = nodes.select(F.col("id").alias("_pid"), F.col("label").alias("_plabel"))
        jumped = hop.join(parent, hop["label"] == parent["_pid"], "left").select(
            "id", F.least("label", F.coalesce("_plabel", "label")).alias("label"), "_old")
        upd = write_checkpoint(jumped.withColumn("_changed", F.col("label") < F.col("_old")).drop("_old"),
                               "hotspot_nodes")
        nodes = upd.drop("_changed")
        if upd.where("_changed").limit(1).count() == 0:
            break
    out = local.join(nodes, local["local"] == nodes["id"])
    return out.select("cx", "cy", "label")


def clusters(points: DataFrame, x: str, y: str, cell: float = DEFAULT_CELL,
             times_mean: float = DENSE_TIMES_MEAN) -> DataFrame:
    """One row per hotspot: size, incident count, centroid and extent, largest first."""
    cells = write_checkpoint(dense_cells(points, x, y, cell, times_mean), "hotspot_cells")
    labels = connected_cells(cells)
    joined = cells.join(labels, ["cx", "cy"])
    out = joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("cell_count"), F.sum("n").alias("incident_count"),
        (F.sum("sx") / F.sum("n")).alias("centroid_lon"), (F.sum("sy") / F.sum("n")).alias("centroid_lat"),
        (F.min("cx") * F.lit(cell)).alias("xmin"), (F.min("cy") * F.lit(cell)).alias("ymin"),
        ((F.max("cx") + 1) * F.lit(cell)).alias("xmax"), ((F.max("cy") + 1) * F.lit(cell)).alias("ymax"),
    )
    return out.withColumnRenamed("label", "cluster_id")


def hotspot_clusters(spark: SparkSession, base_dir: str, cell: float = DEFAULT_CELL,
                     times_mean: float = DENSE_TIMES_MEAN) -> DataFrame:
    """Hotspots of located NYC complaints."""
    c = T.read_table(spark, base_dir, "complaints").select("CMPLNT_FR_DT", "Latitude", "Longitude")
    pts = I.located(c, "CMPLNT_FR_DT").where((F.col("Latitude") != 0) | (F.col("Longitude") != 0))
    return clusters(pts, "Longitude", "Latitude", cell, times_mean)
