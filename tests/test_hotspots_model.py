import math
import random

from precinct.plans import hotspots as H


def _brute_clusters(points, cell, times_mean):
    counts = {}
    for x, y in points:
        k = (math.floor(x / cell), math.floor(y / cell))
        counts[k] = counts.get(k, 0) + 1
    dense = {k for k, n in counts.items() if n >= times_mean * sum(counts.values()) / len(counts)}
    seen, comps = set(), []
    for k in dense:
        if k in seen:
            continue
        stack, comp = [k], set()
        while stack:
            c = stack.pop()
            if c in seen:
                continue
            seen.add(c)
            comp.add(c)
            stack += [(c[0] + dx, c[1] + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (c[0] + dx, c[1] + dy) in dense]
        comps.append(comp)
    return sorted((len(c), sum(counts[k] for k in c)) for c in comps)


def test_clusters_match_brute_force(spark):
    rnd = random.Random(3)
    # Made-up incident locations: three blobs, a long diagonal chain and noise.
    pts = [(rnd.gauss(cx, 0.004), rnd.gauss(cy, 0.004)) for cx, cy in ((0.1, 0.1), (0.3, 0.2), (0.5, 0.5)) for _ in range(300)]
    pts += [(0.7 + i * 0.004, 0.7 + i * 0.004) for i in range(40) for _ in range(5)]
    pts += [(rnd.random(), rnd.random()) for _ in range(300)]
    df = spark.createDataFrame(pts, "x double, y double")
    got = sorted((r.cell_count, r.incident_count) for r in H.clusters(df, "x", "y", 0.005, 1.5).collect())
    assert len(got) > 3 and got == _brute_clusters(pts, 0.005, 1.5)


def test_hotspots_do_not_depend_on_volume(spark, medium, tmp_path):
    for table in ("complaints", "nyc_districts"):
        rows = spark.read.parquet(f"{medium}/{table}.parquet")
        (rows.crossJoin(spark.range(10)).drop("id") if table == "complaints" else rows).write.parquet(f"{tmp_path}/{table}.parquet")
    once, tenfold = ({(r.cluster_id, r.cell_count): r.incident_count for r in H.hotspot_clusters(spark, base).collect()}
                     for base in (medium, str(tmp_path)))
    assert len(once) > 5 and tenfold == {k: 10 * n for k, n in once.items()}
