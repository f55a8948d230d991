import math

import duckdb
import pytest
from pyspark.sql import functions as F


def _rank_ok(values, p, got):
    v = sorted(values)
    n = len(v)
    target = math.ceil(p * n)
    return any(v[k - 1] == got and abs(k - target) <= 0.01 * n for k in range(1, n + 1))


def test_share_map_adds_labels_of_one_name(spark):
    from precinct.plans import incidents as I
    labels = ["PETIT LARCENY", "ROBBERY", "petit larceny", "Petit  Larceny"]
    shares = [F.lit(v) for v in (0.5, 0.25, 0.125, 0.0625)]
    one = spark.range(1).select(I.share_map(labels, shares, I.share_column_name).alias("named"), I.share_map(labels, shares).alias("exact"),
                                I.share_map([], []).alias("none")).first()
    assert one.named == {"pct_petit_larceny": 0.625, "pct_robbery": 0.25, "pct_petit__larceny": 0.0625}
    assert one.exact == dict(zip(labels, (0.5, 0.25, 0.125, 0.0625))) and one.none == {}
