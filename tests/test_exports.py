import glob
import json
import os
import re

import duckdb

from brute_geometry import shape_from_wkt
from precinct.plans import cities
from precinct.sources.tables import scan_csv


def _kept_ids(base):
    con = duckdb.connect()
    out = {}
    for i, w in con.execute(f"SELECT id, geometry FROM '{base}/footprints.parquet'").fetchall():
        s = shape_from_wkt(w)
        if s and s[0] in ("POLYGON", "MULTIPOLYGON"):
            out[i] = sum(len(r) for p in s[1] for r in p)
    return out


AWKWARD = [' lead', 'trail ', 'say "hi", ok', 'two\nlines', "", None, '"', "a,b", "back\\slash"]


def test_cleaned_table_reads_back_from_its_export(spark, small, tmp_path):
    rows = cities.clean_merged(spark, small, path=f"{tmp_path}/cleaned")
    back = scan_csv(spark, f"{tmp_path}/cleaned", rows.schema)
    assert rows.count() > 100 and rows.exceptAll(back).isEmpty() and back.exceptAll(rows).isEmpty()
