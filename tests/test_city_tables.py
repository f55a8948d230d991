"""Two-city tables and building matches against plain counting over their inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
from precinct.plans import cities


def test_merge_appends_both_cities_each_run(spark, small):
    table = "precinct_warehouse.merge_test"
    before = spark.table(table).count() if spark.catalog.tableExists(table) else 0
    rows = cities.merge_cities(spark, small, table)
    again = cities.merge_cities(spark, small, table)
    assert rows.columns == cities.MERGED_COLUMNS and rows.exceptAll(again).isEmpty()
    assert spark.table(table).count() - before == 2 * rows.count()
    assert {r[0] for r in rows.selectExpr("DIST_NUM IS NULL").distinct().collect()} == {True, False}


def test_top_lists_count_the_cleaned_rows(spark, small):
    rows = cities.cleaned_rows(spark, small).select("Primary_Type", "District", "Arrest").collect()

    def top(values, k):
        return [(i, v, n) for i, (v, n) in enumerate(sorted(Counter(values).items(), key=lambda x: (-x[1], x[0]))[:k], 1)]

    types = [r for r in rows if r.Primary_Type is not None]
    assert list(map(tuple, cities.top_crime_types(spark, small).collect())) == top([r.Primary_Type for r in types], 25)
    assert list(map(tuple, cities.top_arrest_types(spark, small).collect())) == top([r.Primary_Type for r in types if r.Arrest], 25)
    assert list(map(tuple, cities.top_districts(spark, small).collect())) == top([r.District for r in rows if r.District is not None], 45)
    known = defaultdict(list)
    for r in types:
        if r.Arrest is not None:
            known[r.Primary_Type].append(r.Arrest)
    want = sorted(((-sum(v) / len(v), t, len(v)) for t, v in known.items()))[:10]
    got = cities.top_arrest_rate_types(spark, small).collect()
    assert [(r.Primary_Type, r.rows) for r in got] == [(t, n) for _, t, n in want]
