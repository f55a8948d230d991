from collections import Counter

import pytest

from precinct.plans import cities, incidents, laundering, profiles


def _rows(df):
    return Counter(tuple(repr(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("query", [
    incidents.incidents_per_district_month, laundering.laundering_rows, cities.cleaned_rows,
    profiles.column_null_profile, cities.iucr_radix_codes,
])
def test_same_result_with_ansi_on_and_off(spark, odd, query):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = _rows(query(spark, odd))
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = _rows(query(spark, odd))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
