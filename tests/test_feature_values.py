"""Feature tables against plain counting over the pairs they are made of."""

from collections import defaultdict

import pytest

from precinct.plans import cities


def groups(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


def share(rows, column, value, weight=1.0):
    return pytest.approx(weight * sum(r[column] == value for r in rows) / len(rows))


def test_city_statistics(spark, small):
    rows = cities.cleaned_rows(spark, small).select(
        "City", "District", "year", "month_name", "Primary_Type", "Arrest", "Latitude").collect()
    months = groups(rows, "City", "District", "year", "month_name")
    got = cities.merged_district_month_counts(spark, small).collect()
    assert len(got) == len(months)
    for r in got:
        known = [x.Arrest for x in months[r.City, r.District, r.year, r.month_name]]
        assert (r.crimes, r.arrests) == (len(known), known.count(True))
        known = [a for a in known if a is not None]
        assert r.arrest_rate == (pytest.approx(sum(known) / len(known)) if known else None)

    types = groups([r for r in rows if r.Primary_Type is not None], "Primary_Type", "year", "month_name")
    got = cities.type_month_stats(spark, small).collect()
    assert len(got) == len(types)
    for r in got:
        own = types[r.Primary_Type, r.year, r.month_name]
        assert r.all_crimes == len(own) and r.lat_mean == pytest.approx(sum(x.Latitude for x in own) / len(own))
