"""The monthly panel against plain loops, and forecasts against repeating the month before."""

import random
from collections import Counter

from pyspark.sql import functions as F

from precinct.plans import incidents as I
from precinct.plans import panel as P


def plain_panel(complaints, arrests):
    """Panel rows from lists of (district, year, month), one for each incident."""
    n, a = Counter(complaints), Counter(arrests)
    span = [y * 12 + m for _, y, m in n]
    out = {}
    for d, y in {(d, y) for d, y, _ in n}:
        if sum((d, y, m) in n for m in range(1, 13)) <= 4:
            continue
        for m in range(1, 13):
            if min(span) <= y * 12 + m <= max(span):
                back = [((y * 12 + m - 1 - k) // 12, (y * 12 + m - 1 - k) % 12 + 1) for k in range(13)]
                past = [n[(d, *b)] for b in back]
                out[d, y, m] = (past[0], past[1], past[12], sum(past[1:]) / 12, a[(d, *back[1])])
    return out


def test_panel_of_months_with_gaps(spark):
    rng = random.Random(6)
    # Made-up incidents: a steady district, one with gaps, one with a year that isn't covered and one with a single month.
    complaints = [(1, y, m) for y in (2021, 2022, 2023) for m in range(1, 13) for _ in range(rng.randrange(1, 9))]
    complaints += [(2, y, m) for y in (2021, 2023) for m in (2, 3, 5, 8, 12) for _ in range(3)] + [(2, 2022, 12)] * 7 + [(3, 2024, 2)]
    arrests = [(d, y, m) for d in (1, 2, 9) for y in (2020, 2021, 2022) for m in (1, 4, 12) for _ in range(d)]

    def counts(rows, name):
        table = spark.createDataFrame(rows + [(1, None, 3), (1, 2022, None)], "District int, y int, m int")
        return P.monthly_counts(table, "y", "m", name)

    c = counts(complaints, "complaints")
    rows = P.with_history(P.covered_months(c), c, counts(arrests, "arrests")).collect()
    got = {(r.District, r.month // 12, r.month % 12 + 1): (r.complaints, *(r[h] for h in P.HISTORY)) for r in rows}
    assert got == plain_panel(complaints, arrests) and len(got) == len(rows) == 36 + 24


def test_panel_of_the_tables(spark, small):
    pairs = [tuple(r) for r in I.complaint_pairs(spark, small).select("District", "CRIME_YEAR", "CRIME_MONTH").dropna().collect()]
    arrests = [tuple(r) for r in I.arrest_pairs(spark, small).select("District", "ARREST_YEAR", "ARREST_MONTH").dropna().collect()]
    rows = P.district_month_panel(spark, small).collect()
    want = plain_panel(pairs, arrests)
    assert {(r.District, r.CRIME_YEAR, r.CRIME_MONTH): (r.complaints, *(r[h] for h in P.HISTORY)) for r in rows} == want
    cameras = {r.District: r.cameras_in_district for r in I.camera_counts_by_district(spark, small).collect()}
    assert len(rows) == len(want) and all(r.cameras_in_district == cameras.get(r.District) for r in rows)


def test_forecasts_beat_the_month_before(spark, data_root):
    rows = P.district_crime_forecast(spark, f"{data_root}/sf0.1").collect()
    panel = {(r.District, r.CRIME_YEAR, r.CRIME_MONTH): r for r in P.district_month_panel(spark, f"{data_root}/sf0.1").collect()}
    last = max((y, m) for _, y, m in panel)
    known = [r for r in rows if r.complaints is not None]
    recent = {k for k, r in panel.items() if 0 <= (last[0] - k[1]) * 12 + last[1] - k[2] < 12}
    assert {(r.District, r.CRIME_YEAR, r.CRIME_MONTH) for r in known} == recent
    assert {r.District for r in rows if r.complaints is None} == {d for d, _, _ in panel}
    plain = [panel[r.District, r.CRIME_YEAR, r.CRIME_MONTH].complaints_prev_month for r in known]
    own, repeated = (sum((r.complaints - f) ** 2 for r, f in zip(known, fs)) for fs in ([r.forecast for r in known], plain))
    assert own < 0.8 * repeated and all(0 <= r.forecast < 1e9 for r in rows)


def test_later_months_do_not_inform_a_forecast(spark):
    rows = [(1, m, m % 7 + 3, *(float((m * k) % 5 + 1) for k in (1, 2, 3, 4))) for m in range(100, 130)]
    table = spark.createDataFrame(rows, "District int, month int, complaints long, " + ", ".join(f"{h} double" for h in P.HISTORY))
    whole = P.forecast_weights(table, 110, 129)
    cut = P.forecast_weights(table.where(F.col("month") < 120), 110, 120)
    assert all((whole[m] == cut[m]).all() for m in cut)
