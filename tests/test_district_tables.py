import duckdb
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from precinct.plans import incidents as I


def _duck_over(spark, frames: dict, sql: str, tmp_path):
    con = duckdb.connect()
    for name, df in frames.items():
        path = str(tmp_path / name)
        df.write.mode("overwrite").parquet(path)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/*.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module")
def pairs(spark, data_root):
    return I.complaints_in_districts(spark, f"{data_root}/sf0.01")


@pytest.mark.parametrize("query,sql", [
    (I.incidents_per_district_month, I.INCIDENTS_PER_DISTRICT_MONTH_SQL),
    (I.offence_class_shares, I.OFFENCE_CLASS_SHARES_SQL),
    (I.top_offence_shares, I.TOP_OFFENCE_SHARES_SQL),
    (I.period_coverage, I.PERIOD_COVERAGE_SQL),
])
def test_complaint_tables_match_sql(spark, medium, pairs, query, sql, tmp_path):
    want = _duck_over(spark, {"complaint_pairs": pairs}, sql, tmp_path)
    assert_same(query(spark, medium).collect(), want)


def test_odd_complaint_tables(spark, odd, tmp_path):
    p = I.complaints_in_districts(spark, odd)
    for query, sql in [(I.incidents_per_district_month, I.INCIDENTS_PER_DISTRICT_MONTH_SQL),
                       (I.top_offence_shares, I.TOP_OFFENCE_SHARES_SQL)]:
        assert_same(query(spark, odd).collect(), _duck_over(spark, {"complaint_pairs": p}, sql, tmp_path))


def test_arrest_totals_match_sql(spark, medium, tmp_path):
    ap = I.arrests_in_districts(spark, medium)
    want = _duck_over(spark, {"arrest_pairs": ap}, I.OFFENCE_COUNTS_WITH_TOTALS_SQL, tmp_path)
    assert_same(I.offence_counts_with_totals(spark, medium).collect(), want)


def test_dominant_age_group_is_a_mode(spark, medium):
    ap = I.arrests_in_districts(spark, medium).collect()
    counts = {}
    for r in ap:
        counts.setdefault(r.District, {}).setdefault(r.AGE_GROUP, 0)
        counts[r.District][r.AGE_GROUP] += 1
    got = I.dominant_age_group(spark, medium).collect()
    assert len(got) == len(counts)
    for r in got:
        best = max(counts[r.District].values())
        assert r.dominant_count == best and counts[r.District][r.dominant_age_group_in_district] == best


def test_camera_tables(spark, medium, tmp_path):
    dens = I.camera_density(spark, medium)
    want = _duck_over(spark, {"camera_pairs": dens.select("Latitude", "Longitude", "District")},
                      I.CAMERA_COUNTS_BY_DISTRICT_SQL, tmp_path)
    assert_same(I.camera_counts_by_district(spark, medium).collect(), want)
    per = {}
    for r in dens.collect():
        per.setdefault(r.District, set()).add(r.cameras_in_district)
    assert all(len(v) == 1 for v in per.values())


def test_coverage_is_consistent(spark, medium, pairs):
    row = I.join_coverage_check(spark, medium).first()
    assert row.matched_pairs == pairs.count()
    assert row.located_rows == row.matched_rows + row.unmatched_rows
    assert row.distinct_districts == pairs.select("District").distinct().count()


def test_approx_distinct_within_error(spark, medium, pairs):
    exact = {r.District: r.n for r in pairs.groupBy("District").agg(F.count_distinct("OFNS_DESC").alias("n")).collect()}
    for r in I.approx_distinct_offences(spark, medium).collect():
        assert abs(r.approx_offence_labels - exact[r.District]) <= 0.15 * exact[r.District]
