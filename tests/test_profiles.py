from compare import assert_same, duck

from precinct.plans import profiles as P


def test_null_profile_matches_sql(spark, odd):
    assert_same(P.column_null_profile(spark, odd).collect(), duck(odd, P.COLUMN_NULL_PROFILE_SQL))


def test_missing_profile_matches_sql(spark, odd):
    assert_same(P.column_missing_profile(spark, odd).collect(), duck(odd, P.COLUMN_MISSING_PROFILE_SQL))


def test_cardinality_matches_sql(spark, medium):
    assert_same(P.column_cardinality(spark, medium).collect(), duck(medium, P.COLUMN_CARDINALITY_SQL))


def test_summary_matches_sql(spark, medium):
    assert_same(P.column_summary(spark, medium).collect(), duck(medium, P.COLUMN_SUMMARY_SQL))


def test_summary_schema_covers_every_column(spark, odd):
    df = P.column_summary(spark, odd)
    assert [c for c, _ in P.COMPLAINT_SCHEMA] == [f.name for f in P.complaints(spark, odd).schema.fields]
    assert df.count() == len(P.COMPLAINT_SCHEMA)


def test_csv_roundtrip_is_lossless(spark, odd, tmp_path):
    src = P.complaints(spark, odd)
    back = P.csv_roundtrip(src, str(tmp_path / "csv"))
    assert back.schema == src.schema
    def norm(rows):
        return sorted((tuple("" if v is None else v for v in r) for r in rows), key=repr)

    assert norm(back.collect()) == norm(src.collect())


def test_csv_roundtrip_keeps_awkward_text(spark, tmp_path):
    # Made-up values with separators, quotes, blanks and line breaks.
    rows = [(1, ' lead', 'trail ', 'a,b', 'say "hi"', '(null)', 'x\ny', 1.0000000000000002)]
    df = spark.createDataFrame(rows, "a bigint, b string, c string, d string, e string, f string, g string, h double")
    back = P.csv_roundtrip(df, str(tmp_path / "csv2"))
    assert [tuple(r) for r in back.collect()] == rows
