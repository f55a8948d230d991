import datetime as dt

from pyspark.sql import functions as F

from precinct.plans import cities as C


def test_clean_rules(spark):
    # Made-up merged rows covering the city, code and date rules.
    rows = [
        (1, "12/17/2021 12:05:00 AM", "031A", 5, 7, "A"),
        (2, "01/07/2024", None, 0, None, "B"),
        (3, "junk", " 0000 ", 3, 0, "C"),
        (4, None, "  ", None, 2, "D"),
        (5, "06/01/2022 12:30:00 PM", "1Z", 4, None, "E"),
    ]
    df = spark.createDataFrame(rows, "ID bigint, Date string, IUCR string, KY_CD int, DIST_NUM int, Description string")
    for c, t in [("Primary_Type", "string"), ("race", "string"), ("age", "string"), ("sex", "string"),
                 ("Arrest", "boolean"), ("Domestic", "boolean"), ("District", "int"), ("Latitude", "double"),
                 ("Longitude", "double")]:
        df = df.withColumn(c, F.lit(None).cast(t))
    got = {r.ID: r for r in C.clean(df).collect()}
    assert got[1].City == "Chicago" and got[1].crime_code == "031A"
    assert got[1].event_time == dt.datetime(2021, 12, 17, 0, 5) and got[1].weekday_name == "Friday" and got[1].weekday_num == 5
    assert got[2].City == "NYC" and got[2].KY_CD is None and got[2].crime_code is None
    assert got[2].event_time == dt.datetime(2024, 1, 7) and got[2].weekday_num == 7 and got[2].month_name == "January"
    assert got[3].City == "NYC" and got[3].crime_code == "3" and got[3].event_time is None and got[3].year is None
    assert got[4].City == "Chicago" and got[4].crime_code is None
    assert got[5].event_time == dt.datetime(2022, 6, 1, 12, 30) and got[5].crime_code == "1Z"


def test_radix_codes(spark, small):
    got = {r.iucr: r.iucr_int for r in C.iucr_radix_codes(spark, small).collect()}
    for code, value in got.items():
        if code is None or code == "" or any(ch not in "0123456789ABCDEFGHIJKLMNOPQRSTUVabcdefghijklmnopqrstuv" for ch in code):
            assert value is None
        else:
            assert value == int(code, 32)


def test_merge_keeps_both_sides(spark, small):
    from precinct.plans import incidents as I
    merged = C.merged_rows(spark, small)
    assert merged.columns == C.MERGED_COLUMNS
    n_nyc = I.arrests_in_districts(spark, small).count()
    n_chi = I.chicago_crimes_in_districts(spark, small).count()
    assert merged.count() == n_nyc + n_chi
    assert merged.where(F.col("DIST_NUM").isNotNull()).count() == n_chi


def test_fill_defaults_leaves_no_null(spark, small):
    df = C.conform_to_schema(C.merged_rows(spark, small), fill_defaults=True)
    assert df.select(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first().asDict() == {c: 0 for c in df.columns}


def test_top_k_ranks_and_ties(spark):
    # Made-up labels with a tie at the cut.
    df = spark.createDataFrame([(x,) for x in "aaabbbccd"] + [(None,)], "t string")
    got = [tuple(r) for r in C.top_k_by_count(df, "t", 3).collect()]
    assert got == [(1, "a", 3), (2, "b", 3), (3, "c", 2)]


def test_value_counts_render_text(spark):
    df = spark.createDataFrame([(True, 2021), (False, 2021), (None, None)], "Arrest boolean, year int")
    got = sorted(map(tuple, C.value_counts(df, ["Arrest", "year"]).collect()))
    assert got == [("Arrest", "false", 1), ("Arrest", "true", 1), ("year", "2021", 2)]


def test_radix_codes_refuse_any_blank(spark, tmp_path):
    # Made-up crime codes; only the first two are base-32 numbers.
    spark.createDataFrame([(c,) for c in ("0110", "1z", "1V", "0110\n", " 1", "")], "IUCR string").write.parquet(f"{tmp_path}/chicago_crimes.parquet")
    got = {r.iucr: r.iucr_int for r in C.iucr_radix_codes(spark, str(tmp_path)).collect()}
    assert got == {"0110": 1056, "1V": 63, "1z": None, "0110\n": None, " 1": None, "": None}
