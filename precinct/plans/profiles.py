"""Profiles of the NYC complaint table and a CSV round trip of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.operators import ordered, profile
from precinct.sources import tables as TB
from precinct.sources.tables import CSV_OPTIONS, CSV_READ_OPTIONS
from precinct.storage import output_path


def complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The NYC complaint table of ``base_dir``."""
    return TB.read_table(spark, base_dir, "complaints")


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls (and NaN) per column, their total and the row count, in one pass."""
    return profile.profile_nulls(complaints(spark, base_dir), with_total=True)


def column_missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns with missing values, blank text counting as missing."""
    return profile.profile_missing(complaints(spark, base_dir))


def column_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct non-null values per column."""
    return profile.profile_cardinality(complaints(spark, base_dir))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def summarize(df: DataFrame, name: str = "summary") -> DataFrame:
    """Describe every column: counts and moments for numbers, exact interpolated
    quartiles, and distinct count plus commonest value for text.

    Moments come from one wide aggregate; quartiles from the distributed exact
    quantile operator; the commonest text value from two partial aggregates (largest
    count per column, then the smallest value with that count).
    """
    fields = df.schema.fields
    num = [f for f in fields if profile.is_numeric(f)]
    txt = [f for f in fields if not profile.is_numeric(f)]
    present = {f.name: ~profile.is_missing_value(f) for f in fields}
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(_q(f.name))
        aggs.append(F.count_if(present[f.name]).alias(f"_nn{i}"))
        if f in num:
            v = F.when(present[f.name], c.cast("double"))
            aggs += [F.avg(v).alias(f"_mean{i}"), F.stddev_samp(v).alias(f"_std{i}"),
                     F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    wide = df.agg(*aggs)
    pieces = []
    for i, f in enumerate(fields):
        lit = "'" + f.name.replace("'", "\\'") + "'"
        dtype = "'" + f.dataType.simpleString() + "'"
        if f in num:
            pieces.append(f"{lit}, {dtype}, _nn{i}, _mean{i}, _std{i}, _min{i}, _max{i}")
        else:
            pieces.append(f"{lit}, {dtype}, _nn{i}, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), "
                          f"CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)")
    base = wide.select(F.expr(
        f"stack({len(fields)}, {', '.join(pieces)}) as (column_name, data_type, non_null, mean, std, min, max)"))

    if num:
        stack = ", ".join(f"'{f.name}', CAST({_q(f.name)} AS DOUBLE)" for f in num)
        long_num = df.select(F.expr(f"stack({len(num)}, {stack}) as (column_name, v)"))
        long_num = long_num.where(F.col("v").isNotNull() & ~F.isnan("v"))
        quart = ordered.exact_quantiles(long_num, "column_name", "v", [0.25, 0.5, 0.75], f"{name}_quantiles")
        quart = quart.select("column_name", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))
    else:
        quart = df.sparkSession.createDataFrame([], "column_name string, q25 double, q50 double, q75 double")

    if txt:
        stack = ", ".join(f"'{f.name}', CAST({_q(f.name)} AS STRING)" for f in txt)
        long_txt = df.select(F.expr(f"stack({len(txt)}, {stack}) as (column_name, v)")).where(F.col("v").isNotNull())
        counts = long_txt.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column_name").agg(F.max("n").alias("freq"), F.count(F.lit(1)).alias("unique"))
        top = counts.join(F.broadcast(best), "column_name").where(F.col("n") == F.col("freq"))
        top = top.groupBy("column_name").agg(F.min("v").alias("top"), F.first("freq").alias("freq"),
                                             F.first("unique").alias("unique"))
    else:
        top = df.sparkSession.createDataFrame([], "column_name string, top string, freq bigint, unique bigint")

    out = base.join(F.broadcast(quart), "column_name", "left").join(F.broadcast(top), "column_name", "left")
    return out.select("column_name", "data_type", "non_null", "mean", "std", "min", "q25", "q50", "q75", "max",
                      "unique", "top", "freq")


def column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """A description of every column of the complaint table."""
    return summarize(complaints(spark, base_dir), "complaint_summary")


def csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV files with a header and read them back by header with its types.

    Quotes are escaped by doubling and surrounding blanks are kept, so commas, quotes,
    blanks and line breaks inside values survive; doubles are written in their
    shortest exact form.
    """
    df.write.options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.options(**CSV_READ_OPTIONS, enforceSchema="false").schema(df.schema).csv(path)


def complaints_csv_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """The complaint table written as CSV with a header and read back with its types."""
    return csv_roundtrip(complaints(spark, base_dir), output_path(spark, "complaints_csv"))


# Columns of the complaint table with their Spark type names.
COMPLAINT_SCHEMA = [
    ("CMPLNT_NUM", "bigint"), ("CMPLNT_FR_DT", "string"), ("CMPLNT_FR_TM", "string"), ("RPT_DT", "string"),
    ("KY_CD", "int"), ("OFNS_DESC", "string"), ("PD_CD", "int"), ("LAW_CAT_CD", "string"), ("BORO_NM", "string"),
    ("ADDR_PCT_CD", "int"), ("PREM_TYP_DESC", "string"), ("SUSP_AGE_GROUP", "string"), ("SUSP_RACE", "string"),
    ("SUSP_SEX", "string"), ("VIC_AGE_GROUP", "string"), ("VIC_RACE", "string"), ("VIC_SEX", "string"),
    ("Latitude", "double"), ("Longitude", "double"), ("Lat_Lon", "string"),
]


def _missing_sql(c: str, t: str, blank: bool) -> str:
    cond = f'"{c}" IS NULL'
    if t == "double":
        cond += f' OR isnan("{c}")'
    if blank and t == "string":
        cond += f""" OR regexp_matches("{c}", '^\\s*$')"""
    return cond


# Reference SQL (DuckDB dialect) for the complaint-table profiles, used by the tests.
COLUMN_NULL_PROFILE_SQL = "WITH p AS (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, t, False)}) AS null_count,
           count(*) AS row_count FROM complaints""" for c, t in COMPLAINT_SCHEMA
) + ") SELECT column_name, null_count, sum(null_count) OVER () AS total_nulls, row_count FROM p"

COLUMN_MISSING_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c, t, True)}) AS missing_count
        FROM complaints""" for c, t in COMPLAINT_SCHEMA
) + ") WHERE missing_count > 0"

COLUMN_CARDINALITY_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(DISTINCT "{c}") AS distinct_count FROM complaints"""
    for c, _ in COMPLAINT_SCHEMA
)


def _summary_sql(c: str, t: str) -> str:
    if t == "string":
        return f"""SELECT '{c}', '{t}', count("{c}"), NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
               NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, count(DISTINCT "{c}"),
               (SELECT "{c}" FROM complaints WHERE "{c}" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
               (SELECT count(*) FROM complaints WHERE "{c}" IS NOT NULL GROUP BY "{c}" ORDER BY 1 DESC LIMIT 1)
               FROM complaints"""
    v = f'CASE WHEN NOT isnan("{c}"::DOUBLE) THEN "{c}"::DOUBLE END'
    return f"""SELECT '{c}', '{t}', count({v}), avg({v}), stddev_samp({v}), min({v}),
               quantile_cont({v}, 0.25), quantile_cont({v}, 0.5), quantile_cont({v}, 0.75), max({v}),
               NULL::BIGINT, NULL::VARCHAR, NULL::BIGINT FROM complaints"""


COLUMN_SUMMARY_SQL = " UNION ALL ".join(_summary_sql(c, t) for c, t in COMPLAINT_SCHEMA)

# Reference SQL for the CSV round trip: every value back as written.
COMPLAINTS_CSV_ROUNDTRIP_SQL = "SELECT " + ", ".join(f'"{c}"' for c, _ in COMPLAINT_SCHEMA) + " FROM complaints"
