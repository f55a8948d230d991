"""Two-city harmonisation: NYC arrests and Chicago crimes on common column names.

Both sources are assigned to their city's district polygons, renamed to one schema,
stacked, loaded, then cleaned (city tag, unified crime code, parsed time and calendar
fields) and profiled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions import dates as D
from precinct.operators import profile
from precinct.operators.columns import conform_to_schema, union_aligned
from precinct.plans import incidents as I
from precinct.sources import sinks
from precinct.sources import tables as TB
from precinct.storage import append_table, output_path, replace_table, write_checkpoint

MERGED_TABLE = "precinct_warehouse.merged_crimes"
FILLED_TABLE = "precinct_warehouse.merged_crimes_filled"

# NYC arrest columns and their common names.
NYC_TO_COMMON = {
    "ARREST_KEY": "ID", "ARREST_DATE": "Date", "OFNS_DESC": "Description", "PERP_RACE": "race",
    "AGE_GROUP": "age", "PERP_SEX": "sex", "X_COORD_CD": "X_Coordinate", "Y_COORD_CD": "Y_Coordinate",
}

MERGED_COLUMNS = ["ID", "Date", "Description", "Primary_Type", "IUCR", "KY_CD", "PD_DESC", "race", "age", "sex",
                  "Arrest", "Domestic", "Latitude", "Longitude", "X_Coordinate", "Y_Coordinate", "District",
                  "DIST_NUM", "DIST_LABEL", "Case_Number", "Location_Description", "Ward"]

_NYC_KEEP = ["ARREST_KEY", "ARREST_DATE", "OFNS_DESC", "KY_CD", "PD_DESC", "PERP_RACE", "AGE_GROUP", "PERP_SEX",
             "X_COORD_CD", "Y_COORD_CD"]
_CHI_KEEP = ["ID", "Date", "Description", "Primary_Type", "IUCR", "Arrest", "Domestic", "X_Coordinate",
             "Y_Coordinate", "District", "Case_Number", "Location_Description", "Ward"]


def merged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """NYC arrest pairs and Chicago crime pairs on common column names (lazy)."""
    nyc = I.arrest_pairs(spark, base_dir, columns=_NYC_KEEP).withColumnsRenamed(NYC_TO_COMMON)
    nyc = nyc.drop("ARREST_YEAR", "ARREST_MONTH", "ARREST_DAY")
    chi = I.chicago_pairs(spark, base_dir, columns=_CHI_KEEP)
    both = union_aligned([nyc, chi])
    return both.select(*MERGED_COLUMNS)


def merge_cities(spark: SparkSession, base_dir: str, table: str = MERGED_TABLE) -> DataFrame:
    """Merge both cities, append the rows to the warehouse table, return this run's rows."""
    rows = write_checkpoint(merged_rows(spark, base_dir), "merged_rows")
    append_table(rows, table)
    return rows


def city_label(dist_num: Column) -> Column:
    """Chicago when the row has a Chicago district number other than 0, else NYC."""
    return F.when(dist_num.isNotNull() & (dist_num != 0), "Chicago").otherwise("NYC")


def sentinel_to_null(c: Column, values=(0,)) -> Column:
    """The value, except that the listed placeholder values become null."""
    return F.when(~c.isin(*values) | c.isNull(), c)


def first_valid_code(primary: Column, fallback: Column) -> Column:
    """``primary`` unchanged unless null, blank or ``0000`` once stripped; else ``fallback`` as text."""
    stripped = F.regexp_replace(primary, r"^\s+|\s+$", "")
    ok = primary.isNotNull() & (stripped != "") & (stripped != "0000")
    return F.when(ok, primary).otherwise(fallback.cast("string"))


def clean(df: DataFrame) -> DataFrame:
    """City tag, unified crime code, parsed event time and calendar fields."""
    ky = sentinel_to_null(F.col("KY_CD"))
    ts = D.parse_mixed_timestamp(F.col("Date"))
    out = df.select(
        "ID", city_label(F.col("DIST_NUM")).alias("City"),
        first_valid_code(F.col("IUCR"), ky).alias("crime_code"), ky.alias("KY_CD"),
        "Description", "Primary_Type", "race", "age", "sex", "Arrest", "Domestic", "District",
        "Latitude", "Longitude", ts.alias("event_time"),
    )
    e = F.col("event_time")
    return out.select(
        "*", F.year(e).alias("year"), F.date_format(e, "MMMM").alias("month_name"),
        F.dayofmonth(e).alias("day"), D.iso_weekday(e).alias("weekday_num"),
        F.date_format(e, "EEEE").alias("weekday_name"),
    )


def cleaned_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merged rows cleaned by :func:`clean` (lazy, not written)."""
    return clean(merged_rows(spark, base_dir))


def clean_merged(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Cleaned two-city table, also exported as CSV with a header at ``path`` (a new folder
    under the checkpoint root if not given)."""
    return sinks.write_csv(cleaned_rows(spark, base_dir), path or output_path(spark, "clean_merged_csv"))


_COUNT_COLUMNS = ["City", "year", "weekday_name", "race", "sex", "Arrest", "Primary_Type"]


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every non-null value of each column, values rendered as text."""
    pieces = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    long = df.select(F.expr(f"stack({len(columns)}, {pieces}) as (column_name, value)"))
    return long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def merged_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each value of the main categorical columns of the cleaned two-city table."""
    return value_counts(cleaned_rows(spark, base_dir), _COUNT_COLUMNS)


def top_k_by_count(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null values of ``col``, ranked 1..k, ties by value.

    Counting is a partial aggregate; only the k winners reach the ranking window.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    top = counts.orderBy(F.desc("count"), F.asc(col)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(col))).cast("int")
    return top.select(rank.alias("rank"), col, "count")


def top_crime_types(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The k most reported crime types of the cleaned two-city table."""
    return top_k_by_count(cleaned_rows(spark, base_dir), "Primary_Type", k)


def top_arrest_types(spark: SparkSession, base_dir: str, k: int = 25) -> DataFrame:
    """The k crime types with the most arrests in the cleaned two-city table."""
    return top_k_by_count(cleaned_rows(spark, base_dir).where(F.col("Arrest")), "Primary_Type", k)


def top_districts(spark: SparkSession, base_dir: str, k: int = 45) -> DataFrame:
    """The k districts with the most rows in the cleaned two-city table."""
    return top_k_by_count(cleaned_rows(spark, base_dir), "District", k)


def top_k_by_rate(df: DataFrame, key: str, flag: str, k: int = 10) -> DataFrame:
    """The k keys with the highest share of true ``flag`` (non-null key and flag only)."""
    rates = (
        df.where(F.col(key).isNotNull() & F.col(flag).isNotNull()).groupBy(key)
        .agg(F.avg(F.col(flag).cast("int")).alias("arrest_rate"), F.count(F.lit(1)).alias("rows"))
    )
    top = rates.orderBy(F.desc("arrest_rate"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("arrest_rate"), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), key, "arrest_rate", "rows")


def top_arrest_rate_types(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k crime types with the highest arrest rate in the cleaned two-city table."""
    return top_k_by_rate(cleaned_rows(spark, base_dir), "Primary_Type", "Arrest", k)


def type_month_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crime type, year and month: counts, location spread, arrest and domestic rates."""
    df = cleaned_rows(spark, base_dir).where(F.col("Primary_Type").isNotNull())
    return df.groupBy("Primary_Type", "year", "month_name").agg(
        F.count(F.lit(1)).alias("all_crimes"),
        F.avg("Latitude").alias("lat_mean"), F.stddev_samp("Latitude").alias("lat_std"),
        F.avg("Longitude").alias("lon_mean"), F.stddev_samp("Longitude").alias("lon_std"),
        F.avg(F.col("Arrest").cast("int")).alias("arrest_rate"),
        F.avg(F.col("Domestic").cast("int")).alias("domestic_rate"),
        F.avg("year").alias("year_mean"),
    )


def merged_district_month_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Crimes, arrests and arrest rate per city, district, year and month."""
    df = cleaned_rows(spark, base_dir)
    out = df.groupBy("City", "District", "year", "month_name").agg(
        F.count(F.lit(1)).alias("crimes"),
        F.count_if(F.col("Arrest")).alias("arrests"),
        F.count("Arrest").alias("_known"),
    )
    return out.select("City", "District", "year", "month_name", "crimes", "arrests",
                      F.when(F.col("_known") > 0, F.col("arrests") / F.col("_known")).alias("arrest_rate"))


def iucr_radix_codes(spark: SparkSession, base_dir: str, base: int = 32) -> DataFrame:
    """Distinct IUCR texts read as base-32 numbers (digits 0-9, letters A-V, any case)."""
    c = TB.read_table(spark, base_dir, "chicago_crimes").groupBy("IUCR").agg(F.count(F.lit(1)).alias("rows"))
    valid = F.col("IUCR").rlike(r"\A[0-9A-Va-v]+\z")
    return c.select(
        F.col("IUCR").alias("iucr"),
        F.when(valid, F.conv(F.col("IUCR"), base, 10).cast("bigint")).alias("iucr_int"),
        "rows",
    )


def merged_fill_defaults(spark: SparkSession, base_dir: str, table: str = FILLED_TABLE) -> DataFrame:
    """Merged rows with nulls replaced by type defaults, replacing the warehouse table."""
    rows = conform_to_schema(merged_rows(spark, base_dir), fill_defaults=True)
    replace_table(rows, table)
    return spark.table(table)


def merged_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls per column of the merged rows (padding counts as null)."""
    return profile.profile_nulls(merged_rows(spark, base_dir))


# Reference SQL (DuckDB dialect) for the radix codes.
IUCR_RADIX_CODES_SQL = """
SELECT IUCR AS iucr,
       CASE WHEN regexp_full_match(IUCR, '[0-9A-Va-v]+') THEN list_reduce(
            list_transform(string_split(upper(IUCR), ''), lambda c: (strpos('0123456789ABCDEFGHIJKLMNOPQRSTUV', c) - 1)::BIGINT),
            lambda a, b: a * 32 + b) END AS iucr_int,
       count(*) AS rows
FROM chicago_crimes GROUP BY IUCR
"""
