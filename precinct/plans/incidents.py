"""Incident records assigned to districts, and the district-level tables built on them.

Each public function takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as Parquet, and returns a DataFrame. Functions that must persist their result
write it under the session's checkpoint folder and return the frame read back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.functions import dates as D
from precinct.operators import spatial as S
from precinct.operators.nearest import nearest_places
from precinct.sources import tables as T
from precinct.storage import write_checkpoint

# Year written by mistake for the current millennium in the source date fields.
TYPO_YEARS = (1025,)


_GRIDS: dict = {}


def _cached_grid(spark: SparkSession, table: str, base_dir: str, build: Callable[[], S.ZoneGrid]) -> S.ZoneGrid:
    """Zone grids are reused within a session until their zone table lies in other files."""
    k = (id(spark), spark.sparkContext.applicationId, table, base_dir, *sorted(T.read_table(spark, base_dir, table).inputFiles()))
    if k not in _GRIDS:
        _GRIDS[k] = build()
    return _GRIDS[k]


def nyc_grid(spark: SparkSession, base_dir: str) -> S.ZoneGrid:
    """NYC community districts laid out for grid joins (keeps ``id`` and ``District``)."""
    return _cached_grid(spark, "nyc_districts", base_dir,
                        lambda: S.zone_grid(T.nyc_districts(spark, base_dir), "geom", ["id", "District"]))


def chicago_grid(spark: SparkSession, base_dir: str) -> S.ZoneGrid:
    """Chicago police districts laid out for grid joins."""
    return _cached_grid(spark, "chicago_districts", base_dir,
                        lambda: S.zone_grid(T.chicago_districts(spark, base_dir), "geom", ["DIST_NUM", "DIST_LABEL"]))


def located(df: DataFrame, date_col: str, lon: str = "Longitude", lat: str = "Latitude",
            bad_years: tuple[int, ...] = TYPO_YEARS, fmt: str = "MM/dd/yyyy") -> DataFrame:
    """Rows with both coordinates whose date is not in a known typo year.

    Unparseable dates stay (their year is unknown, not bad). Adds ``_date``.
    """
    d = D.parse_date(F.col(date_col), fmt)
    out = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).withColumn("_date", d)
    return out.where(F.year("_date").isNull() | ~F.year("_date").isin(*bad_years))


# ---------------------------------------------------------------------------------
# NYC complaints

_COMPLAINT_COLS = ["CMPLNT_NUM", "CMPLNT_FR_DT", "OFNS_DESC", "VIC_RACE", "SUSP_SEX", "SUSP_AGE_GROUP",
                   "Latitude", "Longitude"]


def complaint_pairs(spark: SparkSession, base_dir: str, grid: S.ZoneGrid | None = None,
                    extra: tuple[str, ...] = ()) -> DataFrame:
    """Lazy (complaint row, district) pairs with CRIME_YEAR/MONTH/DAY and a row id ``_rid``."""
    grid = grid or nyc_grid(spark, base_dir)
    c = T.read_table(spark, base_dir, "complaints")
    pts = located(c.select(*_COMPLAINT_COLS, *extra), "CMPLNT_FR_DT").withColumn("_rid", F.monotonically_increasing_id())
    pairs = S.join_points_to_zones(pts, grid, "Longitude", "Latitude")
    return pairs.select(
        *_COMPLAINT_COLS, *extra, F.col("District").cast("int").alias("District"),
        *D.date_parts(F.col("_date"), "CRIME"), "_rid", F.col("id").alias("_zone_id"),
    )


def complaints_in_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located NYC complaint paired with each district containing its point.

    Written as a Parquet checkpoint; the returned frame reads it back.
    """
    pairs = write_checkpoint(complaint_pairs(spark, base_dir), "complaint_pairs")
    return pairs.drop("_rid", "_zone_id")


def incidents_per_district_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched (complaint, district) pairs per district, year and month."""
    pairs = complaint_pairs(spark, base_dir)
    return pairs.groupBy("District", "CRIME_YEAR", "CRIME_MONTH").agg(F.count(F.lit(1)).alias("incident_count"))


def join_coverage_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many located complaints found a district: a check on the spatial assignment."""
    c = T.read_table(spark, base_dir, "complaints")
    rows = located(c.select("CMPLNT_NUM", "CMPLNT_FR_DT", "Latitude", "Longitude"), "CMPLNT_FR_DT")
    held = S.zones_at_points(rows, nyc_grid(spark, base_dir), "Longitude", "Latitude")
    n = F.size("zones")
    found = held.agg(
        F.count(F.lit(1)).alias("located_rows"),
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("matched_pairs"),
        F.count_if(n > 0).alias("matched_rows"),
        F.count_if(n == 0).alias("unmatched_rows"),
        F.count_distinct(F.when(n > 0, F.col("CMPLNT_NUM"))).alias("distinct_complaints"),
        # As many different arrays as there are ways for districts to meet.
        F.size(F.array_distinct(F.flatten(F.collect_set(F.transform("zones", lambda z: z["District"]))))).cast("bigint").alias("distinct_districts"),
    )
    return found


# Offence classes used for the violent / property / other shares.
VIOLENT_OFFENCES = (
    "ASSAULT 3 & RELATED OFFENSES", "FELONY ASSAULT", "ROBBERY", "SEX CRIMES",
    "MURDER & NON-NEGL. MANSLAUGHTER", "RAPE", "OFFENSES AGAINST THE PERSON", "KIDNAPPING & RELATED OFFENSES",
)
PROPERTY_OFFENCES = (
    "PETIT LARCENY", "GRAND LARCENY", "BURGLARY", "GRAND LARCENY OF MOTOR VEHICLE",
    "CRIMINAL MISCHIEF & RELATED OF", "POSSESSION OF STOLEN PROPERTY", "PETIT LARCENY OF MOTOR VEHICLE",
    "ARSON", "BURGLAR'S TOOLS", "UNAUTHORIZED USE OF A VEHICLE",
)

_GROUP = ["District", "CRIME_YEAR", "CRIME_MONTH"]


def class_share_aggs(label: str = "OFNS_DESC", violent=VIOLENT_OFFENCES, prop=PROPERTY_OFFENCES) -> list:
    """Aggregates for the violent, property and other offence shares of a group."""
    l = F.col(label)
    return [
        F.avg(F.when(l.isin(*violent), 1.0).otherwise(0.0)).alias("pct_violent_crimes"),
        F.avg(F.when(l.isin(*prop), 1.0).otherwise(0.0)).alias("pct_property_crimes"),
        F.avg(F.when(l.isNotNull() & ~l.isin(*violent) & ~l.isin(*prop), 1.0).otherwise(0.0)).alias("pct_other_offenses"),
    ]


def offence_class_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violent, property and other offence shares per district and month."""
    return complaint_pairs(spark, base_dir).groupBy(*_GROUP).agg(*class_share_aggs())


def share_column_name(label: str, prefix: str = "pct_") -> str:
    """``pct_`` + label lower-cased with spaces as ``_``; other characters are kept."""
    return prefix + label.lower().replace(" ", "_")


def share_map(labels: list[str], shares: list[Column], name: Callable[[str], str] = str) -> Column:
    """A map from each label's ``name`` to its share; labels of the same name add up."""
    named: dict[str, Column] = {}
    for label, share in zip(labels, shares):
        named[name(label)] = named[name(label)] + share if name(label) in named else share
    if not named:
        return F.create_map().cast("map<string,double>")
    return F.map_from_arrays(F.array(*map(F.lit, named)), F.array(*named.values()))


def top_labels(df: DataFrame, col: str, k: int) -> list[str]:
    """The k most frequent non-null values, ties by value; a bounded k-row collect."""
    rows = (
        df.where(F.col(col).isNotNull()).groupBy(col).count()
        .orderBy(F.desc("count"), F.asc(col)).limit(k).collect()
    )
    return [r[0] for r in rows]


def label_shares_long(df: DataFrame, keys: list[str], col: str, labels: list[str]) -> DataFrame:
    """Per group and label: share of all group rows with exactly that label (0 if absent).

    One aggregate computes every label's count next to the group size; ``stack`` turns
    the wide row into one row per label. Null labels count only in the denominator.
    """
    if not labels:
        schema = df.select(*keys).schema
        return df.sparkSession.createDataFrame([], schema).select(
            *keys, F.lit(None).cast("string").alias("offence"), F.lit(None).cast("string").alias("column_name"),
            F.lit(None).cast("double").alias("share"))
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(col) == F.lit(l)).alias(f"_c{i}") for i, l in enumerate(labels)
    ]
    wide = df.groupBy(*keys).agg(*aggs)
    pieces = ", ".join(
        f"{_sql_str(l)}, {_sql_str(share_column_name(l))}, `_c{i}`" for i, l in enumerate(labels)
    )
    long = wide.select(*keys, "_n", F.expr(f"stack({len(labels)}, {pieces}) as (offence, column_name, _c)"))
    return long.select(*keys, "offence", "column_name", (F.col("_c") / F.col("_n")).alias("share"))


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def top_offence_shares(spark: SparkSession, base_dir: str, k: int = 15) -> DataFrame:
    """Share of each of the k commonest offence labels per district and month, long form."""
    pairs = write_checkpoint(complaint_pairs(spark, base_dir).select(*_GROUP, "OFNS_DESC"), "offence_pairs")
    return label_shares_long(pairs, _GROUP, "OFNS_DESC", top_labels(pairs, "OFNS_DESC", k))


def period_coverage(spark: SparkSession, base_dir: str, more_than: int = 4) -> DataFrame:
    """Months with complaint data per district and year; covered when more than four."""
    pairs = complaint_pairs(spark, base_dir).where(F.col("CRIME_YEAR").isNotNull() & F.col("CRIME_MONTH").isNotNull())
    out = pairs.groupBy("District", "CRIME_YEAR").agg(F.sort_array(F.collect_set("CRIME_MONTH")).alias("months_list"))
    return out.select(
        "District", "CRIME_YEAR", F.size("months_list").cast("int").alias("num_distinct_months"),
        F.col("months_list").cast("array<int>").alias("months_list"),
        (F.size("months_list") > more_than).alias("covered"),
    )


def approx_distinct_offences(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct offence labels per district (mergeable, bounded memory)."""
    pairs = complaint_pairs(spark, base_dir)
    return pairs.groupBy("District").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.approx_count_distinct("OFNS_DESC", rsd).alias("approx_offence_labels"),
    )


# ---------------------------------------------------------------------------------
# NYC arrests

_ARREST_COLS = ["ARREST_KEY", "OFNS_DESC", "AGE_GROUP", "PERP_SEX", "PERP_RACE"]


def arrest_pairs(spark: SparkSession, base_dir: str, grid: S.ZoneGrid | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Lazy (arrest, district) pairs with ARREST_YEAR/MONTH/DAY."""
    grid = grid or nyc_grid(spark, base_dir)
    cols = columns or _ARREST_COLS
    a = T.read_table(spark, base_dir, "arrests")
    pts = located(a.select(*dict.fromkeys(cols + ["ARREST_DATE", "Latitude", "Longitude"])), "ARREST_DATE")
    pairs = S.join_points_to_zones(pts, grid, "Longitude", "Latitude")
    return pairs.select(
        *dict.fromkeys(cols + ["Latitude", "Longitude", "ARREST_DATE"]),
        F.col("District").cast("int").alias("District"), *D.date_parts(F.col("_date"), "ARREST"),
    )


def arrests_in_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located NYC arrest paired with each district containing it; checkpointed."""
    pairs = arrest_pairs(spark, base_dir).select(
        "ARREST_KEY", "District", "OFNS_DESC", "AGE_GROUP", "PERP_SEX", "PERP_RACE",
        "ARREST_YEAR", "ARREST_MONTH", "ARREST_DAY")
    return write_checkpoint(pairs, "arrest_pairs")


def offence_counts_with_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrest pairs per offence beside the total of the same district and month.

    The total is a window over the already aggregated counts, so a group holds only as
    many rows as it has distinct offences.
    """
    keys = ["District", "ARREST_YEAR", "ARREST_MONTH"]
    counts = arrest_pairs(spark, base_dir).groupBy(*keys, "OFNS_DESC").agg(F.count(F.lit(1)).alias("crime_count"))
    total = F.sum("crime_count").over(Window.partitionBy(*keys))
    known = F.col("ARREST_YEAR").isNotNull() & F.col("ARREST_MONTH").isNotNull()
    return counts.select(*keys, "OFNS_DESC", "crime_count", F.when(known, total).alias("total_crimes"))


def dominant_age_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commonest arrestee age group per district (null is a value and can win)."""
    counts = arrest_pairs(spark, base_dir).groupBy("District", "AGE_GROUP").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("District").agg(
        F.max_by("AGE_GROUP", "n").alias("dominant_age_group_in_district"),
        F.max("n").alias("dominant_count"),
    )


# ---------------------------------------------------------------------------------
# Chicago crimes

def chicago_pairs(spark: SparkSession, base_dir: str, grid: S.ZoneGrid | None = None,
                  columns: list[str] | None = None) -> DataFrame:
    """Lazy (crime, police district) pairs; the crime's own District column is kept."""
    grid = grid or chicago_grid(spark, base_dir)
    cols = columns or ["ID", "Primary_Type", "Arrest", "District"]
    c = T.read_table(spark, base_dir, "chicago_crimes").select(*dict.fromkeys(cols + ["Latitude", "Longitude"]))
    c = c.where(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
    return S.join_points_to_zones(c, grid, "Longitude", "Latitude")


def chicago_crimes_in_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located Chicago crime paired with each police district containing it; checkpointed."""
    pairs = chicago_pairs(spark, base_dir).select("ID", "Primary_Type", "Arrest", "District", "DIST_NUM", "DIST_LABEL")
    return write_checkpoint(pairs, "chicago_pairs")


# ---------------------------------------------------------------------------------
# Cameras

def camera_pairs(spark: SparkSession, base_dir: str, grid: S.ZoneGrid | None = None) -> tuple[DataFrame, S.ZoneGrid]:
    """(camera, district) pairs and the district grid used to find them."""
    grid = grid or nyc_grid(spark, base_dir)
    cams = T.read_table(spark, base_dir, "cameras").select("Latitude", "Longitude")
    pairs = S.join_points_to_zones(cams, grid, "Longitude", "Latitude")
    return pairs.select("Latitude", "Longitude", F.col("District").cast("int").alias("District")), grid


def _district_counts(pairs: DataFrame, name: str) -> DataFrame:
    return pairs.groupBy("District").agg(F.count(F.lit(1)).alias(name))


def camera_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each (camera, district) pair with the district's camera count; written as Parquet.

    Counts are aggregated first and joined back. The count table has at most one row per
    zone, a size the zone statistics already bound, so it is broadcast when small.
    """
    pairs, grid = camera_pairs(spark, base_dir)
    counts = _district_counts(pairs, "cameras_in_district")
    counts = F.broadcast(counts) if grid.zone_count <= S.BROADCAST_ZONES else counts
    out = pairs.join(counts, "District").select("Latitude", "Longitude", "District", "cameras_in_district")
    return write_checkpoint(out, "camera_pairs")


def camera_counts_by_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cameras per district, most first, with a competition rank.

    The rank window runs over the per-district counts (one row per zone), not over rows.
    """
    pairs, _ = camera_pairs(spark, base_dir)
    counts = _district_counts(pairs, "cameras_in_district")
    rank = F.rank().over(Window.orderBy(F.desc("cameras_in_district"))).cast("int")
    return counts.select("District", "cameras_in_district", rank.alias("rank"))


def complaint_camera_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint pair with the planar distance to the nearest camera of any district, and that camera's place."""
    pairs = complaints_in_districts(spark, base_dir).select(
        "CMPLNT_NUM", "District", "CRIME_YEAR", "CRIME_MONTH", "OFNS_DESC", "Latitude", "Longitude")
    cameras, _ = camera_pairs(spark, base_dir)
    near = nearest_places(pairs, cameras, "Longitude", "Latitude")
    return pairs.join(near, ["Latitude", "Longitude"], "left").select(
        *pairs.columns, "distance", F.col("near_y").alias("camera_latitude"), F.col("near_x").alias("camera_longitude"))


# Reference SQL (DuckDB dialect) for the district tables, stated over the pair tables
# (views ``complaint_pairs``, ``arrest_pairs`` and ``camera_pairs``); used by the tests.
def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


INCIDENTS_PER_DISTRICT_MONTH_SQL = """
SELECT District, CRIME_YEAR, CRIME_MONTH, count(*) AS incident_count
FROM complaint_pairs GROUP BY ALL
"""

OFFENCE_CLASS_SHARES_SQL = f"""
SELECT District, CRIME_YEAR, CRIME_MONTH,
       avg(CASE WHEN OFNS_DESC IN ({_in_list(VIOLENT_OFFENCES)}) THEN 1.0 ELSE 0.0 END) AS pct_violent_crimes,
       avg(CASE WHEN OFNS_DESC IN ({_in_list(PROPERTY_OFFENCES)}) THEN 1.0 ELSE 0.0 END) AS pct_property_crimes,
       avg(CASE WHEN OFNS_DESC IS NOT NULL AND OFNS_DESC NOT IN ({_in_list(VIOLENT_OFFENCES)})
                 AND OFNS_DESC NOT IN ({_in_list(PROPERTY_OFFENCES)}) THEN 1.0 ELSE 0.0 END) AS pct_other_offenses
FROM complaint_pairs GROUP BY ALL
"""

TOP_OFFENCE_SHARES_SQL = """
WITH top AS (
  SELECT OFNS_DESC AS offence FROM complaint_pairs WHERE OFNS_DESC IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 15),
grp AS (SELECT District, CRIME_YEAR, CRIME_MONTH, count(*) AS n FROM complaint_pairs GROUP BY ALL),
hits AS (SELECT District, CRIME_YEAR, CRIME_MONTH, OFNS_DESC AS offence, count(*) AS c
         FROM complaint_pairs WHERE OFNS_DESC IN (SELECT offence FROM top) GROUP BY ALL)
SELECT g.District, g.CRIME_YEAR, g.CRIME_MONTH, t.offence,
       'pct_' || replace(lower(t.offence), ' ', '_') AS column_name,
       coalesce(h.c, 0) / g.n AS share
FROM grp g, top t
LEFT JOIN hits h ON h.District IS NOT DISTINCT FROM g.District AND h.CRIME_YEAR IS NOT DISTINCT FROM g.CRIME_YEAR
     AND h.CRIME_MONTH IS NOT DISTINCT FROM g.CRIME_MONTH AND h.offence = t.offence
"""

PERIOD_COVERAGE_SQL = """
SELECT District, CRIME_YEAR, count(DISTINCT CRIME_MONTH)::INT AS num_distinct_months,
       list_sort(list_distinct(list(CRIME_MONTH))) AS months_list, count(DISTINCT CRIME_MONTH) > 4 AS covered
FROM complaint_pairs WHERE CRIME_YEAR IS NOT NULL AND CRIME_MONTH IS NOT NULL GROUP BY ALL
"""

OFFENCE_COUNTS_WITH_TOTALS_SQL = """
WITH c AS (SELECT District, ARREST_YEAR, ARREST_MONTH, OFNS_DESC, count(*) AS crime_count
           FROM arrest_pairs GROUP BY ALL)
SELECT *, CASE WHEN ARREST_YEAR IS NOT NULL AND ARREST_MONTH IS NOT NULL
               THEN sum(crime_count) OVER (PARTITION BY District, ARREST_YEAR, ARREST_MONTH) END AS total_crimes
FROM c
"""

CAMERA_COUNTS_BY_DISTRICT_SQL = """
SELECT District, count(*) AS cameras_in_district, rank() OVER (ORDER BY count(*) DESC)::INT AS rank
FROM camera_pairs GROUP BY District
"""
