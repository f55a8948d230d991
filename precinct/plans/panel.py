"""A month-by-month panel of complaints per district, and forecasts made from it.

Months are numbered without gaps, year * 12 + month - 1, so that a window over a range of
numbers looks back over calendar months whether or not anything happened in them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.plans import features, shapes
from precinct.plans import incidents as I
from precinct.storage import write_checkpoint

HISTORY = ["complaints_prev_month", "complaints_prev_year", "complaints_mean_12", "arrests_prev_month"]


def monthly_counts(pairs: DataFrame, year: str, month: str, name: str) -> DataFrame:
    """``District, month`` and the number of pairs in that calendar month; pairs without a month don't count."""
    dated = pairs.where(F.col(year).isNotNull() & F.col(month).isNotNull())
    return dated.groupBy("District", (F.col(year) * 12 + F.col(month) - 1).alias("month")).agg(F.count(F.lit(1)).alias(name))


def covered_months(complaints: DataFrame, more_than: int = 4) -> DataFrame:
    """``District, month``: every month of the district's years with complaints in more than ``more_than`` months,
    from the first month in which any district has a complaint to the last."""
    year = F.floor(F.col("month") / 12).cast("int")
    years = complaints.groupBy("District", year.alias("year")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > more_than)
    span = complaints.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    months = years.select("District", F.explode(F.sequence(F.col("year") * 12, F.col("year") * 12 + 11)).alias("month"))
    return months.join(F.broadcast(span), F.col("month").between(F.col("first"), F.col("last"))).select("District", "month")


def with_history(months: DataFrame, complaints: DataFrame, arrests: DataFrame) -> DataFrame:
    """``months`` (``District, month``) with their complaints and what the months before them held; nothing counts as 0."""
    rows = (months.withColumn("asked", F.lit(True)).unionByName(complaints, allowMissingColumns=True).unionByName(arrests, allowMissingColumns=True)
            .groupBy("District", "month").agg(F.max("asked").alias("asked"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("complaints", "arrests"))))

    def past(column: str, first: int, last: int):
        window = Window.partitionBy("District").orderBy("month").rangeBetween(-first, -last)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    return rows.select("District", "month", "asked", "complaints", past("complaints", 1, 1).alias(HISTORY[0]), past("complaints", 12, 12).alias(HISTORY[1]),
                       (past("complaints", 12, 1) / 12).alias(HISTORY[2]), past("arrests", 1, 1).alias(HISTORY[3])).where("asked").drop("asked")


def _counts(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    complaints = monthly_counts(I.complaint_pairs(spark, base_dir), "CRIME_YEAR", "CRIME_MONTH", "complaints")
    arrests = monthly_counts(I.arrest_pairs(spark, base_dir), "ARREST_YEAR", "ARREST_MONTH", "arrests")
    return write_checkpoint(complaints, "monthly_complaints"), write_checkpoint(arrests, "monthly_arrests")


def _calendar() -> list:
    return [F.floor(F.col("month") / 12).cast("int").alias("CRIME_YEAR"), (F.col("month") % 12 + 1).cast("int").alias("CRIME_MONTH")]


def district_month_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each month of well-covered district-years: complaints, the months before, and the district's features."""
    complaints, arrests = _counts(spark, base_dir)
    panel = with_history(covered_months(complaints), complaints, arrests)

    def per_district(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.groupBy("District").agg(F.count(F.lit(1)).alias(name))

    for table in (features.camera_counts(spark, base_dir), per_district(shapes.landmark_pairs(spark, base_dir), "landmarks_in_district"),
                  per_district(shapes.building_pairs(spark, base_dir), "total_buildings_in_district"),
                  features.district_light_stats(spark, base_dir).select("District", "brightness_avg")):
        panel = panel.join(table, "District", "left")
    return panel.select("District", *_calendar(), "complaints", *HISTORY, "cameras_in_district", "landmarks_in_district",
                        "total_buildings_in_district", "brightness_avg")


def forecast_weights(rows: DataFrame, first: int, last: int, pull: float = 20.0) -> dict[int, np.ndarray]:
    """For each month from ``first`` to ``last``, weights of ``HISTORY`` that fitted the months before it best.

    Least squares over all earlier months of districts that had complaints a year before, pulled towards the plain mean of twelve
    months, which is also what a month without any before it gets. Districts weigh alike: each
    row is divided by the root of its expected count. Only sums per month leave the executors.
    """
    scale = F.sqrt(F.col("complaints_mean_12") + 1)
    columns = [*HISTORY, "complaints"]
    cells = [F.sum(F.col(a) * F.col(b) / scale / scale).alias(f"{a}*{b}") for a in HISTORY for b in columns]
    sums = {r["month"]: np.array(r[1:], float).reshape(len(HISTORY), len(columns)) for r in rows.where("complaints_prev_year > 0").groupBy("month").agg(*cells).collect()}
    prior = np.array([float(c == "complaints_mean_12") for c in HISTORY])
    weights = {}
    for month in range(first, last + 1):
        total = sum((s for m, s in sums.items() if m < month), np.zeros((len(HISTORY), len(columns))))
        weights[month] = np.linalg.solve(total[:, :-1] + pull * np.eye(len(HISTORY)), total[:, -1] + pull * prior)
    return weights


def district_crime_forecast(spark: SparkSession, base_dir: str, months: int = 12) -> DataFrame:
    """Complaints expected in each district next month, and what would have been expected in each of the past ``months``.

    A forecast sees only the months before its own.
    """
    complaints, arrests = _counts(spark, base_dir)
    covered = covered_months(complaints)
    last = covered.agg(F.max("month")).first()[0]
    if last is None:
        return covered.select("District", *_calendar(), F.lit(None).cast("long").alias("complaints"), F.lit(0.0).alias("forecast"))
    following = covered.select("District", F.lit(last + 1).cast("int").alias("month")).distinct()
    rows = write_checkpoint(with_history(covered.unionByName(following), complaints, arrests), "forecast_history")
    weights = forecast_weights(rows.where(F.col("month") <= last), last - months + 1, last + 1)
    table = spark.createDataFrame([(m, w.tolist()) for m, w in weights.items()], "month int, weights array<double>")
    expected = sum((F.col(c) * F.col("weights")[k] for k, c in enumerate(HISTORY)), F.lit(0.0))
    return rows.join(F.broadcast(table), "month").select("District", *_calendar(), F.when(F.col("month") <= last, F.col("complaints")).alias("complaints"),
                                                         F.greatest(expected, F.lit(0.0)).alias("forecast"))
