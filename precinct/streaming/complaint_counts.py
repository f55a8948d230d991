"""Running district-month complaint counts over a stream of complaint records.

Complaint rows arrive as files in a landing folder, in any order. Each micro-batch is
located and joined to the static district grid (a stream-static broadcast join), and a
streaming aggregation keeps the count per (District, CRIME_YEAR, CRIME_MONTH) in the
state store. There is no watermark: a late record for an old month still updates that
month, and the state stays small because it holds one row per district-month.

Output is in complete mode through ``foreachBatch``: each batch writes the whole result
from the state into its own ``batch_id=<n>`` folder and readers take the newest, so a
replayed batch (after a restart) rewrites only its own folder, earlier results are
never removed, and the checkpoint keeps both the file progress and the counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from precinct.functions import dates as D
from precinct.operators import spatial as S
from precinct.plans import incidents as I


def district_month_counts(points: DataFrame, grid: S.ZoneGrid) -> DataFrame:
    """Located complaints per district and month; works on batch and streaming frames."""
    located = I.located(points.select("CMPLNT_FR_DT", "Latitude", "Longitude"), "CMPLNT_FR_DT")
    pairs = S.join_points_to_zones(located, grid, "Longitude", "Latitude")
    pairs = pairs.select(F.col("District").cast("int").alias("District"), *D.date_parts(F.col("_date"), "CRIME")[:2])
    return pairs.groupBy("District", "CRIME_YEAR", "CRIME_MONTH").agg(F.count(F.lit(1)).alias("incident_count"))


def _write_result(result_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Only a replay of this same batch finds the folder; it replaces its own output.
        batch.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")
    return write


def start_count_stream(spark: SparkSession, landing_dir: str, zones_dir: str, result_path: str,
                       checkpoint_dir: str, schema, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start the counting stream from ``landing_dir``; districts come from ``zones_dir``."""
    grid = I.nyc_grid(spark, zones_dir)
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    counts = district_month_counts(reader.parquet(landing_dir), grid)
    writer = (counts.writeStream.outputMode("complete").foreachBatch(_write_result(result_path))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_counts(spark: SparkSession, result_path: str) -> DataFrame:
    """The result table as last written by the stream (its newest batch folder)."""
    latest = spark.read.parquet(result_path).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(f"{result_path}/batch_id={latest}")
