"""Readers for the project's inputs.

Every reader takes the folder or file path as an argument; nothing here knows where
data lives. District geometry is parsed once into the geometry struct of
:mod:`precinct.functions.geometry`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.functions import geometry as G

# Text comes back as it was: quotes are doubled and outer blanks and line breaks kept.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A null is written as nothing and an empty text as two quotes; this keeps them apart on reading.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def sql_over_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame as a temporary view under its keyword name and run ``sql``."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV files with a header row; declared types when given, otherwise inferred."""
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)


def scan_text_lines(spark: SparkSession, path: str, any_line_end: bool = False, full_paths: bool = False) -> DataFrame:
    """Text files as ordered lines: ``source_file``, ``line_no`` (1-based), ``value``.

    ``source_file`` is the file's name, or its path if ``full_paths``, which tells files of
    equal name in different folders apart.

    Files are read line by line in their normal splits, so a huge file spreads over many
    tasks. Only line feeds end a line, so a carriage return stays part of it, unless
    ``any_line_end`` lets a carriage return end one too, alone or before a line feed. Within
    a split, a row's position follows line order; each split's line count goes to a small table (one row per split) whose per-file prefix sums give every split
    its first line number. The lines are checkpointed first so positions stay fixed.
    """
    from precinct.storage import write_checkpoint

    reader = spark.read if any_line_end else spark.read.option("lineSep", "\n")
    raw = reader.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    raw = write_checkpoint(raw, "text_lines")
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    local = F.row_number().over(Window.partitionBy("_path", "_block").orderBy("_pos"))
    lines = raw.withColumn("_i", local).join(splits, ["_path", "_block"])
    return lines.select(
        (F.col("_path") if full_paths else F.regexp_extract(F.col("_path"), r"([^/]*)$", 1)).alias("source_file"),
        (F.col("_first") + F.col("_i")).cast("long").alias("line_no"),
        "value",
    )


def nyc_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """NYC community districts: ``id``, ``OBJECTID``, ``District`` (BoroCD), ``geom``."""
    d = read_table(spark, base_dir, "nyc_districts")
    return d.select(
        "id",
        F.col("properties.OBJECTID").alias("OBJECTID"),
        F.col("properties.BoroCD").alias("District"),
        G.geojson_to_geometry(F.col("geometry.type"), F.col("geometry.coordinates")).alias("geom"),
    )


def chicago_districts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chicago police districts: ``DIST_NUM``, ``DIST_LABEL``, ``geom`` from WKT."""
    d = read_table(spark, base_dir, "chicago_districts")
    return d.select("DIST_NUM", "DIST_LABEL", G.wkt_to_geometry(F.col("the_geom")).alias("geom"))
