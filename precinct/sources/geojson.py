"""GeoJSON FeatureCollections of any size, one document read by many tasks.

Spark splits such a file at closing braces instead of line ends, so no task holds more than
its share of the file and the features in it. Whether a brace ends a feature or stands in a
text or in a nested object depends on all quotes and brackets before it. Each split counts
its own, both as if it began inside a text and as if it did not; the counts of the earlier
splits, one row each, then tell which holds and how deep the split begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from precinct.functions import geometry as G
from precinct.operators.ordered import forward_fill
from precinct.storage import write_checkpoint

#: Where the array of features opens, and where a further element of the same array starts.
FEATURES_OPEN = r'(?s)^.*?"features"\s*:\s*\[\s*(?=\{)'
NEXT_ELEMENT = r"^\s*,\s*(?=\{)"


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _opened(text: Column) -> Column:
    """Brackets that ``text`` opens less those it closes, texts in quotes apart."""
    bare = F.regexp_replace(text, '"[^"]*("|$)', "")
    return _count(bare, "{[") - _count(bare, "}]")


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The files cut after every closing brace, with where each piece stands and how many brackets and quotes it has."""
    raw = spark.read.option("lineSep", "}").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), "value")
    plain = F.regexp_replace("value", r"(?s)\\.", "")
    counted = raw.withColumn("plain", plain).select(
        *raw.columns, _count(F.col("plain"), '"').alias("quotes"), _opened(F.col("plain")).alias("from_outside"),
        _opened(F.concat(F.lit('"'), "plain")).alias("from_inside"))
    return write_checkpoint(counted, "json_pieces")


def _elements(spark: SparkSession, path: str) -> DataFrame:
    """``file, number, text, depth``: what lies between the braces that end at most two levels deep, in order."""
    pieces = _pieces(spark, path)
    own = Window.partitionBy("file", "split").orderBy("place")
    before, so_far = own.rowsBetween(Window.unboundedPreceding, -1), own.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)

    def or_zero(total: Column) -> Column:
        return F.coalesce(total, F.lit(0))

    def ends_outside(flip: int | Column) -> Column:
        return (F.col("odd") + flip + F.col("quotes")) % 2 == 0

    def step(flip: int) -> Column:
        """How much deeper the text is after a piece and its brace, if the split begins outside (0) or inside (1) a text."""
        return F.when((F.col("odd") + flip) % 2 == 0, F.col("from_outside")).otherwise(F.col("from_inside")) - ends_outside(flip).cast("int")

    pieces = pieces.withColumn("odd", or_zero(F.sum("quotes").over(before)) % 2).withColumns({"step0": step(0), "step1": step(1)})
    splits = pieces.groupBy("file", "split").agg(F.sum("quotes").alias("all_quotes"), F.sum("step0").alias("all0"), F.sum("step1").alias("all1"))
    splits = splits.withColumn("flip", or_zero(F.sum("all_quotes").over(earlier)) % 2)
    splits = splits.select("file", "split", "flip", or_zero(F.sum(F.when(F.col("flip") == 0, F.col("all0")).otherwise(F.col("all1"))).over(earlier)).alias("start"))
    deep = pieces.join(splits, ["file", "split"]).withColumn(
        "depth", F.col("start") + F.sum(F.when(F.col("flip") == 0, F.col("step0")).otherwise(F.col("step1"))).over(so_far))
    deep = write_checkpoint(deep.select("file", "split", "place", "value", "depth", (ends_outside(F.col("flip")) & (F.col("depth") <= 2)).alias("ends")), "json_depths")

    ended = deep.groupBy("file", "split").agg(F.count_if("ends").alias("ended"))
    ended = ended.select("file", "split", or_zero(F.sum("ended").over(earlier)).alias("ended_before"))
    numbered = deep.join(ended, ["file", "split"]).withColumn("number", F.col("ended_before") + or_zero(F.sum(F.col("ends").cast("long")).over(before)))
    parts = F.transform(F.sort_array(F.collect_list(F.struct("split", "place", "value"))), lambda p: p["value"])
    whole = numbered.groupBy("file", "number").agg(parts.alias("parts"), F.max(F.when(F.col("ends"), F.col("depth"))).alias("depth"))
    return whole.where("depth is not null").select("file", "number", F.concat(F.array_join("parts", "}"), F.lit("}")).alias("text"), "depth")


def scan_features(spark: SparkSession, path: str) -> DataFrame:
    """``feature``, the JSON text of each feature of the FeatureCollection files at ``path``."""
    found = write_checkpoint(_elements(spark, path), "json_elements")
    goes_on = (F.col("depth") == 2) & F.col("text").rlike(NEXT_ELEMENT)
    opens = (F.col("depth") == 2) & F.col("text").rlike(FEATURES_OPEN)
    inside = forward_fill(found.withColumn("_set", F.when(~goes_on, opens)), ["file"], "number", "_set", "inside")
    return inside.where("inside").select(F.when(F.col("_set"), F.regexp_replace("text", FEATURES_OPEN, ""))
                                         .otherwise(F.regexp_replace("text", NEXT_ELEMENT, "")).alias("feature"))


def scan_geojson(spark: SparkSession, path: str, properties: T.StructType | str) -> DataFrame:
    """GeoJSON FeatureCollection files to one row per feature, its ``geom`` parsed.

    ``properties`` declares the property fields to keep; those a feature lacks are null, as is
    the geometry of a feature without a usable one. Other members of the document don't matter.
    """
    props = properties if isinstance(properties, T.StructType) else T._parse_datatype_string(properties)
    # Coordinates are read as JSON text and parsed by type of geometry.
    geometry = T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", T.StringType())])
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("properties", props), T.StructField("geometry", geometry)])
    features = scan_features(spark, path).select(F.from_json("feature", schema).alias("f"))
    return features.select(F.col("f.id").alias("feature_id"), "f.properties.*",
                           G.geojson_to_geometry(F.col("f.geometry.type"), F.col("f.geometry.coordinates")).alias("geom"))
