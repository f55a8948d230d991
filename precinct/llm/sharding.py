"""Contiguous shards of near-equal size, for splitting a corpus over writers or trainers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from precinct.sources.tables import read_table
from precinct.storage import write_checkpoint

SHARDS = 40
#: Bytes a stored document takes beside its text.
ROW_BYTES = 16


def document_size() -> Column:
    """UTF-8 bytes of the text (none for a null) and the fixed part of a row."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES).cast("long")


def cut_by_size(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """``rows`` (with ``key`` and ``size``) with ``shard``, from 0, and ``slot``, its place in the shard.

    Rows in key order are cut where their running size passes equal targets, so a shard is
    one range of keys and differs from the target by no more than one row. Rows are range
    partitioned by key, the totals of the partitions give each one's starting size, and no
    task sees more than its own partition. Equal keys keep the order of the input; an empty
    table gives no shards.
    """
    ordered = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(key, "_row")
    placed = write_checkpoint(ordered.withColumn("_part", F.spark_partition_id()), "shard_order")

    totals = placed.groupBy("_part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("_part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("_bytes_before"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_rows_before"),
                           F.sum("bytes").over(Window.partitionBy()).alias("_total"))

    so_far = Window.partitionBy("_part").orderBy(key, "_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.withColumns({"_through": F.sum("size").over(so_far), "_nth": F.count(F.lit(1)).over(so_far)})
    # One row for each partition: small enough to send everywhere.
    summed = summed.join(F.broadcast(starts), "_part").withColumns({
        # The middle of the row decides, so a row on a cut goes to the side that holds more of it.
        "shard": F.expr(f"cast(least({shards - 1}, (2 * (_bytes_before + _through) - size) * {shards} "
                        "div greatest(2 * _total, 1)) as int)"),
        "_nth": F.col("_rows_before") + F.col("_nth")})
    firsts = summed.groupBy("shard").agg(F.min("_nth").alias("_first"))
    return (summed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("_nth") - F.col("_first"))
            .select(*rows.columns, "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row; the texts are read once and never moved."""
    sizes = docs.select("doc_id", document_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return cut_by_size(write_checkpoint(sizes, "document_sizes"), "doc_id", shards)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes.

    ``law`` names what the shards promise: sizes in bytes. Adding a shard moves every cut,
    so there is no shard that a row would keep in a grown set and ``grown_shard`` is null.
    """
    placed = shard_documents(read_table(spark, base_dir, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
