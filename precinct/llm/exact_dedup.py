"""Exact deduplication by a stream that remembers every text it has seen.

The stream's state is on disk and never expires. For each digest it holds the row that
stays, where that row's content lies, and how many rows had the digest. A digest seen
twice is only a hit; the texts behind hits are then compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from precinct.sources.tables import read_table
from precinct.storage import output_path, write_checkpoint

DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Each of the many small stores would otherwise reserve megabytes ahead for its log.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
#: Digest files a micro-batch takes.
FILES_PER_BATCH = 2000
#: Bits of the filter that finds rows with a hit: 16 MB at most, whatever the input.
FILTER_BITS = 1 << 27
BITMAP_BITS = 32768

def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def with_locators(docs: DataFrame) -> DataFrame:
    """Each row as ``doc`` and ``at``, the file and row that hold it; rows of no file are written first."""
    def located(rows: DataFrame) -> DataFrame:
        return rows.select(F.struct(*(rows[c] for c in rows.columns)).alias("doc"),
                           F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("at"))

    try:
        return located(docs)
    except AnalysisException:
        return located(write_checkpoint(docs, "documents"))


def remember(arrivals: DataFrame, updates: str, checkpoint: str) -> None:
    """Run the stream of ``digest, doc_id, at`` over all that has arrived, from where it last stopped.

    Each micro-batch writes the digests it changed to its own folder of ``updates``; a
    batch repeated after a failure replaces its own folder.
    """
    changed = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "at")).alias("kept"), F.count(F.lit(1)).alias("group_size"))

    def save(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{updates}/batch={number}")

    (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .foreachBatch(save).start().awaitTermination())


def _digests(located: DataFrame, digest: Callable[[Column], Column], *columns: str) -> DataFrame:
    """``digest`` and the named of ``text, doc_id, at``; a null text is empty."""
    rows = located.select(F.coalesce("doc.text", F.lit("")).alias("text"), F.col("doc.doc_id").alias("doc_id"), "at")
    return rows.select(digest(F.col("text")).alias("digest"), *columns)


def _hits(located: DataFrame, digest: Callable[[Column], Column], classes: DataFrame) -> DataFrame:
    """``digest, text`` of the rows whose digest has more than one row, and of few others.

    A bitmap of fixed size, sent to every task, spares the texts without a hit a shuffle.
    """
    position = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS))
    bitmap = (classes.where("group_size > 1").select(position.alias("p"))
              .groupBy(F.expr(f"p div {BITMAP_BITS}").alias("_bucket")).agg(F.expr(f"bitmap_construct_agg(p % {BITMAP_BITS})").alias("_bits")))
    rows = _digests(located, digest, "text").withColumn("_p", position)
    bit = f"shiftright(conv(hex(substring(_bits, cast(_p % {BITMAP_BITS} div 8 as int) + 1, 1)), 16, 10), cast(_p % 8 as int)) & 1 = 1"
    return (rows.withColumn("_bucket", F.expr(f"_p div {BITMAP_BITS}")).join(F.broadcast(bitmap), "_bucket")
            .where(F.expr(bit)).select("digest", "text"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``doc_id, at, digest, keep_id, group_size, kept`` for every row of ``docs``.

    Rows with the same text form a group and the one with the largest ``doc_id`` stays; of
    rows repeated with that id too, the last by file and row. A null text counts as empty.
    Different texts of equal digest are told apart by their bytes. An empty table gives no
    rows.
    """
    return _duplicates(with_locators(docs), digest, files_per_batch)


def _duplicates(located: DataFrame, digest: Callable[[Column], Column] = sha256, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    spark = located.sparkSession
    folder = output_path(spark, "text_digests")
    _digests(located, digest, "doc_id", "at").write.parquet(folder)
    seen = spark.read.parquet(folder)

    session = spark.newSession()
    for name, value in (DISK_STATE | {"spark.sql.shuffle.partitions": spark.conf.get("spark.sql.shuffle.partitions")}).items():
        session.conf.set(name, value)
    updates = output_path(spark, "text_classes")
    seen.limit(0).select("digest", F.struct("doc_id", "at").alias("kept"), F.lit(0).cast("long").alias("group_size")).write.parquet(f"{updates}/batch=-1")
    remember(session.readStream.schema(seen.schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder),
             updates, output_path(spark, "text_stream"))
    # Groups only grow, so the largest size comes with the latest decision.
    classes = spark.read.parquet(updates).groupBy("digest").agg(
        F.max(F.struct("group_size", "kept")).alias("last")).select("digest", "last.*")
    classes = write_checkpoint(classes, "text_classes_final")

    checked = _hits(located, digest, classes).groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
    collided = write_checkpoint(checked.where("low != high").select("digest"), "digest_collisions")
    if not collided.isEmpty():
        return _told_apart(located, digest, seen, classes, collided)
    return _decided(seen.join(classes, "digest"))


def _decided(rows: DataFrame) -> DataFrame:
    return rows.select("doc_id", "at", "digest", F.col("kept.doc_id").alias("keep_id"), "group_size",
                       (F.struct("doc_id", "at") == F.col("kept")).alias("kept"))


def _told_apart(located: DataFrame, digest: Callable[[Column], Column], seen: DataFrame, classes: DataFrame,
                collided: DataFrame) -> DataFrame:
    """The groups where unequal texts share a digest: those texts themselves are the key."""
    texts = _digests(located, digest, "text", "doc_id", "at").join(collided, "digest", "left_semi")
    groups = texts.groupBy("digest", "text").agg(F.max(F.struct("doc_id", "at")).alias("kept"), F.count(F.lit(1)).alias("group_size"))
    plain = seen.join(collided, "digest", "left_anti").join(classes, "digest")
    return _decided(plain).unionByName(_decided(texts.join(groups, ["digest", "text"])))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with its columns."""
    located = with_locators(docs)
    dropped = _duplicates(located).where("not kept").select("at")
    return located.join(dropped, "at", "left_anti").select("doc.*")


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which one of its exact copies stays."""
    found = exact_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
