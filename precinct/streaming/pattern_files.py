"""Incremental loading of laundering-pattern files with Structured Streaming.

New lines (``source_file``, ``line_no``, ``value``) in a landing folder are picked up by a
file-source stream. Files may arrive whole, in any order, or grow: the parts of a file come
in order of its lines, over any number of micro-batches. What a file's last BEGIN line said
is kept from batch to batch, so its next part goes on with that label. Each batch is
otherwise parsed like the batch job and written to its own folder named by the batch id:

* the stream's checkpoint records which files each batch id covers, so after a stop a
  restarted query replays an unfinished batch with the same files and the same id;
* writing a batch folder replaces whatever an interrupted attempt left, and its
  files appear only when the write job commits, so a batch is never half loaded and
  never loaded twice; the labels it started from are those of the batches before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from precinct.plans import laundering as L

LINE_SCHEMA = "source_file string, line_no bigint, value string"
LABEL_SCHEMA = "source_file string, last_line bigint, header struct<label: string>"
#: Every so many batches, the labels of all files are written, so that no batch reads further back.
FULL_LABELS_EVERY = 50

STREAM_TABLE = "precinct_warehouse.laundering_transactions_stream"


def _location(spark: SparkSession, table: str) -> str | None:
    if not spark.catalog.tableExists(table):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").collect()
    return rows[0].data_type if rows else None


def _register(spark: SparkSession, table: str, table_path: str) -> None:
    database = table.rpartition(".")[0]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    current = _location(spark, table)
    if current is not None and current.rstrip("/").removeprefix("file:") != table_path.rstrip("/").removeprefix("file:"):
        # The name points at another load's folder: re-point it (the entry is external, no files go).
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{table_path}'")
    # The batch folders are partitions of the table; list the new ones in the catalog.
    spark.sql(f"MSCK REPAIR TABLE {table}")
    spark.sql(f"REFRESH TABLE {table}")


def _labels_before(spark: SparkSession, labels_path: str, batch_id: int) -> DataFrame:
    """For each file, the last line that batches before ``batch_id`` had and the header in force there."""
    first = max(0, batch_id - 1) // FULL_LABELS_EVERY * FULL_LABELS_EVERY
    try:
        seen = spark.read.schema(f"{LABEL_SCHEMA}, batch_id int").parquet(labels_path).where(F.col("batch_id").between(first, batch_id - 1))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LABEL_SCHEMA)
    last = seen.groupBy("source_file").agg(F.max_by(F.struct("last_line", "header"), "batch_id").alias("s"))
    return last.select("source_file", "s.*")


def _write_batch(table_path: str, labels_path: str, table: str | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = _labels_before(spark, labels_path, batch_id)
        lines = L.with_headers(batch.select("source_file", "line_no", "value"))
        spans = lines.groupBy("source_file").agg(F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"),
                                                 F.max_by("header", "line_no").alias("header"))
        earlier = before.select("source_file", F.col("last_line").alias("line_before"), F.col("header").alias("header_before"))
        # A file that starts again from its first line is another copy; any other step back would get wrong labels.
        follows = F.when(F.col("first_line") > F.col("line_before"), True).when(F.col("first_line") > 1, F.raise_error(F.concat(
            F.lit("lines of "), "source_file", F.lit(" arrived after later ones: "), F.col("first_line").cast("string"))).cast("boolean"))
        joined = spans.join(earlier, "source_file", "left").withColumn("carried", F.when(F.col("line_before").isNotNull() & follows, F.col("header_before")))
        labels = joined.select("source_file", "last_line", F.coalesce("header", "carried").alias("header"))
        if batch_id % FULL_LABELS_EVERY == 0:
            labels = labels.unionByName(before.join(spans, "source_file", "left_anti"))
        # Only a replay of this same batch finds these folders; it replaces its own output.
        labels.write.mode("overwrite").parquet(f"{labels_path}/batch_id={batch_id}")

        carried = joined.where("carried is not null").select("source_file", "carried")
        whole = lines.join(carried, "source_file", "left").withColumn("header", F.coalesce("header", "carried"))
        L.labelled_transactions(whole).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")
        if table:
            _register(spark, table, table_path)
    return write


def start_pattern_stream(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         table: str | None = STREAM_TABLE) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into the batch-folder table at ``table_path``,
    registered in the catalog as ``table`` (its partition column is the batch id).

    The labels in force at the end of each file are kept in ``checkpoint_dir`` too."""
    if table:
        try:
            _register(spark, table, table_path)
        except AnalysisException as missing:
            # Nothing loaded yet: the first batch registers the table.
            if missing.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    lines = reader.parquet(landing_dir)
    writer = lines.writeStream.foreachBatch(_write_batch(table_path, f"{checkpoint_dir}/labels", table)).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_rows(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded transaction table: every committed batch folder, without the batch id."""
    cols = L.FIELDS + ["Suspicious_Type"]
    try:
        df = spark.read.parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = spark.createDataFrame([], L.label_blocks(spark.createDataFrame([], LINE_SCHEMA)).schema)
        return empty.select(*cols)
    return df.select(*[F.col(c) for c in cols])
