"""Where jobs keep checkpoints and warehouse tables.

Checkpoints go under the shared folder the cluster names in ``spark.checkpoint.dir``.
Only when a session has none (a local test session) is a fresh private folder made, so
every executor of a real cluster always writes to shared storage.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one gets a private folder."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="precinct-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run's named output."""
    return f"{checkpoint_root(spark)}/precinct/{name}/{uuid.uuid4().hex}"


def write_checkpoint(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the checkpoint root and read it back.

    The read-back frame has a short lineage, so a lost executor re-reads files instead
    of recomputing the whole upstream plan.
    """
    spark = df.sparkSession
    path = output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def file_versions(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of the files at ``paths``; it changes when any of them does."""
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha256(repr((sorted(paths), *map(str, found))).encode()).hexdigest()


def derived_table(spark: SparkSession, name: str, inputs: list[str], build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes of the files at ``inputs``, made once for each version of them.

    It lies under the checkpoint root, so later jobs and sessions with the same root read it
    back. ``name`` stands for what is computed: give a changed computation a new one.
    """
    index = f"{checkpoint_root(spark)}/precinct/derived/{name}"
    version = file_versions(spark, inputs)
    try:
        known = spark.read.schema("version string, folder string").parquet(index).where(F.col("version") == version).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        known = None
    if known is None:
        folder = output_path(spark, name)
        build().write.parquet(folder)
        # Listed only once it is whole, so a build that died is never read.
        known = spark.createDataFrame([(version, folder)], "version string, folder string")
        known.coalesce(1).write.mode("append").parquet(index)
        known = known.first()
    return spark.read.parquet(known["folder"])


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the catalog database if it does not exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


LOADS = "number long, folder string, load_key string, source string"


def _table_location(spark: SparkSession, table: str) -> tuple[str, str]:
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    ensure_database(spark, database)
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    return f"`{database}`.`{name}`", f"{root}/{name}"


def table_loads(spark: SparkSession, table: str) -> DataFrame:
    """The loads of ``table``: ``number``, the ``folder`` with its rows, ``load_key`` of an append, ``source``.

    A load is in force once it is listed here. The last one without a key names the rows that
    the table shows; those with a key were appended to them.
    """
    try:
        return spark.read.schema(LOADS).parquet(f"{_table_location(spark, table)[1]}/loads")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOADS)


def _current(spark: SparkSession, table: str) -> Row | None:
    return table_loads(spark, table).where("load_key is null").orderBy(F.desc("number"), "folder").first()


def _record(spark: SparkSession, table: str, *load: int | str | None) -> None:
    spark.createDataFrame([load], LOADS).coalesce(1).write.mode("append").parquet(f"{_table_location(spark, table)[1]}/loads")


def _show(spark: SparkSession, table: str, folder: str) -> None:
    """Let the catalog entry of ``table`` show the rows in ``folder``."""
    qualified, _ = _table_location(spark, table)
    create = f"CREATE TABLE {qualified} USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'"
    if not spark.catalog.tableExists(table):
        spark.sql(create)
    elif spark.table(table).schema == spark.read.option("recursiveFileLookup", True).parquet(folder).schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
    else:
        # The entry is external: no files go with it.
        spark.sql(f"DROP TABLE {qualified}")
        spark.sql(create)
    spark.sql(f"REFRESH TABLE {qualified}")


def replace_table(df: DataFrame, table: str, source: str = "") -> None:
    """Replace a table's contents with ``df``; running it twice leaves the same table.

    The rows go to a new folder first, then the load is recorded and the catalog turns to it.
    A load that dies on the way leaves the rows of the one before, and so do readers that
    started earlier. ``source`` names what the rows came from. Earlier loads stay on disk for
    :func:`restore_table`.
    """
    spark = df.sparkSession
    folder = f"{_table_location(spark, table)[1]}/rows/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    last = table_loads(spark, table).agg(F.max("number")).first()[0]
    _record(spark, table, (last or 0) + 1, folder, None, source)
    _show(spark, table, folder)


def restore_table(spark: SparkSession, table: str, number: int) -> None:
    """Show the rows of an earlier load again, with what was appended to them."""
    load = table_loads(spark, table).where((F.col("number") == number) & F.col("load_key").isNull()).first()
    if load is None:
        raise ValueError(f"{table} has no load {number}")
    last = table_loads(spark, table).agg(F.max("number")).first()[0]
    _record(spark, table, last + 1, load["folder"], None, load["source"])
    _show(spark, table, load["folder"])


def append_table(df: DataFrame, table: str, load_key: str | None = None) -> bool:
    """Append the rows of ``df``, creating database and table if missing; false if ``load_key`` was appended before.

    A job that may be repeated gives its rows a key, such as the day they are for; rows of a
    key are added once. Rows are sorted within each file by the first column, so that readers
    can skip files on it. Catalogs that forgot the table find its earlier rows again.
    """
    spark = df.sparkSession
    current = _current(spark, table)
    if current is None:
        replace_table(df.limit(0), table)
        current = _current(spark, table)
    folder, rows = current["folder"], df.sortWithinPartitions(df.columns[0])
    if load_key is None:
        rows.write.mode("append").parquet(folder)
    else:
        same = (F.col("folder") == folder) & (F.col("load_key") == load_key)
        if not table_loads(spark, table).where(same).isEmpty():
            return False
        # Only an attempt at this same load that died finds the folder; its rows are replaced.
        rows.write.mode("overwrite").parquet(f"{folder}/load-{hashlib.sha256(load_key.encode()).hexdigest()}")
        _record(spark, table, current["number"], folder, load_key, "")
    _show(spark, table, folder)
    return True


def loaded_from(spark: SparkSession, table: str) -> str | None:
    """What :func:`replace_table` last loaded ``table`` from, with the catalog showing that load; None if it was never loaded."""
    current = _current(spark, table)
    if current is not None:
        _show(spark, table, current["folder"])
    return current and current["source"]
