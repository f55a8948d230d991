import hashlib

import pytest
from pyspark.sql import functions as F

from precinct.storage import append_table, derived_table, loaded_from, replace_table, restore_table, table_loads, write_checkpoint


def test_append_survives_a_forgotten_catalog_entry(spark):
    df = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    spark.sql("DROP TABLE IF EXISTS precinct_test.appended")
    append_table(df, "precinct_test.appended")
    n1 = spark.table("precinct_test.appended").count()
    # The catalog entry goes away (as in a new session); the files stay.
    spark.sql("DROP TABLE precinct_test.appended")
    append_table(df, "precinct_test.appended")
    assert spark.table("precinct_test.appended").count() == n1 + 2


def test_replace_is_idempotent(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    replace_table(df, "precinct_test.replaced")
    replace_table(df, "precinct_test.replaced")
    spark.sql("DROP TABLE precinct_test.replaced")
    replace_table(df, "precinct_test.replaced")
    assert sorted(map(tuple, spark.table("precinct_test.replaced").collect())) == [(1, "a"), (2, "b")]


def _rows(spark, table):
    return sorted(map(tuple, spark.table(table).collect()))


def test_a_load_that_dies_leaves_the_rows_before(spark):
    table = "precinct_test.dying"
    replace_table(spark.createDataFrame([(1, "a")], "k int, v string"), table, source="first")
    earlier = spark.table(table)
    broken = spark.range(0, 100, 1, 4).select(F.col("id").cast("int").alias("k"), F.when(F.col("id") == 99, F.raise_error(F.lit("lost"))).otherwise("b").alias("v"))
    with pytest.raises(Exception, match="lost"):
        replace_table(broken, table, source="second")
    assert _rows(spark, table) == [(1, "a")] and loaded_from(spark, table) == "first"
    replace_table(spark.createDataFrame([(2, 2.5)], "k int, w double"), table, source="third")
    assert _rows(spark, table) == [(2, 2.5)] and spark.table(table).columns == ["k", "w"]
    assert [tuple(r) for r in earlier.collect()] == [(1, "a")]

    restore_table(spark, table, 1)
    assert _rows(spark, table) == [(1, "a")] and loaded_from(spark, table) == "first"
    assert [r.number for r in table_loads(spark, table).orderBy("number").collect()] == [1, 2, 3]
    with pytest.raises(ValueError):
        restore_table(spark, table, 9)


def test_rows_of_a_load_key_are_added_once(spark):
    table = "precinct_test.keyed"
    day = spark.createDataFrame([(2, "b"), (1, "a")], "k int, v string")
    assert append_table(day, table, load_key="2024-05-01") and not append_table(day, table, load_key="2024-05-01")
    assert append_table(day.limit(1), table, load_key="it's / another") and append_table(day, table)
    assert spark.table(table).count() == 5
    # An attempt that died after writing, before it was recorded, is written anew.
    folder = table_loads(spark, table).first()["folder"]
    day.write.parquet(f"{folder}/load-{hashlib.sha256(b'2024-05-02').hexdigest()}")
    assert append_table(day, table, load_key="2024-05-02") and spark.table(table).count() == 7
    replace_table(day, table)
    assert append_table(day, table, load_key="2024-05-01") and spark.table(table).count() == 4


def test_a_derived_table_is_built_once_for_each_version_of_its_inputs(spark, tmp_path):
    source, built = str(tmp_path / "numbers.parquet"), []

    def total():
        built.append(1)
        return spark.read.parquet(source).agg(F.sum("id").alias("total"))

    def read():
        return derived_table(spark, f"totals_{tmp_path.name}", [source], total).first()["total"]

    spark.range(5).write.parquet(source)
    assert (read(), read(), len(built)) == (10, 10, 1)
    spark.range(5, 7).write.mode("append").parquet(source)
    assert (read(), read(), len(built)) == (21, 21, 2)


def test_checkpoint_round_trip(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    assert sorted(r.x for r in write_checkpoint(df, "unit").collect()) == list(range(10))
