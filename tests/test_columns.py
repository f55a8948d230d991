import pytest
from pyspark.sql import types as T

from precinct.operators import columns as C


def test_union_pads_and_resolves_conflicts(spark):
    a = spark.createDataFrame([(1, "x", 5)], "id int, code string, n int")
    b = spark.createDataFrame([(2, 7, 2.5)], "id bigint, code int, w double")
    out = C.union_aligned([a, b])
    assert dict((f.name, f.dataType.simpleString()) for f in out.schema.fields) == {
        "id": "bigint", "code": "string", "n": "int", "w": "double"}
    assert sorted(map(tuple, out.collect()), key=repr) == sorted([(1, "x", 5, None), (2, "7", None, 2.5)], key=repr)


def test_normalize_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "` Name ` int, `AGE` int")
    assert C.normalize_column_names(df).columns == ["name", "age"]
    with pytest.raises(ValueError):
        C.normalize_column_names(spark.createDataFrame([(1, 2)], "`a` int, `A ` int"))


def test_reorder_and_select(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert C.reorder_columns(df, ["c", "a"]).columns == ["c", "a", "b"]
    assert C.select_columns(df, ["c", "zz", "a"], if_present=True).columns == ["c", "a"]


def test_conform_declared_types_and_defaults(spark):
    # Made-up rows with a bad amount and missing values.
    df = spark.createDataFrame([("1.5", None, "x"), ("N/A", 3, None)], "Amount string, n int, s string")
    schema = T.StructType([T.StructField("Amount", T.DoubleType()), T.StructField("n", T.LongType()),
                           T.StructField("s", T.StringType()), T.StructField("flag", T.BooleanType())])
    out = C.conform_to_schema(df, schema)
    assert [tuple(r) for r in out.collect()] == [(1.5, None, "x", None), (None, 3, None, None)]
    filled = C.conform_to_schema(df, schema, fill_defaults=True)
    assert [tuple(r) for r in filled.collect()] == [(1.5, 0, "x", False), (0.0, 3, "", False)]
