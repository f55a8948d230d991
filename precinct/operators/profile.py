"""Whole-table column profiles computed in a single aggregate pass.

Each profile computes one aggregate per column inside one ``agg`` (so the table is
scanned once and partially aggregated on every executor) and then turns the one wide
row into one row per column with ``stack``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.FloatType, T.DoubleType)
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(name: str) -> str:
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"


def is_missing_value(field: T.StructField, blank_is_missing: bool = False) -> Column:
    """Null, NaN for floating columns, and optionally blank text (only white space)."""
    c = F.col(_q(field.name))
    cond = c.isNull()
    if isinstance(field.dataType, _FLOATS):
        cond = cond | F.isnan(c)
    if blank_is_missing and isinstance(field.dataType, T.StringType):
        cond = cond | c.rlike(r"^\s*$")
    return cond


def _unpivot(wide: DataFrame, names: list[str], value_cols: list[list[str]], out_names: list[str]) -> DataFrame:
    pieces = ", ".join(_lit(n) + ", " + ", ".join(_q(v) for v in vals) for n, vals in zip(names, value_cols))
    cols = ", ".join(["column_name"] + out_names)
    return wide.select(F.expr(f"stack({len(names)}, {pieces}) as ({cols})"))


def profile_nulls(df: DataFrame, with_total: bool = False) -> DataFrame:
    """``column_name``, ``null_count`` (null, or NaN in floating columns), ``row_count``;
    optionally ``total_nulls`` summed over all columns."""
    fields = df.schema.fields
    aggs = [F.count_if(is_missing_value(f)).alias(f"_n{i}") for i, f in enumerate(fields)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    long = _unpivot(wide.select("*", *[F.col("_rows").alias(f"_r{i}") for i in range(len(fields))]),
                    [f.name for f in fields], [[f"_n{i}", f"_r{i}"] for i in range(len(fields))],
                    ["null_count", "row_count"])
    if not with_total:
        return long
    total = "+".join(f"_n{i}" for i in range(len(fields))) or "0"
    long = _unpivot(
        wide.select("*", F.expr(total).alias("_t"),
                    *[F.col("_rows").alias(f"_r{i}") for i in range(len(fields))]).select(
            "*", *[F.col("_t").alias(f"_t{i}") for i in range(len(fields))]),
        [f.name for f in fields], [[f"_n{i}", f"_t{i}", f"_r{i}"] for i in range(len(fields))],
        ["null_count", "total_nulls", "row_count"],
    )
    return long


def profile_missing(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value (null, NaN or blank text) and the count."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_if(is_missing_value(f, True)).alias(f"_n{i}") for i, f in enumerate(fields)])
    long = _unpivot(wide, [f.name for f in fields], [[f"_n{i}"] for i in range(len(fields))], ["missing_count"])
    return long.where(F.col("missing_count") > 0)


def profile_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct non-null values per column (NaN counts once; text compares exactly)."""
    fields = df.schema.fields
    wide = df.agg(*[F.count_distinct(F.col(_q(f.name))).alias(f"_d{i}") for i, f in enumerate(fields)])
    return _unpivot(wide, [f.name for f in fields], [[f"_d{i}"] for i in range(len(fields))], ["distinct_count"])


def is_numeric(field: T.StructField) -> bool:
    """Whether a field holds numbers (integers, floats or decimals)."""
    return isinstance(field.dataType, _NUMERIC)
