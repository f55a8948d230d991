"""Order-dependent operators that stay parallel when one group is huge.

A plain ``Window.partitionBy(g).orderBy(o)`` sends every row of group ``g`` to one
task. A pattern file, a currency or a pattern label may hold a third of all rows, so
the operators here split each group into bounded pieces, summarise the pieces in a
small table, and feed the summaries back as offsets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from precinct.storage import write_checkpoint


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def forward_fill(df: DataFrame, group_cols: list[str], order_col: str, setter: str, out: str,
                 chunk_rows: int = 100_000) -> DataFrame:
    """Carry the last non-null ``setter`` value forward within each group in ``order_col`` order.

    ``order_col`` is an integer position (a line number). Each group is cut into chunks
    of ``chunk_rows`` positions. A window fills within a chunk; each chunk's last setter
    goes to a small per-chunk table whose own window yields the value carried into the
    next chunk. No task ever holds more than one chunk of a group.
    """
    chunk = F.floor(F.col(order_col) / F.lit(chunk_rows))
    d = df.withColumn("_chunk", chunk)
    keys = group_cols + ["_chunk"]
    last_in_chunk = (
        d.groupBy(*keys)
        .agg(F.max_by(F.when(F.col(setter).isNotNull(), F.struct(F.col(setter).alias("v"))),
                      F.when(F.col(setter).isNotNull(), F.col(order_col))).alias("_last"))
    )
    carry_w = Window.partitionBy(*group_cols).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_chunk.select(*keys, F.last("_last", ignorenulls=True).over(carry_w).alias("_carry"))
    within_w = Window.partitionBy(*keys).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = d.withColumn("_within", F.last(setter, ignorenulls=True).over(within_w))
    joined = filled.join(carry, [filled[c].eqNullSafe(carry[c]) for c in keys], "left")
    return joined.select(
        *[filled[c] for c in df.columns],
        F.coalesce(F.col("_within"), F.col("_carry.v")).alias(out),
    )


def ordered_ranks(df: DataFrame, part_cols: list[str], order_col: str, name: str = "ranks") -> DataFrame:
    """Rank rows by ``order_col`` within ``part_cols`` without a per-group window.

    Adds ``rank_desc`` (1 + rows with a larger value), ``rank_asc`` (1 + rows with a
    smaller value), ``dense_rank_asc`` (1 + distinct smaller values) and
    ``row_number_asc`` (1..n ascending, ties in any order). Nulls sort below every value
    and equal each other; null partition keys form one partition.

    Steps: the rows are checkpointed with their partition and position (stable row
    identity); distinct values with their counts are range-partitioned and
    checkpointed; per-(range partition, group) totals form a small table whose prefix
    sums give each range partition's offset; a window inside each range partition adds
    the local prefix. Ties are numbered per input partition, so a value held by a third
    of all rows is still spread over every partition.
    """
    spark = df.sparkSession
    P, O = part_cols, order_col
    base = write_checkpoint(
        df.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()),
        f"{name}_rows",
    )
    v = value_positions(base.groupBy(*P, O).agg(F.count(F.lit(1)).alias("_c")), P, O, f"{name}_values")
    ties = base.groupBy(*P, O, "_pid").agg(F.count(F.lit(1)).alias("_tc"))
    tie_w = Window.partitionBy(*P, O).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.select(*P, O, "_pid", F.coalesce(F.sum("_tc").over(tie_w), F.lit(0)).alias("_toff"))
    ties = ties.join(v, _null_safe(ties, v, P + [O])).select(
        *[ties[c] for c in P], ties[O], ties["_pid"], ties["_toff"], v["_c"], v["_less"], v["_dless"], v["_total"]
    )
    rn_local = F.row_number().over(Window.partitionBy(*P, O, "_pid").orderBy("_pos"))
    rows = base.withColumn("_rn", rn_local)
    out = rows.join(ties, _null_safe(rows, ties, P + [O, "_pid"]))
    return out.select(
        *[rows[c] for c in df.columns],
        (out["_total"] - out["_less"] - out["_c"] + 1).cast("int").alias("rank_desc"),
        (out["_less"] + 1).cast("int").alias("rank_asc"),
        (out["_dless"] + 1).cast("int").alias("dense_rank_asc"),
        (out["_less"] + out["_toff"] + out["_rn"]).cast("int").alias("row_number_asc"),
    )


def value_positions(values: DataFrame, part_cols: list[str], order_col: str, name: str = "values") -> DataFrame:
    """For distinct values with counts ``_c``: rows below each value within its group.

    Input: one row per (group, value) with its row count ``_c``. Output adds ``_less``
    (rows with a smaller value), ``_dless`` (distinct smaller values) and ``_total``
    (rows of the group). Values are range-partitioned and checkpointed so every task
    holds one contiguous slice; the per-slice totals form a table with at most
    (slices + groups) rows whose prefix sums are the slice offsets.
    """
    spark = values.sparkSession
    P, O = part_cols, order_col
    n_parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = write_checkpoint(
        values.repartitionByRange(n_parts, *[F.col(c).asc_nulls_first() for c in P], F.col(O).asc_nulls_first())
        .withColumn("_rp", F.spark_partition_id()),
        name,
    )
    per_part = values.groupBy("_rp", *P).agg(F.sum("_c").alias("_sc"), F.count(F.lit(1)).alias("_nc"))
    before = Window.partitionBy(*P).orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*P)
    offsets = per_part.select(
        "_rp", *P,
        F.coalesce(F.sum("_sc").over(before), F.lit(0)).alias("_off_c"),
        F.coalesce(F.sum("_nc").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_sc").over(whole).alias("_total"),
    )
    local = Window.partitionBy("_rp", *P).orderBy(F.col(O).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    v = values.select(
        "_rp", *P, O, "_c",
        F.coalesce(F.sum("_c").over(local), F.lit(0)).alias("_lc"),
        F.count(F.lit(1)).over(local).alias("_ln"),
    )
    return v.join(offsets, _null_safe(v, offsets, ["_rp"] + P)).select(
        *[v[c] for c in P], v[O], v["_c"],
        (offsets["_off_c"] + v["_lc"]).alias("_less"),
        (offsets["_off_n"] + v["_ln"]).alias("_dless"),
        offsets["_total"],
    )


def exact_quantiles(long: DataFrame, key: str, value: str, probs: list[float], name: str = "quantiles") -> DataFrame:
    """Exact quantiles per key with linear interpolation at position p * (n - 1).

    ``long`` holds one row per non-null value. Distinct values are counted (partial
    aggregation), positioned with :func:`value_positions`, and only the values at the
    two positions around each target are kept, so no task ever sorts a whole group.
    Output: ``key`` and one double column ``q<i>`` per probability.
    """
    counts = long.groupBy(key, value).agg(F.count(F.lit(1)).alias("_c"))
    pos = value_positions(counts, [key], value, name)
    def at(k):
        return (F.col("_less") <= k) & (k < F.col("_less") + F.col("_c"))

    aggs = []
    for i, p in enumerate(probs):
        target = F.lit(p) * (F.col("_total") - 1)
        lo, hi = F.floor(target), F.ceil(target)
        aggs += [F.max(F.when(at(lo), F.col(value))).alias(f"_lo{i}"), F.max(F.when(at(hi), F.col(value))).alias(f"_hi{i}"),
                 F.max(target - lo).alias(f"_fr{i}")]
    got = pos.groupBy(key).agg(*aggs)
    return got.select(key, *[
        (F.col(f"_lo{i}") + (F.col(f"_hi{i}") - F.col(f"_lo{i}")) * F.col(f"_fr{i}")).alias(f"q{i}")
        for i in range(len(probs))
    ])
