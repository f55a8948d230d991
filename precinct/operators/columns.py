"""Column-level operators: aligned unions, name normalisation, ordering and schema shaping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def union_aligned(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column a frame lacks is padded with typed nulls.

    A side's real value is never overwritten and duplicates are kept. Numeric columns
    are widened by the union itself; other type conflicts are cast to text first, since
    Spark refuses to union, say, text with integers.
    """
    types: dict[str, set] = {}
    for f in frames:
        for fld in f.schema.fields:
            types.setdefault(fld.name, set()).add(fld.dataType)
    to_text = {n for n, ts in types.items()
               if len(ts) > 1 and not all(isinstance(t, _NUMERIC) for t in ts)}
    shaped = [
        f.select(*[F.col(_q(c)).cast("string").alias(c) if c in to_text else F.col(_q(c)) for c in f.columns])
        for f in frames
    ]
    out = shaped[0]
    for f in shaped[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lower-case every column name; refuse names that would collide."""
    names = [c.strip().lower() for c in df.columns]
    dup = sorted({n for n in names if names.count(n) > 1})
    if dup:
        raise ValueError(f"column names collide after normalising: {dup}")
    return df.toDF(*names)


def reorder_columns(df: DataFrame, first: list[str]) -> DataFrame:
    """The named columns first (in the given order), then the rest as they were."""
    rest = [c for c in df.columns if c not in first]
    return df.select(*[F.col(_q(c)) for c in first + rest])


def select_columns(df: DataFrame, cols: list[str], if_present: bool = False) -> DataFrame:
    """Project to ``cols``; with ``if_present`` names the frame lacks are skipped."""
    keep = [c for c in cols if c in df.columns] if if_present else cols
    return df.select(*[F.col(_q(c)) for c in keep])


def _default_for(dt: T.DataType):
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)):
        return F.lit(0).cast(dt)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        return F.lit(0.0).cast(dt)
    if isinstance(dt, T.StringType):
        return F.lit("")
    if isinstance(dt, T.BooleanType):
        return F.lit(False)
    return None


_PLAIN = (T.StringType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType) + _NUMERIC


def conform_to_schema(df: DataFrame, schema: T.StructType | None = None, fill_defaults: bool = False) -> DataFrame:
    """Shape rows for a warehouse table.

    With ``schema`` each declared column is read with ``try_cast`` (null when a value does
    not fit) and a declared column the frame lacks becomes null; without it the frame's
    own columns are kept, nested or unusual types turned into text. With
    ``fill_defaults`` every null becomes its type's default (0, 0.0, '' or false), for
    tables whose columns do not accept nulls.
    """
    if schema is not None:
        cols = [(F.col(_q(f.name)).try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType))
                .alias(f.name) for f in schema.fields]
    else:
        cols = [(F.col(_q(f.name)) if isinstance(f.dataType, _PLAIN) else F.to_json(F.col(_q(f.name))))
                .alias(f.name) for f in df.schema.fields]
    out = df.select(*cols)
    if not fill_defaults:
        return out
    filled = []
    for f in out.schema.fields:
        d = _default_for(f.dataType)
        c = F.col(_q(f.name))
        filled.append((F.coalesce(c, d) if d is not None else c).alias(f.name))
    return out.select(*filled)
