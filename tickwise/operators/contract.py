"""The storage contract of the stored tables: typed, rounded, never null.

`conform` casts each column to its stored type, rounding decimals half away from zero,
and splits the rows into those that hold and those that break the contract, with the
first broken rule. Checks run on Spark's expressions, in the same projection as the
casts, so conforming a batch costs no extra pass over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, StructType


def _typed(col: Column, dtype) -> Column:
    if isinstance(dtype, DecimalType):
        return F.round(col.try_cast(DecimalType(38, 18)), dtype.scale).try_cast(dtype)
    return col.try_cast(dtype)


def _is_bad_float(col: Column, dtype) -> Column:
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.isnan(col) | (F.abs(col) == F.lit(float("inf")))
    return F.lit(False)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Rows of `df` typed to `schema`, with a `violation` naming the first broken rule, or
    null: `<column>_missing` for a null, `<column>_invalid` for a value the type cannot
    hold (overflow, bad text) or a NaN or infinite number."""
    # A column that has its stored type already can only lack a value, so it is neither cast nor checked further.
    given = {f.name: f.dataType for f in df.schema.fields}
    cast = [f for f in schema.fields if given.get(f.name) != f.dataType or isinstance(f.dataType, (DoubleType, FloatType))]
    typed = df.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) if f in cast else f.name for f in schema.fields],
                      *[F.col(f.name).alias(f"_raw_{f.name}") for f in cast])
    broken = []
    for f in schema.fields:
        val = F.col(f.name)
        raw = F.col(f"_raw_{f.name}") if f in cast else val
        broken.append((f"{f.name}_missing", raw.isNull()))
        if f in cast:
            broken.append((f"{f.name}_invalid", val.isNull() | _is_bad_float(raw, f.dataType)))
    rule = F.coalesce(*[F.when(is_broken, F.lit(name)) for name, is_broken in broken])
    return typed.select(*[f.name for f in schema.fields], rule.alias("violation"))


def holding(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("violation").isNull()).drop("violation")


def breaking(conformed: DataFrame) -> DataFrame:
    return conformed.where(F.col("violation").isNotNull())
