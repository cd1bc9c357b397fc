"""Schema enforcement, evolution and generated columns for appends.

``conform`` matches incoming columns to a target schema by name, casting each
to the target type, nested struct fields and array elements included (Spark's
own struct cast goes by position). Columns the target lacks are refused, or
appended at the end when evolution is requested; target columns missing from
the input become NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """The incoming rows carry columns the target table lacks."""


def cast_by_name(col: Column, source: T.DataType, target: T.DataType) -> Column:
    """Cast ``col`` from ``source`` to ``target``, matching struct fields by name."""
    if isinstance(target, T.StructType) and isinstance(source, T.StructType):
        src = {f.name: f.dataType for f in source.fields}
        fields = []
        for f in target.fields:
            if f.name in src:
                fields.append(cast_by_name(col.getField(f.name), src[f.name], f.dataType).alias(f.name))
            else:
                fields.append(F.lit(None).cast(f.dataType).alias(f.name))
        return F.when(col.isNull(), F.lit(None).cast(target)).otherwise(F.struct(*fields))
    if isinstance(target, T.ArrayType) and isinstance(source, T.ArrayType):
        if isinstance(target.elementType, (T.StructType, T.ArrayType)):
            return F.transform(col, lambda x: cast_by_name(x, source.elementType, target.elementType))
    if source == target:
        return col
    return col.cast(target)


def conform(df: DataFrame, target: T.StructType, evolve: bool = False) -> DataFrame:
    """Reorder and cast ``df`` to ``target``; see the module docstring."""
    incoming = {f.name: f.dataType for f in df.schema.fields}
    extra = [f for f in df.schema.fields if f.name not in target.fieldNames()]
    if extra and not evolve:
        raise SchemaMismatch(
            "incoming columns not in the table: " + ", ".join(f.name for f in extra)
            + "; request schema evolution to add them")
    cols = []
    for f in target.fields:
        if f.name in incoming:
            cols.append(cast_by_name(F.col(f"`{f.name}`"), incoming[f.name], f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    cols += [F.col(f"`{f.name}`") for f in extra]
    return df.select(*cols)


def with_generated(df: DataFrame, generated: dict[str, str | Column]) -> DataFrame:
    """Fill generated columns; a supplied value that differs (NULL-safe) aborts the job."""
    out = df
    for name, expr in generated.items():
        gen = F.expr(expr) if isinstance(expr, str) else expr
        if name in df.columns:
            out = out.filter(F.when(~F.col(name).eqNullSafe(gen), F.raise_error(
                F.lit(f"supplied value of generated column {name} differs from its expression")))
                .otherwise(F.lit(True)))
        else:
            out = out.withColumn(name, gen)
    return out
