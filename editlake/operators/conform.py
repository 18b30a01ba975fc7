"""Hold rows to a declared table schema before they are stored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def schema_error(schema: T.StructType, required: tuple[str, ...], value: Callable[[T.StructField], Column],
                 fits: Callable[[Column, T.StructField], Column],
                 present: Callable[[Column], Column] = Column.isNotNull) -> Column:
    """``schema violation: <column>`` for the first column that breaks ``schema``, or null.

    ``value`` gives a row's value for a field, ``present`` whether it is there and not null, and ``fits`` whether
    it has the field's type.  A column breaks the schema when its value doesn't fit, or is absent though ``required``.
    """
    error = F.lit(None).cast("string")
    for field in reversed(schema.fields):
        bad = present(value(field)) & ~F.coalesce(fits(value(field), field), F.lit(False))
        if field.name in required:
            bad = bad | ~present(value(field))
        error = F.when(bad, F.lit(f"schema violation: {field.name}")).otherwise(error)
    return error


def conform_schema(df: DataFrame, schema: T.StructType, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fit ``schema`` and those that do not.

    A value fits when it casts to the column's type (``try_cast``) and is not
    null in a ``required`` column.  Fitting rows come back typed, in schema
    order.  The others come back as ``raw_payload`` (the row as JSON),
    ``error`` (``schema violation: <first bad column>``) and ``ingested_at``,
    ready for the dead-letter table.
    """
    error = schema_error(schema, required, lambda field: F.col(field.name),
                         lambda value, field: value.try_cast(field.dataType).isNotNull())
    flagged = df.withColumn("_schema_error", error)
    ok = flagged.filter(F.col("_schema_error").isNull()).select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
    rejected = flagged.filter(F.col("_schema_error").isNotNull()).select(
        F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("raw_payload"),
        F.col("_schema_error").alias("error"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at") if "ingested_at" in df.columns
        else F.lit(None).cast("timestamp").alias("ingested_at"))
    return ok, rejected
