"""Reading layers with their declared schema.

A layer is read with an explicit schema so that the Parquet scan only reads
the declared columns (extra columns are ignored), and a missing or mistyped
column fails the read instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from topomend.schema import LAYER_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def same_type(a: T.DataType, b: T.DataType) -> bool:
    """Whether two types are equal, whatever they say about nulls."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        if len(a.fields) != len(b.fields):
            return False
        return all(
            fa.name == fb.name and same_type(fa.dataType, fb.dataType)
            for fa, fb in zip(a.fields, b.fields)
        )
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return same_type(a.elementType, b.elementType)
    if isinstance(a, (T.TimestampType, T.TimestampNTZType)) and isinstance(
        b, (T.TimestampType, T.TimestampNTZType)
    ):
        return True
    return type(a) is type(b)


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or mistyped."""
    by_name = {f.name: f for f in stored.fields}
    for field in declared.fields:
        got = by_name.get(field.name)
        if got is None:
            raise SchemaMismatch(f"{table}: column {field.name!r} is missing")
        if not same_type(got.dataType, field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name!r} is {got.dataType.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )


def table_path(root: str, table: str) -> str:
    """Location of ``table`` in a folder holding one Parquet table per layer."""
    return f"{root.rstrip('/')}/{table}.parquet"


def as_layer(rows: DataFrame, table: str, names: dict[str, str] | None = None) -> DataFrame:
    """Any DataFrame, such as ``spark.table(...)``, as the layer ``table``.

    ``names`` gives the column of ``rows`` for each declared column that has another name there. Other columns are
    left out; a missing or mistyped one raises ``SchemaMismatch``.
    """
    declared = LAYER_SCHEMAS[table].fields
    stored = [T.StructField((names or {}).get(f.name, f.name), f.dataType) for f in declared]
    check_schema(rows.schema, T.StructType(stored), table)
    return rows.select(*[rows[f"`{s.name}`"].cast(f.dataType).alias(f.name) for s, f in zip(stored, declared)])


def read_layer(spark: SparkSession, root: str, table: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one layer with its declared schema.

    The stored schema is checked first (a footer read, no data), then the scan
    runs with the declared schema so Catalyst can prune the columns a job
    does not use. ``columns`` narrows the projection further.
    """
    declared = LAYER_SCHEMAS[table]
    path = table_path(root, table)
    check_schema(spark.read.parquet(path).schema, declared, table)
    df = spark.read.schema(declared).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_layers(spark: SparkSession, root: str, *tables: str) -> dict[str, DataFrame]:
    """Read several layers of one folder with their declared schemas."""
    return {t: read_layer(spark, root, t) for t in tables}
