"""Read landed tables with their declared schemas.

A file whose column names or types differ from the declaration is rejected
up front with :class:`SchemaMismatch`, before Spark schedules any task: the
check compares Parquet footers' schema, which costs one metadata read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from coinledger import schemas


class SchemaMismatch(ValueError):
    """A landed table does not have its declared schema."""


def _strip_nullability(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(_strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True)
    return dt


def conform(df: DataFrame, declared: T.StructType, name: str) -> DataFrame:
    """Return ``df`` with the declared column order, or raise if its schema differs.

    Names and types must match exactly (nullability aside); missing, extra or
    retyped columns, also inside nested structs, are all mismatches.
    """
    found = _strip_nullability(df.schema)
    want = _strip_nullability(declared)
    found_fields = {f.name: f.dataType for f in found.fields}
    want_fields = {f.name: f.dataType for f in want.fields}
    problems = []
    for col, dtype in want_fields.items():
        if col not in found_fields:
            problems.append(f"missing column {col} {dtype.simpleString()}")
        elif found_fields[col] != dtype:
            problems.append(
                f"column {col} is {found_fields[col].simpleString()}, declared {dtype.simpleString()}"
            )
    for col in found_fields:
        if col not in want_fields:
            problems.append(f"undeclared column {col}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[f.name for f in declared.fields])


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str | None = None) -> DataFrame:
    """Read a Parquet table and check it against its declared schema."""
    return conform(spark.read.parquet(path), declared, name or os.path.basename(path.rstrip("/")))


def read_raw(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """Read ``<directory>/<table>.parquet`` with the declared schema of ``table``."""
    return read_table(spark, os.path.join(directory, f"{table}.parquet"), schemas.RAW_TABLES[table], table)
