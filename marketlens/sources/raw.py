"""Typed reads of the raw marketplace files.

Each raw table is one Parquet file or folder ``<base>/<raw_name>.parquet``.
Reads always use the declared schema. :func:`verify_schema` compares a file's
own footer schema with the declared one (names, order and types; nullability
is ignored), so a mismatching export fails before any table is written.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marketlens.schemas import RAW_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw file's columns or types differ from the declared schema."""


def raw_path(base_path: str, raw_name: str) -> str:
    return os.path.join(base_path, f"{raw_name}.parquet")


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def verify_schema(spark: SparkSession, base_path: str, raw_name: str) -> None:
    """Raise :class:`SchemaMismatch` unless the file's schema equals the declared one."""
    found = spark.read.parquet(raw_path(base_path, raw_name)).schema
    want = RAW_SCHEMAS[raw_name]
    if _shape(found) != _shape(want):
        raise SchemaMismatch(f"{raw_name}: expected {_shape(want)}, found {_shape(found)}")


def read_raw(spark: SparkSession, base_path: str, raw_name: str) -> DataFrame:
    """Read one raw Parquet table under its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[raw_name]).parquet(raw_path(base_path, raw_name))


#: Stands for an unquoted empty field while a file is read. A noncharacter, which text may not hold.
_NO_VALUE = "\ufdd0"


def read_raw_csv(spark: SparkSession, path: str, raw_name: str) -> DataFrame:
    """Read one raw CSV export, a file or a folder of files, under its declared schema.

    An unquoted empty field is NULL, a quoted one the empty string. Line breaks,
    doubled quotes and white space inside a field belong to its value. A header
    that differs from the declared columns raises :class:`SchemaMismatch`; a row
    of another width, or a value that its type cannot hold exactly, fails the
    job. A file with line breaks inside fields is read by one task, so large
    exports should come as several files.
    """
    schema = RAW_SCHEMAS[raw_name]
    options = dict(
        header=True, multiLine=True, lineSep="\n", escape='"', nullValue=_NO_VALUE, emptyValue="",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, mode="FAILFAST", enforceSchema=False,
    )
    found = spark.read.csv(path, **options).columns
    if found != schema.names:
        raise SchemaMismatch(f"{raw_name}: expected {schema.names}, found {found}")
    text = StructType([StructField(name, StringType()) for name in schema.names])
    return spark.read.csv(path, schema=text, **options).select(*(_typed(raw_name, field) for field in schema))


def _typed(raw_name: str, field: StructField) -> Column:
    """A text column as ``field``, failing where the type cannot hold the value exactly."""
    text = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return text
    value = text.try_cast(field.dataType)
    fits = value.isNotNull()
    if isinstance(field.dataType, DecimalType):
        fits = fits & (value == text.try_cast(DecimalType(38, 20)))
    message = F.concat(F.lit(f"{raw_name}.{field.name} is no {field.dataType.simpleString()}: "), text)
    return F.when(text.isNull() | fits, value).otherwise(F.raise_error(message).cast(field.dataType)).alias(field.name)
