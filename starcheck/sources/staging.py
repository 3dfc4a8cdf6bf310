"""Read raw extracts under their declared schemas.

A declared column missing from the source, or a source type that cannot be
cast to the declared one, is schema drift and fails the read.  Values are
never trimmed, case-folded or repaired: NULLs, repeats and Unicode stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starcheck.session import configure
from starcheck.sources.schemas import RAW_SCHEMAS, raw_schema


class SchemaDriftError(ValueError):
    """A source lacks a declared column or has a type that cannot take the declared one."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    if source == target:
        return True
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType)
    if isinstance(target, (T.LongType, T.DecimalType)) and isinstance(source, numeric):
        return True
    if isinstance(source, T.StringType):
        # Text sources (CSV, JSON) carry every type as text; an ANSI cast
        # raises at run time on a value that cannot take the declared type.
        return True
    if isinstance(target, T.TimestampNTZType) and isinstance(source, (T.DateType, T.TimestampType)):
        return True
    return False


def _cast(name: str, source: T.DataType, target: T.DataType) -> Column:
    """A column under its declared type; a fraction where a whole number is declared fails the job."""
    value = F.col(f"`{name}`")
    if source == target:
        return value
    cast = value.cast(target)
    if isinstance(source, T.DecimalType) and isinstance(target, T.LongType):
        cast = F.when(value % 1 != 0, F.raise_error(F.lit(f"{name}: a fraction cannot become a whole number"))).otherwise(cast)
    return cast.alias(name)


def table_path(source_dir: str, table: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{table}.{fmt}"


def read_staging(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read one extract and return it with exactly the declared columns and types.

    Parquet and ORC sources carry their own schema, which is checked against the
    declared one from the file footers before any data is read.  Text formats are
    read as text and cast with ANSI semantics, so a malformed value fails the job.
    """
    declared = schema
    reader = spark.read.options(**(options or {}))
    if fmt in ("parquet", "orc"):
        raw = reader.format(fmt).load(path)
    elif fmt == "table":
        raw = spark.table(path)
    else:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in declared.fields])
        raw = reader.format(fmt).schema(text_schema).option("mode", "FAILFAST").load(path)
    found = {f.name: f.dataType for f in raw.schema.fields}
    missing = [f.name for f in declared.fields if f.name not in found]
    if missing:
        raise SchemaDriftError(f"{path}: missing declared columns {missing}")
    wrong = [
        f"{f.name}: {found[f.name].simpleString()} -> {f.dataType.simpleString()}"
        for f in declared.fields
        if not _castable(found[f.name], f.dataType)
    ]
    if wrong:
        raise SchemaDriftError(f"{path}: types cannot take the declared schema: {wrong}")
    return raw.select(*[_cast(f.name, found[f.name], f.dataType) for f in declared.fields])


def read_raw(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one of the seven sales extracts from ``source_dir`` under its declared schema."""
    return read_staging(spark, table_path(source_dir, table, fmt), raw_schema(table), fmt)


def read_all(spark: SparkSession, source_dir: str, tables=None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several extracts; by default all seven.

    Jobs read their inputs through this function, which also applies the
    session settings they rely on (see :data:`starcheck.session.SESSION_DEFAULTS`).
    """
    configure(spark)
    return {t: read_raw(spark, source_dir, t, fmt) for t in (tables or RAW_SCHEMAS)}
