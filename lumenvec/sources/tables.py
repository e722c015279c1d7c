"""Read the survey and vector tables by their declared column names and types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lumenvec import schemas


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(found.elementType, declared.elementType)
    if isinstance(declared, T.TimestampType):
        return isinstance(found, T.TimestampType)
    return found == declared


def conform(
    df: DataFrame,
    schema: T.StructType,
    table: str = "table",
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Select the declared columns in declared order; fail on a missing one or a wrong type.

    Extra columns are dropped.  Columns named in ``optional`` may be absent.
    """
    found = {f.name: f.dataType for f in df.schema.fields}
    keep = []
    for field in schema.fields:
        if field.name not in found:
            if field.name in optional:
                continue
            raise SchemaMismatch(f"{table}: missing column {field.name}")
        if not _same_type(found[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
        keep.append(field.name)
    return df.select(*keep)


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read ``<location>/<name>.parquet`` and conform it to the declared schema."""
    df = spark.read.parquet(table_path(location, name))
    return conform(df, schemas.TABLES[name], name, schemas.OPTIONAL_COLUMNS.get(name, ()))
