"""Read entity tables straight from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lumenvec import schemas
from lumenvec.sources.tables import conform


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    partition_column: str = "id",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` (for example ``survey.comments``) as the declared table ``name``.

    With bounds and a partition count the read is split into parallel range queries on the
    key, so no single connection streams the whole table.  Vectors stored as text can be
    turned into arrays with :func:`lumenvec.functions.vectors.to_vector`.
    """
    props = dict(properties or {})
    if lower_bound is not None and upper_bound is not None and num_partitions:
        df = spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return conform(df, schemas.TABLES[name], name, schemas.OPTIONAL_COLUMNS.get(name, ()))
