"""Reading a query result from a relational database in parallel id ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_source(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
) -> DataFrame:
    """The result of ``query`` read through JDBC, split into id ranges read in parallel.

    The query is wrapped as a derived table so that the partition predicates Spark adds
    (``partition_column >= a AND < b``, the first range open below and the last open
    above) apply to its result: every row is read exactly once whatever the bounds.
    Bounds only shape the split; when they are not given they are fetched with one
    ``min``/``max`` query.  Further filters and projections are pushed to the database.
    """
    table = f"({query}) farebox_src"
    # Stored wall times stay wall times, whatever the session zone.
    properties = {"preferTimestampNTZ": "true", **properties}
    if partition_column is None or num_partitions <= 1:
        return spark.read.jdbc(url, table, properties=properties)
    if lower_bound is None or upper_bound is None:
        bounds_query = f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b"
        row = spark.read.jdbc(url, bounds_query, properties=properties).first()
        lower_bound, upper_bound = row
        if lower_bound is None:
            return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=int(lower_bound),
        upperBound=int(upper_bound) + 1,
        numPartitions=num_partitions,
        properties=properties,
    )
