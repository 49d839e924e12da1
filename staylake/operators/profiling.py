"""Table profiles: dimensions, schema, type tallies and previews.

Row counts are one global count per table (partial counts per task, then a
single merge); schema facts come from the DataFrame's schema, a few rows per
column, so nothing proportional to the data reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def profile_dimensions(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and column count of each named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def profile_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Column names and Spark type names in order, per table."""
    rows = [(name, i, f.name, f.dataType.simpleString()) for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, column_type string")


def profile_types(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_type): rows, columns, and columns of that type."""
    dims = profile_dimensions(tables)
    types = profile_schema(spark, tables).groupBy("table_name", "column_type").agg(F.count(F.lit(1)).cast("int").alias("type_columns"))
    return types.join(dims, "table_name").select(
        "table_name", "column_type", "rows", F.col("columns").cast("int").alias("columns"), "type_columns"
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first n rows; ordered first when the preview must be repeatable."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
