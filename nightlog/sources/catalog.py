"""Catalog helpers: databases, commented tables and appends.

Tables are created as external Parquet tables at a location the caller
chooses, so dropping a table definition never deletes data, and a job run can
point its tables at a fresh folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def ensure_database(spark: SparkSession, name: str, location: str | None = None, comment: str | None = None) -> None:
    """``CREATE DATABASE IF NOT EXISTS`` (optionally at ``location``)."""
    sql = f"CREATE DATABASE IF NOT EXISTS `{name}`"
    if comment:
        sql += " COMMENT '" + comment.replace("'", "\\'") + "'"
    if location:
        sql += f" LOCATION '{location}'"
    spark.sql(sql)


def create_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    comment: str,
    replace: bool = False,
) -> None:
    """Create external Parquet table ``name`` with a declared ``schema`` and a
    comment. With ``replace=True`` an existing *external* definition of the same
    name is dropped first (its files stay); a managed table is never dropped."""
    if spark.catalog.tableExists(name):
        if not replace:
            raise ValueError(f"table {name} already exists")
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"refusing to replace {kind.lower()} table {name}")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=location, source="parquet", schema=schema, description=comment)


def append(df: DataFrame, name: str) -> None:
    """Append rows to a table by position (like a file load into a table)."""
    df.write.insertInto(name)


def table_names(spark: SparkSession, database: str) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]
