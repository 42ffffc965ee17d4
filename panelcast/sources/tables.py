"""Readers of the landed tables, always with explicit schemas.

A landing zone holds one Parquet dataset per table, ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelcast import schemas

TABLE_SCHEMAS: dict[str, StructType] = {
    "game_logs": schemas.GAME_LOGS,
    "roster": schemas.ROSTER,
    "fetch_log": schemas.FETCH_LOG,
    "landed_csv": schemas.LANDED_CSV,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def game_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_logs")


def roster(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "roster")


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetch_log")


def landed_csv(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landed_csv")
