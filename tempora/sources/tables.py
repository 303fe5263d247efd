"""Loading the record tables with explicit schemas.

Each table is one parquet dataset ``<tables>/<name>.parquet``. Declaring the
schema up front avoids footer-based inference on very wide folders and pins
time columns to zoneless ``TIMESTAMP_NTZ`` so no result depends on the
session time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
DBL = T.DoubleType()
INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "stock_prices": _schema(("stock_id", S), ("date", D), ("time", S), ("price", DBL)),
    "feed_lines": _schema(("feed", S), ("line", S)),
    "books": _schema(("book_id", S), ("title", S), ("genre", S), ("publisher", S), ("year", INT)),
    "book_purchases": _schema(("customer_id", S), ("book_id", S), ("ts", TS), ("price", DBL)),
    "robots": _schema(("robot_id", S), ("plant_id", S), ("mac", S)),
    "robot_faults": _schema(
        ("robot_id", S), ("fault_code", S), ("duration", INT), ("date", D), ("time", S)
    ),
    "bicycles": _schema(("bicycle_id", S), ("manufacturer", S), ("city", S), ("country", S)),
    "bicycle_failures": _schema(("ts", TS), ("bicycle_id", S), ("component", S)),
    "software_patches": _schema(
        ("patch_id", S), ("date", D), ("application", S), ("description", S)
    ),
    "code_commits": _schema(
        ("commit_id", S), ("ts", TS), ("project", S), ("contributor", S), ("description", S)
    ),
    "servers": _schema(("server_id", S), ("model", S)),
    "server_patches": _schema(("server_id", S), ("patch_id", S), ("date", D)),
}


def table_path(tables: str, name: str) -> str:
    """Location of table ``name`` under the folder ``tables``."""
    return os.path.join(tables, f"{name}.parquet")


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read one record table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(tables, name))
