"""Writing small hand-made record tables for tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tempora.sources.tables import SCHEMAS


def make_tables(spark, **tables: list[tuple]) -> str:
    """Write each ``name=[rows]`` as ``<tmp>/<name>.parquet``; return the folder."""
    folder = tempfile.mkdtemp(prefix="tempora-tables-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
