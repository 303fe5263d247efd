"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from tempora.sources.storage import checkpoint_root


def kept(frame: DataFrame, by: str | None = None) -> DataFrame:
    """Writes the rows once under ``spark.checkpoint.dir`` and reads them back.

    Rows that differ in the column ``by`` get folders of their own, so that a filter on it reads only its rows.

    What follows neither repeats the work nor depends on the executors that did it. The files
    stay until the checkpoint folder is emptied, as results are computed from them later.
    """
    spark = frame.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/tables/{uuid.uuid4().hex}"
    writer = frame.write.partitionBy(by) if by else frame.write
    writer.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
