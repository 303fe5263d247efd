"""Stream sources over table folders and the idempotent upsert log they write to."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempora.sources.storage import state_folder
from tempora.sources.tables import SCHEMAS, table_path

BATCH = "batch"


def stream_table(spark: SparkSession, tables: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of the folder ``tables`` as a file stream.

    New files that appear in the table (or, for a single-file table, new files
    of the same name pattern) are picked up by later micro-batches.
    """
    # By default a file dated over a week before the newest one seen is skipped for good.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables, name)
    if "://" in path or os.path.isdir(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def write_batch_to(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` writer that stores each micro-batch as ``batch=<id>``.

    A replayed batch adds the same rows again, which ``latest_rows`` reads as one; nothing is removed.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{out_dir.rstrip('/')}/{BATCH}={batch_id}")
    return write


def run_to_output(stream: DataFrame, out_dir: str, checkpoint: str,
                  transform: Callable[[DataFrame], DataFrame] | None = None,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start an update-mode query whose changed rows go to the upsert log ``out_dir``.

    ``transform`` is applied to each micro-batch's changed rows before they are
    written (for example, keep only alerts). With ``available_now`` the query
    processes what is there and stops; otherwise it runs with
    ``processing_time`` triggers until stopped. A new checkpoint needs a new ``out_dir``, as its
    batches are numbered from 0 again.
    """
    write = write_batch_to(out_dir)
    sink = write if transform is None else (lambda df, bid: write(transform(df), bid))
    w = stream.writeStream.outputMode("update").foreachBatch(sink) \
        .option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(
        processingTime=processing_time or "1 minute")
    return w.start()


def latest_rows(spark: SparkSession, out_dir: str, keys: Sequence[str],
                schema: T.StructType) -> DataFrame:
    """The newest row per key of an upsert log (an empty frame when nothing was written)."""
    names = [f.name for f in schema.fields]
    values = [n for n in names if n not in keys]
    with_batch = T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])
    try:
        log = spark.read.schema(with_batch).parquet(out_dir)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    # Each batch holds one row per key (or copies of it, after a replay), so taking every value column from
    # the key's largest batch picks one whole row; per-column max_by keeps the
    # aggregation buffers fixed-width, so it runs as a hash aggregate.
    newest = log.groupBy(*keys).agg(*[F.max_by(v, F.col(BATCH)).alias(v) for v in values])
    return newest.select(*names)


def job_folders(spark: SparkSession, job: str) -> tuple[str, str]:
    """New output and checkpoint folders for one run of a job over a whole table.

    A run that shall resume after a stop gets its folders from the caller instead.
    """
    base = state_folder(spark, "tempora_streams", job, uuid.uuid4().hex)
    return f"{base}/output", f"{base}/checkpoint"
