"""Streams equal the batch answer, also across a stop and a restart with new files."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from tempora.streaming import jobs
from tempora.streaming.io import latest_rows, run_to_output, stream_table
from tests.compare import data_dir, duck, rows_of_duck, rows_of_spark, same_rows


def _split_table(src: str, dst_dir: str, name: str, parts: int) -> list[tuple[str, str]]:
    """Cut one table into ``parts`` files staged outside ``dst_dir/name.parquet/``.

    Returns (staged path, final path) pairs; moving a file in delivers it.
    """
    t = pq.read_table(src)
    step = (t.num_rows + parts - 1) // parts
    os.makedirs(os.path.join(dst_dir, f"{name}.parquet"), exist_ok=True)
    os.makedirs(os.path.join(dst_dir, "staged"), exist_ok=True)
    pairs = []
    for i in range(parts):
        staged = os.path.join(dst_dir, "staged", f"part-{i}.parquet")
        pq.write_table(t.slice(i * step, step), staged)
        pairs.append((staged, os.path.join(dst_dir, f"{name}.parquet", f"part-{i}.parquet")))
    return pairs


def test_restart_neither_loses_nor_double_counts(spark):
    src = os.path.join(data_dir("sf0.01"), "server_patches.parquet")
    work = tempfile.mkdtemp(prefix="tempora-stream-")
    files = _split_table(src, work, "server_patches", 3)
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    build = jobs.server_patch_counts_stream
    keys = ["server_id", "year"]
    # First run sees one file, the second run (a restart) sees all three.
    os.rename(*files[0])
    run_to_output(build(spark, work), out, ck).awaitTermination()
    first = latest_rows(spark, out, keys, build(spark, work).schema).count()
    assert first > 0
    for staged, final in files[1:]:
        os.rename(staged, final)
    run_to_output(build(spark, work), out, ck).awaitTermination()
    # A third run with nothing new changes nothing.
    run_to_output(build(spark, work), out, ck).awaitTermination()
    got = rows_of_spark(latest_rows(spark, out, keys, build(spark, work).schema))
    con = duck(data_dir("sf0.01"))
    want = rows_of_duck(con, jobs.STREAM_SERVER_PATCH_COUNTS_SQL)
    assert same_rows(got, want) is None


def test_commit_ids_seen_again_count_once(spark):
    src = os.path.join(data_dir("sf0.001"), "code_commits.parquet")
    work = tempfile.mkdtemp(prefix="tempora-stream-")
    folder = os.path.join(work, "code_commits.parquet")
    os.makedirs(folder)
    t = pq.read_table(src)
    # The same commits delivered twice, in two files.
    pq.write_table(t, os.path.join(folder, "a.parquet"))
    pq.write_table(t.slice(0, t.num_rows // 2), os.path.join(folder, "b.parquet"))
    got = rows_of_spark(jobs.stream_commit_project_daily(spark, work))
    want = rows_of_duck(duck(data_dir("sf0.001")), jobs.STREAM_COMMIT_PROJECT_DAILY_SQL)
    assert same_rows(got, want) is None


def test_stream_source_reads_single_file_tables(spark):
    s = stream_table(spark, data_dir("sf0.001"), "robot_faults")
    assert s.isStreaming


def test_stream_queries_match_batch(spark):
    con = duck(data_dir("sf0.01"))
    for name in ["stream_book_daily_sales", "stream_plant_hourly_faults",
                 "stream_stock_volatile_days"]:
        got = rows_of_spark(getattr(jobs, name)(spark, data_dir("sf0.01")))
        want = rows_of_duck(con, getattr(jobs, name.upper() + "_SQL"))
        assert same_rows(got, want) is None, name


def test_alert_raised_when_a_later_file_widens_the_range(spark):
    import datetime as dt

    import pyarrow as pa

    from tempora.sources.tables import SCHEMAS
    work = tempfile.mkdtemp(prefix="tempora-alerts-")
    folder = os.path.join(work, "stock_prices.parquet")
    os.makedirs(folder)
    schema = pa.schema([("stock_id", pa.string()), ("date", pa.date32()), ("time", pa.string()),
                        ("price", pa.float64())])

    def deliver(name, rows):
        pq.write_table(pa.Table.from_pylist(
            [dict(zip(schema.names, r)) for r in rows], schema), os.path.join(folder, name))

    day = dt.date(2017, 3, 1)
    deliver("a.parquet", [("S", day, "09:00", 100.0), ("S", day, "10:00", 105.0),
                          ("T", day, "09:00", 1.0), ("T", day, "09:30", 20.0)])
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    keys = ["stock_id", "date"]
    build = jobs.stock_day_ranges_stream
    assert SCHEMAS["stock_prices"].names == schema.names
    run_to_output(build(spark, work), out, ck, jobs.volatile_alerts()).awaitTermination()
    current = latest_rows(spark, out, keys, build(spark, work).schema)
    first = {r.stock_id: (r.high, r.low) for r in current.collect()}
    assert first == {"T": (20.0, 1.0)}
    # A late tick for S widens its range past the limit; another widens T further.
    deliver("b.parquet", [("S", day, "08:00", 94.0), ("T", day, "11:00", 0.5), ("S", day, "12:00", None)])
    run_to_output(build(spark, work), out, ck, jobs.volatile_alerts()).awaitTermination()
    current = latest_rows(spark, out, keys, build(spark, work).schema)
    final = {r.stock_id: (r.high, r.low) for r in current.collect()}
    assert final == {"S": (105.0, 94.0), "T": (20.0, 0.5)}


def test_reading_the_log_leaves_the_schema_alone(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    missing = os.path.join(tempfile.mkdtemp(prefix="tempora-log-"), "never-written")
    assert latest_rows(spark, missing, ["k"], schema).count() == 0
    assert latest_rows(spark, missing, ["k"], schema).columns == ["k", "v"]
    assert schema.names == ["k", "v"]
