"""Means and sums of readings with many decimals, many digits or no value."""

import datetime as dt
import math
import os

from tempora.plans import books, monitoring
from tempora.streaming.io import stream_table


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(str(folder), f"{name}.parquet"))


def test_means_are_not_rounded_and_long_readings_do_not_fail(spark, tmp_path):
    lines = [("climate", "S1,2018/04/10,10:00,0.0,1.4999999"), ("climate", "S2,2018/04/10,10:00,0.0,99999999999999")]
    write(spark, tmp_path, "feed_lines", lines, "feed string, line string")
    rows = monitoring.dry_calm_hours(spark, str(tmp_path)).collect()
    assert [r.sensor_id for r in rows] == ["S1"]


def test_large_and_missing_prices_add_up(spark, tmp_path):
    when = dt.datetime(2018, 5, 1, 12)
    sales = [("c", "b1", when, 5e12), ("c", "b1", when, 6e12), ("c", "b2", when, None), ("c", "b3", when, math.nan)]
    write(spark, tmp_path, "book_purchases", sales, "customer_id string, book_id string, ts timestamp_ntz, price double")
    write(spark, tmp_path, "books", [(f"b{i}", "t", "g", "p", 2000) for i in (1, 2, 3)],
          "book_id string, title string, genre string, publisher string, year int")
    revenue = {r.book_id: r.revenue for r in books.top_books_by_revenue(spark, str(tmp_path)).collect()}
    assert revenue["b1"] == 1.1e13 and revenue["b2"] == 0 and math.isnan(revenue["b3"])


def test_stream_reads_files_dated_long_before_the_newest(spark, tmp_path):
    folder = tmp_path / "server_patches.parquet"
    schema = "server_id string, patch_id string, date date"

    def add(server, days):
        spark.createDataFrame([(server, "p", dt.date(2018, 1, 1))], schema).coalesce(1).write.mode("append").parquet(str(folder))
        for file in folder.glob("*.parquet"):
            if file not in seen:
                seen.add(file)
                os.utime(file, (1.7e9 - days * 86400,) * 2)

    def run():
        stream = stream_table(spark, str(tmp_path), "server_patches").writeStream.format("parquet")
        options = {"path": str(tmp_path / "out"), "checkpointLocation": str(tmp_path / "state")}
        stream.options(**options).trigger(availableNow=True).start().awaitTermination()

    seen = set()
    add("new", 0)
    run()
    add("late", 10)
    run()
    assert {r.server_id for r in spark.read.parquet(str(tmp_path / "out")).collect()} == {"new", "late"}
