"""Text layouts survive a write and a read; bad lines are counted, not guessed."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.dates import DATE_SLASH, format_date
from tempora.operators.aggregates import quality_counts
from tempora.sources.text import (read_lines, read_many, read_records, write_delimited,
                                  write_named_outputs, write_tuples)


def _tmp(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="tempora-io-"), name)


PRICE_LAYOUT = T.StructType([
    T.StructField("stock_id", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()), T.StructField("price", T.DoubleType())])


def test_price_lines_round_trip(spark):
    rows = [("GOOG", dt.date(2017, 5, 21), "15:09", 55.32), ("a-b_c", dt.date(2016, 2, 29), "00:00", -1.5)]
    df = spark.createDataFrame(rows, PRICE_LAYOUT)
    path = _tmp("prices")
    write_delimited(df.select("stock_id", format_date("date", DATE_SLASH).alias("date"), "time", "price"),
                    path)
    back = read_records(spark, path, PRICE_LAYOUT)
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_key_tab_value_round_trip_and_part_count(spark):
    df = spark.createDataFrame([("R1", 3), ("R 2", 5), ("R,3", 7)], "k string, v int")
    path = _tmp("kv")
    write_delimited(df, path, "\t", parts=2)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 2
    layout = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    assert sorted(map(tuple, read_records(spark, path, layout, sep="\t").collect())) == \
        [("R 2", 5), ("R,3", 7), ("R1", 3)]


def test_tuples_and_nulls_keep_their_place(spark):
    df = spark.createDataFrame([("P1", 4), (None, 2)], "k string, n int")
    path = _tmp("tuples")
    write_tuples(df, path)
    assert sorted(r.line for r in read_lines(spark, path).collect()) == ["(,2)", "(P1,4)"]


def test_bad_lines_are_counted_in_permissive_mode(spark):
    path = _tmp("raw")
    # Made-up lines: two good, one short, one with a bad number.
    spark.createDataFrame([("X,2018/04/01,10:00,1.5",), ("Y,2018/04/02,11:00,2",),
                           ("short,line",), ("Z,2018/04/03,12:00,n/a",)], "line string") \
        .coalesce(1).write.text(path)
    layout = T.StructType([*PRICE_LAYOUT.fields, T.StructField("_corrupt", T.StringType())])
    df = spark.read.schema(layout).option("mode", "PERMISSIVE") \
        .option("columnNameOfCorruptRecord", "_corrupt").option("dateFormat", "yyyy/MM/dd").csv(path)
    counts = quality_counts(df.cache(), bad=F.col("_corrupt").isNotNull()).collect()[0]
    assert (counts.n_rows, counts.bad) == (4, 2)


def test_read_many_unifies_two_layouts(spark):
    dated = _tmp("dated")
    timed = _tmp("timed")
    spark.createDataFrame([("c1,B1,20180102,3.5",)], "line string").write.text(dated)
    spark.createDataFrame([("c2,B2,20170304_10:15,1.0",)], "line string").write.text(timed)
    s = T.StringType()
    layout_dated = T.StructType([T.StructField(n, s) for n in ("customer_id", "book_id", "date", "price")])
    layout_timed = T.StructType([T.StructField(n, s) for n in ("customer_id", "book_id", "ts", "price")])
    out = read_many(spark, [
        (dated, layout_dated, ["customer_id", "book_id", F.to_date("date", "yyyyMMdd").alias("day")]),
        (timed, layout_timed, ["customer_id", "book_id",
                               F.to_date(F.substring("ts", 1, 8), "yyyyMMdd").alias("day")]),
    ])
    assert sorted(map(tuple, out.collect())) == [("c1", "B1", dt.date(2018, 1, 2)),
                                                 ("c2", "B2", dt.date(2017, 3, 4))]


def test_named_outputs_one_folder_per_value(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3)], "out string, v int")
    path = _tmp("named")
    write_named_outputs(df, path, "out")
    assert sorted(p for p in os.listdir(path) if p.startswith("out=")) == ["out=a", "out=b"]
    assert spark.read.parquet(os.path.join(path, "out=a")).count() == 2
