"""Answers do not depend on the session time zone: record times are zoneless."""

from __future__ import annotations

import pytest

from tempora.plans import bicycles, books, commits, robots
from tempora.streaming import jobs
from tests.compare import data_dir, rows_of_spark, same_rows

QUERIES = [books.best_selling_book, books.book_hot_streaks, books.customer_purchase_sessions,
           commits.contributors_with_more_commits, commits.daily_commit_leader,
           bicycles.bicycles_with_wheel_trouble, robots.fault_overlaps,
           robots.robot_mean_time_between_faults, robots.unified_device_events]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_answer_in_another_time_zone(spark, query):
    want = rows_of_spark(query(spark, data_dir("sf0.01")))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = rows_of_spark(query(spark, data_dir("sf0.01")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert same_rows(got, want) is None


def test_hourly_stream_windows_are_zoneless(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = rows_of_spark(jobs.stream_plant_hourly_faults(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert all(r[1].minute == 0 and r[1].second == 0 for r in got)


def test_dates_stay_strict_with_the_lenient_parser(spark):
    from tempora.plans import feeds
    before = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", "LEGACY")
    try:
        got = rows_of_spark(feeds.quarantine_feed_lines(spark, data_dir("odd")))
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", before)
    want = rows_of_spark(feeds.quarantine_feed_lines(spark, data_dir("odd")))
    assert same_rows(got, want) is None
