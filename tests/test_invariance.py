"""The same answers after the rows of every table are reordered and split over files."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest

from tempora.plans import bicycles, books, commits, monitoring, robots, stocks, weather
from tests.compare import TABLES, data_dir, rows_of_spark, same_rows


@pytest.fixture(scope="module")
def reshuffled():
    """A copy of the sf0.01 tables with rows permuted and each table cut into three files."""
    out = tempfile.mkdtemp(prefix="tempora-reshuffled-")
    rng = np.random.default_rng(17)
    for name in TABLES:
        t = pq.read_table(os.path.join(data_dir("sf0.01"), f"{name}.parquet"))
        t = t.take(rng.permutation(t.num_rows))
        folder = os.path.join(out, f"{name}.parquet")
        os.makedirs(folder)
        step = (t.num_rows + 2) // 3
        for i in range(3):
            pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return out


ORDER_SENSITIVE = [
    stocks.stocks_with_positive_weeks, stocks.stock_peak, stocks.stock_daily_bars,
    stocks.stock_stable_trends, books.best_selling_book, books.top_books_by_revenue,
    books.customer_purchase_sessions, books.book_hot_streaks, robots.robot_mean_time_between_faults,
    robots.fault_overlaps, robots.fault_duration_summary, commits.top_contributors_per_project,
    commits.contributor_active_day_runs, bicycles.single_manufacturer_cities,
    bicycles.manufacturer_city_components, weather.hot_cities, monitoring.unbalanced_wind_days,
    monitoring.sensor_profiles,
]


@pytest.mark.parametrize("query", ORDER_SENSITIVE, ids=[q.__name__ for q in ORDER_SENSITIVE])
def test_same_answer_after_reordering(spark, reshuffled, query):
    want = rows_of_spark(query(spark, data_dir("sf0.01")))
    got = rows_of_spark(query(spark, reshuffled))
    assert same_rows(got, want) is None


def test_daily_lows_order_and_seeded_outputs_do_not_move(spark, reshuffled):
    a = [tuple(r) for r in stocks.stock_daily_lows(spark, data_dir("sf0.01")).collect()]
    b = [tuple(r) for r in stocks.stock_daily_lows(spark, reshuffled).collect()]
    assert a == b
    s1 = sorted(tuple(r) for r in books.shuffled_purchases(spark, data_dir("sf0.01"), seed=3).collect())
    s2 = sorted(tuple(r) for r in books.shuffled_purchases(spark, reshuffled, seed=3).collect())
    assert s1 == s2
    c1 = {r.commit_id for r in commits.sample_commits(spark, data_dir("sf0.01")).collect()}
    c2 = {r.commit_id for r in commits.sample_commits(spark, reshuffled).collect()}
    assert c1 == c2
