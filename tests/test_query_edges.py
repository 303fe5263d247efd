"""Queries on small made-up tables: thresholds below, at and above their limits, ties,
nulls, repeats and exact text matching."""

from __future__ import annotations

import datetime as dt

from tempora.plans import bicycles, books, commits, feeds, patches, stocks
from tests.tables import d, make_tables, ts


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_monthly_swings_zero_negative_and_exact_limits(spark):
    t = make_tables(spark, stock_prices=[
        ("Z", d("2016-01-04"), "10:00", 0.0), ("Z", d("2016-01-05"), "10:00", 2.0),   # zero low
        ("B", d("2016-01-04"), "10:00", 0.0), ("B", d("2016-01-05"), "10:00", 0.0),   # both zero
        ("N", d("2016-01-04"), "10:00", -1.0), ("N", d("2016-01-05"), "10:00", 3.0),  # negative
        ("E", d("2016-02-01"), "10:00", 100.0), ("E", d("2016-02-02"), "10:00", 105.0),  # exactly 5%
        ("U", d("2016-02-01"), "10:00", 100.0), ("U", d("2016-02-02"), "10:00", 105.5),
        ("U", d("2016-02-03"), None, None), ("U", d("2017-02-03"), "10:00", 1000.0),
    ])
    got = sorted(_rows(stocks.stock_monthly_swings(spark, t)))
    assert got == [("U", 2, 5.5, 5.5), ("Z", 1, 2.0, None)]


def test_daily_lows_are_ordered_by_stock_then_date(spark):
    rows = [(s, d(day), "09:00", p) for s, day, p in [
        ("b", "2016-03-02", 2.0), ("a-1", "2016-03-02", 1.0), ("a_1", "2016-03-01", 3.0),
        ("B", "2016-03-01", 4.0), ("a-1", "2016-03-01", 5.0)]]
    t = make_tables(spark, stock_prices=rows)
    got = [(r.stock_id, r.date) for r in stocks.stock_daily_lows(spark, t).collect()]
    assert got == sorted(got, key=lambda x: (x[0].encode(), x[1]))


def test_purchase_sessions_at_the_gap_over_midnight_and_with_nulls(spark):
    def p(time, price=1.0, customer="C"):
        return (customer, "B", time and ts(time), price)

    t = make_tables(spark, book_purchases=[
        p("2018-03-01 23:20"), p("2018-03-01 23:50", None), p("2018-03-02 00:20"), p("2018-03-02 00:20"),  # gaps of 30
        p("2018-03-02 00:50:00.000001"), p("2018-03-02 00:50:00.000002"),  # just over 30
        p("2018-03-02 01:50", None), p(None), p("2018-03-01 23:20", customer=None), p("1969-12-31 23:59", customer="D")])
    late, later = ts("2018-03-02 00:50:00.000001"), ts("2018-03-02 00:50:00.000002")
    alone = [("C", ts("2018-03-02 01:50"), ts("2018-03-02 01:50"), 1, 0.0),
             ("D", ts("1969-12-31 23:59"), ts("1969-12-31 23:59"), 1, 1.0)]
    assert sorted(_rows(books.customer_purchase_sessions(spark, t))) == [
        ("C", ts("2018-03-01 23:20"), ts("2018-03-02 00:20"), 4, 3.0), ("C", late, later, 2, 2.0), *alone]
    # Without a gap every moment is a session.
    assert sorted(_rows(books.customer_purchase_sessions(spark, t, gap_minutes=0))) == [
        ("C", ts("2018-03-01 23:20"), ts("2018-03-01 23:20"), 1, 1.0),
        ("C", ts("2018-03-01 23:50"), ts("2018-03-01 23:50"), 1, 0.0),
        ("C", ts("2018-03-02 00:20"), ts("2018-03-02 00:20"), 2, 2.0),
        ("C", late, late, 1, 1.0), ("C", later, later, 1, 1.0), *alone]


def test_positive_weeks_edges(spark):
    def p(day, price):
        return ("S", d(day), "10:00", price)
    t = make_tables(spark, stock_prices=[
        p("2016-01-01", 5.0), p("2016-01-03", 6.0),   # Fri, Sun: same week as 2015-12-28
        p("2016-01-04", 1.0), p("2016-01-10", 2.0),   # Monday .. Sunday: positive
        p("2016-01-11", 3.0),                          # a one-day week is not positive
        p("2015-12-31", 0.0), p("2017-01-01", 99.0),   # outside the year
    ])
    got = _rows(stocks.stocks_with_positive_weeks(spark, t, min_weeks=2))
    assert got == [("S", 2)]
    assert _rows(stocks.stocks_with_positive_weeks(spark, t, min_weeks=3)) == []


def test_stock_peak_earliest_of_equal_maxima(spark):
    t = make_tables(spark, stock_prices=[
        ("NVQX", d("2017-05-02"), "09:30", 50.0), ("NVQX", d("2017-05-01"), "15:00", 50.0),
        ("NVQX", d("2017-05-01"), "09:05", 50.0), ("NVQX", d("2017-05-01"), None, 51.0),
        ("NVQX ", d("2017-05-01"), "09:00", 60.0), ("NVQX", d("2018-01-01"), "09:00", 70.0)])
    assert _rows(stocks.stock_peak(spark, t)) == [(50.0, dt.date(2017, 5, 1), "09:05")]


def test_stable_trends_double_precision_and_gaps(spark):
    def p(day, price):
        return ("S", d(day), "10:00", price)
    t = make_tables(spark, stock_prices=[
        p("2017-03-01", 1.0), p("2017-03-01", 2.0),     # range 1.0
        p("2017-03-02", 1.0), p("2017-03-02", 2.1),     # range 1.1: differs by more than 0.1 in doubles
        p("2017-03-03", 1.0), p("2017-03-03", 2.15),    # range 1.15: within 0.1 of 1.1
        p("2017-03-05", 0.0), p("2017-03-05", 1.15),    # gap day 03-04 breaks the pair
    ])
    assert _rows(stocks.stock_stable_trends(spark, t)) == [("S", dt.date(2017, 3, 2))]


def test_best_selling_book_tie_and_empty_year(spark):
    t = make_tables(spark, book_purchases=[
        ("c1", "B2", ts("2016-05-01 10:00"), 1.0), ("c2", "B2", ts("2016-05-01 10:00"), 1.0),
        ("c1", "B10", ts("2016-06-01 10:00"), 1.0), ("c1", "B10", ts("2016-06-01 10:00"), 1.0),
        ("c1", "B3", ts("2017-01-01 00:00"), 1.0)])
    assert _rows(books.best_selling_book(spark, t)) == [("B10", 2)]
    assert _rows(books.best_selling_book(spark, t, year=2015)) == []


def test_hot_streak_needs_strictly_more_than_ten_percent(spark):
    rows = []
    for day, n in [("2018-03-01", 1), ("2018-03-02", 1), ("2018-03-03", 1), ("2018-03-04", 1)]:
        rows += [("c", "A", ts(f"{day} 12:00"), 1.0)] * n
    rows += [("c", "A", ts("2018-06-01 12:00"), 1.0)] * 6   # total 10: 1 per day is exactly 10%
    rows += [("c", "B", ts(f"2018-04-0{i} 08:00"), 1.0) for i in (1, 2, 3, 4)]  # 25% each day
    t = make_tables(spark, book_purchases=rows)
    got = sorted(_rows(books.book_hot_streaks(spark, t)))
    assert got == [("B", dt.date(2018, 4, 1)), ("B", dt.date(2018, 4, 2))]


def test_unsold_share_keeps_null_genre_and_zero_percent(spark):
    t = make_tables(
        spark,
        books=[("B1", "t", "Crime", "p", 2000), ("B2", "t", "Crime", "p", 2000),
               ("B3", "t", None, "p", None), ("B4", "t", "Poetry", "p", 1999)],
        book_purchases=[("c", "B1", ts("2017-02-01 10:00"), 3.0), ("c", "B4", ts("2017-03-01 10:00"), 1.0),
                        ("c", "B2", ts("2016-12-31 23:59"), 1.0), ("c", "X9", ts("2017-03-01 10:00"), 1.0)])
    got = sorted(_rows(books.unsold_share_by_genre(spark, t)), key=lambda r: (r[0] is None, r[0] or ""))
    assert got == [("Crime", 50.0), ("Poetry", 0.0), (None, 100.0)]


def test_quarantine_reasons_in_order(spark):
    # Made-up feed lines, one per rule the validator checks.
    lines = [
        ("weather", "2018/04/01,A,B,1,2"),                 # unknown feed
        ("climate", ""),                                    # blank
        ("climate", "S1,2018/04/01,10:00,1.0"),            # four fields
        ("climate", "S1;2018/04/01;10:00;1.0;2.0"),        # wrong separator
        ("climate", "S1,2018/02/30,10:00,1.0,2.0"),        # impossible date
        ("climate", "S1,2018/04/01,24:00,1.0,2.0"),        # impossible time
        ("climate", "S1,2018/04/01,10:00, 1.0,2.0"),       # space before a number
        ("performance_log", "2018/05/01,10:00,SV1 ,n/a,2"),  # not a number
        ("climate", "S1,2018/04/01,10:00,1.0,2.0\r"),     # carriage return after a number
        ("temperatures", "2015/07/01,San José,Costa Rica,30.5,-2"),  # valid
        ("climate", "S1,2018/04/01,10:00,1.0,2.0"),        # valid
    ]
    t = make_tables(spark, feed_lines=lines)
    got = [(r.line, r.reason) for r in feeds.quarantine_feed_lines(spark, t).collect()]
    assert sorted(got) == sorted([
        ("2018/04/01,A,B,1,2", "feed"), ("", "blank"), ("S1,2018/04/01,10:00,1.0", "fields"),
        ("S1;2018/04/01;10:00;1.0;2.0", "fields"), ("S1,2018/02/30,10:00,1.0,2.0", "date"),
        ("S1,2018/04/01,24:00,1.0,2.0", "time"), ("S1,2018/04/01,10:00, 1.0,2.0", "number"),
        ("2018/05/01,10:00,SV1 ,n/a,2", "number"), ("S1,2018/04/01,10:00,1.0,2.0\r", "number")])
    temps = _rows(feeds.load_temperature_feed(spark, t))
    assert temps == [(dt.date(2015, 7, 1), "San José", "Costa Rica", 30.5, -2.0)]


def test_monthly_patch_leader_ties_give_no_row(spark):
    def p(i, day, app):
        return (f"P{i}", d(day), app, "")
    t = make_tables(spark, software_patches=[
        p(1, "2017-10-01", "Umbra 18.04"), p(2, "2017-11-01", "Umbra 18.04"),
        p(3, "2017-11-02", "Wavelet 10"), p(4, "2017-12-01", "Wavelet 10"),
        p(5, "2017-12-02", "wavelet 10")])
    assert sorted(_rows(patches.monthly_patch_leader(spark, t))) == [(10, "U"), (12, "W")]


def test_servers_trailing_space_and_unpatched(spark):
    t = make_tables(
        spark, servers=[("S1", "M"), ("S1 ", "M "), ("S2", "M")],
        server_patches=[("S1", "P1", d("2018-01-01")), ("S1", "P2", d("2018-01-01")),
                        ("S1 ", "P1", d("2018-01-01")), ("S2", "P1", d("2017-01-01")),
                        ("S2", "P1", d("2017-01-01"))])
    got = sorted(_rows(patches.servers_patched_once_a_day(spark, t)))
    assert got == [("S1 ", "M "), ("S2", "M")]
    assert _rows(patches.once_a_day_model_count(spark, t)) == [(2,)]
    assert sorted(_rows(patches.servers_patched_once_a_day(spark, t, years=None))) == [("S1 ", "M ")]


def test_reliable_cities_include_cities_without_failures(spark):
    t = make_tables(
        spark,
        bicycles=[("b1", "M", "Turin", "Italy"), ("b2", "M", "Turin", "Italy"),
                  ("b3", "M", "Paris", "France"), ("b4", "M", "Paris", "Texas")],
        bicycle_failures=[(ts("2018-03-01 10:00"), "b1", "Wheel")] * 21
        + [(ts("2018-03-01 10:00"), "b4", "Chain")] * 20
        + [(ts("2018-03-01 10:00"), "zz", "Chain")] * 30)
    assert _rows(bicycles.reliable_cities(spark, t)) == [("Paris",)]
    assert _rows(bicycles.reliable_city_count(spark, t)) == [(1,)]


def test_daily_commit_leader_exact_project_names(spark):
    def c(i, when, project):
        return (f"{i:04x}", ts(when), project, "dev", "msg")
    t = make_tables(spark, code_commits=[
        c(1, "2019-06-01 10:00", "Alder Flow"), c(2, "2019-06-02 10:00", "Aster Stream"),
        c(3, "2019-06-02 11:00", "Alder Flow"), c(4, "2019-06-03 10:00", "Aster Stream "),
        c(5, "2019-07-01 10:00", "Aster Stream")])
    assert sorted(_rows(commits.daily_commit_leader(spark, t))) == [(dt.date(2019, 6, 1), "AF")]
