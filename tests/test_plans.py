"""Plan shape: no Python evaluation, no cartesian products, time filters at the scan."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io

import pytest

from tests.compare import data_dir

MODULES = ["plans.stocks", "plans.feeds", "plans.weather", "plans.monitoring", "plans.books",
           "plans.robots", "plans.bicycles", "plans.patches", "plans.commits"]
# These run Spark jobs while they build their result (iterations or a model fit).
EAGER = {"manufacturer_city_components", "sensor_profile_clusters"}


def _queries():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tempora.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == mod.__name__ and not name.startswith("_") and name not in EAGER
                    and [p.name for p in params[:2]] == ["spark", "tables"]
                    and all(p.default is not inspect.Parameter.empty for p in params[2:])):
                out.append((m, name))
    return out


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


QUERIES = _queries()


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, module, name):
    df = getattr(importlib.import_module(f"tempora.{module}"), name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


@pytest.mark.parametrize("module,name,needle", [
    ("plans.stocks", "stock_daily_lows", "LessThan(date,2017-01-01)"),
    ("plans.stocks", "stock_stable_trends", "GreaterThanOrEqual(date,2017-01-01)"),
    ("plans.books", "book_hot_streaks", "LessThan(ts,2019-01-01"),
    ("plans.robots", "plants_with_many_faults", "LessThan(date,2015-07-01)"),
    ("plans.patches", "heavily_patched_servers", "GreaterThanOrEqual(date,2017-01-01)"),
    ("plans.commits", "contributors_with_more_commits", "GreaterThanOrEqual(ts,2019-05-01"),
    ("plans.monitoring", "calm_morning_sensors", "EqualTo(feed,climate)"),
])
def test_time_filters_reach_the_scan(spark, module, name, needle):
    df = getattr(importlib.import_module(f"tempora.{module}"), name)(spark, data_dir("sf0.001"))
    pushed = [ln for ln in plan_text(df).splitlines() if "PushedFilters" in ln]
    assert any(needle in ln for ln in pushed), pushed


def test_scan_reads_only_needed_columns(spark):
    from tempora.plans import books
    plan = plan_text(books.best_selling_book(spark, data_dir("sf0.001")))
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert schemas and all("price" not in ln and "customer_id" not in ln for ln in schemas)


def test_sessions_read_purchases_once_and_move_them_twice(spark):
    from tempora.plans import books
    plan = books.customer_purchase_sessions(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("Exchange "), plan.count("Join")) == (1, 2, 0)


def test_aggregate_before_join(spark):
    from tempora.plans import robots
    plan = plan_text(robots.plants_with_many_faults(spark, data_dir("sf0.001")))
    # A partial aggregate of the faults is planned below the join.
    join_at = plan.index("Join")
    assert "HashAggregate" in plan[join_at:]


# Windows over the whole input run in one task; these two are over bounded rows only:
# the rank over the k rows a top-k keeps, and the offsets over a fixed number of buckets.
BOUNDED_GLOBAL_WINDOWS = {"top_books_by_revenue", "shuffled_purchases"}


def _bracket_groups(text: str) -> list[str]:
    """The top-level ``[...]`` groups of a plan node's argument text."""
    depth, groups, current = 0, [], ""
    for ch in text:
        if ch in "([":
            depth += 1
        if depth > 0:
            current += ch
        if ch in ")]":
            depth -= 1
            if depth == 0:
                if current.startswith("["):
                    groups.append(current)
                current = ""
    return groups


def global_windows(plan: str) -> list[str]:
    """Window nodes without a partition list.

    A window prints ``[functions], [partition], [order]``, leaving out an empty
    list: two groups whose last is an ordering mean there is no partition list.
    """
    out = []
    for ln in plan.splitlines():
        if "Window [" not in ln:
            continue
        groups = _bracket_groups(ln[ln.index("Window [") + len("Window "):])
        ordered_last = " ASC" in groups[-1] or " DESC" in groups[-1]
        if len(groups) < 3 and ordered_last:
            out.append(ln.strip())
    return out


def test_global_window_detection(spark):
    from tempora.plans import books
    df = books.top_books_by_revenue(spark, data_dir("sf0.001"))
    assert global_windows(df._jdf.queryExecution().executedPlan().toString())
    df = books.book_hot_streaks(spark, data_dir("sf0.001"))
    assert not global_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("module,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_windows_are_partitioned(spark, module, name):
    df = getattr(importlib.import_module(f"tempora.{module}"), name)(spark, data_dir("sf0.001"))
    found = global_windows(df._jdf.queryExecution().executedPlan().toString())
    assert not found or name in BOUNDED_GLOBAL_WINDOWS, found
