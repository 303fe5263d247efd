"""Running a query as a job: compute it and deliver its output.

Every query returns a DataFrame; a job also performs the query's delivery
step: a comma-separated result folder, a printed count,
one folder per bin or per named output, typed feed tables with a quarantine
folder, or a restartable stream into an upsert table.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tempora.functions.dates import period
from tempora.plans import bicycles, books, commits, feeds, monitoring, patches, robots, stocks, weather
from tempora.sources.feeds import LAYOUTS
from tempora.sources.tables import read_table
from tempora.sources.text import (write_delimited, write_lines, write_named_outputs, write_sorted,
                                  write_table)
from tempora.streaming import jobs as streams
from tempora.streaming.io import latest_rows, run_to_output


@dataclass(frozen=True)
class Job:
    """A query and how its result is delivered."""

    query: Callable[..., DataFrame]
    sink: str = "csv"  # csv, sorted_csv, count, text, bins, routes, parquet


JOBS: dict[str, Job] = {
    # stock prices
    "stock_monthly_swings": Job(stocks.stock_monthly_swings),
    "stock_daily_lows": Job(stocks.stock_daily_lows, "sorted_csv"),
    "stocks_with_positive_weeks": Job(stocks.stocks_with_positive_weeks),
    "stock_peak": Job(stocks.stock_peak),
    "stock_volatile_day_counts": Job(stocks.stock_volatile_day_counts),
    "stock_stable_trends": Job(stocks.stock_stable_trends),
    "stock_daily_bars": Job(stocks.stock_daily_bars, "parquet"),
    "stock_monthly_price_summary": Job(stocks.stock_monthly_price_summary, "parquet"),
    "stock_rolling_volatility": Job(stocks.stock_rolling_volatility, "parquet"),
    "stock_price_quality": Job(stocks.stock_price_quality, "parquet"),
    "approx_stock_monthly_quantiles": Job(stocks.approx_stock_monthly_quantiles, "parquet"),
    # text feeds
    "quarantine_feed_lines": Job(feeds.quarantine_feed_lines, "quarantine"),
    "feed_quality_counts": Job(feeds.feed_quality_counts, "parquet"),
    "cities_with_both_extremes": Job(weather.cities_with_both_extremes),
    "city_summer_means": Job(weather.city_summer_means),
    "hot_cities": Job(weather.hot_cities),
    "calm_morning_sensors": Job(monitoring.calm_morning_sensors),
    "dry_calm_hours": Job(monitoring.dry_calm_hours),
    "unbalanced_wind_days": Job(monitoring.unbalanced_wind_days),
    "overloaded_server_hours": Job(monitoring.overloaded_server_hours),
    "unbalanced_cpu_days": Job(monitoring.unbalanced_cpu_days),
    "sensor_daily_summary": Job(monitoring.sensor_daily_summary, "parquet"),
    "sensor_hourly_series": Job(monitoring.sensor_hourly_series, "parquet"),
    "sensor_profiles": Job(monitoring.sensor_profiles, "parquet"),
    "sensor_profile_clusters": Job(monitoring.sensor_profile_clusters, "parquet"),
    "server_model_load": Job(monitoring.server_model_load, "parquet"),
    # books
    "best_selling_book": Job(books.best_selling_book),
    "book_price_anomalies": Job(books.book_price_anomalies),
    "unsold_share_by_genre": Job(books.unsold_share_by_genre),
    "repeat_purchases": Job(books.repeat_purchases),
    "book_peak_daily_sales": Job(books.book_peak_daily_sales),
    "book_hot_streaks": Job(books.book_hot_streaks),
    "purchases_with_genre": Job(books.purchases_with_genre, "parquet"),
    "top_books_by_revenue": Job(books.top_books_by_revenue, "parquet"),
    "genre_monthly_revenue": Job(books.genre_monthly_revenue, "parquet"),
    "customer_purchase_sessions": Job(books.customer_purchase_sessions, "parquet"),
    "approx_distinct_customers_per_book": Job(books.approx_distinct_customers_per_book, "parquet"),
    "shuffled_purchases": Job(books.shuffled_purchases, "parquet"),
    "book_pairs_bought_together_bounded": Job(books.book_pairs_bought_together_bounded, "parquet"),
    "customer_cohort_retention": Job(books.customer_cohort_retention, "parquet"),
    "book_sales_forecast": Job(books.book_sales_forecast, "parquet"),
    # robots
    "robots_faulty_in_both_months": Job(robots.robots_faulty_in_both_months),
    "plants_with_many_faults": Job(robots.plants_with_many_faults),
    "chronically_faulty_robots": Job(robots.chronically_faulty_robots),
    "robots_with_faults": Job(robots.robots_with_faults, "parquet"),
    "robot_fault_coverage": Job(robots.robot_fault_coverage, "parquet"),
    "plant_fault_tuples": Job(robots.plant_fault_tuples, "text"),
    "fault_counts_as_text": Job(robots.fault_counts_as_text, "text"),
    "plant_monthly_fault_report": Job(robots.plant_monthly_fault_report, "parquet"),
    "fault_duration_summary": Job(robots.fault_duration_summary, "parquet"),
    "robot_mean_time_between_faults": Job(robots.robot_mean_time_between_faults, "parquet"),
    "fault_overlaps": Job(robots.fault_overlaps, "parquet"),
    "fault_severity_bins": Job(robots.fault_severity_bins, "bins"),
    "route_faults_to_outputs": Job(robots.route_faults_to_outputs, "routes"),
    "unified_device_events": Job(robots.unified_device_events, "parquet"),
    "approx_fault_duration_quantiles": Job(robots.approx_fault_duration_quantiles, "parquet"),
    "robot_fault_concurrency": Job(robots.robot_fault_concurrency, "parquet"),
    "robot_fault_risk": Job(robots.robot_fault_risk, "parquet"),
    "robot_fault_day_streaks": Job(robots.robot_fault_day_streaks),
    # bicycles
    "single_manufacturer_cities": Job(bicycles.single_manufacturer_cities),
    "bicycles_with_wheel_trouble": Job(bicycles.bicycles_with_wheel_trouble),
    "reliable_cities": Job(bicycles.reliable_cities),
    "reliable_city_count": Job(bicycles.reliable_city_count, "count"),
    "city_failure_rates": Job(bicycles.city_failure_rates, "parquet"),
    "manufacturer_city_components": Job(bicycles.manufacturer_city_components, "parquet"),
    "city_component_failure_share": Job(bicycles.city_component_failure_share, "parquet"),
    # patches and servers
    "apps_with_more_patches": Job(patches.apps_with_more_patches),
    "monthly_patch_leader": Job(patches.monthly_patch_leader),
    "patch_streaks": Job(patches.patch_streaks),
    "patch_streak_app_count": Job(patches.patch_streak_app_count, "count"),
    "patch_description_index": Job(patches.patch_description_index, "parquet"),
    "patch_word_postings": Job(patches.patch_word_postings, "parquet"),
    "patch_window_membership": Job(patches.patch_window_membership, "parquet"),
    "unknown_patch_applications": Job(patches.unknown_patch_applications, "parquet"),
    "server_patch_details": Job(patches.server_patch_details, "parquet"),
    "patch_rollout_coverage": Job(patches.patch_rollout_coverage, "parquet"),
    "model_monthly_patching": Job(patches.model_monthly_patching, "parquet"),
    "heavily_patched_servers": Job(patches.heavily_patched_servers),
    "servers_with_patch_drop": Job(patches.servers_with_patch_drop),
    "servers_patched_once_a_day": Job(patches.servers_patched_once_a_day),
    "once_a_day_model_count": Job(patches.once_a_day_model_count, "count"),
    "server_patches_new_in_2019": Job(patches.server_patches_new_in_2019, "parquet"),
    "server_patch_backlog": Job(patches.server_patch_backlog, "parquet"),
    "server_load_before_patch": Job(patches.server_load_before_patch, "parquet"),
    "server_version_history": Job(patches.server_version_history, "parquet"),
    "patch_search": Job(patches.patch_search, "parquet"),
    "application_patch_lag": Job(patches.application_patch_lag, "parquet"),
    # commits
    "contributors_with_more_commits": Job(commits.contributors_with_more_commits),
    "daily_commit_leader": Job(commits.daily_commit_leader),
    "commit_streaks": Job(commits.commit_streaks),
    "commit_streak_project_count": Job(commits.commit_streak_project_count, "count"),
    "grep_commit_messages": Job(commits.grep_commit_messages, "parquet"),
    "commit_word_counts": Job(commits.commit_word_counts, "parquet"),
    "top_contributors_per_project": Job(commits.top_contributors_per_project, "parquet"),
    "contributor_active_day_runs": Job(commits.contributor_active_day_runs, "parquet"),
    "sample_commits": Job(commits.sample_commits, "parquet"),
    "approx_daily_active_contributors": Job(commits.approx_daily_active_contributors, "parquet"),
}

# Streaming jobs: the running aggregate, its key, an optional per-batch filter and an
# optional final roll-up of the current rows.
STREAMS = {
    "stream_book_daily_sales": (streams.book_daily_sales_stream, ["book_id", "date"], None, None),
    "stream_plant_hourly_faults": (streams.plant_hourly_faults_stream, ["plant_id", "window_start"],
                                   None, None),
    "stream_server_patch_counts": (streams.server_patch_counts_stream, ["server_id", "year"],
                                   None, None),
    "stream_stock_volatile_days": (streams.stock_day_ranges_stream, ["stock_id", "date"],
                                   streams.volatile_alerts(), None),
    "stream_commit_project_daily": (streams.project_contributor_daily_stream,
                                    ["project", "date", "contributor"], None,
                                    streams.project_daily_from_contributors),
}

FEED_LOADS = {
    "load_temperature_feed": "temperatures",
    "load_climate_feed": "climate",
    "load_performance_feed": "performance_log",
}


def _typed(fn: Callable, params: dict) -> dict:
    """Parameters converted to the types of ``fn``'s defaults; unknown names are refused."""
    sig = inspect.signature(fn)
    typed = {}
    for key, value in params.items():
        if key not in sig.parameters:
            raise ValueError(f"{fn.__name__} has no parameter {key!r}")
        typed[key] = _convert(value, sig.parameters[key].default)
    return typed


def _convert(value, default):
    """Turn a command-line text into the type of the parameter's default."""
    if not isinstance(value, str) or default is None or isinstance(default, str):
        return value
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, tuple):
        if value.lower() == "none":
            return None
        return tuple(type(default[0])(v) for v in value.split(","))
    return value


def deliver(df: DataFrame, sink: str, out: str | None, parts: int | None = None) -> object:
    """Deliver a result: write it to the new folder ``out`` or return a count."""
    if sink == "count":
        return df.first()[0]
    if out is None:
        raise ValueError("this job writes files: give an output folder")
    if sink == "csv":
        write_delimited(df, out, ",", parts)
    elif sink == "sorted_csv":
        write_sorted(df, out, ",")
    elif sink == "text":
        write_lines(df, out, "line", parts)
    elif sink == "bins":
        write_named_outputs(df, out, "bin")
    elif sink == "routes":
        write_named_outputs(df, out, "output")
    elif sink == "quarantine":
        df.select("feed", "line").write.partitionBy("feed").text(out)
    else:
        write_table(df, out)
    return None


def run_job(spark: SparkSession, name: str, tables: str, out: str | None = None,
            params: dict | None = None, parts: int | None = None,
            checkpoint: str | None = None, follow: bool = False) -> object:
    """Run one named job over the tables folder and deliver its output.

    Streams process the available input and stop, unless ``follow`` keeps them
    running on a one-minute trigger (the running query is returned).
    """
    params = dict(params or {})
    if name in FEED_LOADS:
        if out is None:
            raise ValueError("a feed load needs an output folder")
        return feeds.load_feed_to_folders(spark, tables, FEED_LOADS[name], f"{out}/typed",
                                          f"{out}/quarantine")
    if name == "load_feeds":
        if out is None:
            raise ValueError("loading the feeds needs an output folder")
        return feeds.load_all_feeds(spark, tables, out)
    if name == "load_feed_folders":
        unknown = set(params) - set(LAYOUTS)
        if out is None or unknown:
            raise ValueError(f"unknown feeds: {sorted(unknown)}" if unknown else "a feed load needs an output folder")
        folders = {feed: params.get(feed, f"{tables}/{feed}") for feed in LAYOUTS}
        return write_table(feeds.feed_measurements(spark, folders), out, ["feed"])
    if name == "robot_fault_reports":
        return robot_fault_reports(spark, tables, out, **_typed(robot_fault_reports, params))
    if name in STREAMS:
        return run_stream(spark, name, tables, out, checkpoint, available_now=not follow)
    job = JOBS[name]
    return deliver(job.query(spark, tables, **_typed(job.query, params)), job.sink, out, parts)


def robot_fault_reports(spark: SparkSession, tables: str, out: str, min_faults: int = 180,
                        min_per_month: int = 5, min_duration: int = 120,
                        start: str = "2015-01-01", end: str = "2015-06-30") -> None:
    """Write the plant report and the chronic-robot report from one read of the faults.

    The period's faults are read once and kept (memory, spilling to disk) for
    the second output, then released.
    """
    faults = read_table(spark, tables, "robot_faults").where(
        period("date", start, end)).select("robot_id", "duration", "date")
    faults = faults.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_delimited(robots.plants_from_faults(faults, read_table(spark, tables, "robots"),
                                                  min_faults), f"{out}/plants_with_many_faults")
        write_delimited(robots.chronic_from_faults(faults, min_per_month, min_duration, start, end),
                        f"{out}/chronically_faulty_robots")
    finally:
        faults.unpersist()


def run_stream(spark: SparkSession, name: str, tables: str, out: str, checkpoint: str,
               available_now: bool = True):
    """Start (or resume) a streaming job writing its upsert log under ``out``.

    With ``available_now`` the call returns once the available input is
    processed, with the current result; otherwise it returns the running queries.
    """
    if out is None or checkpoint is None:
        raise ValueError("a stream needs an output folder and a checkpoint folder")
    build, keys, transform, finish = STREAMS[name]
    stream = build(spark, tables)
    q = run_to_output(stream, out, checkpoint, transform, available_now)
    if not available_now:
        return q
    q.awaitTermination()
    current = latest_rows(spark, out, keys, stream.schema)
    return current if finish is None else finish(current)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every named query of the library as ``name -> function(spark, tables)``."""
    out = {name: job.query for name, job in JOBS.items()}
    out.update({
        "load_temperature_feed": feeds.load_temperature_feed,
        "load_climate_feed": feeds.load_climate_feed,
        "load_performance_feed": feeds.load_performance_feed,
        "stream_book_daily_sales": streams.stream_book_daily_sales,
        "stream_plant_hourly_faults": streams.stream_plant_hourly_faults,
        "stream_server_patch_counts": streams.stream_server_patch_counts,
        "stream_commit_project_daily": streams.stream_commit_project_daily,
        "stream_stock_volatile_days": streams.stream_stock_volatile_days,
    })
    return out
