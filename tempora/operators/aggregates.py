"""Grouped aggregations.

All of them are single ``groupBy().agg()`` plans, so Spark combines partial
aggregates before the shuffle: a hot key costs one partial row per input
partition, not one row per record.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.functions.measures import pct_of
from tempora.functions.text import words
from tempora.operators.joins import flag_membership

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by(df: DataFrame, keys: Keys, weight: str | None = None, name: str = "n") -> DataFrame:
    """Rows per key, or the sum of an earlier count column ``weight``."""
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    return df.groupBy(*_keys(keys)).agg(agg.alias(name))


def frequent_groups(df: DataFrame, keys: Keys, min_count: int, name: str = "n",
                    strict: bool = False) -> DataFrame:
    """Groups whose row count reaches ``min_count`` (HAVING); ``strict`` means ``>``."""
    counted = count_by(df, keys, name=name)
    return counted.where(F.col(name) > min_count if strict else F.col(name) >= min_count)


def extremes_by(df: DataFrame, keys: Keys, value: str, low: str = "low",
                high: str = "high") -> DataFrame:
    """Minimum and maximum of ``value`` per key."""
    return df.groupBy(*_keys(keys)).agg(F.min(value).alias(low), F.max(value).alias(high))


def spread_by(df: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Minimum, maximum, ``spread = max - min`` and ``spread_pct = 100 * spread / min``.

    The percentage is null when the minimum is 0 instead of failing the query.
    """
    out = extremes_by(df, keys, value)
    return out.withColumns({
        "spread": F.col("high") - F.col("low"),
        "spread_pct": pct_of(F.col("high") - F.col("low"), "low"),
    })


def mean_by(df: DataFrame, keys: Keys, *values: str, prefix: str = "mean_") -> DataFrame:
    """Mean of one or more measures per key."""
    return df.groupBy(*_keys(keys)).agg(*[F.avg(v).alias(prefix + v) for v in values])


def sum_count_by(df: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Sum and count of a measure, the mergeable state of a mean."""
    return df.groupBy(*_keys(keys)).agg(F.sum(value).alias("sum"), F.count(value).alias("count"))


def rollup_mean(stats: DataFrame, parent_keys: Keys, total: str = "sum", count: str = "count",
                name: str = "mean") -> DataFrame:
    """Merge child sums and counts into a parent mean weighted by readings."""
    return stats.groupBy(*_keys(parent_keys)).agg(
        (F.sum(total) / F.sum(count)).alias(name))


def conditional_counts(df: DataFrame, keys: Keys, **conditions: Column) -> DataFrame:
    """Several filtered counts in one pass (``count_if`` per named condition)."""
    return df.groupBy(*_keys(keys)).agg(
        *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def groups_with_all(df: DataFrame, keys: Keys, *conditions: Column) -> DataFrame:
    """Keys where every condition holds on some row (not necessarily the same row)."""
    flags = [F.bool_or(F.coalesce(c, F.lit(False))).alias(f"_c{i}") for i, c in enumerate(conditions)]
    out = df.groupBy(*_keys(keys)).agg(*flags)
    cond = F.lit(True)
    for i in range(len(conditions)):
        cond = cond & F.col(f"_c{i}")
    return out.where(cond).select(*_keys(keys))


def uniform_groups(df: DataFrame, keys: Keys, value: str) -> DataFrame:
    """Keys whose rows hold exactly one distinct non-null ``value``, and that value."""
    out = df.groupBy(*_keys(keys)).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    return out.where(F.col("_lo") == F.col("_hi")).select(*_keys(keys), F.col("_lo").alias(value))


def first_last_by(df: DataFrame, keys: Keys, order: str, value: str) -> DataFrame:
    """Value at the earliest and at the latest ``order`` of each group.

    ``order`` should be unique within a group for a deterministic answer.
    """
    return df.groupBy(*_keys(keys)).agg(
        F.min_by(value, order).alias("first"), F.max_by(value, order).alias("last"),
        F.count(F.lit(1)).alias("n"))


def compare_periods(df: DataFrame, keys: Keys, before: Column, after: Column,
                    test: Callable[[Column, Column], Column],
                    names: tuple[str, str] = ("n_before", "n_after")) -> DataFrame:
    """Count rows of two periods per key and keep keys passing ``test(n_before, n_after)``.

    A period without rows counts 0.
    """
    counted = conditional_counts(df, keys, **{names[0]: before, names[1]: after})
    return counted.where(test(F.col(names[0]), F.col(names[1])))


def head_to_head(df: DataFrame, keys: Keys, col: str, a: str, b: str,
                 labels: tuple[str, str] = ("A", "B"), name: str = "leader") -> DataFrame:
    """Label the more frequent of two categories per group; ties give no row."""
    counted = conditional_counts(df.where(F.col(col).isin(a, b)), keys,
                                 _n_a=F.col(col) == a, _n_b=F.col(col) == b)
    return (counted.where(F.col("_n_a") != F.col("_n_b"))
            .select(*_keys(keys), F.when(F.col("_n_a") > F.col("_n_b"), F.lit(labels[0]))
                    .otherwise(F.lit(labels[1])).alias(name)))


def unbalanced_days(df: DataFrame, keys: Keys, day: str, hour: str, value: str,
                    hourly: str, high: Callable[[Column], Column], low: Callable[[Column], Column],
                    min_high: int, min_low: int) -> DataFrame:
    """Days with at least ``min_high`` high hours and at least ``min_low`` low hours.

    Each hour is first reduced with ``hourly`` (``"min"`` or ``"max"``); a day then
    counts its high and low hours.
    """
    agg = {"min": F.min, "max": F.max}[hourly]
    per_hour = df.groupBy(*_keys(keys), day, hour).agg(agg(value).alias("_v"))
    per_day = per_hour.groupBy(*_keys(keys), day).agg(
        F.count_if(high(F.col("_v"))).alias("n_high"),
        F.count_if(low(F.col("_v"))).alias("n_low"))
    return per_day.where((F.col("n_high") >= min_high) & (F.col("n_low") >= min_low))


def unmatched_share(dim: DataFrame, fact: DataFrame, on: str, by: Keys,
                    name: str = "pct") -> DataFrame:
    """Percentage of dimension rows with no fact, per category (0 to 100)."""
    flagged = flag_membership(dim, fact, on)
    return flagged.groupBy(*_keys(by)).agg(
        (F.lit(100.0) * F.count_if(~F.col("matched")) / F.count(F.lit(1))).alias(name))


def groups_without_violations(dim: DataFrame, violators: DataFrame, on: str, by: Keys) -> DataFrame:
    """Groups where no member appears among the violators; members without facts pass."""
    flagged = flag_membership(dim, violators, on, name="_bad")
    return flagged.groupBy(*_keys(by)).agg(F.bool_and(~F.col("_bad")).alias("_ok")) \
        .where(F.col("_ok")).select(*_keys(by))


def count_distinct_values(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Exact number of distinct non-null values of ``col`` as one row (0 when empty)."""
    return df.agg(F.count_distinct(col).alias(name))


def summarize(df: DataFrame, keys: Keys, value: str, exact_median: bool = True) -> DataFrame:
    """Rows, count, min, max, mean, median and sample standard deviation per key.

    ``median`` is exact (memory grows with the distinct values of a group);
    ``exact_median=False`` uses a bounded-memory sketch instead.
    """
    med = F.median(value) if exact_median else F.percentile_approx(value, 0.5, 10000).cast("double")
    return df.groupBy(*_keys(keys)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(value).alias("n"),
        F.min(value).alias("min"), F.max(value).alias("max"), F.avg(value).alias("mean"),
        med.alias("median"), _sample_stddev(df, value).alias("stddev"))


def _sample_stddev(df: DataFrame, value: str) -> Column:
    """Sample standard deviation; for integer measures from exact integer sums.

    ``n * sum(x^2) - sum(x)^2`` is computed without rounding, so the result is
    the same whatever order the rows arrive in; other types use ``stddev_samp``.
    """
    if not isinstance(df.schema[value].dataType, T.IntegralType):
        return F.stddev_samp(value)
    x = F.col(value).cast("decimal(38,0)")
    n = F.count(value)
    spread = n.cast("decimal(38,0)") * F.sum(x * x) - F.sum(x) * F.sum(x)
    return F.sqrt(F.try_divide(spread.cast("double"), (n * (n - 1)).cast("double")))


def word_count(df: DataFrame, text: str, name: str = "n") -> DataFrame:
    """Occurrences of each white-space separated word (case and punctuation kept)."""
    return df.select(F.explode(words(text)).alias("word")).groupBy("word") \
        .agg(F.count(F.lit(1)).alias(name))


def postings(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """One row per distinct (word, id): the scalable, un-collected inverted index."""
    return df.select(F.explode(F.array_distinct(words(text))).alias("word"), id_col).distinct()


def inverted_index(df: DataFrame, id_col: str, text: str, list_name: str = "ids",
                   count_name: str = "n") -> DataFrame:
    """Each word with the sorted, duplicate-free list of ids whose text holds it.

    Postings are de-duplicated in parallel before the per-word list is built.
    """
    return postings(df, id_col, text).groupBy("word").agg(
        F.array_sort(F.collect_list(id_col)).alias(list_name),
        F.count(F.lit(1)).alias(count_name))


def quality_counts(df: DataFrame, keys: Keys = (), **conditions: Column) -> DataFrame:
    """Whole-table (or per-key) counts of all rows and of rows meeting each condition."""
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()]
    k = _keys(keys) if keys else []
    return df.groupBy(*k).agg(*aggs) if k else df.agg(*aggs)
