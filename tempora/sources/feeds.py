"""Raw comma-separated feed lines: validation, quarantine reasons and typing.

Three feeds arrive as headerless text lines in the ``feed_lines`` table:

* ``temperatures``    ``date,city,country,max_temp,min_temp``
* ``climate``         ``sensor_id,date,time,precipitation,wind_speed``
* ``performance_log`` ``date,time,server_id,cpu,ram``

Dates are ``yyyy/MM/dd`` and times ``HH:mm``. A line is valid when it splits
on ``,`` into exactly five untrimmed fields, its date is a real calendar
date, its time (if the layout has one) is a real clock time and its numbers
are plain decimals. Invalid lines get the first rule they break, in the order
``feed, blank, fields, date, time, number``. Every check is a built-in column
expression, so validation runs inside generated code on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tempora.functions.dates import DATE_SLASH, TIME_MINUTES, at_time, layout_matches, parse_date
from tempora.functions.text import PLAIN_DECIMAL

# Quarantine reasons, in the order the checks are applied.
REASONS = ("feed", "blank", "fields", "date", "time", "number")
N_FIELDS = 5


@dataclass(frozen=True)
class FeedLayout:
    """Positions of the fields of one feed layout."""

    name: str
    columns: tuple[tuple[str, str], ...]  # (column name, type) in file order
    date_pos: int
    time_pos: int | None
    number_pos: tuple[int, ...]


TEMPERATURES = FeedLayout(
    "temperatures",
    (("date", "date"), ("city", "string"), ("country", "string"),
     ("max_temp", "double"), ("min_temp", "double")),
    date_pos=0, time_pos=None, number_pos=(3, 4))
CLIMATE = FeedLayout(
    "climate",
    (("sensor_id", "string"), ("date", "date"), ("time", "string"),
     ("precipitation", "double"), ("wind_speed", "double")),
    date_pos=1, time_pos=2, number_pos=(3, 4))
PERFORMANCE_LOG = FeedLayout(
    "performance_log",
    (("date", "date"), ("time", "string"), ("server_id", "string"),
     ("cpu", "double"), ("ram", "double")),
    date_pos=0, time_pos=1, number_pos=(3, 4))

LAYOUTS: dict[str, FeedLayout] = {x.name: x for x in (TEMPERATURES, CLIMATE, PERFORMANCE_LOG)}


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _per_layout(pick) -> Column:
    """A CASE over the feed name, one branch per known layout."""
    expr = None
    for layout in LAYOUTS.values():
        branch = pick(layout)
        cond = F.col("feed") == F.lit(layout.name)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return expr


def _number_ok(text: Column) -> Column:
    return F.coalesce(text.rlike(PLAIN_DECIMAL), F.lit(False))


def _computed_once(df: DataFrame, **cols: Column) -> DataFrame:
    """Add columns that later filters and projections reuse without recomputing.

    The optimizer would otherwise copy a projected expression into every
    filter and projection that refers to it; a one-row generator is a
    boundary it does not inline across, so each value is computed once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))


def _split_once(feed_lines: DataFrame, layout: FeedLayout | None = None) -> DataFrame:
    """Lines with their fields (``_p``) and parsed date (``_d``) computed once each.

    Later checks and typed columns refer to these columns, so a line is split
    and its date parsed a single time instead of once per rule.
    """
    parts = _computed_once(feed_lines.select("feed", "line"), _p=_fields(F.col("line")))
    if layout is None:
        date_text = _per_layout(lambda x: F.get(F.col("_p"), x.date_pos))
        time_text = _per_layout(
            lambda x: F.lit(None).cast("string") if x.time_pos is None else F.get(F.col("_p"), x.time_pos))
    else:
        date_text = F.get(F.col("_p"), layout.date_pos)
        time_text = F.lit(None).cast("string") if layout.time_pos is None \
            else F.get(F.col("_p"), layout.time_pos)
    texts = _computed_once(parts, _dtext=date_text, _t=time_text)
    return _computed_once(texts, _d=parse_date(F.col("_dtext"), DATE_SLASH)).drop("_dtext")


def _reason(has_time: Column) -> Column:
    """The first failed rule of a line prepared by :func:`_split_once`."""
    ln, p = F.col("line"), F.col("_p")
    return (F.when(~F.coalesce(F.col("feed").isin(*LAYOUTS), F.lit(False)), F.lit("feed"))
            .when(ln == F.lit(""), F.lit("blank"))
            .when(F.size(p) != N_FIELDS, F.lit("fields"))
            .when(F.col("_d").isNull(), F.lit("date"))
            .when(has_time & ~F.coalesce(layout_matches(F.col("_t"), TIME_MINUTES), F.lit(False)),
                  F.lit("time"))
            .when(~(_number_ok(F.get(p, 3)) & _number_ok(F.get(p, 4))), F.lit("number")))


def failed_check(line: str | Column = "line") -> Column:
    """The first rule a feed line breaks, or null when the line is valid.

    A single expression for ad-hoc use (expects a ``feed`` column); the table
    functions below use the cheaper split-once form.
    """
    ln = F.col(line) if isinstance(line, str) else line
    parts = _fields(ln)
    date_ok = _per_layout(lambda x: parse_date(F.get(parts, x.date_pos), DATE_SLASH).isNotNull())
    time_ok = _per_layout(
        lambda x: F.lit(True) if x.time_pos is None
        else F.coalesce(layout_matches(F.get(parts, x.time_pos), TIME_MINUTES), F.lit(False)))
    number_ok = _number_ok(F.get(parts, 3)) & _number_ok(F.get(parts, 4))
    return (F.when(~F.coalesce(F.col("feed").isin(*LAYOUTS), F.lit(False)), F.lit("feed"))
            .when(ln == F.lit(""), F.lit("blank"))
            .when(F.size(parts) != N_FIELDS, F.lit("fields"))
            .when(~date_ok, F.lit("date"))
            .when(~time_ok, F.lit("time"))
            .when(~number_ok, F.lit("number")))


def classify_lines(feed_lines: DataFrame) -> DataFrame:
    """``feed, line, reason``: every line with its failed check (null when valid)."""
    prepared = _split_once(feed_lines)
    has_time = F.col("feed") != F.lit(TEMPERATURES.name)
    return prepared.select("feed", "line", _reason(has_time).alias("reason"))


def quarantine(feed_lines: DataFrame) -> DataFrame:
    """Only the invalid lines, unchanged, with the first rule each breaks."""
    return classify_lines(feed_lines).where(F.col("reason").isNotNull())


def typed_columns(layout: FeedLayout) -> list[Column]:
    """Typed columns of a valid line prepared by :func:`_split_once`;
    climate and performance rows also get ``ts``."""
    out: list[Column] = []
    for pos, (name, typ) in enumerate(layout.columns):
        piece = F.get(F.col("_p"), pos)
        if typ == "date":
            out.append(F.col("_d").alias(name))
        elif typ == "double":
            out.append(piece.try_cast("double").alias(name))
        else:
            out.append(piece.alias(name))
        if name == "time":
            out.append(at_time(F.col("_d"), piece).alias("ts"))
    return out


def checked_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """One feed's lines, prepared once, with their ``reason`` (null when valid)."""
    layout = LAYOUTS[feed]
    prepared = _split_once(feed_rows(feed_lines, feed), layout)
    return prepared.withColumn("reason", _reason(F.lit(layout.time_pos is not None)))


def feed_rows(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Lines of one feed (the ``feed`` test is pushed down to the scan)."""
    return feed_lines.where(F.col("feed") == F.lit(feed))


def parse_feed(feed_lines: DataFrame, feed: str) -> DataFrame:
    """Valid lines of one feed as typed rows; repeated lines stay repeated."""
    checked = checked_feed(feed_lines, feed)
    return checked.where(F.col("reason").isNull()).select(*typed_columns(LAYOUTS[feed]))
