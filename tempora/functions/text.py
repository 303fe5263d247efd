"""Text helpers: field splitting, key composition, matching and tokenising."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction (\z: nothing after).
PLAIN_DECIMAL = r"^-?\d+(\.\d+)?\z"
# Runs of white space separate words (space, tab, newline and other blanks).
WHITESPACE_RUN = r"\s+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(df: DataFrame, col: str, sep: str, fields: Sequence[tuple[int, str, str]],
                 keep: Sequence[str] = ()) -> DataFrame:
    """Split a text column and pick typed fields by position.

    ``fields`` holds ``(position, name, type)``; numbers that do not parse
    become null. ``sep`` is a literal separator, not a pattern.
    """
    parts = F.split(F.col(col), _literal_pattern(sep), -1)
    out = [F.col(k) for k in keep]
    for pos, name, typ in fields:
        piece = F.get(parts, pos)
        out.append((piece if typ == "string" else piece.try_cast(typ)).alias(name))
    return df.select(*out)


def _literal_pattern(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)


def field_count(text: str | Column, sep: str = ",") -> Column:
    """Number of ``sep``-separated fields, trailing empty fields included."""
    return F.size(F.split(_col(text), _literal_pattern(sep), -1))


def is_plain_decimal(text: str | Column) -> Column:
    return _col(text).rlike(PLAIN_DECIMAL)


def compose_key(cols: Sequence[str | Column], sep: str = "_") -> Column:
    """Join several columns into one output label (for output only, never as a key)."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def match_text(col: str | Column, prefix: str | None = None, equals: str | None = None,
               between: tuple[str, str] | None = None) -> Column:
    """Prefix, equality and inclusive lexical-range tests, ANDed together."""
    c = _col(col)
    cond = F.lit(True)
    if prefix is not None:
        cond = cond & c.startswith(prefix)
    if equals is not None:
        cond = cond & (c == F.lit(equals))
    if between is not None:
        cond = cond & c.between(between[0], between[1])
    return cond


def words(text: str | Column) -> Column:
    """Array of the non-empty white-space separated words of a text."""
    parts = F.split(_col(text), WHITESPACE_RUN, -1)
    return F.filter(parts, lambda w: w != F.lit(""))
