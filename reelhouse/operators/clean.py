"""Row filters, projections, list explosion and deduplication.

Each function maps DataFrames to a DataFrame and knows no film columns, so it
composes with ``DataFrame.transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.parse import is_missing, split_list


def keep_equal(df: DataFrame, col: str, value) -> DataFrame:
    """Case-sensitive equality filter; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def in_range_or_null(col: str, lo=None, hi=None) -> Column:
    """Predicate: the value is NULL or lies in the inclusive range."""
    return F.col(col).isNull() | in_range(col, lo, hi)


def in_range(col: str, lo=None, hi=None) -> Column:
    """Predicate: the value is present, not NaN, and lies in the inclusive range."""
    c = F.col(col)
    cond = c.isNotNull() & ~F.isnan(c) if _is_fractional(lo, hi) else c.isNotNull()
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond


def _is_fractional(*bounds) -> bool:
    return any(isinstance(b, float) for b in bounds)


def explode_list(
    df: DataFrame,
    key: str,
    list_col: str,
    out: str,
    sep: str = ",",
    sentinel: str | None = "\\N",
    drop_empty: bool = False,
) -> DataFrame:
    """Delimited list to ``(key, item)`` rows, one per item, copies kept.

    NULL (or the sentinel) lists give no row. Items are not trimmed; empty
    items are kept unless ``drop_empty``.
    """
    lst = F.col(list_col)
    present = lst.isNotNull() if sentinel is None else ~is_missing(lst, sentinel)
    rows = df.where(present).select(F.col(key), F.explode(split_list(lst, sep)).alias(out))
    return rows.where(F.col(out) != "") if drop_empty else rows


def explode_bridge(
    df: DataFrame,
    key: str,
    list_col: str,
    out: str,
    sep: str = ",",
    sentinel: str | None = "\\N",
    drop_empty: bool = False,
) -> DataFrame:
    """Delimited list to distinct ``(key, item)`` pairs: a many-to-many bridge."""
    return explode_list(df, key, list_col, out, sep, sentinel, drop_empty).distinct()


def greatest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the greatest by ``order`` compared left to right, NULL lowest.

    Written as ``max`` of a struct, so Spark aggregates partially before the
    shuffle and the survivor does not depend on partitioning. Columns other
    than keys and ``order`` are not carried; project before calling.
    """
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order])
