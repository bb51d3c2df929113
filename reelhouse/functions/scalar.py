"""Scalar helpers: bands, decades, logs, rounding, day keys and text keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(c: Column | str, width: int = 10) -> Column:
    """Round down to a multiple of ``width`` (a year to its decade); NULL stays NULL."""
    c = _col(c)
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("int")


def bucketize(
    c: Column | str,
    edges: Sequence[float],
    labels: Sequence[str],
    nulls: str = "keep",
) -> Column:
    """Label left-closed, right-open bands with unbounded ends.

    ``labels`` has one more entry than ``edges``. With ``nulls="keep"`` a NULL
    input gives a NULL label; ``nulls="last"`` puts it in the last band, which
    is what a bare ``when`` chain ending in ``otherwise`` would do.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("labels must have exactly one more entry than edges")
    if nulls not in ("keep", "last"):
        raise ValueError("nulls must be 'keep' or 'last'")
    c = _col(c)
    expr = F.when(c < F.lit(edges[0]), F.lit(labels[0]))
    for edge, label in zip(edges[1:], labels[1:-1]):
        expr = expr.when(c < F.lit(edge), F.lit(label))
    if nulls == "keep":
        return expr.when(c.isNotNull(), F.lit(labels[-1]))
    return expr.otherwise(F.lit(labels[-1]))


def bucket_order(c: Column | str, edges: Sequence[float]) -> Column:
    """Position (0-based) of a value's band, for ordering bands; NULL stays NULL."""
    c = _col(c)
    expr = F.when(c < F.lit(edges[0]), F.lit(0))
    for i, edge in enumerate(edges[1:], start=1):
        expr = expr.when(c < F.lit(edge), F.lit(i))
    return expr.when(c.isNotNull(), F.lit(len(edges)))


def log_scale(c: Column | str) -> Column:
    """Natural log of 1 + x."""
    return F.log1p(_col(c))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def normalize_key(c: Column | str) -> Column:
    """Matching key for free text: NFC form, lower case, white space runs collapsed, trimmed.

    ASCII text is already in NFC form, so only values with a non-ASCII
    character are sent to the normalising UDF; the others reach it as NULL,
    which Arrow ships as a bitmap bit.
    """
    from reelhouse.functions.unicode import nfc

    raw = _col(c)
    non_ascii = raw.rlike(r"[^\x00-\x7F]")
    text = F.coalesce(nfc(F.when(non_ascii, raw)), raw)
    # (?U) makes \s match every Unicode white-space character, not only ASCII ones.
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))
