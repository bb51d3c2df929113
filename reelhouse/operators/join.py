"""Star-schema joins. All are single-key equi-joins; Spark picks the algorithm.

No broadcast hints: the adaptive planner broadcasts a side only after it has
measured it, and falls back to a sort-merge join beyond the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def restrict_to(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose key exists in the parent (a semi-join; parent columns not added)."""
    return child.join(parent.select(key), key, "left_semi")


def lookup(keys: DataFrame, attrs: DataFrame, key: str) -> DataFrame:
    """Attributes for the distinct keys; unmatched keys stay with NULLs."""
    return keys.select(key).distinct().join(attrs, key, "left")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join of fact rows and their dimension row."""
    return fact.join(dim, key, "inner")


def join_bridge(fact: DataFrame, bridge: DataFrame, key: str) -> DataFrame:
    """Fan each fact row out to every member of its bridge; a row counts fully for each."""
    return bridge.join(fact, key, "inner")
