"""Raw catalogue dumps: tab-separated text or Parquet, every column as text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The four catalogue dumps and the two side inputs, by table name.
RAW_TABLES = ("title_basics", "title_ratings", "title_crew", "name_basics")
SIDE_TABLES = ("rating_updates", "genre_catalog")
# Columns that with_provenance adds.
PROVENANCE = ("_source_file", "_ingested_at")


def read_delimited(spark: SparkSession, path: str, sep: str = "\t", quote: str = "") -> DataFrame:
    """Read delimited text with a header, every column a string, ``\\N`` kept as text.

    ``quote=""`` turns quoting off so a stray ``"`` in a title cannot swallow
    the following fields. Gzip input is decompressed by the reader; a gzip
    file is one input split, so pass a directory or glob of files to read in
    parallel. Empty fields arrive as NULL.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("sep", sep)
        .option("quote", quote if quote else "\u0000")
        .option("escape", "\u0000" if not quote else "\\")
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw table ``name`` from ``source_dir``: ``name.parquet`` or a delimited ``name`` file."""
    if fmt == "parquet":
        return spark.read.parquet(f"{source_dir}/{name}.parquet")
    if fmt in ("tsv", "tsv.gz"):
        return read_delimited(spark, f"{source_dir}/{name}.{fmt}")
    raise ValueError(f"unknown raw format {fmt!r}")


def with_provenance(
    df: DataFrame, source_file: str, ingested_at: dt.datetime | None = None
) -> DataFrame:
    """Append ``_source_file`` (bare name of the source) and ``_ingested_at``.

    Pass one ``ingested_at`` for a whole load so every table shares it; the
    default is the query's current timestamp, fixed once per query.
    """
    ts = F.lit(ingested_at).cast("timestamp") if ingested_at is not None else F.current_timestamp()
    name = source_file.rstrip("/").rsplit("/", 1)[-1]
    return df.withColumns(dict(zip(PROVENANCE, (F.lit(name), ts))))
