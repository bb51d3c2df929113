"""Grouped statistics that stay exact and scale out.

Means and deviations of ratings are reported rounded half up to two
decimals. Averaging doubles and rounding the result can land on the wrong
side of an exact half, so for measures with a known number of decimals
(``scale``) the aggregates below sum exact integers (the measure times
``10**scale``) and do the rounding in integer arithmetic. Every aggregate is
a plain Spark aggregate, so partial aggregation happens before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEC = "decimal(38,0)"


def _floor_div(num: Column, den: Column) -> Column:
    """Integer floor division of two integer columns (correct for negative numerators)."""
    return ((num - F.pmod(num, den)) / den).cast(DEC)


def scaled(measure: str, scale: int) -> Column:
    """The measure as an exact integer count of 10**-scale units."""
    return F.round(F.col(measure) * F.lit(10**scale)).cast("long")


def exact_sum_aggs(measure: str, scale: int, prefix: str = "_") -> list[Column]:
    """Aggregates n, S = sum(u) and Q = sum(u*u) of the scaled measure u (NULLs skipped)."""
    u = scaled(measure, scale)
    return [
        F.count(u).alias(f"{prefix}n"),
        F.sum(u.cast(DEC)).cast(DEC).alias(f"{prefix}s"),
        F.sum((u * u).cast(DEC)).cast(DEC).alias(f"{prefix}q"),
    ]


def mean_half_up(s: Column, n: Column, scale: int, digits: int = 2) -> Column:
    """Mean S / n of scaled integers, rounded half up to ``digits`` decimals; NULL when n = 0."""
    if digits < scale:
        raise ValueError("digits must be at least the measure's scale")
    factor = F.lit(2 * 10 ** (digits - scale)).cast(DEC)
    n_dec = n.cast(DEC)
    units = _floor_div(s * factor + n_dec, n_dec * F.lit(2).cast(DEC))
    return F.when(n > 0, units.cast("double") / F.lit(10**digits))


def stddev_half_up(s: Column, q: Column, n: Column, scale: int, digits: int = 2) -> Column:
    """Sample deviation of scaled integers rounded half up to ``digits``; NULL for n < 2.

    With D = nQ - S**2 and M = n(n - 1) the deviation in output units is
    y = 10**(digits - scale) * sqrt(D / M). A double estimate of
    floor(y + 1/2) is corrected by one step either way with the exact test
    (2m - 1)**2 * M <= 4 * 10**(2(digits - scale)) * D.
    """
    if digits < scale:
        raise ValueError("digits must be at least the measure's scale")
    n_dec = n.cast(DEC)
    d = n_dec * q - s * s
    m = n_dec * (n_dec - F.lit(1).cast(DEC))
    k4 = F.lit(4 * 10 ** (2 * (digits - scale))).cast(DEC)
    est = F.floor(
        F.lit(10 ** (digits - scale)) * F.sqrt(d.cast("double") / m.cast("double")) + F.lit(0.5)
    ).cast(DEC)

    def fits(mm: Column) -> Column:  # is round_half_up(y) >= mm ?
        odd = (F.lit(2) * mm - F.lit(1)).cast(DEC)
        return (mm <= F.lit(0)) | (odd * odd * m <= k4 * d)

    fixed = F.when(~fits(est), est - F.lit(1)).when(fits(est + F.lit(1)), est + F.lit(1)).otherwise(est)
    return F.when(n >= 2, fixed.cast("double") / F.lit(10**digits))


def group_mean(
    df: DataFrame,
    by: Sequence[str | Column],
    measure: str,
    digits: int = 2,
    scale: int | None = 1,
    mean_name: str = "avg_rating",
    count_name: str = "n_movies",
) -> DataFrame:
    """Unweighted mean and row count per group, the mean rounded half up.

    With ``scale`` the mean is exact (integer sums); with ``scale=None`` it is
    the double ``avg`` rounded by ``F.round``.
    """
    if scale is None:
        return df.groupBy(*by).agg(
            F.round(F.avg(measure), digits).alias(mean_name), F.count("*").alias(count_name)
        )
    agg = df.groupBy(*by).agg(F.count("*").alias(count_name), *exact_sum_aggs(measure, scale))
    return agg.withColumn(mean_name, mean_half_up(F.col("_s"), F.col("_n"), scale, digits)).drop(
        "_n", "_s", "_q"
    )


def group_dispersion(
    df: DataFrame,
    by: Sequence[str | Column],
    measure: str,
    digits: int = 2,
    scale: int | None = 1,
    count_name: str = "n_movies",
    mean_name: str = "avg_rating",
    stddev_name: str = "stddev_rating",
) -> DataFrame:
    """Count, mean and sample deviation per group; the deviation of one row is NULL."""
    if scale is None:
        return df.groupBy(*by).agg(
            F.count("*").alias(count_name),
            F.round(F.avg(measure), digits).alias(mean_name),
            F.round(F.stddev_samp(measure), digits).alias(stddev_name),
        )
    agg = df.groupBy(*by).agg(F.count("*").alias(count_name), *exact_sum_aggs(measure, scale))
    s, q, n = F.col("_s"), F.col("_q"), F.col("_n")
    return agg.withColumns(
        {
            mean_name: mean_half_up(s, n, scale, digits),
            stddev_name: stddev_half_up(s, q, n, scale, digits),
        }
    ).drop("_n", "_s", "_q")


def mean_of_rounded(values: Column, digits: int = 2) -> tuple[Column, Column]:
    """(sum, count) aggregates of values already rounded to ``digits``, as exact integers."""
    units = F.round(values * F.lit(10**digits)).cast("long")
    return F.sum(units.cast(DEC)).cast(DEC), F.count(units)


def pearson(
    df: DataFrame,
    x: str | Column,
    y: str | Column,
    by: Sequence[str] = (),
    nulls: str = "drop",
) -> DataFrame:
    """Pearson correlation and pair count, one row (per group when ``by``).

    ``nulls="drop"`` uses complete pairs only; ``nulls="zero"`` reads a NULL
    as 0, as ``DataFrame.stat.corr`` does. Fewer than two pairs or a constant
    variable give NULL, never a division error.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    if nulls == "zero":
        xc, yc = F.coalesce(xc.cast("double"), F.lit(0.0)), F.coalesce(yc.cast("double"), F.lit(0.0))
    elif nulls != "drop":
        raise ValueError("nulls must be 'drop' or 'zero'")
    both = xc.isNotNull() & yc.isNotNull()
    xp, yp = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    corr = F.try_divide(F.covar_samp(xp, yp), F.stddev_samp(xp) * F.stddev_samp(yp))
    aggs = [F.when(F.count_if(both) >= 2, corr).alias("correlation"), F.count_if(both).alias("n_pairs")]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def ordered_counts(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    ranges: int | None = 64,
) -> DataFrame:
    """Distinct values with their count, the count of smaller values, and the total.

    Output columns: ``by..., value, cnt, before, total``. This is a running
    count over sorted values computed without moving all values to one task:
    rows first collapse to one per distinct value (partial aggregation makes
    a hot value cheap), then with ``ranges`` the distinct values are cut into
    that many value ranges at approximate quantiles, each range is summed,
    the few range totals give each range's offset, and the running count
    inside a range is a window over that range only. With ``ranges=None`` the
    window runs per ``by`` group, for groups whose distinct values are few.
    NULL values are ignored.
    """
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("cnt"))
    if ranges is None or ranges <= 1:
        keys = by
        tagged = counts
    else:
        probs = [i / ranges for i in range(1, ranges)]
        splits = counts.select(F.percentile_approx(value, probs, 10 * ranges).alias("s")).first()["s"]
        cuts = sorted(set(v for v in (splits or []) if v is not None))
        part = F.lit(0)
        for i, cut in enumerate(cuts, start=1):
            part = F.when(F.col(value) >= F.lit(cut), F.lit(i)).otherwise(part)
        tagged = counts.withColumn("_range", part)
        keys = [*by, "_range"]
    if keys:
        totals = tagged.groupBy(*keys).agg(F.sum("cnt").alias("_range_cnt"))
        prior = Window.partitionBy(*by).orderBy("_range") if "_range" in keys else None
        if prior is not None:
            totals = totals.withColumn(
                "_offset",
                F.coalesce(F.sum("_range_cnt").over(prior.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            ).withColumn("total", F.sum("_range_cnt").over(Window.partitionBy(*by)))
        else:
            totals = totals.withColumn("_offset", F.lit(0)).withColumn("total", F.col("_range_cnt"))
        w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        out = tagged.join(totals, keys, "inner").withColumn(
            "before", F.col("_offset") + F.coalesce(F.sum("cnt").over(w), F.lit(0))
        )
        return out.select(*by, value, "cnt", F.col("before").cast("long"), F.col("total").cast("long"))
    w = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    out = tagged.withColumn("before", F.coalesce(F.sum("cnt").over(w), F.lit(0)))
    return out.withColumn("total", F.sum("cnt").over(Window.partitionBy())).select(
        value, "cnt", F.col("before").cast("long"), F.col("total").cast("long")
    )


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: Sequence[float],
    names: Sequence[str],
    by: Sequence[str] = (),
    ranges: int | None = 64,
) -> DataFrame:
    """Lower quantiles: for each p the smallest v with at least a share p of values <= v.

    One row (per group): ``by..., n_values, <names>``. Equals SQL
    ``percentile_disc``. Built on ``ordered_counts``, so it never gathers the
    values of a group into one task.
    """
    oc = ordered_counts(df, value, by, ranges)
    aggs = [F.first("total", ignorenulls=True).alias("n_values")]
    for p, name in zip(probs, names):
        need = F.ceil(F.col("total") * F.lit(float(p)))
        hit = (F.col("before") < need) & (F.col("before") + F.col("cnt") >= need)
        aggs.append(F.min(F.when(hit, F.col(value))).alias(name))
    return oc.groupBy(*by).agg(*aggs)


def quantiles(
    df: DataFrame, value: str, probs: Sequence[float], names: Sequence[str], relative_error: float = 0.01
) -> DataFrame:
    """Quantiles of a column, NULLs ignored: one row ``(n_values, <names>)``.

    ``relative_error=0`` gives exact lower quantiles (``exact_quantiles``);
    otherwise Spark's bounded-error summary with that rank error.
    """
    if relative_error <= 0:
        return exact_quantiles(df, value, probs, names)
    accuracy = int(round(1 / relative_error))
    q = df.agg(F.count(value).alias("n_values"), F.percentile_approx(value, list(probs), accuracy).alias("_q"))
    return q.select("n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def having_min_count(grouped: DataFrame, count_col: str, n: int) -> DataFrame:
    """Groups whose size column is at least ``n`` (SQL ``HAVING``)."""
    return grouped.where(F.col(count_col) >= F.lit(n))


def sort_by(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """A total order: pass the ordering columns followed by a unique tie-break."""
    return df.orderBy(*order)


def cohort_summary(
    stats: DataFrame,
    size_col: str,
    threshold: int,
    measures: dict[str, str],
    labels: tuple[str, str] = ("prolific", "occasional"),
    count_name: str = "n_directors",
    digits: int = 2,
) -> DataFrame:
    """Split groups at ``size_col >= threshold`` and average their already rounded statistics.

    One row per label, always: ``(cohort, <measure outputs>, count_name)``.
    Each group weighs once; a measure's mean skips its NULLs and is rounded
    half up exactly; an empty cohort has count 0 and NULL means. One global
    aggregate with conditional sums serves both cohorts.
    """
    big = F.col(size_col) >= F.lit(threshold)
    aggs = []
    for tag, member in (("a", big), ("b", ~big)):
        aggs.append(F.count_if(member).alias(f"{tag}_count"))
        for j, col in enumerate(measures.values()):
            total, count = mean_of_rounded(F.when(member, F.col(col)), digits)
            aggs += [total.alias(f"{tag}_s{j}"), count.alias(f"{tag}_n{j}")]
    one = stats.agg(*aggs)
    rows = [
        one.select(
            F.lit(label).alias("cohort"),
            *[mean_half_up(F.col(f"{tag}_s{j}"), F.col(f"{tag}_n{j}"), digits, digits).alias(out)
              for j, out in enumerate(measures)],
            F.col(f"{tag}_count").cast("long").alias(count_name),
        )
        for label, tag in zip(labels, ("a", "b"))
    ]
    return rows[0].unionByName(rows[1])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """A few rows for inspection; the first ``n`` by ``order_by``, else arbitrary ones."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows by ``order`` (a total order), with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end,
    never a full sort.
    """
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], k: int) -> DataFrame:
    """The first k rows of every group, with a 1-based ``rank`` column.

    A ``row_number() <= k`` filter, which Spark turns into a partial
    group limit before the shuffle, so a big group ships at most k rows per
    input partition.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


__all__ = [
    "exact_quantiles",
    "group_dispersion",
    "group_mean",
    "mean_half_up",
    "mean_of_rounded",
    "ordered_counts",
    "cohort_summary",
    "having_min_count",
    "pearson",
    "preview",
    "quantiles",
    "sort_by",
    "stddev_half_up",
    "top_k",
    "top_k_per_group",
]
