"""Exact and approximate quartiles and interquartile-range fences.

Exact quartiles use Spark's ``percentile`` aggregate (linear interpolation at
position (n-1)q). It aggregates partially on every map task into a value->count
buffer, so a task holds the distinct values of its group, never its rows; a hot
group costs one reducer a merge of distinct values. Measurements are rounded
readings with few distinct values, which keeps these buffers small.

For columns with very many distinct values ``exact_quantiles`` sorts the distinct
values over all tasks, and ``approx_iqr_fences`` uses ``percentile_approx`` with a
stated rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradewell.functions.features import null_if_nan
from gradewell.session import work_path

QUARTILES = (0.25, 0.75)


def _quantile_array(name: str, probabilities: Sequence[float]) -> Column:
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return F.percentile(null_if_nan(F.col(name).cast("double")), probs)


def _approx_quantile_array(name: str, probabilities: Sequence[float], accuracy: int) -> Column:
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    return F.percentile_approx(null_if_nan(F.col(name).cast("double")), probs, accuracy)


def _fence_struct(q1: Column, q3: Column, multiplier: float) -> list[Column]:
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        iqr.alias("iqr"),
        (q1 - F.lit(multiplier) * iqr).alias("lower"),
        (q3 + F.lit(multiplier) * iqr).alias("upper"),
    ]


def quartiles_wide(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    multiplier: float = 1.5,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """One row per group: ``rows`` and a struct ``<column>`` of q1, q3, iqr, lower, upper.

    With ``approx_accuracy`` the quartiles come from ``percentile_approx``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(columns):
        if approx_accuracy is None:
            aggs.append(_quantile_array(c, QUARTILES).alias(f"_q{i}"))
        else:
            aggs.append(_approx_quantile_array(c, QUARTILES, approx_accuracy).alias(f"_q{i}"))
    grouped = df.groupBy(*by) if by else df.groupBy()
    stats = grouped.agg(*aggs)
    out = [F.col(b) for b in by] + [F.col("rows")]
    for i, c in enumerate(columns):
        q = F.col(f"_q{i}")
        out.append(F.struct(*_fence_struct(q.getItem(0), q.getItem(1), multiplier)).alias(c))
    return stats.select(*out)


def wide_to_long(wide: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``quartiles_wide`` output to one row per (group, feature)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("f")) for c in columns
    ])
    return (
        wide.select(*by, "rows", F.inline(entries))
        .select(*by, "feature", "rows", "f.q1", "f.q3", "f.iqr", "f.lower", "f.upper")
    )


def iqr_fences(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), multiplier: float = 1.5
) -> DataFrame:
    """Exact quartiles and fences: (by..., feature, rows, q1, q3, iqr, lower, upper).

    Without ``by`` there is exactly one row per column, with NULL statistics when
    the input has no rows. Missing values (NULL, NaN) are skipped.
    """
    return wide_to_long(quartiles_wide(df, columns, by, multiplier), columns, by)


def accuracy_for_rank_error(relative_rank_error: float) -> int:
    """``percentile_approx`` accuracy whose rank error is at most ``relative_rank_error`` * n."""
    # A tenfold margin keeps the sketch well inside the stated error.
    return max(1, math.ceil(10.0 / relative_rank_error))


def approx_iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    relative_rank_error: float = 0.001,
    multiplier: float = 1.5,
    by: Sequence[str] = (),
) -> DataFrame:
    """Quartiles and fences within ``relative_rank_error`` * n ranks of the exact ones.

    Uses a mergeable quantile sketch, so memory per task is bounded by the accuracy
    whatever the number of rows or distinct values.
    """
    accuracy = accuracy_for_rank_error(relative_rank_error)
    wide = quartiles_wide(df, columns, by, multiplier, approx_accuracy=accuracy)
    return wide_to_long(wide, columns, by)


def _same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on keys in which NULL equals NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                    by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, quantiles array): exact quantiles however many distinct values a group has.

    Distinct values with their counts are range-partitioned and written, so a large group spreads over
    many tasks. The rows of each range are added up first; a value's rank is then known within its range.
    Interpolates linearly at position (n-1)q. A group without values of a feature has no row for it.
    """
    spark = df.sparkSession
    keys = [*by, "feature"]
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), null_if_nan(F.col(c).cast("double")).alias("value"))
                      for c in columns])
    counts = (df.select(*by, F.inline(pairs)).where("value is not null")
              .groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n")))
    paths = [work_path(spark, name) for name in ("value-counts", "value-ranges")]
    counts.write.parquet(paths[0])  # finding the bounds of the ranges reads the counts once more
    spark.read.parquet(paths[0]).repartitionByRange(*keys, "value").withColumn(
        "range", F.spark_partition_id()).write.parquet(paths[1])
    counts = spark.read.parquet(paths[1])

    group = Window.partitionBy(*keys)
    ranges = counts.groupBy(*keys, "range").agg(F.sum("n").alias("n")).select(
        *keys, "range", (F.sum("n").over(group.orderBy("range")) - F.col("n")).alias("before"), "n",
        F.sum("n").over(group).alias("rows"))
    # The positions whose lower or upper neighbour lies in a range, then the values that are these neighbours.
    positions = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p"))
                          for i, p in enumerate(probabilities)])
    at = ((F.col("rows") - 1) * F.col("p")).alias("at")
    wanted = ranges.select("*", F.inline(positions)).select(*keys, "range", "before", "n", "i", at).where(
        "floor(at) < before + n and ceil(at) >= before").drop("n")
    upto = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy("value"))
    counts = counts.withColumn("upto", upto)
    hits = counts.join(wanted, _same(counts, wanted, [*keys, "range"]) & F.expr(
        "floor(at) < before + upto and ceil(at) >= before + upto - n")).select(
        *[counts[k] for k in keys], "value", "i", "at")
    low, high = F.min("value"), F.max("value")
    share = F.first(F.col("at") - F.floor("at"))
    found = hits.groupBy(*keys, "i").agg(
        F.when(low == high, low).otherwise((1 - share) * low + share * high).alias("q"))
    return found.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))),
                                                lambda x: x["q"]).alias("quantiles"))


def quantiles_long(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float],
                   by: Sequence[str] = ()) -> DataFrame:
    """(by..., feature, rows, mean, quantiles array) with rows = non-missing values per feature."""
    values = {c: null_if_nan(F.col(c).cast("double")) for c in columns}
    stats = df.groupBy(*by).agg(*[F.struct(F.lit(c).alias("feature"), F.count(v).alias("rows"),
                                           F.avg(v).alias("mean")).alias(f"_{i}")
                                  for i, (c, v) in enumerate(values.items())])
    stats = stats.select(*by, F.inline(F.array(*[f"_{i}" for i in range(len(columns))])))
    found = exact_quantiles(df, columns, probabilities, by)
    return stats.join(found, _same(stats, found, [*by, "feature"]), "left").select(
        *[stats[k] for k in by], stats["feature"], "rows", "mean", "quantiles")
