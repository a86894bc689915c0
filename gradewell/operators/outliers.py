"""Interquartile-range outlier filters, over a whole table or per group.

A row is an outlier when any tested column is strictly below Q1 - 1.5*IQR or
strictly above Q3 + 1.5*IQR. Missing values (NULL, NaN) never make a row an
outlier, and a NaN fence (an infinite quartile) excludes nothing, as in IEEE
comparisons. All fences come from the input once; the filter is not applied
column by column.

Whole-table fences are one aggregate row, attached as a scalar subquery: Spark
computes it once and the filter compares against constants, with no join.
Per-group fences are one row per group; they are broadcast when their counted
size is within a bound, and joined with a shuffle otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewell.functions.features import null_if_nan
from gradewell.operators.cleaning import numeric_columns
from gradewell.operators.quantiles import quartiles_wide

# Largest number of per-group fence rows that is broadcast to every task.
MAX_BROADCAST_GROUPS = 200_000


def _inside(value: Column, lower: Column, upper: Column) -> Column:
    """IEEE comparisons: a NaN fence (from an infinite quartile) excludes nothing.

    Spark orders NaN above every number, so NaN fences are tested explicitly.
    """
    v = null_if_nan(value.cast("double"))
    outside = ((v < lower) & ~F.isnan(lower)) | ((v > upper) & ~F.isnan(upper))
    return F.coalesce(~outside, F.lit(True))


def _all_inside(df_cols: Sequence[str], fence_of) -> Column:
    tests = [_inside(F.col(c), *fence_of(c)) for c in df_cols]
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def fence_values(df: DataFrame, columns: Sequence[str], multiplier: float = 1.5) -> dict:
    """Whole-table fences as constants: {column: (lower, upper)} from one aggregate row.

    Jobs that run several actions over the same input take the fences once this
    way; the constants also let Parquet skip row groups outside them.
    """
    row = quartiles_wide(df, columns, (), multiplier).first()
    return {c: (row[c]["lower"], row[c]["upper"]) for c in columns}


def keep_within(columns: Sequence[str], fences: dict) -> Column:
    """Predicate over constant fences; NULL fences (no rows) keep everything."""
    def bounds(c):
        lo, hi = fences[c]
        return (F.lit(lo).cast("double"), F.lit(hi).cast("double"))
    return _all_inside(columns, bounds)


def whole_table_keep(df: DataFrame, columns: Sequence[str], multiplier: float = 1.5,
                     fences_from: DataFrame | None = None) -> Column:
    """Predicate that is true for rows inside every column's whole-table fences.

    ``fences_from`` (default ``df``) is the table the quartiles are taken from.
    The fences are a scalar subquery: computed once per query, lazily.
    """
    source = df if fences_from is None else fences_from
    if not columns:
        return F.lit(True)
    wide = quartiles_wide(source, columns, (), multiplier)
    packed = wide.select(F.struct(*[F.col(c) for c in columns]).alias("f")).scalar()
    return _all_inside(
        columns, lambda c: (packed.getField(c).getField("lower"), packed.getField(c).getField("upper"))
    )


def filter_outliers(df: DataFrame, columns: Sequence[str] | None = None,
                    keys: Sequence[str] = (), multiplier: float = 1.5) -> DataFrame:
    """Drop rows outside the whole-table fences of ``columns``.

    ``columns`` defaults to every numeric column except ``keys``.
    """
    cols = list(columns) if columns is not None else numeric_columns(df, keys)
    return df.where(whole_table_keep(df, cols, multiplier))


def small_side(stats: DataFrame, max_rows: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Cache an aggregated side, count it and mark it for broadcast if it is small enough."""
    stats = stats.cache()
    return F.broadcast(stats) if stats.count() <= max_rows else stats


def group_fences(df: DataFrame, columns: Sequence[str], by: Sequence[str],
                 multiplier: float = 1.5, max_broadcast_rows: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Per-group fences in wide form (by..., rows, <column> struct), size-checked for broadcast."""
    wide = quartiles_wide(df, columns, by, multiplier)
    renamed = wide.select(*[F.col(b).alias(f"_g_{b}") for b in by], "rows",
                          *[F.col(c).alias(f"_f_{c}") for c in columns])
    return small_side(renamed, max_broadcast_rows)


def attach_group_fences(df: DataFrame, fences: DataFrame, by: Sequence[str]) -> DataFrame:
    """Join per-group fences to each row; grouping keys match NULL-safely."""
    cond = reduce(lambda a, b: a & b, [df[b].eqNullSafe(fences[f"_g_{b}"]) for b in by])
    return df.join(fences, cond, "inner")


def group_keep(columns: Sequence[str]) -> Column:
    """Predicate over rows carrying attached per-group fences."""
    return _all_inside(
        columns, lambda c: (F.col(f"_f_{c}.lower"), F.col(f"_f_{c}.upper"))
    )


def filter_outliers_grouped(df: DataFrame, by: Sequence[str], columns: Sequence[str] | None = None,
                            multiplier: float = 1.5,
                            max_broadcast_rows: int = MAX_BROADCAST_GROUPS) -> DataFrame:
    """Drop rows outside their own group's fences; grouping columns are never tested."""
    cols = list(columns) if columns is not None else numeric_columns(df, by)
    fences = group_fences(df, cols, by, multiplier, max_broadcast_rows)
    joined = attach_group_fences(df, fences, by)
    return joined.where(group_keep(cols)).select(*df.columns)
