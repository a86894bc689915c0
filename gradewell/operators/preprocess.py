"""The preprocessing chain: raw export -> model-ready table, and its row funnel.

Order matters: the projection comes first, so gaps in unused columns drop
nothing; rows with missing values leave before the quartiles are taken; rows
with invalid labels leave only after the outlier filter, so they still shape
the fences; the ratio is added after the filter and is never tested.

On Spark this is one plan with two scans of the input: one aggregates the
quartiles into a single row (a scalar subquery), the other filters and projects
without any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradewell.columns import DEFAULT_ROLES, ColumnRoles
from gradewell.functions.features import any_missing, encode_grade
from gradewell.operators.cleaning import add_ratio, drop_missing, encode_labels, project_columns
from gradewell.operators.outliers import fence_values, filter_outliers, keep_within, whole_table_keep

FUNNEL_STEPS = ("loaded", "drop_missing", "filter_outliers", "ratio_feature", "encode_labels")


def clean(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, keys: Sequence[str] = (),
          fences: dict | None = None) -> DataFrame:
    """Project, drop missing values and drop whole-table IQR outliers; the label stays raw.

    ``fences`` ({column: (lower, upper)}, see ``model_fences``) replaces the lazy
    fence subquery when the caller has taken them already.
    """
    projected = project_columns(df, roles, keys)
    complete = drop_missing(projected, roles.model_columns)
    if fences is not None:
        return complete.where(keep_within(roles.measurements, fences))
    return filter_outliers(complete, roles.measurements)


def model_fences(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> dict:
    """The whole-table fences preprocessing uses, as constants (one small aggregate)."""
    complete = drop_missing(project_columns(df, roles), roles.model_columns)
    return fence_values(complete, roles.measurements)


def preprocess(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, keys: Sequence[str] = (),
               fences: dict | None = None) -> DataFrame:
    """Model-ready table: keys..., measurements, encoded label (bigint), ratio."""
    return encode_labels(add_ratio(clean(df, roles, keys, fences), roles), roles.label, roles.grades)


def preprocess_funnel(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, fences: dict | None = None) -> DataFrame:
    """Rows loaded and left after each preprocessing step: (step_no, step, rows).

    One pass counts every step with conditional counts; the fences come from the
    complete rows exactly as in ``preprocess``.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    projected = project_columns(df, roles)
    complete_pred = ~any_missing((c, types[c]) for c in roles.model_columns)
    complete_rows = projected.where(complete_pred)
    keep = (keep_within(roles.measurements, fences) if fences is not None
            else whole_table_keep(projected, roles.measurements, fences_from=complete_rows))
    valid = encode_grade(F.col(roles.label), roles.grades).isNotNull()
    counts = projected.agg(
        F.count(F.lit(1)).alias("c0"),
        F.count_if(complete_pred).alias("c1"),
        F.count_if(complete_pred & keep).alias("c2"),
        F.count_if(complete_pred & keep & valid).alias("c4"),
    )
    steps = F.array(
        *[
            F.struct(F.lit(i).alias("step_no"), F.lit(name).alias("step"),
                     F.col(col).cast("bigint").alias("rows"))
            for i, (name, col) in enumerate(zip(FUNNEL_STEPS, ("c0", "c1", "c2", "c2", "c4")))
        ]
    )
    return counts.select(F.inline(steps))


def drop_missing_model_columns(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """The measurements and raw label of rows where none of them is NULL or NaN."""
    return drop_missing(project_columns(df, roles), roles.model_columns)
