"""Row-level cleaning steps of the preprocessing job.

Each step is a narrow transformation (no shuffle): projection, dropping rows with
missing values, keeping valid grade labels, encoding grades and adding the ratio.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from gradewell.columns import DEFAULT_ROLES, ColumnRoles
from gradewell.functions.features import any_missing, encode_grade, ratio


class MissingColumnError(ValueError):
    """A required column is absent from the input."""


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail with the names of required columns the DataFrame lacks."""
    present = set(df.columns)
    absent = [c for c in columns if c not in present]
    if absent:
        raise MissingColumnError(f"missing required column(s): {', '.join(absent)}")


def project_columns(
    df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES, keys: Sequence[str] = (), label: bool = True
) -> DataFrame:
    """Keep key columns, then the measurements, then (optionally) the label, in that order."""
    cols = list(keys) + list(roles.measurements) + ([roles.label] if label else [])
    require_columns(df, cols)
    return df.select(*cols)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of numeric columns (booleans and strings are not numeric), minus ``exclude``."""
    skip = set(exclude)
    return [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip
    ]


def feature_columns(df: DataFrame, label: str = DEFAULT_ROLES.label, keys: Sequence[str] = ()) -> list[str]:
    """Every column except the label and key columns: the features a model is trained on."""
    skip = {label, *keys}
    return [c for c in df.columns if c not in skip]


def normalize_label(df: DataFrame, label: str = DEFAULT_ROLES.label) -> DataFrame:
    """Lower-case the label in place (no trimming)."""
    return df.withColumn(label, F.lower(F.col(label)))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` (default: all) is NULL or NaN; infinities stay."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.where(~any_missing((n, types[n]) for n in names))


def filter_valid_labels(df: DataFrame, label: str = DEFAULT_ROLES.label,
                        grades: Sequence[str] = DEFAULT_ROLES.grades) -> DataFrame:
    """Keep rows whose lower-cased (untrimmed) label is one of ``grades``; the label stays raw."""
    return df.where(F.lower(F.col(label)).isin(*grades))


def encode_labels(df: DataFrame, label: str = DEFAULT_ROLES.label,
                  grades: Sequence[str] = DEFAULT_ROLES.grades) -> DataFrame:
    """Replace the label by its fixed class code (a=0 ... e=4); drop rows with other labels."""
    code = encode_grade(F.col(label), tuple(grades))
    return df.withColumn(label, code).where(F.col(label).isNotNull())


def add_ratio(df: DataFrame, roles: ColumnRoles = DEFAULT_ROLES) -> DataFrame:
    """Append ``fat_carb_ratio`` = fat / (carbohydrates + 1e-6), NULL on a zero denominator."""
    return df.withColumn(
        roles.ratio,
        ratio(F.col(roles.ratio_numerator), F.col(roles.ratio_denominator), roles.ratio_epsilon),
    )
