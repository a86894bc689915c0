"""Column expressions: missing values, the fat/carbohydrate ratio and grade labels.

All functions return ``pyspark.sql.Column`` objects built from built-in functions,
so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from gradewell.columns import GRADES, RATIO_EPSILON


def quoted(name: str) -> Column:
    """A column by its exact name, whatever characters that holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def _is_fractional(dtype: DataType | None) -> bool:
    return isinstance(dtype, (DoubleType, FloatType))


def is_missing(name: str, dtype: DataType | None = None) -> Column:
    """True when the value is NULL, or NaN for floating-point columns.

    Pass the column's type when known; without it the NaN test is applied, which
    is correct for numeric columns and harmless for others after a cast.
    """
    col = F.col(name)
    if dtype is None or _is_fractional(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def any_missing(columns: Iterable[tuple[str, DataType | None]]) -> Column:
    """True when any of the given (name, type) columns is missing."""
    tests = [is_missing(n, t) for n, t in columns]
    if not tests:
        return F.lit(False)
    return reduce(lambda a, b: a | b, tests)


def null_if_nan(col: Column) -> Column:
    """Map NaN to NULL so aggregates that skip NULL also skip NaN."""
    return F.nanvl(col, F.lit(None).cast("double"))


def ratio(numerator: Column, denominator: Column, epsilon: float = RATIO_EPSILON) -> Column:
    """numerator / (denominator + epsilon); NULL when an input is NULL or the sum is 0.

    NaN inputs give NaN and infinite inputs the IEEE quotient.
    """
    return F.try_divide(numerator.cast("double"), denominator.cast("double") + F.lit(epsilon))


def encode_grade(label: Column, grades: tuple[str, ...] = GRADES) -> Column:
    """Class code of a grade letter after lower-casing (no trimming); NULL for others.

    The code book is fixed: the position of the letter in ``grades``.
    """
    position = F.array_position(F.array(*[F.lit(g) for g in grades]), F.lower(label))
    return F.when(position > 0, position - 1).cast("bigint")


def label_form(label: Column, grades: tuple[str, ...] = GRADES) -> Column:
    """Classify a raw label: clean, upper, padded, null or other."""
    lower = [F.lit(g) for g in grades]
    upper = [F.lit(g.upper()) for g in grades]
    trimmed = F.lower(F.regexp_replace(label, r"^\s+|\s+$", ""))
    return (
        F.when(label.isNull(), F.lit("null"))
        .when(label.isin(*lower), F.lit("clean"))
        .when(label.isin(*upper), F.lit("upper"))
        .when(trimmed.isin(*lower), F.lit("padded"))
        .otherwise(F.lit("other"))
    )
