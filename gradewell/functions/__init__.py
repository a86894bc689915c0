"""Column expressions shared by the operators: missing-value tests, the ratio, labels."""

from gradewell.functions.features import (
    any_missing,
    encode_grade,
    is_missing,
    label_form,
    ratio,
)

__all__ = ["any_missing", "encode_grade", "is_missing", "label_form", "ratio"]
