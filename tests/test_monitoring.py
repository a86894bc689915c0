"""Monitoring reports without a SQL statement, checked against plain-Python computations."""

import json
import os

import numpy as np
import pandas as pd
import pytest

from gradewell.columns import MEASUREMENTS
from gradewell.plans import cleaning_reports as C


@pytest.fixture(scope="module")
def requests_pdf(small_root):
    return pd.read_parquet(os.path.join(small_root, "grading_requests.parquet"))


def _rank_ok(sorted_values, value, position, tolerance):
    lo = np.searchsorted(sorted_values, value, side="left")
    hi = np.searchsorted(sorted_values, value, side="right") - 1
    return lo - tolerance <= position <= max(hi, lo) + tolerance


def test_approx_fences_within_rank_error(spark, small_root):
    pdf = pd.read_parquet(os.path.join(small_root, "food_products.parquet"))
    cols = list(MEASUREMENTS) + ["nutrition_grade_fr"]
    ok = pdf[cols].notna().all(axis=1)
    for c in MEASUREMENTS:
        ok &= ~np.isnan(pdf[c].astype(float).fillna(0))
    rows = pdf[ok]
    n = len(rows)
    for r in C.approx_iqr_fences_report(spark, small_root).collect():
        values = np.sort(rows[r.feature].to_numpy(dtype=float))
        assert r.rows == n
        assert _rank_ok(values, r.q1, (n - 1) * 0.25, 0.001 * n + 1)
        assert _rank_ok(values, r.q3, (n - 1) * 0.75, 0.001 * n + 1)
        assert r.lower == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def _distinct(requests_pdf):
    return requests_pdf.drop_duplicates("request_id")
