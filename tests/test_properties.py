"""Property checks on random small inputs: the outlier filter against NumPy, scoring paths agree."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gradewell.columns import FEATURES
from gradewell.ml.scoring import predict
from gradewell.operators.outliers import filter_outliers
from tests.fixed_model import fixed_model

values = st.one_of(st.none(), st.just(float("nan")), st.just(float("inf")),
                   st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False))


def exact_quantile(v, q):
    """Linear interpolation at position (n - 1) q; an integral position is that element itself."""
    pos = (len(v) - 1) * q
    lo = math.floor(pos)
    if pos == lo:
        return v[lo]
    return v[lo] + (v[lo + 1] - v[lo]) * (pos - lo)


def brute_keep(rows):
    cols = list(zip(*rows)) if rows else []
    fences = []
    for col in cols:
        finite = np.array([v for v in col if v is not None and not math.isnan(v)], dtype=float)
        if len(finite) == 0:
            fences.append(None)
            continue
        q1, q3 = (exact_quantile(np.sort(finite), q) for q in (0.25, 0.75))
        iqr = q3 - q1
        fences.append((q1 - 1.5 * iqr, q3 + 1.5 * iqr))
        # IEEE: comparisons with a NaN fence are false, so it excludes nothing.
    kept = []
    for row in rows:
        ok = True
        for v, f in zip(row, fences):
            if f is None or v is None or math.isnan(v):
                continue
            if v < f[0] or v > f[1]:
                ok = False
        kept.append(ok)
    return kept


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, values), min_size=0, max_size=12))
def test_outlier_filter_matches_numpy(spark, rows):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i int, a double, b double")
    got = sorted(r.i for r in filter_outliers(df, ["a", "b"]).collect())
    want = [i for i, k in enumerate(brute_keep(rows)) if k]
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[values] * len(FEATURES)), min_size=1, max_size=8))
def test_scoring_paths_agree(spark, rows):
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in FEATURES))
    a = [r.prediction for r in predict(df, fixed_model(), vectorised=False).collect()]
    b = [r.prediction for r in predict(df, fixed_model(), vectorised=True).collect()]
    assert a == b
