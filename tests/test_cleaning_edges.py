"""Edge cases of the cleaning operators on small rows built by the tests."""

import math

import pytest

from gradewell.columns import MEASUREMENTS
from gradewell.operators.cleaning import (
    MissingColumnError,
    add_ratio,
    drop_missing,
    encode_labels,
    filter_valid_labels,
    project_columns,
)
from gradewell.operators.outliers import filter_outliers, filter_outliers_grouped
from gradewell.operators.preprocess import preprocess, preprocess_funnel
from gradewell.operators.quantiles import iqr_fences

NAN, INF = float("nan"), float("inf")


def one_col(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def kept(df, col="x"):
    return sorted((r[col] for r in df.collect()), key=lambda v: (v is None, v if v == v else 0))


def test_drop_missing_keeps_infinity(spark):
    df = one_col(spark, [1.0, None, NAN, INF])
    assert kept(drop_missing(df)) == [1.0, INF]


def test_drop_missing_is_idempotent(spark):
    df = one_col(spark, [1.0, None, NAN, 2.0])
    once = drop_missing(df)
    assert kept(drop_missing(once)) == kept(once)


@pytest.mark.parametrize("values,expected", [
    ([1, 2, 3, 4, 100], [1, 2, 3, 4]),
    ([1, 2, 3, 4, 7], [1, 2, 3, 4, 7]),          # 7 sits on the upper fence
    ([5, 5, 5, 5, 6], [5, 5, 5, 5]),             # IQR 0: every other value goes
    ([1.0, 2.0, 1000.0], [1.0, 2.0, 1000.0]),    # fences -747.75 and 1250.25
])
def test_filter_outliers_fences(spark, values, expected):
    df = one_col(spark, [float(v) for v in values])
    assert kept(filter_outliers(df)) == [float(v) for v in expected]


def test_missing_values_never_make_outliers(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None, NAN])
    out = [r.x for r in filter_outliers(df).collect()]
    finite = sorted(v for v in out if v is not None and not math.isnan(v))
    assert finite == [1.0, 2.0, 3.0, 4.0] and len(out) == 6


def test_fences_values(spark):
    row = iqr_fences(one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0]), ["x"]).first()
    assert (row["q1"], row["q3"], row["lower"], row["upper"]) == (2.0, 4.0, -1.0, 7.0)


def test_no_rows_or_no_numeric_columns(spark):
    empty = spark.createDataFrame([], "x double")
    assert filter_outliers(empty).count() == 0
    assert iqr_fences(empty, ["x"]).first()["q1"] is None
    text = spark.createDataFrame([("a",), ("b",)], "s string")
    assert filter_outliers(text).count() == 2


def test_grouped_filter_differs_from_global(spark):
    rows = [("A", float(v)) for v in (1, 2, 3, 4, 100)] + [("B", float(v)) for v in (100, 101, 102, 103, 104)]
    df = spark.createDataFrame(rows, "g string, x double")
    grouped = sorted((r.g, r.x) for r in filter_outliers_grouped(df, ["g"], ["x"]).collect())
    assert ("A", 100.0) not in grouped and len(grouped) == 9
    assert filter_outliers(df, ["x"]).count() == 10


def test_grouped_filter_single_row_group_stays(spark):
    df = spark.createDataFrame([("A", 5.0), ("B", 1.0), ("B", 2.0), ("B", 3.0)], "g string, x double")
    assert filter_outliers_grouped(df, ["g"], ["x"]).count() == 4


def test_ratio(spark):
    df = spark.createDataFrame([(2.0, 0.0), (2.0, -1e-6), (None, 1.0), (NAN, 1.0), (INF, 1.0)],
                               "fat_100g double, carbohydrates_100g double")
    got = [r.fat_carb_ratio for r in add_ratio(df).collect()]
    assert got[0] == pytest.approx(2_000_000.0)
    assert got[1] is None and got[2] is None
    assert math.isnan(got[3]) and got[4] == INF


def test_labels(spark):
    df = spark.createDataFrame([(x,) for x in ["A", "e", " a", "unknown", None, "a "]],
                               "nutrition_grade_fr string")
    assert sorted(r[0] for r in encode_labels(df).collect()) == [0, 4]
    assert sorted(r[0] for r in filter_valid_labels(df).collect()) == ["A", "e"]


def test_project_requires_columns(spark):
    df = spark.createDataFrame([(1.0,)], "fat_100g double")
    with pytest.raises(MissingColumnError, match="energy_kcal_100g"):
        project_columns(df)


def _food(spark, rows):
    cols = ", ".join(f"{c} double" for c in MEASUREMENTS) + ", nutrition_grade_fr string"
    return spark.createDataFrame(rows, cols)


def test_preprocess_missing_values_fixture(spark):
    rows = [tuple([v] * 7) + (g,) for v, g in [(1.0, "a"), (None, "b"), (3.0, "c")]]
    out = preprocess(_food(spark, rows)).orderBy("energy_kcal_100g").collect()
    assert [r.nutrition_grade_fr for r in out] == [0, 2]
    assert out[0].fat_carb_ratio == pytest.approx(1 / 1.000001)
    assert out[1].fat_carb_ratio == pytest.approx(3 / 3.000001)
    assert out[0].asDict().keys() >= set(MEASUREMENTS)


def test_invalid_labels_still_shape_fences(spark):
    # 100 is inside the fences only because the unlabelled rows take part in the quartiles.
    rows = [tuple([float(v)] * 7) + (g,) for v, g in
            [(1, "a"), (2, "x"), (3, "x"), (4, "x"), (5, "x"), (6, "x"), (7, "x"), (100, "b")]]
    df = _food(spark, rows)
    assert preprocess(df).count() == 2 - 1
    funnel = {r.step: r.rows for r in preprocess_funnel(df).collect()}
    assert funnel == {"loaded": 8, "drop_missing": 8, "filter_outliers": 7, "ratio_feature": 7,
                      "encode_labels": 1}


def test_funnel_never_increases(spark, small_root):
    from gradewell.plans.cleaning_reports import products
    rows = [r.rows for r in preprocess_funnel(products(spark, small_root)).orderBy("step_no").collect()]
    assert rows == sorted(rows, reverse=True)
    assert rows[-1] == preprocess(products(spark, small_root)).count()
